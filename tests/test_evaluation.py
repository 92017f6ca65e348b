"""Tests for dataset splits, error metrics, baselines and ranking metrics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import rand

from reelrank.operators import splitting
from reelrank.plans.splitting import bias_baseline_rounds, random_split
from reelrank.sources.tables import read_table
from tests.brute_force import to_pandas
from tests.compare import assert_same_rows

RECOMMENDATIONS_SCHEMA = "user_id long, rank_no int, movie_id long, score double"


@pytest.fixture(scope="module")
def predictions(spark):
    return spark.createDataFrame(
        [(4.0, 3.0), (2.0, 4.0), (5.0, math.nan), (1.0, None)],
        "rating double, prediction double",
    )


def test_random_split_is_complete_proportional_and_deterministic(spark, sample_dir):
    split_df = random_split(spark, sample_dir)
    assert_same_rows(
        split_df.drop("split"),
        read_table(spark, sample_dir, "ratings").drop("rated_at"),
    )
    assert_same_rows(split_df, random_split(spark, sample_dir))
    assert not split_df.exceptAll(random_split(spark, sample_dir, seed=1)).isEmpty()
    split_pdf = to_pandas(split_df).assign(everything=0)
    for group_col in ("everything", "movie_id", "rating"):
        sizes = split_pdf.groupby([group_col, "split"]).size().unstack(fill_value=0)
        n = sizes.sum(axis=1)
        for name, weight in zip(
            splitting.Splits._fields, splitting.DEFAULT_SPLIT_WEIGHTS
        ):
            assert (
                (sizes[name] - n * weight).abs()
                <= 6 * (n * weight * (1 - weight)) ** 0.5 + 1
            ).all()


def test_random_split_without_a_row_key_is_disjoint_and_stable(spark):
    df = spark.range(3000).repartition(5).withColumn("noise", rand())
    splits = splitting.Splits.of(splitting.split_at_random(df, weights=(2, 0, 1)))
    first_run, second_run = (
        [{row.id for row in split_df.collect()} for split_df in splits]
        for _ in range(2)
    )
    assert first_run == second_run and sorted(
        id_ for split_ids in first_run for id_ in split_ids
    ) == list(range(3000))
    assert not first_run[1] and len(first_run[0]) == pytest.approx(2000, abs=150)


@pytest.mark.parametrize("weights", [(0.5, 0.5), (1, -1, 1), (0, 0, 0)])
def test_random_split_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="three non-negative weights"):
        splitting.split_at_random(spark.range(1), weights)
