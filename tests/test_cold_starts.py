"""Tests for counting cold-start rows, which a model trained on the other folds cannot score."""

from __future__ import annotations

from reelrank.operators.splitting import count_fold_cold_starts
from tests.compare import collect_sorted_rows


def test_counts_cold_starts_without_expand_in_query_plan(spark, capsys):
    rows = [(1, 1, 0), (1, 1, 0), (1, 2, 1), (2, 1, 1), (3, 1, 1), (4, 4, 1)]
    report = count_fold_cold_starts(
        spark.createDataFrame(rows, "user_id long, movie_id long, fold int")
    )
    report.explain()
    assert "Expand" not in capsys.readouterr().out
    assert collect_sorted_rows(report) == [
        (0, "scorable", 2, 1, 1, 1.0),
        (1, "both_new", 1, 1, 1, 0.25),
        (1, "new_movie", 1, 1, 1, 0.25),
        (1, "new_user", 2, 2, 1, 0.5),
    ]
