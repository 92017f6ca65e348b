"""Data quality checks that report ``check_name, expected, observed, passed`` instead of raising."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct


class CheckFailed(ValueError):
    """Raised by ``assert_checks_passed`` when a data quality check fails."""


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name. All tables must have the same columns."""
    return reduce(DataFrame.unionByName, tables)


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the count ``n_rows``, including rows with nulls."""
    return df.agg(count("*").alias("n_rows"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, n_rows`` for each named table."""
    return union_tables(
        row_count(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


class Check(NamedTuple):
    """A check on the number of rows that match ``condition``, which defaults to all rows.

    ``expected`` is an integer or a single-value DataFrame, such as the ``row_count`` from an earlier step.
    """

    name: str
    expected: int | DataFrame
    condition: Column | bool = True


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate all checks in a single pass over ``df`` and return one report row per check."""
    counts = df.agg(
        array(*(count_if(lit(check.condition)) for check in checks)).alias("counts")
    )

    def build_result(index: int, check: Check) -> Column:
        expected = (
            check.expected.scalar()
            if isinstance(check.expected, DataFrame)
            else lit(check.expected)
        )
        return struct(lit(check.name), expected.cast("long"), col("counts")[index])

    results = counts.select(
        array(*(build_result(*indexed) for indexed in enumerate(checks))).alias(
            "outcomes"
        )
    )
    report = results.select(inline("outcomes")).toDF(
        "check_name", "expected", "observed"
    )
    return report.withColumn("passed", col("expected") == col("observed"))


def assert_checks_passed(report: DataFrame) -> None:
    """Raise ``CheckFailed`` unless every check in the report passed."""
    failures = [
        f"{check.check_name}: expected {check.expected}, observed {check.observed}"
        for check in report.collect()
        if not check.passed
    ]
    if failures:
        raise CheckFailed("; ".join(sorted(failures)))
