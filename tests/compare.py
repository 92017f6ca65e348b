"""Compare Spark results with DuckDB results, ignoring row order and floating-point noise."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute(
        "SET TimeZone = 'UTC'; SET memory_limit = '8GB'; SET temp_directory = ''"
    )
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_sql(
    data_dir: str, sql: str, **extra_tables: pd.DataFrame | pa.Table
) -> pd.DataFrame:
    """Run a DuckDB query over the tables in ``data_dir`` and any extra tables."""
    with connect(data_dir) as connection:
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).df()


def assert_matches_sql(
    result: DataFrame | pa.Table,
    data_dir: str,
    sql: str,
    **extra_tables: pd.DataFrame | pa.Table,
) -> None:
    with connect(data_dir) as connection:
        for name, table in extra_tables.items():
            connection.register(name, table)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(result, expected)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if pa.types.is_list(left.type):
            assert left.value_lengths().equals(
                right.value_lengths()
            ), f"lengths differ in {name}"
            left, right = left.flatten(), right.flatten()
        left, right = (
            values.drop_null().to_numpy(zero_copy_only=False)
            for values in (left, right)
        )
        if left.dtype.kind == "f":
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-12, err_msg=name)
        else:
            np.testing.assert_array_equal(left, right, err_msg=name)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]
