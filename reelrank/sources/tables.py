"""Read and write the service's Parquet tables. Schemas are explicit, never inferred."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

_RAW_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp",
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": _RAW_LINES_SCHEMA,
    "movie_lines": _RAW_LINES_SCHEMA,
    "user_accounts": "user_id bigint, joined_at timestamp",
    "movie_credits": "movie_id bigint, person_id bigint, credit_type string",
    "watch_events": (
        "event_id bigint, user_id bigint, movie_id bigint, watched_at timestamp, "
        "received_at timestamp, seconds_watched int"
    ),
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as computed metrics, without requiring a Python worker."""
    parsed_rows = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed_rows)).limit(len(rows))


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads it back."""
    df.write.parquet(path, partitionBy=partition_by, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
