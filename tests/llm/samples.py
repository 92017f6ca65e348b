"""Small test corpora. All texts, addresses and insults in them are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE École école İstanbul ΟΔΟΣ straße",
    "no\xa0break\u2003spaces\u2028and\x85lines \x1c\x1f",
    "nul\x00byte and\x7fdelete",
    "漢字だけの文章 😀😀 e\u0301 \u0301a",
    "it's <|endoftext|> 12345 don't,stop",
    "x" * 30_000,
    "again " * 40,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row count hash leader content fingerprint node root term position start length ids score label dropped "
    "lines tokens leaf shape spans starts payload host path token place file"
).split()


def random_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate a string of random words that contain no digits."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeiobdklmn")
    return " ".join(
        "w" + str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, coalesced to at most three partitions."""
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], arrow_types[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_dirty_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame of the rows in reverse order, plus three duplicates, a null id and conflicting column names."""
    df = table(spark, [*reversed(rows), *rows[:3], (None, *rows[-1][1:])], schema)
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: tuple(row)[1:] for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
