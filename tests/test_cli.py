"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from reelrank import cli
from reelrank.sources.tables import read_table
from tests.awkward_tables import utc_datetime


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_jobs())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("a=3", 3),
        ("a=4,8", (4, 8)),
        ("a=True", True),
        ("a=/some/where", "/some/where"),
        ("a=2024-11-01", utc_datetime(2024, 11)),
    ],
)
def test_parse_setting_infers_value_type(text, value):
    assert cli.parse_setting(text) == ("a", value)


def test_run_passes_settings_and_writes_the_result(spark, small_dir, tmp_path):
    cli.main(
        [
            "run",
            "most_rated_movies",
            small_dir,
            "--set",
            "more_than=5",
            "--set",
            "k=7",
            "--output",
            f"{tmp_path}/top",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 7
