"""Shared fixtures: a Spark session and the generated, edge-case and empty datasets."""

from __future__ import annotations

import os

import pytest

from reelrank.session import build_session, run_concurrently
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The unusual time zone exposes any dependence on the session time zone, and accidental cross joins fail.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def on_all_data(spark, sample_dir, awkward_dir, empty_dir):
    """Return a runner that calls ``check(data_dir)`` concurrently on the sample, edge-case and empty datasets."""
    return lambda check: run_concurrently(
        spark, check, [sample_dir, awkward_dir, empty_dir]
    )


@pytest.fixture(scope="session")
def on_rated_data(spark, sample_dir, awkward_dir):
    """Like ``on_all_data``, without the empty dataset."""
    return lambda check: run_concurrently(spark, check, [sample_dir, awkward_dir])


@pytest.fixture(scope="session")
def work_dirs(tmp_path_factory, sample_dir, awkward_dir, empty_dir):
    """Create one work directory per dataset so that tests share saved models."""
    return {
        data_dir: str(tmp_path_factory.mktemp("work"))
        for data_dir in (sample_dir, awkward_dir, empty_dir)
    }
