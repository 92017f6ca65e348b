"""Shared storage for intermediate results, so that they survive the loss of an executor."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import run_concurrently
from reelrank.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _PicklableLock(threading.Semaphore):
    """A lock that can be pickled with the library's code. Unpickling creates a new lock."""

    def __reduce__(self) -> tuple[type, tuple[()]]:
        return threading.Semaphore, ()


_SETTING_LOCK = _PicklableLock()


def get_workspace_dir(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    A cluster must name that folder. Only a single-machine session falls back to a temporary one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or urlparse(configured_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        sc.setCheckpointDir(create_temp_dir(sc.master))
    return sc.getCheckpointDir()


def create_temp_dir(master: str) -> str:
    """Create a temporary directory that is deleted at process exit. Requires a local master."""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="reelrank-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the workspace."""
    return f"{get_workspace_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


class ScratchDirectory:
    """A unique workspace directory for temporary files."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._path = new_workspace_path(spark, label)

    @property
    def path(self) -> str:
        """The directory path."""
        return self._path

    def remove(self) -> None:
        """Recursively delete the directory if it exists."""
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        hadoop_path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the workspace, truncating its lineage.

    Its shuffle files cannot be reused afterwards, so immediate cleanup is enabled. A multi-step job
    then retains shuffle files for only one step at a time.
    """
    spark = frame.sparkSession
    get_workspace_dir(spark)
    # A DataFrame captures the setting when it is created.
    with _SETTING_LOCK:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            frame = frame.select("*")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return frame.checkpoint()


def materialize_partitioned(frame: DataFrame, partition_col: str) -> DataFrame:
    """Materialize a DataFrame as Parquet partitioned by ``partition_col`` to enable partition pruning."""
    return write_table(
        frame,
        new_workspace_path(frame.sparkSession, f"by-{partition_col}"),
        partition_by=partition_col,
        codec="zstd",
    )


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize DataFrames concurrently. A DataFrame passed more than once is checkpointed only once."""
    unique_frames = {id(frame): frame for frame in frames}
    spark = frames[0].sparkSession
    get_workspace_dir(spark)
    materialized = dict(
        zip(unique_frames, run_concurrently(spark, materialize, unique_frames.values()))
    )
    return [materialized[id(frame)] for frame in frames]


def materialize_named(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    max_workers: int | None = None,
) -> dict[str, DataFrame]:
    """Build and materialize independent DataFrames concurrently. Use when the builders themselves run Spark jobs."""
    get_workspace_dir(spark)
    frames = run_concurrently(
        spark,
        lambda build: materialize(build()),
        builders.values(),
        max_workers or len(builders),
    )
    return dict(zip(builders, frames))
