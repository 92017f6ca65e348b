"""File listing, atomic writes and small JSON records on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

_FINISHED = "_finished.json"


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, so it resolves consistently on every node."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    file_system, glob_path = _get_filesystem_and_path(
        spark, f"{escaped_folder}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or []
    )


def write_once(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Return a subdirectory of ``path`` with a completion marker, calling ``write`` to create one if none exists."""
    marker_paths = find(spark, path, f"*/{_FINISHED}")
    if marker_paths:
        return f"{path}/{marker_paths[0].split('/')[-2]}"
    folder = f"{path}/{uuid.uuid4().hex[:8]}"
    write(folder)
    write_record(spark, f"{folder}/{_FINISHED}", {})
    return folder


def write_dir_atomically(
    spark: SparkSession, path: str, drafts: str, write: Callable[[str], object]
) -> None:
    """Call ``write`` on a new staging directory under ``drafts``, then atomically rename it to ``path``."""
    file_system, target_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(target_path):
        raise FileExistsError(path)
    staging_dir = f"{drafts}/{uuid.uuid4().hex}"
    write(staging_dir)
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(
            _get_filesystem_and_path(spark, staging_dir)[1], target_path
        )
    ):
        raise OSError(f"Could not publish {path}")


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a JSON file atomically. An existing file is never overwritten."""
    file_system, target_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(target_path):
        raise FileExistsError(path)
    _, staging_path = _get_filesystem_and_path(
        spark, f"{path}.{uuid.uuid4().hex}.draft"
    )
    stream = file_system.create(staging_path, False)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    if not file_system.rename(staging_path, target_path):
        raise OSError(f"Could not publish {path}")


def read_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file written by ``write_record``."""
    file_system, source_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(source_path):
        raise FileNotFoundError(path)
    stream = file_system.open(source_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
