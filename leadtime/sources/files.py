"""Directory listing and small JSON file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def list_matching(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``base_dir`` that match a glob pattern."""
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", base_dir)
    file_system, path = _get_filesystem_and_path(spark, f"{escaped_dir}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )
    return sorted("/".join(name.split("/")[-depth:]) for name in matches)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def get_path_fingerprint(spark: SparkSession, location: str) -> str:
    """Return a fingerprint of a path or glob that changes when a matching file or directory is replaced or resized."""
    file_system, path = _get_filesystem_and_path(spark, location)

    def format_status(status: Any) -> str:
        matched_path = status.getPath()
        summary = file_system.getContentSummary(status.getPath())
        return f"{matched_path.toString()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"

    return " ".join(sorted(map(format_status, file_system.globStatus(path) or ())))


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Atomically write a small JSON document to a new file. Raise ``FileExistsError`` if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{location.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{location} has already been written.")


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a JSON document written by ``write_json``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
