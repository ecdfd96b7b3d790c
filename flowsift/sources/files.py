"""Small-file I/O and path listing on any Hadoop-compatible file system."""

import json
import math
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Row, SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder. The path must exist."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.getFileStatus(hadoop_path).isDirectory()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def _to_json_value(value: Any) -> Any:
    """Recursively prepare ``value`` for JSON, converting rows to dicts and non-finite floats to None."""
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return {key: _to_json_value(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_json_value(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a temporary file and rename it to ``path``, so readers never see a partial write."""
    filesystem, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = filesystem.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not filesystem.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file as bytes."""
    filesystem, hadoop_path = resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    """Write ``document`` to a new JSON file."""
    write_bytes(
        spark,
        path,
        json.dumps(_to_json_value(document), indent=indent, default=str).encode(),
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_bytes(spark, path))
