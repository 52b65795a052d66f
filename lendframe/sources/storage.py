"""Read and write small files (reports, fitted parameters, markers) on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from lendframe.errors import MissingInputError


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the path if it exists; otherwise raise ``MissingInputError`` with ``description`` in the message."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find {description} at {path}.")
    return path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 text file, overwriting any existing file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write an indented JSON file."""
    write_text(spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")


def write_marker(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically create a JSON commit marker indicating that the accompanying data is complete."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, document)
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.rename(resolve_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"Cannot create {path}; another run may have written it first.")


def read_json(spark: SparkSession, path: str, description: str) -> Any:
    """Read and parse a JSON file."""
    fs, hadoop_path = resolve_path(spark, require_path(spark, path, description))
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
