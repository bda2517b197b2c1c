"""Access binary files too large to load as a single value. Spark lists them and tasks read them in chunks."""

from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `path` and `length` of non-empty files in a directory or matching a glob pattern."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS path", "length")
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and a path within it."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path) if parts.scheme else uri
    return fs.FileSystem.from_uri(
        parts._replace(scheme="s3").geturl() if parts.scheme == "s3a" else uri
    )


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_filesystem(uri)
    return file_system.open_input_file(path)
