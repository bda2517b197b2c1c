"""Path helpers for any file system supported by the session's Hadoop configuration."""

import hashlib
import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_file_system(spark: SparkSession, path: str) -> JavaObject:
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    return get_file_system(spark, path).exists(hadoop_path(spark, path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, so later applications resolve it to the same location."""
    return (
        get_file_system(spark, path).makeQualified(hadoop_path(spark, path)).toString()
    )


def folder_name(prefix: str, *key_parts: object) -> str:
    """Build a unique, path-safe directory name from the sanitized `prefix` and a hash of all arguments."""
    slug = re.sub(r"[^A-Za-z0-9]+", "-", prefix)[:80]
    return (
        f"{slug}-{hashlib.sha256(repr((prefix, *key_parts)).encode()).hexdigest()[:16]}"
    )
