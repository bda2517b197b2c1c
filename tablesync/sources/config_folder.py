"""Load a directory of config files as a DataFrame with `file_path` and `body` columns.

Spark's file readers skip names that start with an underscore or a dot, but these are valid table
names. Tasks therefore list and read the files directly through Arrow's file system API.
"""

import os
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tablesync.sources.warehouse import SCHEMAS


def read_config_folder(spark: SparkSession, config_dir: str) -> DataFrame:
    """Read every file under `config_dir` (a shared path or URI), returning its relative path and contents.

    `body` is null for files that cannot be read as UTF-8 text.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    location = config_dir if ":/" in config_dir else os.path.abspath(config_dir)
    file_system, root = fs.FileSystem.from_uri(location)
    root = root.rstrip("/")
    top_level_paths = [
        entry.path for entry in file_system.get_file_info(fs.FileSelector(root))
    ]

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield pa.record_batch(
                    {"path": pa.array(_list_files(file_system, path), pa.string())}
                )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["path"].to_pylist()
            yield pa.record_batch(
                {
                    "file_path": pa.array(
                        [path.removeprefix(f"{root}/") for path in paths], pa.string()
                    ),
                    "body": pa.array(
                        [_read_text(file_system, path) for path in paths], pa.string()
                    ),
                }
            )

    num_partitions = spark.sparkContext.defaultParallelism
    return (
        spark.createDataFrame(
            pa.table({"path": pa.array(top_level_paths, pa.string())})
        )
        .repartition(num_partitions, "path")
        .mapInArrow(list_files, "path string")
        .repartition(num_partitions, "path")
        .mapInArrow(read_files, SCHEMAS["config_files"])
    )


def _list_files(file_system: fs.FileSystem, path: str) -> list[str]:
    if file_system.get_file_info(path).type != fs.FileType.Directory:
        return [path]
    return [
        entry.path
        for entry in file_system.get_file_info(fs.FileSelector(path, recursive=True))
        if entry.is_file
    ]


def _read_text(file_system: fs.FileSystem, path: str) -> str | None:
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read().decode()
    except (FileNotFoundError, PermissionError, UnicodeDecodeError):
        return None
