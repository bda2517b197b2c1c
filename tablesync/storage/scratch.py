"""Materialize intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablesync.session import is_local
from tablesync.storage import paths

# Thread-local Spark property, inherited by child threads that run concurrent actions and streams.
_STEPS_FOLDER_KEY = "tablesync.stepsFolder"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by `spark.checkpoint.dir`.

    A session on a single machine gets a temporary folder if none is set. On a cluster that folder
    would be invisible to the executors, so the setting is required there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablesync-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/tablesync-{app_id}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Store a block's materialized results in a temporary directory that is deleted on exit, even on error.

    These DataFrames are unreadable afterwards, so write any durable output inside the block. Stored tables,
    other `scratch_folder` directories and intermediate results of jobs in other threads are unaffected.
    """
    sc = spark.sparkContext
    steps_dir = scratch_folder(spark, "steps")
    file_system = paths.get_file_system(spark, steps_dir)
    path = paths.hadoop_path(spark, steps_dir)
    file_system.mkdirs(path)
    previous_dir = sc.getLocalProperty(_STEPS_FOLDER_KEY)
    sc.setLocalProperty(_STEPS_FOLDER_KEY, steps_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_STEPS_FOLDER_KEY, previous_dir)
        file_system.delete(path, True)


def _step_folder(spark: SparkSession) -> str:
    steps_dir = spark.sparkContext.getLocalProperty(_STEPS_FOLDER_KEY)
    return (
        f"{steps_dir}/step-{uuid4().hex}"
        if steps_dir
        else scratch_folder(spark, "step")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to scratch storage and reading it back.

    The result survives executor loss, has a truncated lineage, and provides the size statistics
    that downstream joins need to choose between a broadcast and a shuffle.
    """
    return write_and_read(df, _step_folder(df.sparkSession))


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and read it back. `path` must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize same-schema DataFrames sequentially and read them back in one scan. `dfs` must not be empty."""
    step_dirs = []
    for df in dfs:
        step_dirs.append(_step_folder(df.sparkSession))
        df.write.parquet(step_dirs[-1])
    if not step_dirs:
        raise ValueError("There is nothing to work on.")
    return df.sparkSession.read.schema(df.schema).parquet(*step_dirs)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same pass. If `condition` is given, count only matching rows."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    return (
        materialize(df.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )
