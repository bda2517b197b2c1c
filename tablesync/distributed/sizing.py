"""DataFrame size estimates for broadcast and partitioning decisions."""

from math import ceil

from pyspark.sql import DataFrame

# On-disk bytes that justify a separate task when every value goes through a Python parser.
PARSED_BYTES_PER_TASK = 16 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def bounded_repartition_args(df: DataFrame, rows_per_task: int) -> list[int]:
    """Count `df` and return repartition arguments that limit each task to roughly `rows_per_task` rows.

    By default, Spark sizes tasks by compressed bytes and never creates more tasks than shuffle partitions.
    That is fine when all rows fit in one task, so an empty list is returned in that case.
    """
    min_partitions = ceil(df.count() / rows_per_task)
    return (
        [
            max(
                min_partitions,
                int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            )
        ]
        if min_partitions > 1
        else []
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition input that is expensive to parse but too small for the scan to use all cores."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // PARSED_BYTES_PER_TASK)
    scan_uses_all_cores = (
        size_bytes >= num_cores * spark._jconf.filesMaxPartitionBytes()
    )
    return (
        df
        if num_partitions < 2 or scan_uses_all_cores
        else df.repartition(num_partitions)
    )
