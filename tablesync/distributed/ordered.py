"""Running aggregates over groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.distributed.sizing import bounded_repartition_args
from tablesync.storage.scratch import materialize

# Approximate upper bound on the rows sorted per task, regardless of input size.
ROWS_PER_SLICE = 250_000


def with_preceding_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    counts: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same `key`, ordered by `order_by`.

    `counts` maps output column names to conditions, and counts the preceding rows that satisfy them.
    `maxima` maps names to expressions, and returns their preceding maximum, or null. The maximum of a struct
    that starts with the `order_by` columns is the previous row. `order_by` must be unique within a key.

    A window partitioned by `key` would sort a hot key in one task. Instead, rows are range-partitioned into
    slices of bounded size, each slice is scanned independently, and per-slice totals are carried forward.
    """
    return _scan_slices(df, key, order_by, counts or {}, maxima or {}).drop("_slice")


def _scan_slices(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    counts: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    repartition_args = bounded_repartition_args(df, ROWS_PER_SLICE)
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
    sliced_df = materialize(
        df.repartitionByRange(*repartition_args, *key, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    cross_slice_window = preceding_frame.partitionBy(*key).orderBy("_slice")
    in_slice_window = preceding_frame.partitionBy(*key, "_slice").orderBy(*order_by)

    carry_df = sliced_df.groupBy(*key, "_slice").agg(
        F.struct(
            *(
                F.sum(F.count_if(condition)).over(cross_slice_window).alias(name)
                for name, condition in counts.items()
            ),
            *(
                F.max(F.max(value)).over(cross_slice_window).alias(name)
                for name, value in maxima.items()
            ),
        ).alias("_carried")
    )
    # Applying the window first leaves rows in the order the sort-merge join needs, so they are sorted only once.
    windowed_df = sliced_df.repartition(*repartition_args, *key, "_slice").withColumn(
        "_own",
        F.struct(
            *(
                F.count_if(condition).over(in_slice_window).alias(name)
                for name, condition in counts.items()
            ),
            *(
                F.max(value).over(in_slice_window).alias(name)
                for name, value in maxima.items()
            ),
        ),
    )
    local_aggs = F.col("_own")
    carry_aggs = F.col("_carried")
    running_counts = [
        (local_aggs[name] + F.coalesce(carry_aggs[name], F.lit(0))).alias(name)
        for name in counts
    ]
    running_maxima = [
        F.greatest(local_aggs[name], carry_aggs[name]).alias(name) for name in maxima
    ]
    joined_df = windowed_df.join(carry_df.hint("merge"), [*key, "_slice"])
    return joined_df.select(*df.columns, "_slice", *running_counts, *running_maxima)


def aggregate_consecutive_rows(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate each maximal run of consecutive rows that satisfy `condition` (gaps and islands).

    `aggregates` are evaluated over each island's rows. The result also includes the island's `length` and
    `at_end`, which is true if no row with the same key follows it.
    """
    # Each gap row would form its own group, so drop those that cannot terminate an island.
    prev_condition = F.lag(condition).over(
        Window.partitionBy(*key, "_slice").orderBy(*order_by)
    )
    islands_df = (
        _scan_slices(df, key, order_by, {"_stretch": ~condition}, {})
        .withColumn("_between", (condition | prev_condition).eqNullSafe(False))
        .filter("NOT _between")
    )
    # The gap row that terminates an island shares its ID. Keep it, with its values nulled, to compute `at_end`.
    masked_cols = [
        F.when(condition, F.col(name)).alias(name)
        for name in df.columns
        if name not in key
    ]
    return (
        islands_df.select(*key, "_stretch", condition.alias("_member"), *masked_cols)
        .groupBy(*key, "_stretch")
        .agg(
            *aggregates,
            F.count_if("_member").alias("length"),
            F.bool_and("_member").alias("at_end"),
        )
        .filter(F.col("length") > 0)
        .drop("_stretch")
    )
