"""Shard a corpus with a two-pass external shuffle, using only built-in DataFrame functions."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.documents import with_struct_fields
from tablesync.llm.lots import assign_shuffle_keys
from tablesync.storage.scratch import materialize

# Estimated memory overhead per row, excluding text. Caps the rows per bucket when texts are short.
_ROW_BYTES = 1024


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = 64 * 1024**2
) -> DataFrame:
    """Shuffle rows into a seeded random order, adding a zero-based `shard` and `slot` (position within the shard).

    The first pass partitions rows by a seeded hash into buckets of about `bucket_bytes`. The second applies a
    Fisher-Yates shuffle to each bucket. The concatenated buckets are split into shards whose row counts differ
    by at most one. The texts are shuffled once, and the result is independent of input order.

    Duplicate texts are distributed like any other rows, and every row gets a slot, including duplicates and rows
    with nulls. Empty input returns no rows, and existing `shard` or `slot` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_df, n_rows, text_bytes = assign_shuffle_keys(docs, seed)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        n_partitions, math.ceil((text_bytes + n_rows * _ROW_BYTES) / bucket_bytes)
    )
    bucketed_df = keyed_df.withColumn("bucket", F.pmod("lot", F.lit(n_buckets)))

    sizes_df = materialize(
        bucketed_df.groupBy("bucket").agg(F.count("*").alias("size"))
    )
    permutations_df = _with_bucket_offsets(sizes_df, n_buckets).join(
        fisher_yates(sizes_df, seed), "bucket"
    )
    row_number = F.row_number().over(
        Window.partitionBy("bucket").orderBy("row.doc_id", "lot")
    )
    numbered_df = bucketed_df.withColumn("arrival", row_number).join(
        permutations_df.hint("merge"), "bucket"
    )

    position = F.col("rows_before") + F.element_at("positions", F.col("arrival"))
    shard = _integer_divide(position * n_shards, max(n_rows, 1))
    slot = position - _integer_divide(shard * n_rows + n_shards - 1, n_shards)
    return with_struct_fields(
        numbered_df,
        F.struct(shard.cast("int").alias("shard"), slot.alias("slot")),
        "row.*",
    )


def write_shards(shuffled_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each shard to `output_dir/shard=<n>` with every file sorted by `slot`, and return the written rows."""
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)
    return shuffled_df.sparkSession.read.schema(shuffled_df.schema).parquet(output_dir)


def swap_index(seed: int, bucket: Column, step: Column) -> Column:
    """Return the pseudorandom swap index in [0, `step`] for one step of a bucket's shuffle."""
    return F.pmod(F.xxhash64(F.lit(seed), bucket, step), step + 1)


def fisher_yates(sizes_df: DataFrame, seed: int) -> DataFrame:
    """Compute the final `positions` of each `bucket`'s `size` items after a Fisher-Yates shuffle.

    Step i swaps item i with the item at a random index in [0, i]. This needs no sequential loop: an item stays
    at its index until a later step j selects that index and moves the item to index j. A window function finds
    each such next step, and pointer doubling resolves each chain of moves to its final position.
    """
    step = F.col("step")
    exploded_steps = F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    steps_df = sizes_df.repartition("bucket").select(
        "bucket", exploded_steps.alias("step")
    )
    displacement = F.struct(F.lit(False).alias("is_new"), step.alias("place"))
    insertion = F.struct(
        F.lit(True).alias("is_new"),
        swap_index(seed, F.col("bucket"), step).alias("place"),
    )
    moves_df = steps_df.select(
        "bucket", "step", F.inline(F.array(displacement, insertion))
    ).withColumn(
        "next",
        F.lead("step")
        .over(Window.partitionBy("bucket", "place").orderBy("step", "is_new"))
        .cast("int"),
    )

    def collect_sorted_moves(is_new: bool) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(F.col("is_new") == is_new, F.struct("step", "place", "next"))
            )
        )

    bucket_moves_df = moves_df.groupBy("bucket").agg(
        collect_sorted_moves(True).alias("new"),
        collect_sorted_moves(False).alias("pushed"),
    )
    positions = F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2(F.size("pushed")))),
        F.transform(
            "pushed", lambda move: F.coalesce(move["next"], move["place"].cast("int"))
        ),
        lambda pointers, _: F.transform(
            pointers, lambda pointer: F.get(pointers, pointer)
        ),
        lambda pointers: F.transform(
            "new",
            lambda move: F.coalesce(
                F.get(pointers, move["next"]), move["place"].cast("int")
            ),
        ),
    )
    return bucket_moves_df.select("bucket", positions.alias("positions"))


def _with_bucket_offsets(sizes_df: DataFrame, n_buckets: int) -> DataFrame:
    """Compute bucket offsets with a two-level prefix sum, limiting window partitions to about sqrt(n_buckets) rows."""
    sizes_df = sizes_df.withColumn(
        "band", _integer_divide(F.col("bucket"), math.isqrt(n_buckets))
    )
    running_total = F.sum(F.sum("size")).over(Window.orderBy("band"))
    band_offsets_df = sizes_df.groupBy("band").agg(
        (running_total - F.sum("size")).alias("before_band")
    )
    offset_in_band = F.sum("size").over(
        Window.partitionBy("band").orderBy("bucket")
    ) - F.col("size")
    return sizes_df.join(band_offsets_df, "band").select(
        "bucket", (F.col("before_band") + offset_in_band).alias("rows_before")
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
