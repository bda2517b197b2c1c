"""Skew-resistant joins and per-key deduplication that avoid sending a hot key to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.sizing import fits_broadcast
from tablesync.functions.content import content_hash

MAX_HOT_KEYS = 1000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, Column],
    how: str = "inner",
    *,
    broadcast: bool = True,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key.

    `on` lists the join key columns, or maps each key column of `lookup_df` to an expression over `df`. The
    join is null-safe. `how` is "inner", "left", "semi" or "anti".

    A lookup within the broadcast threshold is broadcast, so `df` is not shuffled. Otherwise, rows with
    hot keys are salted across all shuffle partitions, and only the lookup rows for those keys are
    replicated.

    With `broadcast=False`, neither side is ever broadcast. Use this for exploded rows: Spark estimates them as no
    larger than their source, and on disk they compress to a small fraction of their in-memory size.
    """
    join_keys = (
        dict(on) if isinstance(on, Mapping) else {name: F.col(name) for name in on}
    )
    lookup_df = lookup_df.withColumnsRenamed(
        {name: f"_lookup_{name}" for name in join_keys}
    )
    join_keys = {f"_lookup_{name}": key for name, key in join_keys.items()}
    if broadcast and fits_broadcast(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    else:
        df, lookup_df, join_keys = salt_hot_keys(df, lookup_df, join_keys)
    join_conditions = [key.eqNullSafe(F.col(name)) for name, key in join_keys.items()]
    return df.join(
        lookup_df if broadcast else lookup_df.hint("merge"), join_conditions, how
    ).drop("_salt", *join_keys)


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, join_keys: dict[str, Column]
) -> tuple[DataFrame, DataFrame, dict[str, Column]]:
    """Salt the hot keys in `df` and replicate their `lookup_df` rows for each salt value.

    `join_keys` maps `lookup_df` columns to expressions over `df`. It is returned with the salt added, if needed.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(
        *(
            key.cast(lookup_df.schema[name].dataType.simpleString())
            for name, key in join_keys.items()
        )
    )

    # A single pass over the key columns finds the hot keys (those that alone would fill half a shuffle partition)
    # and the highest row count of any key within one input partition.
    key_partitions_df = df.select(
        key_hash.alias("key"), F.spark_partition_id().alias("partition")
    )
    total_rows, top_keys, top_key_partitions = key_partitions_df.agg(
        F.count("*"),
        _approx_top_k(F.col("key"), min(2 * num_salts, MAX_HOT_KEYS)),
        _approx_top_k(F.xxhash64("key", "partition"), 1),
    ).first()
    hot_keys = [key for key, count in top_keys if count * 2 * num_salts > total_rows]
    if not hot_keys:
        return df, lookup_df, join_keys

    # Salting by input partition ID separates even identical rows and is stable across retries.
    salt = F.spark_partition_id()
    if any(count * num_salts > total_rows for _, count in top_key_partitions):
        # Input clustered by key also needs a row hash in the salt, at the cost of reading all columns.
        salt += F.pmod(content_hash(df.schema, df.columns), F.lit(num_salts))
    row_salt = F.when(
        key_hash.isin(hot_keys), (salt % num_salts).cast("int")
    ).otherwise(0)
    max_salt = F.when(F.xxhash64(*join_keys).isin(hot_keys), num_salts - 1).otherwise(0)
    return (
        df.withColumn("_salt", row_salt),
        lookup_df.withColumn("_lookup_salt", F.explode(F.sequence(F.lit(0), max_salt))),
        {**join_keys, "_lookup_salt": F.col("_salt")},
    )


def _approx_top_k(column: Column, k: int) -> Column:
    return F.call_function("approx_top_k", column, F.lit(k))


def semi_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep rows whose `key` is in `keys_df`."""
    return lookup_join(df, keys_df.select(*key), key, "semi")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`, using partial aggregation before the shuffle."""
    return _pick_per_key(df, key, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`, using partial aggregation before the shuffle."""
    return _pick_per_key(df, key, order_by, F.max_by)


def _pick_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in key))
    return (
        df.groupBy(*key)
        .agg(agg_func(values, F.struct(*order_by)).alias("_picked"))
        .select(*key, "_picked.*")
    )
