"""Filter rows by key without shuffling them, even when the key set is too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.joins import lookup_join, semi_join
from tablesync.distributed.sizing import estimated_bytes, fits_broadcast
from tablesync.storage.scratch import materialize

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size regardless of key count.
# The false positive rate is about 0.5% at three million keys and rises as the filter fills up.
FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 3

# At this key count the false positive rate is about 50%. Inputs under LARGE_INPUT_BYTES rarely reach it.
FULL_FILTER_KEYS = 32 * FILTER_WORDS
LARGE_INPUT_BYTES = 1024**3
_ESTIMATE_SAMPLING_FACTOR = 1000


def _bloom_word_and_mask(key: Sequence[str]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*key)
    mask = F.lit(0).cast("bigint")
    for i in range(_BITS_PER_KEY):
        bit_index = F.shiftright(key_hash, 40 + 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    return F.pmod(key_hash, F.lit(FILTER_WORDS)), mask


def _with_bloom_match(
    df: DataFrame,
    keys_df: DataFrame,
    key: Sequence[str],
    name: str,
    stored: bool = False,
) -> DataFrame:
    """Add a boolean column `name` that is true for all rows whose key is in `keys_df` and false for most others.

    If `stored` is set, the Bloom filter is materialized so it is not rebuilt each time the result is read.
    """
    word_index, mask = _bloom_word_and_mask(key)
    keys_df = keys_df.select(
        *(F.col(column).cast(df.schema[column].dataType) for column in key)
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed_df = df.join(
        F.broadcast(materialize(bloom_df) if stored else bloom_df),
        word_index == F.col("_word"),
        "left",
    )
    return probed_df.withColumn(
        name, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")


def approx_semi_join(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep rows whose `key` is in `keys_df`, allowing false positives. Use only as an optimization."""
    if fits_broadcast(keys_df.select(*key)):
        return semi_join(df, keys_df, key)
    return (
        _with_bloom_match(df, keys_df, key, "_wanted").filter("_wanted").drop("_wanted")
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys_df` and rows whose key definitely is not."""
    flagged_df = _with_bloom_match(df, keys_df, key, "_listed", stored=True)
    return flagged_df.filter("_listed").drop("_listed"), flagged_df.filter(
        "NOT _listed"
    ).drop("_listed")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like `approx_semi_join`, for keys yet to be computed by aggregating `df`. Only a Bloom filter is broadcast.

    Computing the keys is wasted work if they saturate the filter. For large inputs the key count is therefore
    estimated first, and `df` is returned unfiltered if it is too high.
    """
    if estimated_bytes(df) > LARGE_INPUT_BYTES:
        sampled_keys_df = keys_df.filter(
            F.xxhash64(*key) % _ESTIMATE_SAMPLING_FACTOR == 0
        )
        if sampled_keys_df.count() * _ESTIMATE_SAMPLING_FACTOR > FULL_FILTER_KEYS:
            return df
    candidates_df, _ = split_by_bloom_filter(df, materialize(keys_df.select(*key)), key)
    return candidates_df


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep exactly the rows whose `key` is in `keys_df`. Intended for wide rows that are cheap to scan.

    A Bloom filter on `keys_df` prunes rows without a shuffle, and a scan of the key columns finds its false
    positives. If there are too many to broadcast, only rows that match a second filter built on them are joined.
    """
    if fits_broadcast(keys_df.select(*key)):
        return semi_join(df, keys_df, key)
    candidates_df, _ = split_by_bloom_filter(df, keys_df, key)
    flagged_keys_df = candidates_df.select(*key, F.lit(False).alias("_wanted")).union(
        keys_df.select(*key, F.lit(True))
    )
    false_positives_df = materialize(
        flagged_keys_df.groupBy(*key)
        .agg(F.bool_or("_wanted").alias("_any"))
        .filter("NOT _any")
        .select(*key)
    )
    if fits_broadcast(false_positives_df):
        return lookup_join(candidates_df, false_positives_df, key, "anti")
    unconfirmed_df, confirmed_df = split_by_bloom_filter(
        candidates_df, false_positives_df, key
    )
    return confirmed_df.union(
        lookup_join(unconfirmed_df, false_positives_df, key, "anti")
    )
