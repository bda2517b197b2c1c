"""Probabilistic sketches that are persisted once and queried instead of rescanning the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.joins import lookup_join
from tablesync.functions.content import content_hash
from tablesync.model import CONTENT_COLUMNS, DATASET_KEY
from tablesync.storage.scratch import materialize

# 2**13 HyperLogLog registers use at most 4 KB and have a standard error of 1.2%.
HLL_LOG_REGISTERS = 13

# Retaining the 2**10 smallest hashes uses at most 8 KB and estimates overlap with a standard error below 0.016.
THETA_LOG_HASHES = 10

# Four rows share each 64-bit Bloom filter word and set six bits each, for a false positive rate of 0.4%.
BLOOM_ROWS_PER_WORD = 4
BLOOM_BITS_PER_ROW = 6

ALL = "*"


def build_hll_sketches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a HyperLogLog `sketch` per dataset and column, with the exact non-null count in `filled`."""

    def summarize_column(name: str) -> Column:
        # Hash first to support dates and to count empty strings, which the sketch would otherwise skip.
        value_hash = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled"),
            F.hll_sketch_agg(value_hash, HLL_LOG_REGISTERS).alias("sketch"),
        )

    return (
        df.groupBy(*DATASET_KEY)
        .agg(F.array(*map(summarize_column, columns)).alias("summaries"))
        .select(*DATASET_KEY, F.inline("summaries"))
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per dataset, owner and fleet by merging the output of `build_hll_sketches`."""

    def merge_sketches(scope: str, owner: Column) -> DataFrame:
        return (
            sketches.groupBy(owner.alias("table_owner"), "column_name")
            .agg(
                F.sum("filled").alias("filled"),
                F.hll_union_agg("sketch").alias("sketch"),
            )
            .withColumns({"scope": F.lit(scope), "table_name": F.lit(ALL)})
        )

    return (
        sketches.withColumn("scope", F.lit("dataset"))
        .unionByName(merge_sketches("owner", F.col("table_owner")))
        .unionByName(merge_sketches("fleet", F.lit(ALL)))
        .select(
            "scope",
            *DATASET_KEY,
            "column_name",
            "filled",
            F.hll_sketch_estimate("sketch").alias("distinct_estimate"),
        )
    )


def build_theta_sketches(df: DataFrame) -> DataFrame:
    """Build a theta `sketch` of each dataset's distinct content hashes, with its exact `row_count`."""
    sketch = F.theta_sketch_agg(
        content_hash(df.schema, CONTENT_COLUMNS), THETA_LOG_HASHES
    )
    return df.groupBy(*DATASET_KEY).agg(
        F.count("*").alias("row_count"), sketch.alias("sketch")
    )


def estimate_overlap(
    source_sketches: DataFrame, viewer_sketches: DataFrame
) -> DataFrame:
    """Estimate the Jaccard similarity of each dataset's source and viewer content from their theta sketches."""
    joined = source_sketches.toDF(*DATASET_KEY, "source_count", "source").join(
        viewer_sketches.toDF(*DATASET_KEY, "viewer_count", "viewer"), DATASET_KEY
    )
    union = F.theta_union("source", "viewer", THETA_LOG_HASHES)
    # Restrict the intersection to hashes retained by the union, so both terms of the ratio use the same sample.
    intersection = F.theta_intersection(
        F.theta_intersection("source", "viewer"), "either"
    )
    overlap = (
        F.theta_sketch_estimate(intersection) / F.theta_sketch_estimate("either")
    ).alias("overlap")
    return joined.withColumn("either", union).select(
        *DATASET_KEY, "source_count", "viewer_count", overlap
    )


def compute_bloom_sizes(df: DataFrame) -> DataFrame:
    """Compute the number of 64-bit `words` in each dataset's Bloom filter."""
    return df.groupBy(*DATASET_KEY).agg(
        F.ceil(F.count("*") / BLOOM_ROWS_PER_WORD).alias("words")
    )


def _bloom_positions(df: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute each row's `word_no` (null if the dataset has no filter) and its bit `mask` within that word."""
    # Each bit position in the mask comes from a successive six-bit slice of a second hash.
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64(hash), {6 * bit}) & 63))"
        for bit in range(BLOOM_BITS_PER_ROW)
    )
    hashed = df.select(
        *DATASET_KEY, content_hash(df.schema, CONTENT_COLUMNS).alias("hash")
    )
    return lookup_join(hashed, sizes, DATASET_KEY, "left").select(
        *DATASET_KEY,
        F.pmod("hash", "words").alias("word_no"),
        F.expr(" | ".join(bit_exprs)).alias("mask"),
    )


def build_bloom_filters(df: DataFrame, sizes: DataFrame) -> DataFrame:
    """Build the Bloom filters as a table of 64-bit words, so that no filter has to fit in a single task."""
    return (
        _bloom_positions(df, sizes)
        .groupBy(*DATASET_KEY, "word_no")
        .agg(F.bit_or("mask").alias("word"))
    )


def count_new_rows(
    source: DataFrame, sizes: DataFrame, bloom_filters: DataFrame
) -> DataFrame:
    """Count the source rows that are definitely not in the Bloom filter, giving a lower bound on new rows."""
    might_contain = F.col("word").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    return (
        lookup_join(
            materialize(_bloom_positions(source, sizes)),
            bloom_filters,
            [*DATASET_KEY, "word_no"],
            "left",
        )
        .groupBy(*DATASET_KEY)
        .agg(
            F.count("*").alias("source_count"),
            F.count_if(~might_contain).alias("new_estimate"),
        )
    )
