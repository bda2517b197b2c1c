"""Find the business key ranges in which a source and its published copy differ."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.joins import lookup_join
from tablesync.distributed.ordered import aggregate_consecutive_rows
from tablesync.model import DATASET_KEY, RECORD_KEY
from tablesync.operators.records import has_key
from tablesync.operators.sides import count_occurrences, side_sum_aggs, with_digest
from tablesync.storage.scratch import materialize

# A range at level k spans 16**k IDs, so the 16 ranges at level 15 cover all bigint values.
BITS_PER_LEVEL = 4
TOP_LEVEL = 15
MAX_RANGE_ROWS = 32


def find_missing_id_ranges(sides: DataFrame) -> DataFrame:
    """Find maximal ranges of published IDs, adjacent in ascending order, that are missing from the source."""
    published_ids = materialize(
        sides.filter(has_key())
        .groupBy(*RECORD_KEY)
        .agg(
            F.bool_and("in_source").alias("unpublished"),
            (~F.bool_or("in_source")).alias("lost"),
        )
        .filter(~F.col("unpublished"))
        .drop("unpublished")
    )
    range_bounds = [
        F.min("record_id").alias("first_id"),
        F.max("record_id").alias("last_id"),
    ]
    return aggregate_consecutive_rows(
        published_ids, DATASET_KEY, ["record_id"], F.col("lost"), range_bounds
    ).withColumnRenamed("length", "lost_ids")


def _rows() -> Column:
    return F.col("source_count") + F.col("viewer_count")


def find_differing_ranges(
    sides: DataFrame, max_rows: int = MAX_RANGE_ROWS
) -> DataFrame:
    """Return aligned ID ranges covering each dataset's differences, each with at most `max_rows` rows or a single ID.

    Top-down splitting would need one pass per level. It stops at exactly the ranges that meet the size
    limit while their parent does not, so all levels can be counted in a single aggregation instead.
    """
    id_counts = materialize(
        count_occurrences(with_digest(sides.filter(has_key())), [*RECORD_KEY, "digest"])
        .groupBy(*RECORD_KEY)
        .agg(
            *side_sum_aggs(),
            F.bool_or(F.col("source_count") != F.col("viewer_count")).alias("differs")
        )
    )
    level = F.col("range_level")
    prefix = F.col("prefix")
    candidate_ranges = (
        lookup_join(
            id_counts, materialize(_levels_to_count(id_counts, max_rows)), DATASET_KEY
        )
        .withColumn("range_level", F.explode("levels"))
        .filter(F.col("differs") | (level > 0))
        .withColumn(
            "prefix",
            F.call_function("shiftright", F.col("record_id"), level * BITS_PER_LEVEL),
        )
        .groupBy(*DATASET_KEY, "range_level", "prefix")
        .agg(*side_sum_aggs(), F.bool_or("differs").alias("differs"))
        .filter(F.col("differs") & ((level == 0) | (_rows() <= max_rows)))
    )
    parent_cols = {
        "parent_level": level + 1,
        "parent_prefix": F.shiftright(prefix, BITS_PER_LEVEL),
    }
    candidate_parents = candidate_ranges.select(*DATASET_KEY, level, prefix).toDF(
        *DATASET_KEY, *parent_cols
    )
    range_start = F.call_function("shiftleft", prefix, level * BITS_PER_LEVEL)
    return (
        candidate_ranges.withColumns(parent_cols)
        .join(candidate_parents, [*DATASET_KEY, *parent_cols], "anti")
        .select(
            *DATASET_KEY,
            range_start.alias("range_start"),
            "range_level",
            "source_count",
            "viewer_count"
        )
    )


def _levels_to_count(id_counts: DataFrame, max_rows: int) -> DataFrame:
    """Return the candidate range `levels` for each dataset with differences.

    A small dataset is never split. A large one is split at least down to the level where its ID prefixes diverge.
    """
    divergence_level = (
        F.length(F.hex(F.min("record_id").bitwiseXOR(F.max("record_id")))) - 1
    )
    levels = F.when(F.sum(_rows()) <= max_rows, F.lit([TOP_LEVEL])).otherwise(
        F.sequence(F.lit(0), divergence_level)
    )
    return (
        id_counts.groupBy(*DATASET_KEY)
        .agg(F.when(F.bool_or("differs"), levels).alias("levels"))
        .filter(F.col("levels").isNotNull())
    )
