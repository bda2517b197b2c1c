"""An exact edit-distance join that avoids comparing all pairs.

If a string is split into k + 1 segments, k edits leave at least one intact, so only strings that share a
segment at a similar position are candidates (Li et al., "Pass-Join", 2011). However, names often share long
substrings, such as a department name. When a segment's bucket is large on both sides, the segment is removed
from all its strings and the same step is applied to the remainders, which are still within k edits.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.joins import lookup_join
from tablesync.storage.scratch import materialize_and_count

# A bucket is compared pairwise once either side has at most this many strings.
SMALL_BUCKET_TEXTS = 32


def edit_distance_join(
    names_df: DataFrame,
    queries_df: DataFrame,
    max_edits: int,
    few_texts: int = SMALL_BUCKET_TEXTS,
) -> DataFrame:
    """Find all pairs of a name and a query string with an edit distance of at most `max_edits`.

    Both inputs have one column of distinct, non-null strings. The result has `name`, `typed` (the query) and
    their Levenshtein `distance`, and may contain duplicate pairs.
    """
    texts_df = _init_buckets(names_df, is_name=True).union(
        _init_buckets(queries_df, is_name=False)
    )
    candidate_dfs, has_oversized = [], True
    while has_oversized:
        bucketed_df, has_oversized = materialize_and_count(
            _refine_buckets(texts_df, max_edits, few_texts), F.col("crowded")
        )
        candidate_dfs.append(
            _join_within_buckets(bucketed_df.filter(~F.col("crowded")))
        )
        texts_df = bucketed_df.filter("crowded")
    distance = F.levenshtein("name", "typed", max_edits)
    return (
        reduce(DataFrame.union, candidate_dfs)
        .withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
    )


def _init_buckets(texts_df: DataFrame, is_name: bool) -> DataFrame:
    return texts_df.toDF("text").select(
        F.lit(is_name).alias("is_name"),
        "text",
        F.col("text").alias("rest"),
        F.lit(0).cast("bigint").alias("bucket"),
    )


def _segment_splits(max_edits: int) -> Column:
    """Return the splits of `rest`: fixed segments for a name, or every possible segment position for a query.

    `growth` is the query length minus the name length, and `shift` is the segment's displacement. There is
    always an intact segment i with at most i edits before it and the remaining edits after it.
    """
    segments = range(max_edits + 1)
    name_splits = [(segment, 0, 0) for segment in segments]
    query_splits = [
        (segment, prefix_delta, prefix_delta + suffix_delta)
        for segment in segments
        for prefix_delta in range(-segment, segment + 1)
        for suffix_delta in range(segment - max_edits, max_edits - segment + 1)
    ]

    def to_struct_array(splits: list[tuple[int, int, int]]) -> Column:
        structs = (
            "struct({} AS segment, {} AS shift, {} AS growth)".format(*split)
            for split in splits
        )
        return F.expr(f"array({', '.join(structs)})")

    return F.when(F.col("is_name"), to_struct_array(name_splits)).otherwise(
        to_struct_array(query_splits)
    )


def _refine_buckets(texts_df: DataFrame, max_edits: int, few_texts: int) -> DataFrame:
    """Assign each string to one bucket per split, and keep buckets that contain both names and queries."""
    num_segments = max_edits + 1
    name_length = F.length("rest") - F.col("growth")
    start = F.floor(F.col("segment") * name_length / num_segments).cast("int")
    width = (
        F.floor((F.col("segment") + 1) * name_length / num_segments).cast("int") - start
    )
    offset = start + F.col("shift")
    segmented_df = (
        texts_df.select(
            "is_name", "text", "rest", "bucket", F.inline(_segment_splits(max_edits))
        )
        .filter(
            (name_length >= 0) & (offset >= 0) & (offset + width <= F.length("rest"))
        )
        .select(
            "is_name",
            "text",
            F.overlay("rest", F.lit(""), offset + 1, width).alias("rest"),
            F.xxhash64(
                "bucket", name_length, "segment", F.substring("rest", offset + 1, width)
            ).alias("bucket"),
            (name_length - width >= num_segments).alias("divisible"),
        )
    )
    name_count = F.count_if("is_name")
    query_count = F.count_if(~F.col("is_name"))
    small_side_count = F.least(name_count, query_count)
    buckets_df = (
        segmented_df.groupBy("bucket")
        .agg(
            (small_side_count > 0).alias("shared"),
            ((small_side_count > few_texts) & F.bool_and("divisible")).alias("crowded"),
            (name_count <= query_count).alias("fewer_names"),
        )
        .filter("shared")
    )
    return lookup_join(segmented_df, buckets_df, ["bucket"]).drop("divisible", "shared")


def _join_within_buckets(bucketed_df: DataFrame) -> DataFrame:
    on_small_side = F.col("is_name") == F.col("fewer_names")
    small_side_df = bucketed_df.filter(on_small_side).select(
        "bucket", F.col("text").alias("other")
    )
    return lookup_join(
        bucketed_df.filter(~on_small_side), small_side_df, ["bucket"]
    ).select(
        F.when(F.col("is_name"), F.col("text")).otherwise(F.col("other")).alias("name"),
        F.when(F.col("is_name"), F.col("other"))
        .otherwise(F.col("text"))
        .alias("typed"),
    )
