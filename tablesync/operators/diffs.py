"""Compare source and published rows by content, without relying on row keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.distributed.filters import bloom_prefilter, approx_semi_join
from tablesync.functions.content import multiset_digest
from tablesync.functions.text import first_matching_label
from tablesync.model import CONTENT_COLUMNS, DATASET_KEY
from tablesync.operators.counts import is_self_compared, with_row_count
from tablesync.operators.sides import (
    count_occurrences,
    side_name,
    side_sum_aggs,
    with_digest,
)

# This digest prefix plus a 32-bit hash identifies row content with 160 bits, the same as a table fingerprint.
_DIGEST_PREFIX_BYTES = 16


def count_content_diffs(hashed_rows: DataFrame) -> DataFrame:
    """Count rows added and removed in each dataset's source, as both total and distinct counts.

    `hidden` flags a change that the check job misses: the counts match and there is no new content,
    but a row has been replaced by a duplicate of another.
    """
    source_count = F.col("source_count")
    viewer_count = F.col("viewer_count")
    return (
        count_occurrences(hashed_rows, [*DATASET_KEY, "digest"])
        .groupBy(*DATASET_KEY)
        .agg(
            *side_sum_aggs(),
            F.sum(F.greatest(source_count - viewer_count, F.lit(0))).alias(
                "added_rows"
            ),
            F.sum(F.greatest(viewer_count - source_count, F.lit(0))).alias(
                "removed_rows"
            ),
            F.count_if(viewer_count == 0).alias("added_distinct"),
            F.count_if(source_count == 0).alias("removed_distinct"),
        )
        .withColumn(
            "hidden",
            (source_count == viewer_count)
            & (F.col("added_distinct") == 0)
            & (F.col("added_rows") > 0),
        )
    )


def _with_diff_metric(
    datasets: DataFrame, sides: DataFrame, condition: Column, metric: str
) -> DataFrame:
    """Add a metric from `count_content_diffs` where `condition` holds. Reuses digests in `sides` if present."""
    rows = approx_semi_join(sides, datasets.filter(condition), DATASET_KEY)
    diffs = count_content_diffs(rows if "digest" in rows.columns else with_digest(rows))
    joined = datasets.join(diffs.select(*DATASET_KEY, metric), DATASET_KEY, "left")
    return joined.withColumn(metric, F.when(condition, F.col(metric)))


def with_change_verdict(
    drift_results: DataFrame, sides: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Add `different`, `reason` and `diff_rows` to the materialized output of `with_drift_verdict`.

    A count mismatch determines the result on its own. Content is compared only where the counts match
    and the optional `condition` holds. `diff_rows` is then the number of distinct source rows missing
    from the target.
    """
    verdict = F.col("verdict")
    needs_diff = (verdict == "equal") & ~is_self_compared()
    compared = _with_diff_metric(
        drift_results,
        sides,
        needs_diff if condition is None else needs_diff & condition,
        "added_distinct",
    )
    reason = first_matching_label(
        {
            "empty_source": verdict == "empty_source",
            "first_run": verdict == "first_run",
            "count": verdict != "equal",
            "content": F.col("added_distinct") > 0,
        },
        otherwise="same",
    )
    return compared.withColumns(
        {
            "reason": reason,
            "diff_rows": F.when(
                verdict == "equal", F.coalesce("added_distinct", F.lit(0))
            ),
            "different": reason.isin("first_run", "count", "content"),
        }
    ).drop("added_distinct")


def with_sync_state(dataset_counts: DataFrame, sides: DataFrame) -> DataFrame:
    """Add `in_sync`, which is true when both sides contain the same rows, including duplicates.

    `dataset_counts` must be materialized. Its `source_count` and `viewer_count` resolve most datasets without a diff.
    """
    counts_match = F.col("source_count") == F.col("viewer_count")
    return (
        _with_diff_metric(dataset_counts, sides, counts_match, "added_rows")
        .withColumn("in_sync", counts_match & (F.coalesce("added_rows", F.lit(0)) == 0))
        .drop("added_rows")
    )


def _prefilter_unmatched_rows(sides: DataFrame) -> DataFrame:
    """Keep all rows whose content is on only one side of a dataset. False positives keep all their duplicates too.

    Only digests are shuffled. Rows are then looked up by a non-cryptographic hash, which is much cheaper to recompute.
    """
    columns = [*DATASET_KEY, *CONTENT_COLUMNS]
    hashed_rows = sides.withColumn("row_hash", F.hash(*columns))
    unmatched_hashes = (
        with_digest(hashed_rows, columns)
        .groupBy("row_hash", F.substring("digest", 1, _DIGEST_PREFIX_BYTES))
        .agg((F.min("in_source") == F.max("in_source")).alias("one_sided"))
        .filter("one_sided")
    )
    return bloom_prefilter(hashed_rows, unmatched_hashes, ["row_hash"]).drop("row_hash")


def find_unmatched_contents(sides: DataFrame) -> DataFrame:
    """Return distinct rows found on only one `side` of a dataset, with their occurrence count in `copies`.

    Scans `sides` twice to avoid shuffling the matching rows.
    """
    source_count = F.col("source_count")
    viewer_count = F.col("viewer_count")
    return (
        count_occurrences(
            _prefilter_unmatched_rows(sides), [*DATASET_KEY, *CONTENT_COLUMNS]
        )
        .filter((source_count == 0) | (viewer_count == 0))
        .select(
            *DATASET_KEY,
            side_name(source_count > 0).alias("side"),
            *CONTENT_COLUMNS,
            (source_count + viewer_count).alias("copies"),
        )
    )


def detect_duplicate_loads(source: DataFrame, published: DataFrame) -> DataFrame:
    """Flag sources that have grown and in which most distinct rows were written by multiple transactions."""
    digest_stats = (
        with_digest(source)
        .groupBy(*DATASET_KEY, "digest")
        .agg(
            F.count("*").alias("copies"),
            (F.min("xmin") != F.max("xmin")).alias("rewritten"),
        )
    )
    dataset_stats = digest_stats.groupBy(*DATASET_KEY).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.min("copies").alias("min_copies"),
        F.max("copies").alias("max_copies"),
        F.count_if("rewritten").alias("rewritten"),
    )
    is_duplicate_load = (F.col("rewritten") * 2 > F.col("distinct_rows")) & (
        F.col("row_count") > F.col("viewer_count")
    )
    return with_row_count(dataset_stats, published, "viewer_count").withColumn(
        "double_load", is_duplicate_load
    )


def compute_fingerprints(sides: DataFrame) -> DataFrame:
    """Compute an order-independent fingerprint (64 hex digits) for each side of each dataset."""
    return (
        with_digest(sides)
        .groupBy(side_name(F.col("in_source")).alias("side"), *DATASET_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.hex(multiset_digest(F.col("digest"))).alias("fingerprint"),
        )
    )


def compare_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Add `in_sync` to the output of `compute_fingerprints`, true when both sides of a dataset match."""
    return fingerprints.withColumn(
        "in_sync",
        F.count("*").over(Window.partitionBy(*DATASET_KEY, "fingerprint")) == 2,
    )


def detect_fingerprint_changes(
    stored_fingerprints: DataFrame, source: DataFrame
) -> DataFrame:
    """Return a `status` per dataset by comparing its source with the stored fingerprint of its published copy."""
    current = compute_fingerprints(source.withColumn("in_source", F.lit(True))).drop(
        "side"
    )
    published = stored_fingerprints.filter(F.col("side") == "viewer").drop("side")
    status = first_matching_label(
        {
            "unpublished": F.isnull("published"),
            "no_source_rows": F.isnull("current"),
            "changed": F.col("current") != F.col("published"),
        },
        otherwise="same",
    )
    return (
        current.toDF(*DATASET_KEY, "source_count", "current")
        .join(
            published.toDF(*DATASET_KEY, "viewer_count", "published"),
            DATASET_KEY,
            "full",
        )
        .select(*DATASET_KEY, "source_count", "viewer_count", status.alias("status"))
        .fillna(0)
    )
