"""Incremental loads using xmin watermarks, merges by business key or SCD Type 2 history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.joins import lookup_join, semi_join
from tablesync.functions.clock import timestamp_literal
from tablesync.functions.text import first_matching_label
from tablesync.model import CONTENT_COLUMNS, DATASET_KEY, RECORD_KEY
from tablesync.operators.sides import union_sides, on_source, with_digest
from tablesync.operators.tracker import rows_with_tracked, tracker_key, with_tracked
from tablesync.storage.scratch import materialize

# A stored record version is identified by its content digest and the start of its validity period.
VERSION_KEY = [*DATASET_KEY, "digest", "valid_from"]


def _is_after_watermark(xmin: Column) -> Column:
    return F.col("mark").isNull() | (xmin > F.col("mark"))


def filter_after_watermark(source: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Keep rows written after their dataset's `xmin_num` in `watermarks`, or all rows if it has no watermark."""
    return (
        rows_with_tracked(source, watermarks, mark="xmin_num")
        .filter(_is_after_watermark(F.col("xmin")))
        .select(*DATASET_KEY, "mark", "xmin", *CONTENT_COLUMNS)
    )


def compute_watermarks(extract: DataFrame) -> DataFrame:
    """Return each dataset's high watermark: its maximum xmin in `extract`."""
    return (
        extract.withColumns(tracker_key())
        .groupBy(*DATASET_KEY)
        .agg(F.max("xmin").alias("xmin_num"))
    )


def compute_source_lag(source: DataFrame, tracker: DataFrame) -> DataFrame:
    """Measure how far each source has advanced past its tracked watermark."""
    pending_xmin = F.when(_is_after_watermark(F.col("xmin")), F.col("xmin"))
    return (
        rows_with_tracked(source.select(*DATASET_KEY, "xmin"), tracker, mark="xmin_num")
        .groupBy(*DATASET_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.max("xmin").alias("xmin_num"),
            F.max("mark").alias("tracked_xmin"),
            F.count(pending_xmin).alias("rows_ahead"),
            F.min(pending_xmin).alias("oldest_ahead"),
        )
    )


def merge_source_lags(partial_lags: DataFrame) -> DataFrame:
    """Merge `compute_source_lag` results computed over disjoint subsets of the same sources."""
    agg_funcs = {
        "row_count": F.sum,
        "xmin_num": F.max,
        "tracked_xmin": F.max,
        "rows_ahead": F.sum,
        "oldest_ahead": F.min,
    }
    return partial_lags.groupBy(*DATASET_KEY).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def plan_merge_actions(sides: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Determine the keys to `insert`, `replace` or `delete` for the datasets in `watermarks`. Nulls count as one key."""
    is_modified = F.bool_or(on_source(_is_after_watermark(F.col("xmin"))))
    action = first_matching_label(
        {
            "delete": is_modified.isNull(),
            "insert": is_modified & F.bool_and("in_source"),
            "replace": is_modified,
        }
    )
    return (
        lookup_join(sides, watermarks.select(*DATASET_KEY, "mark"), DATASET_KEY)
        .groupBy(*RECORD_KEY)
        .agg(action.alias("action"))
        .filter(F.col("action").isNotNull())
    )


def with_action_counts(datasets: DataFrame, actions: DataFrame) -> DataFrame:
    """Add per-dataset counts of the inserted, replaced and deleted keys from `plan_merge_actions`."""
    count_cols = {
        "insert": "inserted_keys",
        "replace": "replaced_keys",
        "delete": "deleted_keys",
    }
    counts = actions.groupBy(*DATASET_KEY).agg(
        *(
            F.count_if(F.col("action") == action).alias(name)
            for action, name in count_cols.items()
        )
    )
    return datasets.join(counts, DATASET_KEY, "left").fillna(
        0, list(count_cols.values())
    )


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the distinct rows with the highest xmin for each key."""
    latest_xmin = F.when(F.min("xmin") < F.max("xmin"), F.max("xmin"))
    multi_version_keys = materialize(
        df.groupBy(*RECORD_KEY)
        .agg(latest_xmin.alias("newest"))
        .filter(F.isnotnull("newest"))
    )
    return (
        lookup_join(df, multi_version_keys, RECORD_KEY, "left")
        .filter(F.isnull("newest") | (F.col("xmin") == F.col("newest")))
        .drop("newest")
        .distinct()
    )


def build_initial_versions(
    published: DataFrame, datasets: DataFrame, tracker: DataFrame
) -> DataFrame:
    """Seed the history of `datasets` with one version per distinct published content, valid from the last known change."""
    start_times = materialize(
        with_tracked(
            datasets.select(*DATASET_KEY), tracker, valid_from="data_last_updated"
        )
    )
    versions = lookup_join(
        published.select(*DATASET_KEY, *CONTENT_COLUMNS), start_times, DATASET_KEY
    ).distinct()
    return with_digest(versions.withColumn("valid_to", F.lit(None).cast("timestamp")))


def compute_version_changes(
    history: DataFrame, source: DataFrame, datasets: DataFrame, now: datetime
) -> DataFrame:
    """Compare `source` with `history` and return the new and expired versions of `datasets`, ready to store."""
    current = history.filter(F.col("valid_to").isNull()).select(
        *DATASET_KEY, *CONTENT_COLUMNS, "valid_from"
    )
    incoming = source.select(
        *DATASET_KEY, *CONTENT_COLUMNS, timestamp_literal(now).alias("valid_from")
    )
    is_new = F.bool_and("in_source")
    is_expired = ~F.bool_or("in_source")
    changes = (
        semi_join(union_sides(incoming, current), datasets, DATASET_KEY)
        .groupBy(*DATASET_KEY, *CONTENT_COLUMNS)
        .agg(
            F.max("valid_from").alias("valid_from"),
            F.when(is_expired, timestamp_literal(now)).alias("valid_to"),
            (is_new | is_expired).alias("changed"),
        )
    )
    return with_digest(changes.filter("changed").drop("changed"))
