"""The change tracker: one row per dataset with the timestamps of its last run and last data change.

The tracker is keyed by lowercase names, while datasets keep the casing used in their configs.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.distributed.joins import first_per_key, lookup_join
from tablesync.functions.clock import elapsed, timestamp_literal
from tablesync.functions.text import first_matching_label
from tablesync.model import DATASET_KEY
from tablesync.operators.counts import count_datasets
from tablesync.operators.diffs import with_sync_state
from tablesync.operators.facts import RUN_ORDER
from tablesync.storage.scratch import materialize

TRACKER_COLUMNS = [
    *DATASET_KEY,
    "xmin_num",
    "status",
    "row_count",
    "recorded",
    "data_last_updated",
]
FINISHED = "finished"

NOT_RUNNING_DAYS = 14
DORMANT_DAYS = 90


def tracker_key() -> dict[str, Column]:
    """Return the lowercase key expressions that identify a dataset in the tracker."""
    return {name: F.lower(name) for name in DATASET_KEY}


def _select_tracker_columns(
    tracker: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    return tracker.select(
        *DATASET_KEY, *(F.col(column).alias(name) for name, column in columns.items())
    )


def with_tracked(datasets: DataFrame, tracker: DataFrame, **columns: str) -> DataFrame:
    """Left-join tracker columns, given as `new_name="tracker_column"`. Untracked datasets get nulls.

    `tracker` can be any table with one row per lowercase dataset key.
    """
    entries = _select_tracker_columns(tracker, columns).withColumnsRenamed(
        {name: f"_tracked_{name}" for name in DATASET_KEY}
    )
    join_keys = {f"_tracked_{name}": key for name, key in tracker_key().items()}
    return datasets.join(
        entries, [key == F.col(name) for name, key in join_keys.items()], "left"
    ).drop(*join_keys)


def rows_with_tracked(df: DataFrame, tracker: DataFrame, **columns: str) -> DataFrame:
    """Like `with_tracked`, but for skewed inputs where a single dataset may have many rows."""
    return lookup_join(
        df, _select_tracker_columns(tracker, columns), tracker_key(), "left"
    )


def _filter_unrecorded(runs: DataFrame) -> DataFrame:
    return runs.filter(
        F.col("recorded").isNull() | (F.col("recorded") < F.col("checked_at"))
    ).drop("recorded")


def get_unrecorded_runs(runs: DataFrame, tracker: DataFrame) -> DataFrame:
    """Return the runs checked after their dataset's last tracker update, including runs of untracked datasets."""
    return _filter_unrecorded(rows_with_tracked(runs, tracker, recorded="recorded"))


def get_runs_to_record(latest_runs: DataFrame, tracker: DataFrame) -> DataFrame:
    """Return the complete, unrecorded runs from `get_latest_runs`, without falling back to earlier runs."""
    return _filter_unrecorded(
        with_tracked(latest_runs.filter("complete"), tracker, recorded="recorded")
    )


def with_new_entry(facts: DataFrame, tracker: DataFrame, now: datetime) -> DataFrame:
    """Add `status`, `recorded` and `data_last_updated`, which advances only when `different` is true."""
    last_changed_at = F.when(F.col("different"), timestamp_literal(now)).otherwise(
        F.col("data_last_updated")
    )
    return with_tracked(
        facts, tracker, data_last_updated="data_last_updated"
    ).withColumns(
        {
            "status": F.lit(FINISHED),
            "recorded": timestamp_literal(now),
            "data_last_updated": last_changed_at,
        }
    )


def to_tracker_rows(entries: DataFrame) -> DataFrame:
    """Lowercase the keys of new entries and deduplicate, keeping the row whose original owner name sorts first."""
    normalized = entries.select(
        *TRACKER_COLUMNS, F.col("table_owner").alias("spelling")
    ).withColumns(tracker_key())
    return first_per_key(normalized, DATASET_KEY, ["spelling"]).drop("spelling")


def apply_runs_to_tracker(runs: DataFrame, tracker: DataFrame) -> DataFrame:
    """Upsert complete `runs` that are not yet recorded into `tracker`, using the runs' own timestamps."""
    run_entries = get_unrecorded_runs(runs, tracker).select(
        *DATASET_KEY,
        "xmin_num",
        F.lit(FINISHED).alias("status"),
        "row_count",
        F.col("checked_at").alias("recorded"),
        "run_id",
        F.when(F.col("different"), F.col("checked_at")).alias("changed_at"),
    )
    latest_entry = F.max_by(
        F.struct("xmin_num", "status", "row_count", "recorded"),
        F.struct("recorded", "run_id"),
    )
    last_changed_at = F.coalesce(F.max("changed_at"), F.max("data_last_updated"))
    return (
        run_entries.unionByName(tracker, allowMissingColumns=True)
        .groupBy(*DATASET_KEY)
        .agg(latest_entry.alias("latest"), last_changed_at.alias("data_last_updated"))
        .select(*DATASET_KEY, "latest.*", "data_last_updated")
    )


def summarize_backlog(runs: DataFrame, tracker: DataFrame) -> DataFrame:
    """Summarize each dataset's unrecorded runs and report the step to resume from.

    `change_at_risk` is true when an earlier run detected a change that the latest run does not report.
    Recording only the latest run would then lose the change timestamp.
    """
    latest_run = F.max(F.struct(*RUN_ORDER, "complete", "different"))
    any_change = F.bool_or(F.col("different").eqNullSafe(True))
    return (
        get_unrecorded_runs(runs, tracker)
        .groupBy(*DATASET_KEY)
        .agg(
            F.count("*").alias("pending"),
            F.min("checked_at").alias("waiting_since"),
            latest_run["run_id"].alias("latest_run_id"),
            F.when(latest_run["complete"], "copy")
            .otherwise("checks")
            .alias("resume_at"),
            (any_change & ~latest_run["different"].eqNullSafe(True)).alias(
                "change_at_risk"
            ),
        )
    )


def compute_freshness(
    datasets: DataFrame, tracker: DataFrame, now: datetime
) -> DataFrame:
    """Classify datasets by time since their last run and change, and rank them per owner, stalest first."""
    days_since_run = F.col("days_since_run")
    days_since_change = F.col("days_since_change")
    dataset_ages = with_tracked(
        datasets.select(*DATASET_KEY),
        tracker,
        ran="recorded",
        changed="data_last_updated",
    ).select(
        *DATASET_KEY,
        elapsed(F.col("ran"), timestamp_literal(now), timedelta(days=1)).alias(
            "days_since_run"
        ),
        elapsed(F.col("changed"), timestamp_literal(now), timedelta(days=1)).alias(
            "days_since_change"
        ),
    )
    dataset_ages = materialize(dataset_ages)

    # Rank over a histogram so the window sorts one row per age in days, regardless of an owner's dataset count.
    window = (
        Window.partitionBy("table_owner")
        .orderBy(days_since_change.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        dataset_ages.filter(days_since_change.isNotNull())
        .groupBy("table_owner", "days_since_change")
        .agg(
            (F.coalesce(F.sum(F.count("*")).over(window), F.lit(0)) + 1).alias(
                "stale_rank"
            )
        )
    )
    freshness = first_matching_label(
        {
            "untracked": days_since_run.isNull(),
            "not_running": days_since_run >= NOT_RUNNING_DAYS,
            "no_change_known": days_since_change.isNull(),
            "dormant": days_since_change >= DORMANT_DAYS,
        },
        otherwise="fresh",
    )
    return lookup_join(
        dataset_ages.withColumn("freshness", freshness),
        ranks,
        ["table_owner", "days_since_change"],
        "left",
    )


def audit_change_signals(sides: DataFrame, tracker: DataFrame) -> DataFrame:
    """Compare row version and row count changes against actual content changes for each tracked source."""
    signals = (
        count_datasets(sides)
        .filter(F.col("source_count") > 0)
        .transform(
            with_tracked, tracker, tracked_xmin="xmin_num", tracked_rows="row_count"
        )
        .dropna(subset=["tracked_xmin", "tracked_rows"])
        .withColumn("xmin_moved", F.col("xmin_num") != F.col("tracked_xmin"))
        .withColumn("count_moved", F.col("source_count") != F.col("tracked_rows"))
    )
    signaled = F.col("xmin_moved") | F.col("count_moved")
    changed = ~F.col("in_sync")
    finding = first_matching_label(
        {"caught": signaled & changed, "false_alarm": signaled, "missed": changed},
        otherwise="quiet",
    )
    return with_sync_state(materialize(signals), sides).select(
        *DATASET_KEY,
        "xmin_moved",
        "count_moved",
        changed.alias("content_moved"),
        finding.alias("finding"),
    )
