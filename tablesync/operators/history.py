"""Analyze each dataset's history of completed runs, which the tracker does not retain."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.distributed.ordered import (
    aggregate_consecutive_rows,
    with_preceding_aggregates,
)
from tablesync.functions.clock import to_local_timestamp
from tablesync.functions.drift import breach, default_pct
from tablesync.model import DATASET_KEY, RUN_KEY
from tablesync.operators.facts import RUN_ORDER

MIN_STREAK_RUNS = 3


def with_prior_run_stats(runs: DataFrame) -> DataFrame:
    """Add statistics over the same dataset's preceding runs to each run.

    The added columns are the `previous` run, the `earlier_runs` and `earlier_changes` counts, the `highest_xmin`
    and the `last_change` timestamp.
    """
    return with_preceding_aggregates(
        runs,
        DATASET_KEY,
        RUN_ORDER,
        counts={"earlier_runs": F.lit(True), "earlier_changes": F.col("different")},
        maxima={
            "previous": F.struct(*RUN_ORDER, "row_count", "different"),
            "highest_xmin": F.col("xmin_num"),
            "last_change": F.when(F.col("different"), F.col("checked_at")),
        },
    )


def build_run_history(runs: DataFrame) -> DataFrame:
    """Number each dataset's runs, adding the row count delta and the time of the latest data change as of each run."""
    return with_prior_run_stats(runs).select(
        *RUN_KEY,
        (F.col("earlier_runs") + 1).alias("run_no"),
        "checked_at",
        "row_count",
        (F.col("row_count") - F.col("previous.row_count")).alias("count_change"),
        (F.col("xmin_num") < F.col("highest_xmin"))
        .eqNullSafe(True)
        .alias("xmin_went_back"),
        F.when(F.col("different"), F.col("checked_at"))
        .otherwise(F.col("last_change"))
        .alias("data_last_updated"),
    )


def find_row_count_alerts(runs: DataFrame) -> DataFrame:
    """Return runs whose row count change from the previous run breaches the default drift threshold."""
    row_count = F.col("row_count")
    previous_count = F.col("previous.row_count")
    threshold_pct = default_pct(row_count, previous_count)
    alert_cols = {
        "previous_count": previous_count,
        "used_pct": threshold_pct,
        "alert": breach(row_count, previous_count, threshold_pct),
    }
    return (
        with_prior_run_stats(runs)
        .withColumns(alert_cols)
        .filter(F.isnotnull("alert"))
        .select(*RUN_KEY, "row_count", *alert_cols)
    )


def find_unchanged_streaks(runs: DataFrame) -> DataFrame:
    """Find streaks of at least three consecutive runs that detected no change."""
    streak_aggs = [
        F.min_by(
            "run_id", F.when(F.col("run_id").isNotNull(), F.struct(*RUN_ORDER))
        ).alias("first_run_id"),
        F.min("checked_at").alias("started_at"),
        F.max("checked_at").alias("ended_at"),
        F.sum("row_count").alias("rows_copied"),
    ]
    projected_runs = runs.select(*DATASET_KEY, *RUN_ORDER, "different", "row_count")
    return (
        aggregate_consecutive_rows(
            projected_runs, DATASET_KEY, RUN_ORDER, ~F.col("different"), streak_aggs
        )
        .withColumnsRenamed({"length": "runs", "at_end": "ongoing"})
        .filter(F.col("runs") >= MIN_STREAK_RUNS)
        .select(
            *DATASET_KEY,
            "first_run_id",
            "started_at",
            "ended_at",
            "runs",
            "rows_copied",
            "ongoing",
        )
    )


def summarize_redundant_copies(runs: DataFrame) -> DataFrame:
    """Summarize the rows copied by runs that detected no change, per owner and local week (starting Monday).

    Sums that overflow bigint are returned as null. `idle_share` and `worst_table` still use the full values.
    """
    local_date = to_local_timestamp(F.col("checked_at")).cast("date")
    is_unchanged = ~F.col("different")
    row_count = F.col("row_count").cast("decimal(38,0)")
    metrics = {
        "runs": F.count("*"),
        "rows_copied": F.sum(row_count),
        "idle_runs": F.count_if(is_unchanged),
        "idle_rows": F.sum(F.when(is_unchanged, row_count).otherwise(0)),
    }
    idle_rows_desc = F.when(
        F.col("idle_runs") > 0, F.struct(-F.col("idle_rows"), "table_name")
    )
    return (
        runs.groupBy(
            *DATASET_KEY,
            F.date_sub(local_date, F.weekday(local_date)).alias("week_start"),
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("table_owner", "week_start")
        .agg(
            *(F.sum(name).try_cast("bigint").alias(name) for name in metrics),
            (F.sum("idle_rows").cast("double") / F.sum("rows_copied")).alias(
                "idle_share"
            ),
            F.min_by("table_name", idle_rows_desc).alias("worst_table"),
        )
    )


def compute_daily_row_counts(
    runs: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Sum row counts per owner for each UTC day in the date range, forward-filling days without a run."""
    start, end = F.lit(start_date), F.lit(end_date)
    # Clamp earlier runs to the day before the range, so the range length bounds the rows per dataset.
    clamped_date = F.greatest(
        to_local_timestamp(F.col("checked_at"), "UTC").cast("date"),
        F.date_sub(start, 1),
    )
    daily_counts = (
        runs.withColumn("day", clamped_date)
        .filter(F.col("day") <= end)
        .groupBy(*DATASET_KEY, "day")
        .agg(F.max_by("row_count", F.struct(*RUN_ORDER)).alias("row_count"))
    )
    next_run_date = F.lead("day").over(Window.partitionBy(*DATASET_KEY).orderBy("day"))
    return (
        daily_counts.withColumn("since", F.greatest("day", start))
        .withColumn("until", F.coalesce(F.date_sub(next_run_date, 1), end))
        .filter(F.col("since") <= F.col("until"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("until", "since")))
        )
        .withColumn("run_date", F.date_add("since", "offset"))
        .groupBy("table_owner", "run_date")
        .agg(
            F.count("*").alias("datasets"),
            F.sum("row_count").alias("total_rows"),
            F.count_if(F.col("day") < F.col("run_date")).alias("carried"),
        )
    )
