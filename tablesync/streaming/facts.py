"""Streaming jobs over the `run_facts` log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.distributed.joins import semi_join
from tablesync.fleet import DEFAULT_OPTIONS, Fleet, Options
from tablesync.model import DATASET_KEY, RUN_KEY
from tablesync.operators import facts
from tablesync.operators.history import find_row_count_alerts
from tablesync.operators.tracker import apply_runs_to_tracker
from tablesync.storage.scratch import materialize
from tablesync.storage.table import StoredTable
from tablesync.streaming.runner import Stream, union_with_stored


def _upsert_runs(
    runs: StoredTable, updates_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert a micro-batch of runs and return the affected dataset keys and all their complete runs."""
    affected_keys_df = materialize(
        runs.upsert(updates_df, RUN_KEY).select(*DATASET_KEY).distinct()
    )
    return affected_keys_df, semi_join(
        runs.read().filter("complete"), affected_keys_df, DATASET_KEY
    )


def stream_check_runs(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Maintain the `complete_runs` table by combining each run's three facts as they arrive.

    A later invalid value retracts a run. Runs still missing a fact are written to `incomplete_runs`.
    """
    fleet = Fleet(spark, data_dir, options)
    stream = Stream(fleet, "stream_check_runs")
    complete_table = stream.table("complete_runs")
    incomplete_table = stream.table("incomplete_runs")

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        runs_df = materialize(batch_df)
        for table, condition in (
            (complete_table, F.col("complete")),
            (incomplete_table, ~F.col("complete")),
        ):
            table.replace(
                runs_df.select(*RUN_KEY),
                runs_df.filter(condition).drop("complete", "tries"),
                batch_label,
            )

    return stream.drain(
        facts.parse_runs(fleet.warehouse.stream("run_facts")),
        complete_table,
        write_batch,
    )


def stream_tracker_upsert(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Update the `tracker` table, initialized from `change_tracker`, with incoming facts.

    A run can be retracted after it has been applied, so each affected dataset's entry is
    recomputed from its initial entry and stored runs rather than updated incrementally.
    """
    fleet = Fleet(spark, data_dir, options)
    stream = Stream(fleet, "stream_tracker_upsert")
    runs_table = stream.table("runs")
    tracker_table = stream.table("tracker", starting_from="change_tracker")
    initial_df = tracker_table.read(version=1)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        affected_keys_df, complete_df = _upsert_runs(runs_table, batch_df)
        tracker_table.replace(
            affected_keys_df,
            apply_runs_to_tracker(
                complete_df, semi_join(initial_df, affected_keys_df, DATASET_KEY)
            ),
            batch_label,
        )

    return stream.drain(
        facts.parse_runs(fleet.warehouse.stream("run_facts")),
        tracker_table,
        write_batch,
    )


def stream_drift_alerts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Maintain `alerts` for runs whose row count drifts from the previous run's beyond the default tolerance.

    Runs can arrive out of order, so all alerts are recomputed for each dataset in a micro-batch.
    """
    fleet = Fleet(spark, data_dir, options)
    stream = Stream(fleet, "stream_drift_alerts")
    runs_table = stream.table("runs")
    alerts_table = stream.table("alerts")

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        affected_keys_df, complete_df = _upsert_runs(runs_table, batch_df)
        alerts_table.replace(
            affected_keys_df, find_row_count_alerts(complete_df), batch_label
        )

    return stream.drain(
        facts.parse_runs(fleet.warehouse.stream("run_facts")), alerts_table, write_batch
    )


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Maintain deduplicated counts of pushes, retries and reported changes per owner and hour in `hours`."""
    fleet = Fleet(spark, data_dir, options)
    stream = Stream(fleet, "stream_hourly_activity")
    hourly_table = stream.table("hours")

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        counts_df = union_with_stored(
            materialize(facts.count_hourly_activity(batch_df)),
            hourly_table,
            facts.OWNER_HOUR_KEY,
        )
        hourly_table.upsert(
            facts.merge_hourly_activity(counts_df), facts.OWNER_HOUR_KEY, batch_label
        )

    return stream.drain(
        facts.deduplicate_pushes(fleet.warehouse.stream("run_facts")),
        hourly_table,
        write_batch,
    )
