"""Jobs that process the check fact log and the change tracker."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.fleet import DEFAULT_OPTIONS, Fleet, Options
from tablesync.functions.clock import midnight_before
from tablesync.model import DATASET_KEY, RUN_KEY
from tablesync.operators import facts, history, tracker
from tablesync.operators.backtest import backtest_thresholds
from tablesync.operators.schedules import count_missed_slots
from tablesync.session import run_concurrently
from tablesync.storage.scratch import materialize

# Daily reports cover this many full UTC days before the run date.
REPORT_DAYS = 28
TRIAL_THRESHOLDS = (5, 15, 50, 200)


def _first_report_day(now: datetime) -> date:
    return midnight_before(now, REPORT_DAYS).date()


def _load_complete_runs(
    spark: SparkSession, data_dir: str, options: Options
) -> DataFrame:
    return facts.get_complete_runs(Fleet(spark, data_dir, options).logged_facts())


def check_runs(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Parse the fact log into the typed table `check_runs`, and quarantine unparseable values in `bad_facts`.

    The table is sorted by run ID, so filtering on a run ID skips most of the data.
    """
    fleet = Fleet(spark, data_dir, options)
    facts_df = fleet.logged_facts()
    sorted_runs_df = facts.parse_runs(facts_df).orderBy("run_id", *DATASET_KEY)
    runs_df, _ = fleet.save_all(
        check_runs=sorted_runs_df, bad_facts=facts.bad_facts(facts_df)
    )
    return runs_df


def tracker_upsert(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Upsert each dataset's latest run into the tracker, advancing its last-updated time only if the data changed.

    If the latest run is missing a fact, it is skipped and written to `refused_runs`. Returns the full
    tracker with the `action` taken on each row.
    """
    fleet = Fleet(spark, data_dir, options)
    existing_df = fleet.tracker.read()
    latest_runs_df = materialize(
        facts.get_latest_runs(facts.parse_runs(fleet.logged_facts()))
    )
    updates_df = tracker.with_new_entry(
        tracker.get_runs_to_record(latest_runs_df, existing_df),
        existing_df,
        options.now,
    )
    upserted_df, _ = run_concurrently(
        spark,
        lambda: fleet.tracker.upsert(
            updates_df.select(*tracker.TRACKER_COLUMNS), DATASET_KEY
        ),
        lambda: fleet.save(
            "refused_runs",
            latest_runs_df.filter(~F.col("complete")).select(
                *RUN_KEY, *facts.FACT_COLUMNS
            ),
        ),
    )
    actions_df = tracker.with_tracked(
        upserted_df.select(*DATASET_KEY), existing_df, known_as="table_name"
    ).select(
        *DATASET_KEY,
        F.when(F.isnull("known_as"), "inserted").otherwise("updated").alias("action")
    )
    return (
        fleet.tracker.read()
        .join(actions_df, DATASET_KEY, "left")
        .fillna("kept", ["action"])
    )


def pending_runs(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List the backlog after an interruption: datasets with logged facts not yet applied to the tracker."""
    fleet = Fleet(spark, data_dir, options)
    return tracker.summarize_backlog(
        materialize(facts.parse_runs(fleet.logged_facts())), fleet.tracker_rows()
    )


def retry_audit(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find retried or incomplete runs, and runs whose source changed between attempts."""
    return facts.find_retried_or_incomplete_runs(
        Fleet(spark, data_dir, options).logged_facts()
    )


def missed_runs(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count each dataset's missed schedule slots over the last four weeks."""
    fleet = Fleet(spark, data_dir, options)
    return count_missed_slots(
        fleet.datasets,
        fleet.logged_facts(),
        _first_report_day(options.now),
        REPORT_DAYS,
    )


def change_history(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Rebuild the history that the tracker overwrites: each run's growth and the latest change as of that run."""
    return history.build_run_history(_load_complete_runs(spark, data_dir, options))


def unchanged_streaks(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find streaks of three or more consecutive runs in which a dataset did not change."""
    return history.find_unchanged_streaks(_load_complete_runs(spark, data_dir, options))


def wasted_copies(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Summarize redundant copies of unchanged datasets by owner and week."""
    return history.summarize_redundant_copies(
        _load_complete_runs(spark, data_dir, options)
    )


def threshold_backtest(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Backtest `TRIAL_THRESHOLDS` on each dataset's row counts, counting the runs each threshold would block."""
    return backtest_thresholds(
        _load_complete_runs(spark, data_dir, options), TRIAL_THRESHOLDS
    )


def daily_fleet_size(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute daily row counts per owner over the last four weeks."""
    first_day = _first_report_day(options.now)
    last_day = first_day + timedelta(days=REPORT_DAYS - 1)
    return history.compute_daily_row_counts(
        _load_complete_runs(spark, data_dir, options), first_day, last_day
    )


def freshness_report(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report the time since each dataset's last run and last change, ranked by staleness per owner."""
    fleet = Fleet(spark, data_dir, options)
    return tracker.compute_freshness(
        fleet.work_list(), fleet.tracker_rows(), options.now
    )


def change_signal_audit(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Measure how well the tracked row version and row count detect actual content changes."""
    fleet = Fleet(spark, data_dir, options)
    return tracker.audit_change_signals(fleet.sides(), fleet.tracker_rows())
