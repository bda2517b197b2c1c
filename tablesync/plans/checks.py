"""Pre-publication checks, available as one combined job and as individual jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.distributed.joins import semi_join
from tablesync.fleet import DEFAULT_OPTIONS, Fleet, Options
from tablesync.model import DATASET_KEY, RUN_KEY
from tablesync.operators import schemas
from tablesync.operators.checks import check_facts, explode_findings, run_checks
from tablesync.operators.counts import (
    is_self_compared,
    summarize_row_versions,
    with_counts,
    with_drift_verdict,
    with_row_count,
)
from tablesync.operators.diffs import with_change_verdict
from tablesync.operators.facts import to_log_rows
from tablesync.operators.registration import (
    field_drift,
    is_registered,
    with_registration,
)
from tablesync.session import run_concurrently
from tablesync.storage.scratch import materialize

# Geodatabase versions to check when planning an upgrade.
GDB_VERSIONS = ("10.9 base", "10.9.0.2.8 current", "10.10.0 planned")

SOURCE_CHANGED = "source_changed"


def run_fleet_checks(fleet: Fleet, datasets: DataFrame, sides: DataFrame) -> DataFrame:
    """Run all checks on `datasets` using the fleet's catalogs."""
    return run_checks(datasets, fleet.catalogs(), sides, fleet.options.gdb_version)


def compute_fleet_check_facts(fleet: Fleet, datasets: DataFrame) -> DataFrame:
    """Check `datasets` against the currently published data, including a content comparison."""
    sides = fleet.sides()
    return check_facts(run_fleet_checks(fleet, datasets, sides), sides)


def save_check_facts(fleet: Fleet, datasets: DataFrame) -> DataFrame:
    """Check `datasets` and save the run's `check_facts`, `failed_checks` and `checked_files`, overwriting prior attempts."""
    facts, _ = run_concurrently(
        fleet.spark,
        lambda: _store_facts(
            fleet,
            compute_fleet_check_facts(fleet, datasets).withColumn(
                "run_id", F.lit(fleet.run_id)
            ),
        ),
        lambda: fleet.run_table("checked_files").overwrite(fleet.source_files()),
    )
    return facts


def _store_facts(fleet: Fleet, facts: DataFrame) -> DataFrame:
    facts = fleet.run_table("check_facts").overwrite(facts)
    fleet.run_table("failed_checks").overwrite(
        facts.filter(F.isnotnull("error")).select(*DATASET_KEY, "error", "message")
    )
    return facts


def pin_to_checked_snapshot(fleet: Fleet) -> Fleet:
    """Pin the source to the snapshot that this run checked, so that no unchecked row can be published.

    Files added since the checks are excluded. A dataset with rows in a since deleted or modified file gets a
    `source_changed` error in the saved facts, and its row count is set to null to prevent a forced publication.
    """
    checked_files = fleet.run_table("checked_files").read()
    current_files = materialize(fleet.source_files())
    if checked_files.subtract(current_files).isEmpty():
        return (
            fleet
            if current_files.subtract(checked_files).isEmpty()
            else fleet.pinned_to(checked_files)
        )
    fleet = fleet.pinned_to(checked_files)
    facts = with_row_count(
        fleet.run_table("check_facts").read(), fleet.source_rows(), "rows_left"
    )
    error_values = {
        "error": SOURCE_CHANGED,
        "message": "The source's files changed after it was checked.",
        "row_count": None,
    }
    has_missing_rows = F.col("rows_left") != F.col("row_count")
    updates = {
        name: F.when(has_missing_rows, value).otherwise(F.col(name))
        for name, value in error_values.items()
    }
    _store_facts(fleet, facts.withColumns(updates).drop("rows_left"))
    return fleet


def log_facts(fleet: Fleet, facts: DataFrame, is_publishable: Column) -> None:
    """Upsert a run's facts matching `is_publishable` into the fact log, and delete any entries for the rest.

    The tracker and stamp jobs treat every log entry as published, so failed datasets must be excluded.
    """
    attempts = max(1, fleet.run_table("check_facts").version())
    fleet.fact_log.replace(
        facts.select(*RUN_KEY),
        to_log_rows(facts.filter(is_publishable), attempts, fleet.options.now),
    )


def prepublish_checks(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Check every dataset and return its first error, change flag, row count and latest row version.

    All facts, including failures, are first saved under the run ID so that an operator can still force a
    publication. The run's `failed_checks` table holds an error message for each failure. Only facts for
    passing datasets are written to the fact log.
    """
    fleet = Fleet(spark, data_dir, options)
    facts = save_check_facts(fleet, fleet.datasets)
    log_facts(fleet, facts, F.isnull("error"))
    return facts.select(*DATASET_KEY, "error", "different", "row_count", "xmin_num")


def check_findings(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List all failed checks per dataset in precedence order, so that they can be fixed together."""
    fleet = Fleet(spark, data_dir, options)
    return explode_findings(run_fleet_checks(fleet, fleet.datasets, fleet.sides()))


def table_existence(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report whether each dataset's source table, comparison target and viewer table exist."""
    fleet = Fleet(spark, data_dir, options)
    return schemas.with_existence(
        fleet.work_list(), fleet.read("table_catalog")
    ).select(
        *DATASET_KEY,
        "source_exists",
        "target_exists",
        "viewer_exists",
        F.col("existence_problem").alias("problem"),
    )


def _load_registrations(fleet: Fleet) -> DataFrame:
    return with_registration(
        fleet.work_list(), fleet.read("geo_registry"), fleet.read("geo_items")
    )


def registration_status(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report whether each source table is fully, partially or not registered in the geodatabase."""
    return _load_registrations(Fleet(spark, data_dir, options)).select(
        *DATASET_KEY, "in_registry", "in_items", "registration"
    )


def registered_name_rowid(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the registered name and row ID column of each registered table, flagging invalid values."""
    return (
        _load_registrations(Fleet(spark, data_dir, options))
        .filter(is_registered())
        .select(
            *DATASET_KEY,
            "registered_name",
            "rowid_column",
            F.col("rowid_problem").alias("problem"),
        )
    )


def definition_field_drift(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare the fields in each registered table's definition with its actual columns."""
    fleet = Fleet(spark, data_dir, options)
    return field_drift(_load_registrations(fleet), fleet.read("column_catalog"))


def schema_diff(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List the columns that differ between each source table and its comparison target."""
    fleet = Fleet(spark, data_dir, options)
    return schemas.differing_columns(fleet.work_list(), fleet.read("column_catalog"))


def schema_gate(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one schema validation result per dataset, with its source-only and target-only columns."""
    fleet = Fleet(spark, data_dir, options)
    columns = schemas.paired_columns(fleet.datasets, fleet.read("column_catalog"))
    return schemas.with_schema_verdict(fleet.datasets, columns).select(
        *DATASET_KEY,
        "source_columns",
        "target_columns",
        F.col("schema_problem").alias("problem"),
        "only_in_source",
        "only_in_target",
    )


def type_gate(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List the columns of registered datasets that are unsupported in each of `GDB_VERSIONS`, for upgrade planning."""
    fleet = Fleet(spark, data_dir, options)
    datasets_to_check = materialize(
        _load_registrations(fleet).filter(schemas.is_type_gated()).select(*DATASET_KEY)
    )
    return semi_join(
        schemas.refused_columns(fleet.read("column_catalog"), GDB_VERSIONS),
        datasets_to_check,
        DATASET_KEY,
    )


def row_count_drift(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Check that each source's row count is within tolerance of the published count, to catch failed or duplicate loads."""
    fleet = Fleet(spark, data_dir, options)
    return with_drift_verdict(with_counts(fleet.work_list(), fleet.sides())).select(
        *DATASET_KEY,
        "source_count",
        "target_count",
        "verdict",
        "used_pct",
        "lower_bound",
        "upper_bound",
    )


def change_verdict(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Detect whether each dataset changed, comparing row counts first and content only if the counts match."""
    fleet = Fleet(spark, data_dir, options)
    sides = fleet.sides()
    drift_results = with_drift_verdict(with_counts(fleet.work_list(), sides)).select(
        *DATASET_KEY, "check_schema", "verdict"
    )
    return with_change_verdict(materialize(drift_results), sides).select(
        *DATASET_KEY,
        is_self_compared().alias("self_compare"),
        "reason",
        "diff_rows",
        "different",
    )


def high_water_marks(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each source table's row count, latest row version and transaction count."""
    return summarize_row_versions(Fleet(spark, data_dir, options).source_rows())
