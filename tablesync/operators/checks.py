"""Validation checks that a dataset must pass before it is published.

Failures are recorded in the dataset's `findings` instead of being raised, so one bad dataset never
blocks another, and the facts of a failed dataset remain available if an operator overrides the failure.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.text import render_template
from tablesync.model import DATASET_KEY
from tablesync.operators import schemas
from tablesync.operators.counts import FAILING_VERDICTS, with_counts, with_drift_verdict
from tablesync.operators.diffs import with_change_verdict
from tablesync.operators.registration import with_registration
from tablesync.storage.scratch import materialize

# Tables can still be compared after these errors; any other error skips the comparison.
COMPARABLE_ERROR_CODES = ["too_few", "too_many", "partial_registration"]

_SOURCE = "{table_owner}.{table_name}"
_TARGET = "{check_schema}.{table_name}"
ERROR_MESSAGES = {
    "no_name": f"The geodatabase's definition of {_SOURCE} holds no name.",
    "bad_rowid": "The row-id column is registered as {rowid_column} instead of objectid.",
    "no_source": f"The source table {_SOURCE} does not exist.",
    "no_target": f"The published table {_TARGET} does not exist.",
    "no_columns": "The catalogue lists {source_columns} columns for the source and {target_columns} for the target.",
    "schema_mismatch": "Source and target differ in {differing_columns} column(s), first in {first_differing_column}.",
    "bad_type": "The geodatabase does not support the type of column {refused_column}.",
    "empty_source": f"The source table {_SOURCE} has no rows.",
    "too_few": "{source_count} rows are fewer than the {lower_bound} allowed; a load may have broken off.",
    "too_many": "{source_count} rows are more than the {upper_bound} allowed; a load may have run twice.",
    "partial_registration": "The table is only partly registered ({registration}) and has to be made anew.",
}


@dataclass(frozen=True)
class Catalogs:
    """Table metadata from the database and geodatabase catalogs."""

    tables: DataFrame
    columns: DataFrame
    registry: DataFrame
    items: DataFrame


def _error_codes_by_precedence() -> dict[str, Column]:
    return {
        "rowid": F.col("rowid_problem"),
        "existence": F.col("existence_problem"),
        "schema": F.col("schema_problem"),
        "types": F.when(
            schemas.is_type_gated() & F.col("refused_column").isNotNull(), "bad_type"
        ),
        "counts": F.when(F.col("verdict").isin(FAILING_VERDICTS), F.col("verdict")),
        "registration": F.when(
            F.col("in_registry") != F.col("in_items"), "partial_registration"
        ),
    }


def _error_message(code: Column) -> Column:
    return F.coalesce(
        *(
            F.when(code == name, render_template(template))
            for name, template in ERROR_MESSAGES.items()
        )
    )


def run_checks(
    datasets: DataFrame, catalogs: Catalogs, sides: DataFrame, gdb_version: str
) -> DataFrame:
    """Run all checks, reading only dataset keys and row versions from the table rows.

    Adds `findings` (the failed checks in order of precedence), `error` and `message` for the first
    failure, and the columns from `with_counts` and `with_drift_verdict`.
    """
    first_unsupported_columns = (
        schemas.refused_columns(catalogs.columns, [gdb_version])
        .groupBy(*DATASET_KEY)
        .agg(
            F.min(F.format_string("%s (%s)", "column_name", "data_type")).alias(
                "refused_column"
            )
        )
    )
    checked = (
        datasets.transform(with_counts, sides)
        .transform(with_drift_verdict)
        .transform(
            schemas.with_schema_verdict,
            schemas.paired_columns(datasets, catalogs.columns),
        )
        .join(first_unsupported_columns, DATASET_KEY, "left")
        .transform(with_registration, catalogs.registry, catalogs.items)
        .transform(schemas.with_existence, catalogs.tables)
    )
    codes = _error_codes_by_precedence()
    results = F.array(
        *(
            F.struct(F.lit(name).alias("check_name"), code.alias("code"))
            for name, code in codes.items()
        )
    )
    findings = F.filter(results, lambda result: result.code.isNotNull())
    return checked.withColumns(
        {"findings": findings, "error": F.coalesce(*codes.values())}
    ).withColumn("message", _error_message(F.col("error")))


def explode_findings(check_results: DataFrame) -> DataFrame:
    """Return one row per failed check from `run_checks`, numbered from 1 within each dataset."""
    return check_results.select(
        *DATASET_KEY, F.posexplode("findings").alias("position", "finding")
    ).select(*DATASET_KEY, (F.col("position") + 1).alias("finding_no"), "finding.*")


def check_facts(check_results: DataFrame, sides: DataFrame) -> DataFrame:
    """Derive `different`, `row_count` and `xmin_num` for downstream steps from the `run_checks` results."""
    drift_results = materialize(
        check_results.select(
            *DATASET_KEY,
            "check_schema",
            "verdict",
            "source_count",
            "xmin_num",
            "error",
            "message",
        )
    )
    is_comparable = F.col("error").isNull() | F.col("error").isin(
        COMPARABLE_ERROR_CODES
    )
    return with_change_verdict(drift_results, sides, is_comparable).select(
        *DATASET_KEY,
        "error",
        (is_comparable & F.col("different")).alias("different"),
        F.col("source_count").alias("row_count"),
        "xmin_num",
        "message",
    )
