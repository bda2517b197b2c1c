"""Export datasets as CSV files for public download. Nothing is uploaded."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.fleet import DEFAULT_OPTIONS, Fleet, Options
from tablesync.model import DATASET_KEY
from tablesync.operators.counts import with_row_count
from tablesync.operators.exports import serialize_rows, parse_lines, plan_exports
from tablesync.storage.scratch import materialize


class IncompleteExportError(RuntimeError):
    """Raised when the exported row count does not match the published row count."""


def open_data_export(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Export the published rows of datasets flagged for open data to CSV, and return the rows read back from the files.

    Each dataset is written to separate files containing only its viewer table's columns. Once all row counts are
    verified, `open_data_files` is updated to point to each dataset's new directory instead of any earlier export.
    Flagged datasets with no columns or no rows are listed in `open_data_skipped`.
    """
    fleet = Fleet(spark, data_dir, options)
    published = fleet.published_rows()
    export_plan = materialize(
        plan_exports(
            fleet.work_list().filter("open_data"),
            fleet.read("column_catalog"),
            published,
        )
    )
    exports = export_plan.filter(F.isnull("problem"))

    export_dir = f"{fleet.output_dir}/open_data/{uuid4().hex}"
    serialize_rows(published, exports).write.partitionBy("dataset", "part").text(
        export_dir
    )
    exported_rows = parse_lines(
        spark.read.text(export_dir, recursiveFileLookup=True), exports
    )
    mismatch = (
        with_row_count(exports, exported_rows, "rows_read")
        .filter("rows_read != row_count")
        .first()
    )
    if mismatch:
        raise IncompleteExportError(
            f"{mismatch.dataset} has {mismatch.rows_read} rows instead of {mismatch.row_count}"
        )

    manifest = exports.select(
        *DATASET_KEY,
        F.concat(F.lit(f"{export_dir}/dataset="), "dataset").alias("folder"),
        "row_count",
    )
    if options.dataset:
        fleet.table("open_data_files").replace(
            fleet.datasets.select(*DATASET_KEY), manifest
        )
    else:
        fleet.save("open_data_files", manifest)
    fleet.save(
        "open_data_skipped",
        export_plan.filter(F.isnotnull("problem")).select(*DATASET_KEY, "problem"),
    )
    return exported_rows
