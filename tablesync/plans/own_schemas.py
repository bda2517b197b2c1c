"""End-to-end publication for tables that each have their own schema, discovered at runtime.

The checks only need each row's dataset key, version and content digest. These are schema-independent, so the
tables use the same `PublicationRun` as the fleet's rows and only the copy step differs.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.fleet import DEFAULT_OPTIONS, Fleet, Options
from tablesync.functions.content import content_digest
from tablesync.functions.text import quoted_col
from tablesync.model import SYSTEM_COLUMNS, DATASET_KEY
from tablesync.operators.checks import Catalogs
from tablesync.plans.publication import RUN_REPORT, PublicationRun
from tablesync.plans.table_pairs import TABLES_PER_PLAN
from tablesync.session import run_concurrently
from tablesync.sources.warehouse import source_file
from tablesync.storage.paths import folder_name
from tablesync.storage.scratch import materialize_all
from tablesync.storage.table import StoredTable


@dataclass(frozen=True)
class SourceTable:
    """A dataset's Parquet source at `path`, with a numeric `version_column` that increases on every write."""

    table_owner: str
    table_name: str
    path: str
    version_column: str

    @property
    def dataset(self) -> tuple[str, str]:
        return self.table_owner, self.table_name


class TableFleet(Fleet):
    """A fleet of separate source `tables`, each published to its own stored table."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: Sequence[SourceTable],
        options: Options = DEFAULT_OPTIONS,
    ):
        super().__init__(spark, data_dir, options)
        self.tables = tables

    def copy_of(self, table: SourceTable) -> StoredTable:
        return self.table(f"published_tables/{folder_name(*table.dataset)}")

    def rows_of(self, table: SourceTable) -> DataFrame:
        return self._in_pinned_files(self._scans[table])

    def work_list(self, configs: DataFrame | None = None) -> DataFrame:
        dataset_keys = self._listed(
            [table.dataset for table in self.tables], DATASET_KEY
        )
        return super().work_list(configs).join(dataset_keys, DATASET_KEY, "semi")

    def catalogs(self) -> Catalogs:
        """Return the catalogs, deriving column names and types from the table schemas."""
        fields = [
            (*table.dataset, in_source, name, data_type)
            for table in self.tables
            for in_source, df in (
                (True, self._scans[table]),
                (False, self._published(table)),
            )
            for name, data_type in df.dtypes
        ]
        schema = F.when(F.col("in_source"), F.col("table_owner")).otherwise(
            F.col("viewer_schema")
        )
        column_catalog = (
            self._listed(
                fields, [*DATASET_KEY, "in_source", "column_name", "data_type"]
            )
            .join(self.run_table("work_list").read(), DATASET_KEY)
            .select(
                schema.alias("table_schema"), "table_name", "column_name", "data_type"
            )
        )
        return Catalogs(
            self.read("table_catalog"),
            column_catalog,
            self.read("geo_registry"),
            self.read("geo_items"),
        )

    def source_rows(self) -> DataFrame:
        return _union_all(
            _to_fleet_rows(table, self.rows_of(table), quoted_col(table.version_column))
            for table in self.tables
        )

    def source_files(self) -> DataFrame:
        return _union_all(
            scan.select(source_file()) for scan in self._scans.values()
        ).distinct()

    def published_rows(self) -> DataFrame:
        return _union_all(
            _to_fleet_rows(table, self._published(table), F.lit(None))
            for table in self.tables
        )

    @cached_property
    def _scans(self) -> dict[SourceTable, DataFrame]:
        scans = run_concurrently(
            self.spark,
            *(partial(self.spark.read.parquet, table.path) for table in self.tables),
        )
        return dict(zip(self.tables, scans, strict=True))

    def _published(self, table: SourceTable) -> DataFrame:
        """Read a table's published copy, or return an empty DataFrame if it does not exist yet."""
        published_table = self.copy_of(table)
        return (
            published_table.read()
            if published_table.exists()
            else self._scans[table].filter(F.lit(False))
        )

    def _listed(self, rows: list[tuple], columns: list[str]) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table(list(map(list, zip(*rows, strict=True))), columns)
        )

    def _reopened(self, options: Options) -> Fleet:
        return TableFleet(self.spark, self.warehouse.folder, self.tables, options)

    def _scope(self) -> tuple:
        return (*super()._scope(), *(table.dataset for table in self.tables))


class TableRun(PublicationRun):
    """A run over a `TableFleet`. Each passing table atomically overwrites its published copy, with all columns."""

    def _copy(self) -> None:
        fleet = self._checked_fleet()
        label = self.fleet.run_folder
        passed_keys = set(
            map(tuple, self._passed().select(*DATASET_KEY).take(len(fleet.tables)))
        )

        def copy_table(table: SourceTable) -> None:
            if table.dataset in passed_keys and not fleet.copy_of(table).has_applied(
                label
            ):
                fleet.copy_of(table).overwrite(fleet.rows_of(table), label)

        run_concurrently(
            fleet.spark, *(partial(copy_table, table) for table in fleet.tables)
        )


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[SourceTable],
    options: Options = DEFAULT_OPTIONS,
    tables_per_plan: int = TABLES_PER_PLAN,
) -> DataFrame:
    """Check, copy, plan privileges for, stamp and track `tables`, returning the same report as `publication_run`.

    `data_dir` contains their configs and all catalogs except the column catalog. Tables are processed in batches
    to keep query plan size bounded. To resume, call again with the same tables and run ID.
    """
    options = Fleet(spark, data_dir, options).with_options().options
    batches = batched(sorted(tables, key=lambda table: table.dataset), tables_per_plan)
    runs = (TableRun(TableFleet(spark, data_dir, batch, options)) for batch in batches)
    return materialize_all(run.execute().select(*RUN_REPORT) for run in runs)


def _to_fleet_rows(table: SourceTable, df: DataFrame, version: Column) -> DataFrame:
    return df.select(
        F.lit(table.table_owner).alias("table_owner"),
        F.lit(table.table_name).alias("table_name"),
        version.try_cast("bigint").alias("xmin"),
        content_digest(df.schema, sorted(set(df.columns) - set(SYSTEM_COLUMNS))).alias(
            "digest"
        ),
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
