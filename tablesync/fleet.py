"""Shared job context: the input tables, the output directory, and the run options."""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync import __version__
from tablesync.distributed.filters import bloom_semi_join
from tablesync.functions.content import content_digest, multiset_digest
from tablesync.model import DEFAULT_GDB_VERSION, DEFAULT_NOW, manual_run_id
from tablesync.operators.checks import Catalogs
from tablesync.operators.configs import table_name_from_path, parse_configs, work_list
from tablesync.operators.sides import union_sides
from tablesync.session import run_concurrently
from tablesync.sources.config_folder import read_config_folder
from tablesync.sources.warehouse import SOURCE_FILE_COLUMN, Warehouse, source_file
from tablesync.storage import paths
from tablesync.storage.scratch import materialize, scratch_folder
from tablesync.storage.table import StoredTable


class UnknownDatasetError(LookupError):
    """Raised when the requested dataset has no enabled config."""


@dataclass(frozen=True)
class Options:
    """Options shared by all jobs.

    Attributes:
        output_dir: Directory for the published store, the tracker and all other output tables. Jobs that
            share it build on each other's results. If unset, a job starts from the input tables
            and writes to a new directory under `spark.checkpoint.dir`.
        config_dir: Directory of config files to read instead of the `config_files` table.
        now: Reference timestamp for all recorded times and time calculations in the run.
        run_id: ID under which the run's facts are saved. Derived from `now` by default.
        gdb_version: Version number or version description reported by the geodatabase.
        dataset: Owner and table name. Restricts the work list and a batch job's rows to that dataset.
        use_index_fields: Sort every full copy by its dataset's index fields, at the cost of a shuffle.
        stamp_catalog: Also stamp the catalog records of changed datasets during a publication run.
        dry_run: Prepare the stamps for external catalogs without writing to their outboxes.
        retries: Maximum number of retries for a failed step of a publication run.
    """

    output_dir: str | None = None
    config_dir: str | None = None
    now: datetime = DEFAULT_NOW
    run_id: str | None = None
    gdb_version: str = DEFAULT_GDB_VERSION
    dataset: tuple[str, str] | None = None
    use_index_fields: bool = False
    stamp_catalog: bool = False
    dry_run: bool = False
    retries: int = 1


DEFAULT_OPTIONS = Options()


def _config_fingerprint(files_df: DataFrame) -> str:
    """Fingerprint the config files by path and content, plus the package version that parses them."""
    digest = files_df.agg(
        F.hex(multiset_digest(content_digest(files_df.schema, files_df.columns)))
    ).first()[0]
    return f"{__version__} {digest}"


class Fleet:
    """Job context that provides access to the datasets' configs, input tables and output tables."""

    def __init__(
        self, spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
    ):
        self.spark = spark
        self.warehouse = Warehouse(spark, str(data_dir).rstrip("/"))
        self.options = options
        self.run_id = options.run_id or manual_run_id(options.now)
        self._pinned_files: DataFrame | None = None

    def with_options(self, **overrides: object) -> "Fleet":
        """Return a context for the same run and output with the given option overrides. Inputs are re-read."""
        return self._reopened(
            replace(
                self.options,
                output_dir=self.output_dir,
                run_id=self.run_id,
                **overrides,
            )
        )

    def pinned_to(self, files_df: DataFrame) -> "Fleet":
        """Return a context for the same run with source rows restricted to the given `source_files`."""
        pinned_fleet = self.with_options()
        pinned_fleet._pinned_files = files_df
        return pinned_fleet

    def read(self, name: str) -> DataFrame:
        """Read an input table."""
        return self.warehouse.read(name)

    def configs(self) -> DataFrame:
        """Parse the config files, filtering by table name if a single dataset is selected."""
        files = self._config_files()
        dataset = self.options.dataset
        return parse_configs(
            files.filter(table_name_from_path(F.col("file_path")) == dataset[1])
            if dataset
            else files
        )

    def work_list(self, configs_df: DataFrame | None = None) -> DataFrame:
        """Return the settings of the datasets to process, unmaterialized, for a plan that reads them once.

        Reuses the saved `work_list` table if its fingerprint matches the current config files.
        """
        datasets_df = self.narrowed(
            self._present_work_list() if configs_df is None else work_list(configs_df)
        )
        if self.options.dataset and datasets_df.isEmpty():
            raise UnknownDatasetError(
                "No enabled config names the dataset " + ".".join(self.options.dataset)
            )
        return datasets_df

    def save_work_list(self) -> DataFrame:
        """Write `work_list`, labeled with the config fingerprint if later jobs can reuse it."""
        if self.options.dataset or not self.options.output_dir:
            return self.save("work_list", self.work_list())
        # Snapshot the files so the fingerprint and the work list stay consistent under concurrent edits.
        files_df = materialize(self._config_files())
        return self.save(
            "work_list",
            work_list(parse_configs(files_df)),
            _config_fingerprint(files_df),
        )

    @cached_property
    def datasets(self) -> DataFrame:
        """The materialized work list, for repeated reads or lookups."""
        return materialize(self.work_list())

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Filter rows to `options.dataset`, if set."""
        return df.filter(self._in_scope()) if self.options.dataset else df

    def catalogs(self) -> Catalogs:
        return Catalogs(
            *map(
                self.read,
                ["table_catalog", "column_catalog", "geo_registry", "geo_items"],
            )
        )

    def source_rows(self) -> DataFrame:
        return self.narrowed(self._in_pinned_files(self.read("source_rows")))

    def source_files(self) -> DataFrame:
        """List the files containing source rows, each as a `source_file`: path, size and modification time."""
        return self.narrowed(self.read("source_rows")).select(source_file()).distinct()

    def published_rows(self) -> DataFrame:
        """Read the published store, falling back to `viewer_rows` if nothing has been published to the output yet."""
        store = self.table("published")
        return (
            store.read(where=self._in_scope())
            if store.exists()
            else self.narrowed(self.read("viewer_rows"))
        )

    def tracker_rows(self) -> DataFrame:
        """Read the stored tracker, falling back to `change_tracker` if the output has none yet."""
        tracker = self.table("tracker")
        return tracker.read() if tracker.exists() else self.read("change_tracker")

    def logged_facts(self) -> DataFrame:
        """Read `run_facts` plus any facts that checks have saved to the output."""
        fact_log = self.table("fact_log")
        return fact_log.read() if fact_log.exists() else self.read("run_facts")

    def sides(self) -> DataFrame:
        """Union the source rows and the published rows."""
        return union_sides(self.source_rows(), self.published_rows())

    @cached_property
    def output_dir(self) -> str:
        return (self.options.output_dir or scratch_folder(self.spark, "output")).rstrip(
            "/"
        )

    @cached_property
    def run_folder(self) -> str:
        """The run's subdirectory of the output. Single-dataset runs may share a run ID, so it includes the dataset."""
        return f"runs/{paths.folder_name(self.run_id, *self._scope())}"

    def table(self, name: str, starting_from: str | None = None) -> StoredTable:
        """Open an output table. A new table can be initialized from an input table without copying data."""
        table = StoredTable(self.spark, f"{self.output_dir}/{name}")
        if starting_from:
            table.start_from(
                self.warehouse.path(starting_from), self.warehouse.schema(starting_from)
            )
        return table

    def run_table(self, name: str) -> StoredTable:
        """Open a table scoped to this run."""
        return self.table(f"{self.run_folder}/{name}")

    @cached_property
    def published(self) -> StoredTable:
        """The published store, opened for writing."""
        return self.table("published", starting_from="viewer_rows")

    @cached_property
    def tracker(self) -> StoredTable:
        """The change tracker, opened for writing."""
        return self.table("tracker", starting_from="change_tracker")

    @cached_property
    def fact_log(self) -> StoredTable:
        """The log of check facts, opened for writing. The `run_facts` input table is optional for checks."""
        has_history = paths.exists(self.spark, self.warehouse.path("run_facts"))
        return self.table(
            "fact_log", starting_from="run_facts" if has_history else None
        )

    def save(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite a result table and return the written rows."""
        return self._result_table(name).overwrite(df, label)

    def save_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Save independent tables concurrently."""
        writes = [
            partial(self._result_table(name).overwrite, df)
            for name, df in tables.items()
        ]
        return run_concurrently(self.spark, *writes)

    def _config_files(self) -> DataFrame:
        config_dir = self.options.config_dir
        return (
            read_config_folder(self.spark, config_dir)
            if config_dir
            else self.read("config_files")
        )

    def _present_work_list(self) -> DataFrame:
        table = self.table("work_list")
        version = table.version()
        if version and table.label(version) == _config_fingerprint(
            self._config_files()
        ):
            return table.read(version)
        return work_list(self.configs())

    def _reopened(self, options: Options) -> "Fleet":
        return Fleet(self.spark, self.warehouse.folder, options)

    def _scope(self) -> tuple:
        """Return the key that distinguishes this run from others with the same run ID."""
        return self.options.dataset or ()

    def _in_pinned_files(self, source_df: DataFrame) -> DataFrame:
        if self._pinned_files is None:
            return source_df
        with_file_df = source_df.select("*", source_file())
        return bloom_semi_join(
            with_file_df, self._pinned_files, [SOURCE_FILE_COLUMN]
        ).drop(SOURCE_FILE_COLUMN)

    def _result_table(self, name: str) -> StoredTable:
        """Open a result table. Single-dataset results are run-scoped to avoid overwriting those for all datasets."""
        return self.run_table(name) if self.options.dataset else self.table(name)

    def _in_scope(self) -> Column | None:
        if not self.options.dataset:
            return None
        owner, table = self.options.dataset
        return (F.col("table_owner") == owner) & (F.col("table_name") == table)
