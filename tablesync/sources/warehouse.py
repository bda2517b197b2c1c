"""Input tables, each stored as a file or directory at `<folder>/<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.model import CONTENT_TYPES

_DATASET_KEY_DDL = "table_owner string, table_name string"
_CONTENT_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in CONTENT_TYPES.items()
)
_ROW_DDL = f"{_DATASET_KEY_DDL}, xmin bigint, objectid bigint, gdb_geomattr_data binary, {_CONTENT_DDL}"

SCHEMAS = {
    "config_files": "file_path string, body string",
    "source_rows": _ROW_DDL,
    "viewer_rows": _ROW_DDL,
    "table_catalog": "schemaname string, tablename string, tableowner string",
    "column_catalog": (
        "table_schema string, table_name string, column_name string, ordinal_position int, data_type string"
    ),
    "table_grants": (
        "grantor string, grantee string, table_schema string, table_name string, privilege_type string, "
        "is_grantable string"
    ),
    "geo_registry": "registration_id bigint, table_schema string, table_name string, rowid_column string",
    "geo_items": "objectid bigint, item_name string, definition string",
    "run_facts": f"{_DATASET_KEY_DDL}, run_id string, try_number int, fact_key string, fact_value string, pushed_at timestamp",
    "change_tracker": (
        f"{_DATASET_KEY_DDL}, xmin_num bigint, status string, row_count bigint, recorded timestamp, "
        "data_last_updated timestamp"
    ),
    "catalog_records": (
        "catalog_id string, record_name string, dataset string, summary string, dataset_department string, "
        "dataset_contact_text string, description string, development_process string, source_path string, "
        "data_last_updated string"
    ),
    "portal_items": (
        "item_id string, title string, item_type string, item_owner string, service_name string, "
        "item_access string, created_at timestamp, metadata_xml string"
    ),
}

# Split larger backlogs into multiple micro-batches to limit reprocessing after an interruption.
BYTES_PER_BATCH = 256 * 1024**3

SOURCE_FILE_COLUMN = "_source_file"


def source_file() -> Column:
    """Identify a row's source file by path, size and modification time, so a rewritten file gets a new ID."""
    modified_micros = F.unix_micros("_metadata.file_modification_time")
    return F.concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", modified_micros
    ).alias(SOURCE_FILE_COLUMN)


class Warehouse:
    """Reads input tables with explicit schemas to avoid a schema inference job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def schema(self, name: str) -> StructType:
        return StructType.fromDDL(SCHEMAS[name])

    def read(self, name: str) -> DataFrame:
        """Read a table. Its files are listed once, so all steps of a job see the same rows."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self._opened[name]

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", BYTES_PER_BATCH
        )
        # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
