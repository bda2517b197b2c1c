"""Definitions shared by all jobs: keys, content columns and run defaults."""

from datetime import UTC, datetime

# A dataset is a department's source table together with its published copy.
DATASET_KEY = ["table_owner", "table_name"]
RECORD_KEY = [*DATASET_KEY, "record_id"]
RUN_KEY = [*DATASET_KEY, "run_id"]

# Identifies a table in the database catalogues.
TABLE = ["table_schema", "table_name"]

# Content columns, in table order. Two rows are considered equal if these columns match.
CONTENT_TYPES = {
    "record_id": "bigint",
    "address": "string",
    "category": "string",
    "status": "string",
    "amount": "decimal(14,2)",
    "reading": "double",
    "is_active": "boolean",
    "opened_on": "date",
    "edited_at": "timestamp",
    "attrs": "string",
    "keywords": "array<string>",
    "notes": "string",
    "shape": "binary",
}
CONTENT_COLUMNS = list(CONTENT_TYPES)
ATTRIBUTE_COLUMNS = [name for name in CONTENT_COLUMNS if name != "record_id"]

# The geodatabase regenerates these columns in every table, so they are excluded from comparisons.
ROWID_COLUMN = "objectid"
SYSTEM_COLUMNS = [ROWID_COLUMN, "gdb_geomattr_data"]
GEOMETRY_COLUMN = "shape"

DATABASE_NAME = "hub"
VIEWER_PREFIX = "viewer_"

# Jobs take the time as an argument instead of reading the system clock, so that runs are reproducible.
# These defaults apply when the caller passes no value. The CLI passes the current time.
DEFAULT_NOW = datetime(2024, 11, 11, 12, tzinfo=UTC)
DEFAULT_GDB_VERSION = "10.9.0.2.8"


def manual_run_id(now: datetime) -> str:
    """Return the run id for a manually triggered run."""
    return f"manual__{now.astimezone(UTC).isoformat()}"
