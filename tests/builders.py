"""Builders for small test input tables. All generated data is synthetic."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Self
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import yaml
from pyspark.sql import DataFrame

from tablesync.sources.warehouse import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(14,2)": pa.decimal128(14, 2),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def add_file(data_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to a table in `data_dir`. Omitted columns default to null."""
    columns = (column.split(" ") for column in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), path / f"{uuid4().hex}.parquet"
    )


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def rows_of(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, regardless of the system time zone."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples."""
    return [
        tuple(row.values()) for row in rows_of(df.select(*columns).orderBy(*columns))
    ]


class FleetBuilder:
    """Accumulates rows for the input tables. Tables with no rows are written empty."""

    def __init__(self):
        self.tables: dict[str, list[dict]] = defaultdict(list)

    def add(self, table: str, **row: object) -> Self:
        self.tables[table].append(row)
        return self

    def config(self, name: str, owner: str = "parks", **settings: object) -> Self:
        """Add the config of an enabled, shared dataset."""
        body = {
            "account_name": owner,
            "status": "enabled",
            "share_privileges": "enterprise",
            **settings,
        }
        return self.add(
            "config_files",
            file_path=f"{owner}/{name}.yml",
            body=yaml.safe_dump(body, sort_keys=False),
        )

    def database_table(self, schema: str, name: str, **column_types: str) -> Self:
        self.add("table_catalog", schemaname=schema, tablename=name, tableowner=schema)
        for position, (column, data_type) in enumerate(
            {"record_id": "integer", **column_types}.items()
        ):
            column_metadata = {
                "table_schema": schema,
                "table_name": name,
                "ordinal_position": position,
            }
            self.add(
                "column_catalog",
                column_name=column,
                data_type=data_type,
                **column_metadata,
            )
        return self

    def rows(
        self, table: str, name: str, rows: Iterable[dict | int], owner: str = "parks"
    ) -> Self:
        """Add source or viewer rows. An integer is shorthand for a row with only that `record_id`."""
        for row in rows:
            content = row if isinstance(row, dict) else {"record_id": row}
            self.add(
                table,
                **{"table_owner": owner, "table_name": name, "xmin": 100, **content},
            )
        return self

    def dataset(
        self,
        name: str,
        source: Sequence,
        viewer: Sequence,
        owner: str = "parks",
        **settings,
    ) -> Self:
        """Add a dataset with source and viewer tables that have the same columns."""
        self.config(name, owner, **settings).database_table(owner, name).database_table(
            f"viewer_{owner}", name
        )
        return self.rows("source_rows", name, source, owner).rows(
            "viewer_rows", name, viewer, owner
        )

    def run(
        self,
        name: str,
        run_id: str,
        at: str,
        owner: str = "parks",
        tries: int = 1,
        **facts,
    ) -> Self:
        """Add one `run_facts` row per fact keyword argument, such as `XMIN="7"`."""
        for fact_type, value in facts.items():
            key = f"{owner.lower()}_{name.lower()}__{run_id}_{fact_type}"
            run = {
                "table_owner": owner,
                "table_name": name,
                "run_id": run_id,
                "try_number": tries,
            }
            self.add(
                "run_facts", **run, fact_key=key, fact_value=value, pushed_at=utc(at)
            )
        return self

    def portal_item(self, item_id: str, **columns: object) -> Self:
        defaults = {
            "item_type": "Feature Service",
            "item_owner": "maps",
            "item_access": "org",
        }
        return self.add(
            "portal_items",
            **{
                "item_id": item_id,
                "created_at": utc("2022-01-01"),
                **defaults,
                **columns,
            },
        )

    def write(self, data_dir: Path, without: Sequence[str] = ()) -> str:
        for table in SCHEMAS.keys() - without:
            add_file(data_dir, table, self.tables[table])
        return str(data_dir)
