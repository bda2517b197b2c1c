"""Tests for the output and idempotency of the copy and merge jobs."""

from dataclasses import replace
from random import Random

import pyarrow.parquet as pq
import pytest
from tablesync.plans.table_pairs import TablePair, publish_table_pairs
from tablesync.storage.table import StoredTable
from tests.builders import values


def test_publishes_tables_of_any_schema_only_when_validation_passes(spark, tmp_path):
    queries_by_table = {
        "maps": (
            "SELECT map('a', 1, 'b', 2) m, 1 objectid",
            "SELECT 9L objectid, map('b', 2, 'a', 1) m",
        ),
        "edited": (
            "FROM VALUES ('x', 1), ('y', NULL) t(digest, `a.b`)",
            "SELECT 'x' digest, 1 `a.b` FROM range(2)",
        ),
        "retyped": ("SELECT 1 n FROM range(2)", "SELECT 1L n"),
        "doubled": ("FROM range(200)", "FROM range(100)"),
        "emptied": ("FROM range(0)", "FROM range(3)"),
        "new": ("FROM range(4)", None),
    }
    pairs = []
    for table_name, (source_sql, target_sql) in queries_by_table.items():
        pairs.append(
            TablePair(
                "parks",
                table_name,
                spark.sql(source_sql),
                StoredTable(spark, str(tmp_path / table_name)),
            )
        )
        if target_sql:
            pairs[-1].target.overwrite(spark.sql(target_sql))

    assert values(
        publish_table_pairs(spark, pairs),
        "table_name",
        "verdict",
        "diff_rows",
        "rows_after",
    ) == [
        ("doubled", "too_many", None, 100),
        ("edited", "equal", 1, 2),
        ("emptied", "empty_source", None, 3),
        ("maps", "equal", 0, 1),
        ("new", "first_run", None, 4),
        ("retyped", "schema_mismatch", None, 1),
    ]
