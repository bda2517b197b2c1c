"""Tests that CSV exports are lossless and that a dataset's latest export supersedes earlier ones."""

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path

from tablesync.fleet import Fleet
from tablesync.model import ATTRIBUTE_COLUMNS
from tablesync.operators import exports
from tablesync.plans.open_data import open_data_export
from tablesync.sql_files import get_statement
from tests.builders import FleetBuilder, utc, values
from tests.compare import assert_matches_sql

# Synthetic strings that CSV writers often corrupt.
EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    '"',
    '","',
    "a\r\nb\rc\n",
    r"\N",
    r"\\n",
    "\\",
    "notes",
    "\0 😀",
    '"\\' * 20_000,
]

EDGE_CASE_ROWS = [
    *(
        {"address": text, "notes": text, "keywords": [text, None, ""]}
        for text in EDGE_CASE_STRINGS
    ),
    *(
        {"reading": number, "keywords": []}
        for number in (float("nan"), float("-inf"), 5e-324, 0.1 + 0.2)
    ),
    {
        "edited_at": utc("2024-11-03T05:59:59.000001"),
        "opened_on": date(1900, 1, 1),
        "shape": b"\0\xff",
    },
    {
        "record_id": -(2**63),
        "amount": Decimal("-0.10"),
        "is_active": False,
        "shape": b"",
    },
    *[{}] * 2,
]


def build_flagged_fleet(rows: list[dict]) -> FleetBuilder:
    builder = (
        FleetBuilder()
        .dataset("private", [], rows)
        .dataset("ids", [], rows, opendata_s3_upload=True)
    )
    builder.dataset("unfilled", [], [], opendata_s3_upload=True).config(
        "unlisted", opendata_s3_upload="yes"
    )
    builder.config("wide ü%", opendata_s3_upload=1).rows("viewer_rows", "wide ü%", rows)
    return builder.database_table(
        "viewer_parks", "wide ü%", **dict.fromkeys(reversed(ATTRIBUTE_COLUMNS), "text")
    )


def test_export_preserves_values_and_writes_header_per_file(
    spark, tmp_path, options, as_if_large, monkeypatch
):
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 7)
    open_data_export(
        spark,
        build_flagged_fleet([{"record_id": 1}]).write(tmp_path / "earlier"),
        options,
    )
    data_dir = build_flagged_fleet(EDGE_CASE_ROWS).write(tmp_path / "later")
    assert_matches_sql(
        open_data_export(spark, data_dir, options),
        data_dir,
        get_statement("open_data_export"),
    )

    fleet = Fleet(spark, data_dir, options)
    skipped = values(fleet.table("open_data_skipped").read(), "table_name", "problem")
    assert skipped == [("unfilled", "no_rows"), ("unlisted", "no_columns")]
    export_dirs = dict(
        values(fleet.table("open_data_files").read(), "table_name", "folder")
    )
    csv.field_size_limit(1_000_000)
    for name, columns in {
        "ids": ["record_id"],
        "wide ü%": ["record_id", *reversed(ATTRIBUTE_COLUMNS)],
    }.items():
        file_contents = [
            path.read_text("utf-8")
            for path in Path(export_dirs[name]).glob("part=*/part-*")
        ]
        parsed_files = [
            list(csv.reader(text.split("\n")[:-1])) for text in file_contents
        ]
        assert [rows[0] for rows in parsed_files] == [columns] * 3
        assert [len(row) for rows in parsed_files for row in rows[1:]] == [
            len(columns)
        ] * len(EDGE_CASE_ROWS)
