"""End-to-end test of publishing tables with per-table schemas."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from tablesync.model import DEFAULT_NOW as NOW
from tablesync.plans.own_schemas import SourceTable, TableFleet, publish_tables
from tests.builders import FleetBuilder, values

SAMPLE_DATE = date(2024, 5, 1)

# Table name -> (source columns, column overrides for the published copy or None if unpublished).
TABLE_CASES = {
    "doubled": ({"version": [1] * 120}, {"version": [1] * 60}),
    "edited": (
        {"version": [4, 9], "day": [SAMPLE_DATE, None], "a.b": [[1], []]},
        {"a.b": [[1], [2]], "day": [SAMPLE_DATE] * 2},
    ),
    "flagged": ({"version": [1], "is_open": [True]}, None),
    "new": ({"version": [3], "table_name": ["a column of its own"]}, None),
    "same": (
        {"version": [1, 2], "objectid": [1, 2]},
        {"objectid": [8, 7], "version": [2, 1]},
    ),
}


def test_publish_validates_copies_grants_and_tracks_with_per_table_schemas(
    spark, tmp_path, options
):
    builder, tables = FleetBuilder(), {}
    for name in TABLE_CASES:
        builder.dataset(name, [], [], force_viewer_registered=name == "flagged")
        tables[name] = SourceTable(
            "parks", name, str(tmp_path / f"{name}.parquet"), "version"
        )
    data_dir = builder.write(
        tmp_path / "data", without=["source_rows", "viewer_rows", "column_catalog"]
    )
    first_batch = TableFleet(spark, data_dir, list(tables.values())[:3], options)
    for name, (source, published) in TABLE_CASES.items():
        pq.write_table(pa.table(source), tables[name].path)
        if published:
            first_batch.copy_of(tables[name]).overwrite(
                spark.createDataFrame(pa.table({**source, **published}))
            )

    result = publish_tables(
        spark, data_dir, tables.values(), options, tables_per_plan=3
    )
    assert values(result, "table_name", "state", "error", "published_rows") == [
        ("doubled", "failed_checks", "too_many", 60),
        ("edited", "finished", None, 2),
        ("flagged", "failed_checks", "bad_type", 0),
        ("new", "finished", None, 1),
        ("same", "finished", None, 2),
    ]
    assert values(first_batch.copy_of(tables["edited"]).read(), "version", "day") == [
        (4, SAMPLE_DATE),
        (9, None),
    ]
    assert values(first_batch.run_table("check_facts").read(), "row_count") == [
        (1,),
        (2,),
        (120,),
    ]
    assert set(
        values(first_batch.run_table("privilege_statements").read(), "table_name")
    ) == {("edited",)}
    assert values(
        first_batch.tracker_rows(), "table_name", "xmin_num", "data_last_updated"
    ) == [
        ("edited", 9, NOW),
        ("new", 3, NOW),
        ("same", 2, None),
    ]
