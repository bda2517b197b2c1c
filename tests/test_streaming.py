"""Tests that streams reach the same final state regardless of micro-batch boundaries and restarts."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tablesync.fleet import Fleet
from tablesync.jobs import JOBS
from tablesync.sql_files import get_statement
from tablesync.streaming import facts, rows
from tablesync.streaming.runner import Stream
from tests.builders import FleetBuilder, add_file, read_table, values
from tests.compare import assert_matches_sql

STREAMED_TABLES = {
    "stream_check_runs": "run_facts",
    "stream_tracker_upsert": "run_facts",
    "stream_drift_alerts": "run_facts",
    "stream_hourly_activity": "run_facts",
    "stream_source_lag": "source_rows",
    "stream_row_publication": "source_rows",
    "stream_unpublished_rows": "source_rows",
    "stream_edit_sessions": "source_rows",
}


def inject_failure_before_commit(monkeypatch) -> None:
    """Make streams fail after a micro-batch is written but before Spark commits it to the checkpoint."""
    original_drain = Stream.drain

    def drain_with_failure(stream, arriving, into, write_batch):
        def write_then_fail(batch_df, label):
            write_batch(batch_df, label)
            raise OSError("stopped on purpose")

        return original_drain(stream, arriving, into, write_then_fail)

    monkeypatch.setattr(Stream, "drain", drain_with_failure)


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_matches_reference_sql_after_batch_replay(
    spark, odd_fleet, tmp_path, options, monkeypatch, name, table
):
    for path in Path(odd_fleet).iterdir():
        if path.stem != table:
            (tmp_path / path.name).symlink_to(path)
    input_rows = read_table(odd_fleet, table)
    data_dir = str(tmp_path)
    Random(9).shuffle(input_rows)

    add_file(tmp_path, table, input_rows[0::3])
    JOBS[name](spark, data_dir, options)
    add_file(tmp_path, table, input_rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        inject_failure_before_commit(patch)
        JOBS[name](spark, data_dir, options)
    add_file(tmp_path, table, input_rows[2::3])
    assert_matches_sql(
        JOBS[name](spark, data_dir, options), data_dir, get_statement(name)
    )


def test_late_invalid_value_retracts_run_and_tracker_entry(spark, tmp_path, options):
    builder = FleetBuilder().run(
        "trees", "r1", "2024-11-01", TABLE_DIFFERENT="true", XMIN="7", ROW_COUNT="3"
    )
    data_dir = builder.write(tmp_path)
    jobs = (facts.stream_check_runs, facts.stream_tracker_upsert)
    assert [job(spark, data_dir, options).count() for job in jobs] == [1, 1]

    add_file(
        tmp_path,
        "run_facts",
        FleetBuilder()
        .run("trees", "r1", "2024-11-09", XMIN="None")
        .tables["run_facts"],
    )
    assert [job(spark, data_dir, options).count() for job in jobs] == [0, 0]
    incomplete_df = (
        Fleet(spark, data_dir, options)
        .table("stream_check_runs/incomplete_runs")
        .read()
    )
    assert values(incomplete_df, "run_id", "xmin_num", "row_count") == [("r1", None, 3)]


def test_stream_starts_with_empty_source_and_quarantines_keyless_rows_once(
    spark, tmp_path, options
):
    (tmp_path / "source_rows.parquet").mkdir()
    assert rows.stream_row_publication(spark, str(tmp_path), options).isEmpty()

    data_dir = (
        FleetBuilder()
        .rows("source_rows", "trees", [1, {"notes": "no key"}])
        .write(tmp_path)
    )
    for _ in range(2):
        assert values(
            rows.stream_row_publication(spark, data_dir, options), "record_id"
        ) == [(1,)]
    keyless_df = (
        Fleet(spark, data_dir, options)
        .table("stream_row_publication/keyless_rows")
        .read()
    )
    assert values(keyless_df, "notes") == [("no key",)]
