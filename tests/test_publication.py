"""Tests for publication runs: stored outputs, resumption and isolation between runs."""

from dataclasses import replace
from datetime import timedelta

import pytest
from tablesync.fleet import Fleet, Options
from tablesync.model import DEFAULT_NOW as NOW
from tablesync.plans.checks import prepublish_checks
from tablesync.plans.configs import dataset_settings
from tablesync.plans.tracking import tracker_upsert
from tests.builders import FleetBuilder, add_file, values

TOMORROW = NOW + timedelta(days=1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write a fleet with one dataset per run outcome and return its directory."""
    builder = (
        FleetBuilder()
        .dataset("changed", [1, 2, 3], [1, 2], upload_to_ago=True)
        .dataset("same", [1], [1])
        .dataset("doubled", list(range(60)) * 2, range(60))
        .dataset("bare", [1, 2], [1], skip_optional_tasks=True)
        .dataset("unlisted", [1, 2], [1], upload_to_ago=True)
        .config("private", share_privileges=None)
        .database_table("parks", "private")
        .rows("source_rows", "private", [1])
        .portal_item("item1", service_name="changed", metadata_xml="<metadata/>")
    )
    return builder.write(tmp_path_factory.mktemp("fleet"))


def get_published_ids(fleet: Fleet, table_name: str) -> list[int]:
    published_rows = values(fleet.published_rows(), "table_name", "record_id")
    return [record_id for name, record_id in published_rows if name == table_name]


def load(folder, name: str, record_ids: range) -> None:
    add_file(
        folder,
        "source_rows",
        FleetBuilder().rows("source_rows", name, record_ids).tables["source_rows"],
    )


def test_single_dataset_run_does_not_overwrite_fleet_results(spark, data_dir, options):
    for dataset in (None, ("parks", "same")):
        dataset_settings(spark, data_dir, replace(options, dataset=dataset))
    assert Fleet(spark, data_dir, options).table("work_list").read().count() == 6


def test_checks_report_failure_reason_and_retry_overwrites_only_its_own_facts(
    spark, tmp_path
):
    builder = FleetBuilder().config(
        "wide", share_privileges=None, force_viewer_registered=True
    )
    data_dir = (
        builder.database_table("parks", "wide", total="bigint")
        .rows("source_rows", "wide", [1])
        .write(tmp_path)
    )
    first, second = (
        Options(output_dir=str(tmp_path / "out"), run_id=run_id)
        for run_id in ("run:1", "run+1")
    )
    for options in (first, second, replace(second, gdb_version="10.10.0 planned")):
        prepublish_checks(spark, data_dir, options)

    def read_rows(options: Options, table_name: str, *columns: str) -> list[tuple]:
        return values(
            Fleet(spark, data_dir, options).run_table(table_name).read(), *columns
        )

    assert read_rows(
        first, "check_facts", "run_id", "error", "row_count", "xmin_num"
    ) == [("run:1", "bad_type", 1, 100)]
    assert read_rows(second, "check_facts", "run_id", "error") == [("run+1", None)]
    assert "total (bigint)" in read_rows(first, "failed_checks", "message")[0][0]
