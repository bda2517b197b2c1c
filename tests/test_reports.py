"""Tests for reports, using inputs small enough to verify by hand."""

from datetime import date

from tablesync.plans import tracking
from tests.builders import FleetBuilder, utc, values


def build_run_facts(row_count: int = 10, different: bool = False) -> dict[str, str]:
    return {
        "TABLE_DIFFERENT": str(different).lower(),
        "XMIN": "7",
        "ROW_COUNT": str(row_count),
    }


def build_fleet_with_grants(
    *grants: tuple[str, str], **settings: object
) -> FleetBuilder:
    builder = FleetBuilder().dataset("trees", [1], [1, 1], **settings)
    fields = {
        "table_schema": "viewer_parks",
        "table_name": "trees",
        "privilege_type": "SELECT",
        "is_grantable": "YES",
    }
    for grantor, grantee in grants:
        builder.add("table_grants", grantor=grantor, grantee=grantee, **fields)
    return builder


def test_pending_runs_flags_untracked_change_followed_by_a_later_run(spark, tmp_path):
    builder = FleetBuilder().add(
        "change_tracker",
        table_owner="parks",
        table_name="trees",
        recorded=utc("2024-11-02"),
    )
    builder.run("trees", "tracked", "2024-11-01", **build_run_facts()).run(
        "trees", "change", "2024-11-03", **build_run_facts(10, True)
    )
    result = tracking.pending_runs(
        spark, builder.run("trees", "stopped", "2024-11-04", XMIN="8").write(tmp_path)
    )
    assert values(result, *result.columns[2:]) == [
        (2, utc("2024-11-03"), "stopped", "checks", True)
    ]


def test_retry_audit_reports_incomplete_attempt_and_changed_fact(spark, tmp_path):
    builder = FleetBuilder().run("trees", "smooth", "2024-11-01", **build_run_facts())
    builder.run("trees", "retried", "2024-11-02", ROW_COUNT="9")
    builder.run("trees", "retried", "2024-11-03", tries=2, **build_run_facts())
    result = tracking.retry_audit(spark, builder.write(tmp_path))
    assert values(result, *result.columns[2:7]) == [
        ("retried", 2, True, 1, ["ROW_COUNT"])
    ]


def test_daily_fleet_size_forward_fills_days_without_a_run(spark, tmp_path):
    builder = FleetBuilder().run("trees", "a", "2024-11-08T01:00", **build_run_facts(5))
    builder.run("trees", "b", "2024-11-08T23:00", **build_run_facts(10)).run(
        "ponds", "c", "2024-11-10", **build_run_facts(3)
    )
    result = tracking.daily_fleet_size(spark, builder.write(tmp_path))
    assert values(result, "run_date", "datasets", "total_rows", "carried") == [
        (date(2024, 11, 8), 1, 10, 0),
        (date(2024, 11, 9), 1, 10, 1),
        (date(2024, 11, 10), 2, 13, 1),
    ]


def test_wasted_copies_returns_null_sum_on_overflow_but_still_computes_idle_share(
    spark, tmp_path
):
    builder = FleetBuilder()
    for i in range(20):
        builder.run(
            "trees",
            f"run{i}",
            "2024-11-06",
            **build_run_facts(9 * 10**17, different=i >= 5),
        )
    result = tracking.wasted_copies(spark, builder.write(tmp_path))
    assert values(result, "rows_copied", "idle_rows", "idle_share") == [
        (None, 45 * 10**17, 0.25)
    ]
