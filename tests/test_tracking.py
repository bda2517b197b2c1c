"""Tests for the run fact log and the change tracker."""

from random import Random

import pytest

from tablesync.distributed import filters
from tablesync.fleet import Fleet
from tablesync.model import DEFAULT_NOW as NOW
from tablesync.operators.backtest import backtest_thresholds
from tablesync.operators.facts import get_complete_runs
from tablesync.plans import tracking
from tablesync.plans.checks import prepublish_checks
from tablesync.sql_files import get_statement
from tests.builders import FleetBuilder, utc, values
from tests.compare import assert_matches_sql
from tests.shuffles import measure_shuffle_write_bytes

CHANGED_RUN_FACTS = {"TABLE_DIFFERENT": "true", "XMIN": "7", "ROW_COUNT": "3"}


def test_invalid_latest_value_nulls_the_fact_and_is_quarantined(
    spark, tmp_path, options
):
    builder = (
        FleetBuilder()
        .run("trees", "r1", "2024-11-01", **CHANGED_RUN_FACTS)
        .run("trees", "r1", "2024-11-02", XMIN="1.2e3")
    )
    data_dir = builder.write(tmp_path)
    runs_df = tracking.check_runs(spark, data_dir, options)
    assert values(runs_df, "xmin_num", "row_count", "complete") == [(None, 3, False)]
    quarantined_df = Fleet(spark, data_dir, options).table("bad_facts").read()
    assert values(quarantined_df, "kind", "fact_value") == [("XMIN", "1.2e3")]


def test_upsert_updates_timestamp_only_on_change_rejects_invalid_runs_and_is_idempotent(
    spark, tmp_path, options
):
    initial_ts = utc("2020-01-01")
    builder = FleetBuilder()
    for name, facts in {
        "changed": {},
        "same": {"TABLE_DIFFERENT": "false"},
        "broken": {"ROW_COUNT": "0"},
    }.items():
        builder.add(
            "change_tracker",
            table_owner="parks",
            table_name=name,
            xmin_num=1,
            data_last_updated=initial_ts,
        )
        builder.run(name, "r1", "2024-11-01", **CHANGED_RUN_FACTS).run(
            name, "r2", "2024-11-02", **CHANGED_RUN_FACTS | facts
        )
    data_dir = builder.write(tmp_path)
    fleet = Fleet(spark, data_dir, options)

    for expected_actions in (["kept", "updated", "updated"], ["kept"] * 3):
        merged_rows = values(
            tracking.tracker_upsert(spark, data_dir, options), "table_name", "action"
        )
        assert [action for _, action in merged_rows] == expected_actions
        assert values(
            fleet.tracker_rows(), "table_name", "xmin_num", "data_last_updated"
        ) == [
            ("broken", 1, initial_ts),
            ("changed", 7, NOW),
            ("same", 7, initial_ts),
        ]
    assert values(fleet.table("refused_runs").read(), "table_name", "run_id") == [
        ("broken", "r2")
    ]


def test_tracker_upsert_reads_facts_written_by_prepublish_checks(
    spark, tmp_path, options
):
    builder = (
        FleetBuilder()
        .dataset("trees", [1, 2], [1], owner="Parks")
        .dataset("empty", [], [1])
    )
    data_dir = builder.write(tmp_path, without=["run_facts"])
    prepublish_checks(spark, data_dir, options)
    merged_df = tracking.tracker_upsert(spark, data_dir, options)
    assert values(merged_df, *merged_df.columns) == [
        ("parks", "trees", 100, "finished", 2, NOW, NOW, "inserted")
    ]


def test_backtest_preserves_state_across_chunks(spark, tmp_path):
    rng, builder = Random(2), FleetBuilder()
    for num_runs in (1, 4, 5, 8, 15):
        for i in range(num_runs):
            row_count = str(rng.choice([90, 100, 104, 114, 160, 400]))
            builder.run(
                f"t{num_runs}",
                f"r{i:02d}",
                "2024-11-01",
                **CHANGED_RUN_FACTS | {"ROW_COUNT": row_count},
            )
    data_dir = builder.write(tmp_path)
    runs_df = get_complete_runs(Fleet(spark, data_dir).read("run_facts"))
    result = backtest_thresholds(runs_df, tracking.TRIAL_THRESHOLDS, runs_per_chunk=4)
    assert_matches_sql(result, data_dir, get_statement("threshold_backtest"))


def test_missed_runs_handles_every_minute_schedule(spark, tmp_path):
    builder = FleetBuilder().config("trees", schedule_interval="* * * * *")
    for minute in (59, 58, 56):
        builder.run(
            "TREES",
            f"scheduled__2024-11-10T23:{minute}:00+00:00",
            "2024-11-11",
            NOTE="started",
        )
    missed_df = tracking.missed_runs(spark, builder.write(tmp_path))
    assert values(missed_df, "slots", "missed", "last_missed") == [
        (40320, 40317, utc("2024-11-10T23:57"))
    ]


def test_retry_audit_does_not_shuffle_fact_values_of_clean_runs(spark, tmp_path):
    def measure_audit_shuffle(num_digits: int) -> int:
        rng = Random(5)
        builder = FleetBuilder().run(
            "trees", "retried", "2024-11-01", tries=2, **CHANGED_RUN_FACTS
        )
        for i in range(2000):
            numeric_facts = {
                kind: str(rng.randrange(1, 10**num_digits))
                for kind in ("XMIN", "ROW_COUNT")
            }
            builder.run(
                "trees", f"r{i}", "2024-11-01", **CHANGED_RUN_FACTS | numeric_facts
            )
        data_dir = builder.write(tmp_path / str(num_digits))
        return measure_shuffle_write_bytes(
            spark, lambda: tracking.retry_audit(spark, data_dir).collect()
        )

    assert 0 < measure_audit_shuffle(18) < 1.1 * measure_audit_shuffle(1)


@pytest.mark.parametrize("filter_words", [1, filters.FILTER_WORDS])
def test_retry_audit_handles_malformed_and_duplicate_facts(
    spark, tmp_path, monkeypatch, filter_words
):
    monkeypatch.setattr(filters, "FILTER_WORDS", filter_words)
    day_before = "2024-11-01"
    run_day = "2024-11-02"
    day_after = "2024-11-03"
    builder = FleetBuilder()
    extra_facts_by_run = {
        "mended": {"at": day_before, "XMIN": "bad"},
        "spoilt": {"at": day_after, "XMIN": "bad"},
        "emptied": {"at": day_after, "XMIN": None},
        "tie_won": {"at": run_day, "XMIN": "0"},
        "tie_lost": {"at": run_day, "XMIN": "bad"},
        "moved": {"at": day_after, "XMIN": "8"},
        "noted": {"at": day_after, "owner": "PARKS", "tries": 2, "NOTE": "again"},
    }
    for run_id, extra_facts in extra_facts_by_run.items():
        builder.run("trees", run_id, run_day, **CHANGED_RUN_FACTS).run(
            "Trees", run_id, **extra_facts
        )
    builder.run("trees", "short", run_day, XMIN="7").run(
        "trees", "unnumbered", run_day, tries=None, **CHANGED_RUN_FACTS
    )
    builder.add("run_facts", table_name="trees", try_number=1)
    builder.tables["run_facts"] *= 2
    result = tracking.retry_audit(spark, builder.write(tmp_path))
    assert values(
        result, "run_id", "tries", "complete", "broken_tries", "unstable_kinds"
    ) == [
        (None, 1, False, 1, []),
        ("emptied", 1, False, 0, []),
        ("noted", 2, True, 1, []),
        ("short", 1, False, 1, []),
        ("spoilt", 1, False, 0, ["XMIN"]),
        ("tie_lost", 1, False, 0, ["XMIN"]),
    ]


@pytest.mark.parametrize("facts", [{}, CHANGED_RUN_FACTS])
def test_retry_audit_returns_no_rows_for_empty_or_clean_log(spark, tmp_path, facts):
    data_dir = FleetBuilder().run("trees", "r1", "2024-11-01", **facts).write(tmp_path)
    assert tracking.retry_audit(spark, data_dir).isEmpty()
