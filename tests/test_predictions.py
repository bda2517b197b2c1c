"""Tests for model accuracy on held-out data and for target leakage."""

from decimal import Decimal
from itertools import product
from random import Random
from statistics import mean, median

import numpy as np
import pytest

from tablesync.fleet import Fleet
from tablesync.plans import predictions
from tests.builders import FleetBuilder, read_table, rows_of, utc, values
from tests.compare import select

CUTOFF = utc("2024-11-04")


def read_check_runs(data_dir: str) -> list[tuple]:
    return select(
        data_dir,
        """-- uses: change_history, check_runs
        SELECT table_owner, table_name, run_id, h.checked_at, run_no, h.row_count, different
        FROM change_history h JOIN check_runs USING (table_owner, table_name, run_id)""",
    )


def read_report_row(spark, data_dir, options, report_name: str):
    return Fleet(spark, data_dir, options).table(report_name).read().first()


def test_change_prediction_beats_constant_baseline(spark, sample_fleet, options):
    runs = read_check_runs(sample_fleet)
    base_rate = mean(run[-1] for run in runs if run[3] < CUTOFF)
    result = predictions.change_prediction(spark, sample_fleet, options)
    rows = values(result, *result.columns)
    assert [row[:4] for row in rows] == sorted(
        (*run[:3], run[-1]) for run in runs if run[3] >= CUTOFF
    )

    brier_score = mean(
        (probability - different) ** 2 for *_, different, probability in rows
    )
    baseline_score = mean((base_rate - different) ** 2 for *_, different, _ in rows)
    assert brier_score <= 0.85 * baseline_score
    report = read_report_row(spark, sample_fleet, options, "change_prediction_report")
    assert tuple(report) == pytest.approx(
        (len(rows), brier_score, baseline_score, True, len(runs) - len(rows))
    )


def test_forecast_interval_is_narrow_and_covers_most_runs(spark, sample_fleet, options):
    result = predictions.row_count_forecast(spark, sample_fleet, options)
    rows = values(result, *result.columns)
    held_out = [
        run for run in read_check_runs(sample_fleet) if run[3] >= CUTOFF and run[4] > 3
    ]
    assert [row[:4] for row in rows] == sorted((*run[:3], run[5]) for run in held_out)

    forecasts = [row[3:] for row in rows]
    for actual, predicted, lower, upper, is_outlier in forecasts:
        assert 0 <= lower <= predicted <= upper and is_outlier == (
            not lower <= actual <= upper
        )
    assert mean(is_outlier for *_, is_outlier in forecasts) <= 0.15
    assert (
        mean(
            abs(predicted - actual) <= 0.1 * actual
            for actual, predicted, *_ in forecasts
        )
        >= 0.8
    )
    assert (
        median((upper - lower) / actual for actual, _, lower, upper, _ in forecasts)
        <= 0.3
    )
    covered_runs = read_report_row(
        spark, sample_fleet, options, "row_count_forecast_report"
    ).covered_runs
    assert covered_runs == sum(not is_outlier for *_, is_outlier in forecasts)


@pytest.mark.parametrize(
    ("job", "outputs"),
    [
        (predictions.change_prediction, ["probability"]),
        (predictions.row_count_forecast, ["predicted", "upper_bound"]),
    ],
)
def test_prediction_has_no_leakage_from_current_or_future_runs(
    spark, sample_fleet, tmp_path, job, outputs
):
    def get_predictions(changed: str, count: str, last_day: int) -> list[tuple]:
        builder = FleetBuilder()
        builder.tables["run_facts"] = read_table(sample_fleet, "run_facts")
        for day in range(1, 5):
            builder.run(
                "probe",
                f"r{day}",
                f"2024-11-0{day}",
                TABLE_DIFFERENT="false",
                XMIN="5",
                ROW_COUNT="100",
            )
        for day in range(5, last_day + 1):
            builder.run(
                "probe",
                f"r{day}",
                f"2024-11-0{day}",
                TABLE_DIFFERENT=changed,
                XMIN=count,
                ROW_COUNT=count,
            )
        result = job(spark, builder.write(tmp_path / changed))
        return values(
            result.filter("run_id NOT IN ('r6', 'r7')"),
            "table_owner",
            "table_name",
            "run_id",
            *outputs,
        )

    assert get_predictions("true", "900", last_day=7) == get_predictions(
        "false", "100", last_day=5
    )


def test_profiles_are_compact_clusters(spark, sample_fleet):
    result = predictions.refresh_profiles(spark, sample_fleet)
    rows = values(result, *result.columns)
    assert [row[:-1] for row in rows] == sorted(
        select(
            sample_fleet,
            """-- uses: check_runs
            SELECT table_owner, table_name, count(*) AS n, count(*) FILTER (different) / n,
                count(*) FILTER (tries > 1) / n, last(row_count ORDER BY checked_at, run_id)
            FROM check_runs WHERE complete GROUP BY table_owner, table_name HAVING n >= 3""",
        )
    )
    points = np.array(
        [
            (changes, retries, np.log(runs), np.log(size))
            for *_, runs, changes, retries, size, _ in rows
        ]
    )
    points, profiles = (points - points.mean(0)) / points.std(0), np.array(
        [row[-1] for row in rows]
    )
    assert set(profiles) == {0, 1, 2, 3}
    centroids = np.array([points[profiles == profile].mean(0) for profile in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == profiles
    ).mean() >= 0.95
    assert ((points - centroids[profiles]) ** 2).sum() <= 0.65 * (points**2).sum()


def test_identical_datasets_share_a_profile(spark, tmp_path):
    builder = FleetBuilder()
    for i in range(9):
        builder.run(
            f"t{i % 3}",
            f"r{i}",
            "2024-11-01",
            TABLE_DIFFERENT="true",
            XMIN="5",
            ROW_COUNT="7",
        )
    profiles = values(
        predictions.refresh_profiles(spark, builder.write(tmp_path)), "profile"
    )
    assert len(profiles) == 3 and len(set(profiles)) == 1


def test_title_matcher_predicts_table_names_accurately(spark, sample_fleet, options):
    result = predictions.portal_title_matcher(spark, sample_fleet, options)
    assert values(result, "item_id", "known_name") == sorted(
        select(
            sample_fleet,
            """-- uses: dataset_settings
            SELECT DISTINCT item_id, table_name
            FROM portal_items LEFT JOIN dataset_settings ON service_name = table_name
            WHERE item_type = 'Feature Service' AND title IS NOT NULL
                AND (table_name IS NULL OR created_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00')""",
        )
    )
    rows = rows_of(result)
    assert all(
        (
            (row["score"] is None)
            if row["predicted_name"] is None
            else 0 <= row["score"] <= 1
        )
        for row in rows
    )
    accuracy = mean(
        row["predicted_name"] == row["known_name"] for row in rows if row["known_name"]
    )
    assert accuracy >= 0.85
    assert read_report_row(
        spark, sample_fleet, options, "title_matcher_report"
    ).accuracy == pytest.approx(accuracy)


def test_title_matcher_works_untrained_and_ignores_the_service_name(spark, tmp_path):
    expected_by_title = {
        "Downtwon Tree Insp. 2023": "tree_inspections_downtown",
        "TREE PERMITS – Riverside": "tree_permits_riverside",
        "Riverside Picnic": None,
        "": None,
        "x" * 20_000: None,
    }
    builder = (
        FleetBuilder()
        .config("tree_inspections_downtown")
        .config("tree_permits_riverside")
        .config("_")
    )
    for i, title in enumerate(expected_by_title):
        builder.portal_item(
            str(i),
            title=title,
            service_name="tree_permits_riverside",
            created_at=CUTOFF,
        )
    result = predictions.portal_title_matcher(spark, builder.write(tmp_path))
    assert [name for _, name in values(result, "item_id", "predicted_name")] == list(
        expected_by_title.values()
    )


def test_relink_matches_edited_rows_to_published_versions(spark, sample_fleet, options):
    result = predictions.keyless_row_relink(spark, sample_fleet, options)
    rows = values(result, *result.columns)
    assert [row[:4] for row in rows] == sorted(
        select(
            sample_fleet,
            """-- uses: changed_keys
            SELECT table_owner, table_name, record_id, count(*) OVER (PARTITION BY table_owner, table_name)
            FROM changed_keys WHERE change_kind = 'update' AND record_id % 2 <> 0""",
        )
    )
    keys = {row[:3] for row in rows}
    assert all(
        (owner, name, matched_id) in keys and 0 <= score <= 1
        for owner, name, *_, matched_id, score in rows
    )
    accuracy = mean(row[2] == row[4] for row in rows)
    assert accuracy >= 0.9
    assert read_report_row(
        spark, sample_fleet, options, "row_relink_report"
    ).accuracy == pytest.approx(accuracy)


def test_relink_matches_on_content_not_record_id(spark, tmp_path):
    ids = list(range(1, 200, 2))
    expected_matches = dict(zip(ids, Random(8).sample(ids, len(ids)), strict=True))
    viewer = [
        {
            "record_id": key,
            "address": f"{key} Elm St",
            "amount": Decimal(key),
            "status": "open",
        }
        for key in ids
    ]
    source = [
        {"record_id": key, "amount": Decimal(expected_matches[key]), "status": "closed"}
        for key in ids
    ]
    result = predictions.keyless_row_relink(
        spark, FleetBuilder().dataset("trees", source, viewer).write(tmp_path)
    )
    assert dict(values(result, "record_id", "matched_record_id")) == expected_matches


@pytest.mark.parametrize("size", [8, 12])
def test_title_matches_do_not_depend_on_token_frequency(spark, tmp_path, options, size):
    assets = "hydrant bridge school garden signal tunnel market library harbor clinic museum station".split()
    topics = "inspections permits repairs budgets surveys outages licenses hearings closures audits fees plans".split()
    builder = FleetBuilder()
    titles = ["Hydrant Ins", "Hydarnt Inpsections", "nspections of Hyd."]
    for asset, topic in product(assets[:size], topics[:size]):
        builder.config(f"{asset}_{topic}")
    for i, title in enumerate(titles):
        builder.portal_item(str(i), title=title, created_at=CUTOFF)
    result = predictions.portal_title_matcher(spark, builder.write(tmp_path), options)
    assert values(result, "predicted_name") == [("hydrant_inspections",)] * len(titles)
    report = read_report_row(spark, tmp_path, options, "title_matcher_report")
    assert (report.fitted, report.training_rows) == (False, 0)


def test_relink_handles_low_cardinality_columns_and_unseen_edit_pattern(
    spark, tmp_path, options
):
    viewer, source = [], []
    for key, digits in enumerate(
        Random(2).sample(list(product(range(4), repeat=6)), 200)
    ):
        texts = dict(
            zip(["address", "category", "status"], map(str, digits), strict=False)
        )
        row = {
            "record_id": key,
            **texts,
            "amount": Decimal(digits[3]),
            "reading": digits[4],
            "shape": bytes(digits[5]),
        }
        viewer.append({**row, "notes": "old", "attrs": "{}", "is_active": True})
        source.append(
            {
                **viewer[-1],
                "notes": "new",
                **({"attrs": "[]", "is_active": False} if key % 2 else {}),
            }
        )
    data_dir = FleetBuilder().dataset("trees", source, viewer).write(tmp_path)
    predictions.keyless_row_relink(spark, data_dir, options)
    report = read_report_row(spark, data_dir, options, "row_relink_report")
    assert (report.tested, report.correct) == (100, 100)
    assert 0 < report.training_rows < 100 * 100 / 3


def test_models_are_fitted_on_a_small_training_set(spark, tmp_path, options):
    builder = FleetBuilder()
    for i, day in enumerate(["10-29", "10-30", "10-31", "11-01", "11-02", "11-05"]):
        facts = {
            "TABLE_DIFFERENT": str(i % 2 == 0).lower(),
            "XMIN": "7",
            "ROW_COUNT": "100",
        }
        builder.run("trees", f"run{i}", f"2024-{day}", **facts)
    data_dir = builder.write(tmp_path)
    forecasts = predictions.row_count_forecast(spark, data_dir, options)
    assert values(forecasts, "lower_bound", "upper_bound") == [(100, 100)]
    predictions.change_prediction(spark, data_dir, options)
    reports = [
        read_report_row(spark, data_dir, options, f"{job}_report")
        for job in ("row_count_forecast", "change_prediction")
    ]
    assert [(row.fitted, row.training_rows) for row in reports] == [
        (True, 2),
        (True, 5),
    ]
