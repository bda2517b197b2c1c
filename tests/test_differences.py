"""Tests for comparisons that cannot be expressed in SQL, and for copy family edge cases."""

import json
from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import pytest

from tablesync.distributed import filters
from tablesync.fleet import Fleet
from tablesync.model import CONTENT_COLUMNS, DATASET_KEY
from tablesync.operators import families as families_module
from tablesync.operators import profiles, records
from tablesync.operators.sides import count_occurrences
from tablesync.plans import differences
from tablesync.sql_files import get_statement
from tablesync.storage.scratch import materialize
from tests.builders import FleetBuilder, read_table, rows_of, values
from tests.compare import assert_matches_sql, assert_same_rows, comparable, select
from tests.shuffles import measure_max_task_shuffle_rows, measure_shuffle_write_bytes


def test_fingerprints_match_iff_tables_are_equal(spark, any_fleet):
    tables = defaultdict(Counter)
    for side in ("source", "viewer"):
        for row in read_table(any_fleet, f"{side}_rows"):
            tables[side, row["table_owner"], row["table_name"]][
                comparable([row[name] for name in CONTENT_COLUMNS])
            ] += 1
    contents = {key: frozenset(counts.items()) for key, counts in tables.items()}

    result = differences.table_fingerprints(spark, any_fleet)
    actual = {
        (side, owner, name): rest
        for side, owner, name, *rest in values(result, *result.columns)
    }
    assert actual.keys() == contents.keys()
    for (side, *dataset), (row_count, _, in_sync) in actual.items():
        assert row_count == tables[side, *dataset].total()
        assert in_sync == (
            contents.get(("source", *dataset)) == contents.get(("viewer", *dataset))
        )
    pairs = {
        (contents[key], fingerprint) for key, (_, fingerprint, _) in actual.items()
    }
    assert (
        len(pairs)
        == len(set(contents.values()))
        == len({fingerprint for _, fingerprint in pairs})
    )


def test_duplicate_row_pairs_do_not_cancel_out_in_fingerprint(spark, tmp_path):
    data_dir = (
        FleetBuilder().dataset("trees", [1, 2, 1, 1], [1, 2, 2, 2]).write(tmp_path)
    )
    assert values(differences.table_fingerprints(spark, data_dir), "in_sync") == [
        (False,),
        (False,),
    ]


def test_stored_fingerprints_detect_changes_without_published_rows(
    spark, tmp_path, options
):
    before = (
        FleetBuilder()
        .dataset("edited", [1, 2], [1, 2])
        .dataset("still", [1, 2], [1, 2])
    )
    differences.table_fingerprints(spark, before.write(tmp_path / "before"), options)
    after = (
        FleetBuilder()
        .rows("source_rows", "edited", [1, 3])
        .rows("source_rows", "still", [2, 1])
    )
    result = differences.fingerprint_changes(
        spark, after.write(tmp_path / "after", without=["viewer_rows"]), options
    )
    assert values(result, "table_name", "status") == [
        ("edited", "changed"),
        ("still", "same"),
    ]


def classify_json_change(new: str | None, old: str | None) -> str:
    if None in (new, old):
        return "null_change"
    try:
        canonical_forms = {
            json.dumps(json.loads(text, parse_int=float), sort_keys=True)
            for text in (new, old)
        }
    except ValueError:
        return "invalid"
    return "format_only" if len(canonical_forms) == 1 else "value_change"


def test_json_updates_are_classified(spark, any_fleet):
    updates = select(
        any_fleet,
        """-- uses: keyed_changes, content_copies
        SELECT table_owner, table_name, record_id, changed_columns = 'attrs',
            max(attrs) FILTER (source_copies > 0), max(attrs) FILTER (viewer_copies > 0)
        FROM keyed_changes JOIN content_copies USING (table_owner, table_name, record_id)
        WHERE contains(changed_columns, 'attrs') GROUP BY ALL""",
    )
    result = differences.json_format_changes(spark, any_fleet)
    assert values(result, *result.columns) == sorted(
        (
            *key,
            classify_json_change(new, old),
            attrs_only and classify_json_change(new, old) == "format_only",
        )
        for *key, attrs_only, new, old in updates
    )


def test_null_key_rows_are_stored_separately_from_change_feed(spark, tmp_path, options):
    data_dir = (
        FleetBuilder()
        .dataset("trees", [1, {"notes": "new"}], [2, {"notes": "old"}])
        .write(tmp_path)
    )
    differences.keyed_changes(spark, data_dir, options)
    fleet = Fleet(spark, data_dir, options)
    assert values(fleet.table("change_feed").read(), "record_id", "change_kind") == [
        (1, "insert"),
        (2, "delete"),
    ]
    assert values(fleet.table("keyless_rows").read(), "notes", "in_source") == [
        ("new", True),
        ("old", False),
    ]


def test_sample_selects_up_to_five_keys_per_stratum(spark, any_fleet):
    strata = select(
        any_fleet,
        """-- uses: changed_keys
        SELECT table_owner, table_name, change_kind, list(record_id) FROM changed_keys GROUP BY ALL""",
    )
    samples = defaultdict(list)
    for row in rows_of(differences.review_sample(spark, any_fleet)):
        samples[row["table_owner"], row["table_name"], row["change_kind"]].append(row)
    assert len(samples) == len(strata)
    for *stratum, keys in strata:
        rows, sample_size = samples[tuple(stratum)], min(5, len(keys))
        assert sorted(row["sample_no"] for row in rows) == list(
            range(1, sample_size + 1)
        )
        assert len({row["record_id"] for row in rows} & set(keys)) == sample_size
        assert {(row["population"], row["weight"]) for row in rows} == {
            (len(keys), len(keys) / sample_size)
        }


def test_sample_is_uniform_and_independent_of_row_order(spark, tmp_path):
    builder = FleetBuilder()
    for i in range(200):
        builder.rows("source_rows", f"t{i}", range(40))
    baseline_df = differences.review_sample(spark, builder.write(tmp_path / "ordered"))
    Random(1).shuffle(builder.tables["source_rows"])
    assert_same_rows(
        differences.review_sample(
            spark, builder.write(tmp_path / "shuffled")
        ).toArrow(),
        baseline_df.toArrow(),
    )
    assert 440 < baseline_df.filter("record_id < 20").count() < 560


def test_copy_families_handle_near_duplicates_chains_and_common_rows(spark, tmp_path):
    rng = Random(6)
    builder = FleetBuilder()
    common_ids = list(range(-5, 0))
    for i in range(30):
        unique_ids = range(100 * i + 100, 100 * i + 200)
        tables = {
            "twin": [*range(8), *unique_ids[: i % 12]],
            "chain": range(10_000 + 5 * i, 10_010 + 5 * i),
            "stock": [*common_ids, *unique_ids[50 : 53 + i]],
            "mixed": rng.sample(range(30_000, 30_040), rng.randint(4, 14))
            + common_ids[:2],
        }
        for kind, record_ids in tables.items():
            builder.rows("source_rows", f"{kind}{i * 7 % 30}", record_ids)
    data_dir = builder.write(tmp_path)
    assert_matches_sql(
        differences.copy_families(spark, data_dir),
        data_dir,
        get_statement("copy_families"),
    )


@pytest.mark.parametrize("edited_rows", [0, 3])
def test_thousands_of_copies_are_clustered_without_pairwise_comparison(
    spark, tmp_path, edited_rows
):
    rng = Random(10)
    builder = FleetBuilder()
    num_copies = 10_000
    num_rows = 30
    for i in range(num_copies):
        edits = [
            {"record_id": key, "notes": f"edited in copy {i}"}
            for key in range(edited_rows)
        ]
        builder.rows(
            "source_rows",
            f"copy{i}",
            rng.sample(range(num_rows), num_rows - edited_rows) + edits,
        )
    families_df = differences.copy_families(spark, builder.write(tmp_path))
    summary_df = families_df.groupBy("family_table", "family_size", "links").count()
    assert values(summary_df, *summary_df.columns) == [
        ("copy0", num_copies, num_copies - 1, num_copies)
    ]


@pytest.mark.parametrize("tile_size", [7, families_module.TILE_SIZE])
def test_partial_extract_overlap_is_exact_across_tile_sizes(
    spark, tmp_path, monkeypatch, tile_size
):
    monkeypatch.setattr(families_module, "TILE_SIZE", tile_size)
    rng, builder = Random(4), FleetBuilder()
    for i in range(100):
        builder.rows("source_rows", f"dense{i}", rng.sample(range(40), 24))
        builder.rows(
            "source_rows", f"sparse{i}", rng.sample(range(100, 180), rng.randint(8, 12))
        )
    data_dir = builder.write(tmp_path)
    assert_matches_sql(
        differences.copy_families(spark, data_dir),
        data_dir,
        get_statement("copy_families"),
    )


def test_changed_column_detection_does_not_shuffle_large_values(spark, tmp_path):
    def measure_shuffle(note_bytes: int) -> int:
        rng = Random(3)
        sides = (
            [
                {"record_id": key, "notes": rng.randbytes(note_bytes).hex()}
                for key in range(50)
            ]
            for _ in "sv"
        )
        data_dir = (
            FleetBuilder().dataset("trees", *sides).write(tmp_path / str(note_bytes))
        )
        return measure_shuffle_write_bytes(
            spark, lambda: differences.keyed_changes(spark, data_dir)
        )

    assert 0 < measure_shuffle(20_000) < 1.2 * measure_shuffle(20)


def test_column_profiling_limits_shuffle_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(profiles, "ROWS_PER_TASK", 200, raising=False)
    rows = [
        {"record_id": key, "address": f"{key % 700} Elm St", "reading": key % 9 or None}
        for key in range(1500)
    ]
    builder = FleetBuilder().dataset("large", rows + rows[:300], rows[200:])
    for i in range(60):
        builder.dataset(f"small_{i}", rows[i : i + 20], rows[:15])
    data_dir, results = builder.write(tmp_path), []

    def run_profiling() -> None:
        results.append(materialize(differences.column_profile_drift(spark, data_dir)))

    assert measure_max_task_shuffle_rows(spark, run_profiling) < 2000
    assert_matches_sql(results[0], data_dir, get_statement("column_profile_drift"))


def test_unchanged_row_payloads_are_not_shuffled(spark, tmp_path):
    def measure_shuffle(note_bytes: int) -> int:
        rng = Random(3)
        shared_rows = [
            {"record_id": key, "notes": rng.randbytes(note_bytes).hex()}
            for key in range(200)
        ]
        data_dir = (
            FleetBuilder()
            .dataset("trees", [*shared_rows, -1], [*shared_rows, -2])
            .write(tmp_path / str(note_bytes))
        )
        return measure_shuffle_write_bytes(
            spark, lambda: differences.changed_rows(spark, data_dir).collect()
        )

    assert 0 < measure_shuffle(5_000) < 1.2 * measure_shuffle(20)


@pytest.mark.parametrize("filter_words", [1, filters.FILTER_WORDS])
def test_edge_case_values_compare_exactly_regardless_of_filter_saturation(
    spark, tmp_path, monkeypatch, filter_words
):
    monkeypatch.setattr(filters, "FILTER_WORDS", filter_words)
    nan = float("nan")
    equal_pairs = [
        ({}, {}),
        ({"reading": -0.0}, {"reading": 0.0}),
        ({"reading": nan}, {"reading": -nan}),
    ]
    unequal_pairs = [
        ({"notes": ""}, {}),
        ({"notes": "a"}, {"address": "a"}),
        ({"keywords": []}, {}),
        ({"keywords": ["a", None]}, {"keywords": [None, "a"]}),
        ({"shape": b""}, {"shape": b"\0"}),
        ({"attrs": "{}"}, {"attrs": "{ }"}),
    ]
    builder = (
        FleetBuilder().dataset("new", range(200), []).dataset("gone", [], range(200))
    )
    for i, (source, viewer) in enumerate(equal_pairs):
        builder.dataset(f"equal{i}", [source, source, viewer], [viewer])
    for i, (source, viewer) in enumerate(unequal_pairs):
        builder.dataset(f"unequal{i}", [source, source, 7], [viewer, 7, 7])
    data_dir = builder.write(tmp_path)
    result = differences.changed_rows(spark, data_dir)
    assert result.count() == 400 + 2 * len(unequal_pairs)
    assert_matches_sql(result, data_dir, get_statement("changed_rows"))


@pytest.mark.parametrize("rows", [[], [1, 1, {}]])
def test_empty_or_equal_sides_have_no_changed_rows(spark, tmp_path, rows):
    assert differences.changed_rows(
        spark, FleetBuilder().dataset("trees", rows, rows).write(tmp_path)
    ).isEmpty()


def test_digests_are_not_shuffled_when_changes_would_saturate_filter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(filters, "LARGE_INPUT_BYTES", 0)
    monkeypatch.setattr(filters, "FULL_FILTER_KEYS", 2000)

    def measure_shuffle_ratio(changed: int) -> float:
        builder = FleetBuilder().dataset(
            "trees", range(10_000), range(changed, changed + 10_000)
        )
        results = []
        for row in builder.tables["source_rows"] + builder.tables["viewer_rows"]:
            row["notes"] = Random(row["record_id"]).randbytes(50).hex()
        data_dir = builder.write(tmp_path / str(changed))
        shuffle_bytes = measure_shuffle_write_bytes(
            spark,
            lambda: results.append(
                materialize(differences.changed_rows(spark, data_dir))
            ),
        )
        assert_matches_sql(results[0], data_dir, get_statement("changed_rows"))
        baseline_df = count_occurrences(
            Fleet(spark, data_dir).sides(), [*DATASET_KEY, *CONTENT_COLUMNS]
        )
        return shuffle_bytes / measure_shuffle_write_bytes(
            spark, lambda: materialize(baseline_df)
        )

    assert measure_shuffle_ratio(changed=10) < 0.5
    assert measure_shuffle_ratio(changed=10_000) < 1.02


def test_rowid_integrity_shuffles_small_datasets_once(spark, tmp_path):
    builder = FleetBuilder()
    rows = [{"record_id": key, "objectid": key + 1} for key in range(20)]
    for i in range(500):
        builder.dataset(f"table_{i}", rows, rows)
    data_dir = builder.write(tmp_path)
    ids_df = (
        Fleet(spark, data_dir)
        .sides()
        .select(*DATASET_KEY, "record_id", "objectid", "in_source")
    )
    single_shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: materialize(ids_df.repartition(*DATASET_KEY))
    )
    assert (
        measure_shuffle_write_bytes(
            spark, lambda: differences.rowid_integrity(spark, data_dir).collect()
        )
        < 1.3 * single_shuffle_bytes
    )


@pytest.mark.parametrize("large_from", [0, 4, 100])
def test_rowid_anomaly_counts_match_for_small_and_large_datasets(
    spark, tmp_path, monkeypatch, large_from
):
    monkeypatch.setattr(records, "LARGE_DATASET_ROWS", large_from, raising=False)

    def build_rows(*id_pairs: tuple) -> list[dict]:
        return [
            {"record_id": record_id, "objectid": objectid}
            for record_id, objectid in id_pairs
        ]

    source = build_rows(
        (1, 1),
        (2, 2),
        (3, None),
        (4, 4),
        (4, 4),
        (5, 5),
        (6, 6),
        (None, 6),
        (None, None),
    )
    viewer = build_rows(
        (1, 1), (2, 9), (3, 3), (4, 4), (5, 5), (5, None), (6, None), (None, 6)
    )
    builder = (
        FleetBuilder()
        .dataset("odd", source, viewer)
        .dataset("unnumbered", [1], source[:1])
    )
    builder.dataset("new", source[:2], []).dataset("gone", [], viewer)
    for table in ("source_rows", "viewer_rows"):
        builder.rows(table, "ownerless", source[:1], owner=None)
    result = differences.rowid_integrity(spark, builder.write(tmp_path))
    assert values(result, *result.columns[1:]) == [
        ("new", 0, 0, True, 0, 0),
        ("odd", 2, 2, False, 2, 1),
        ("ownerless", 0, 0, True, 0, 0),
    ]


def test_rowid_integrity_is_empty_for_empty_fleet(spark, tmp_path):
    assert differences.rowid_integrity(spark, FleetBuilder().write(tmp_path)).isEmpty()


def test_rowid_integrity_limits_task_size_for_large_datasets_and_hot_keys(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(records, "ROWS_PER_TASK", 400, raising=False)
    monkeypatch.setattr(records, "LARGE_DATASET_ROWS", 100, raising=False)
    rows = [{"record_id": key, "objectid": key} for key in range(2000)]
    builder = (
        FleetBuilder()
        .dataset("large", rows, rows)
        .dataset("stuck", rows[:1] * 3000, rows[:1])
    )
    for i in range(200):
        builder.dataset(f"small_{i}", rows[:10], rows[:10])
    data_dir = builder.write(tmp_path)
    assert (
        measure_max_task_shuffle_rows(
            spark, lambda: differences.rowid_integrity(spark, data_dir).collect()
        )
        < 1500
    )
