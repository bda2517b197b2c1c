"""Tests for atomic table commits and for intermediate results in the shared checkpoint directory."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from random import Random
from urllib.parse import unquote

import pytest
from pyspark.errors import PySparkException

from tablesync.session import run_concurrently, temporary_settings
from tablesync.storage import paths
from tablesync.storage import table as table_module
from tablesync.storage.ledger import VersionLog
from tablesync.storage.scratch import materialize, temporary_steps
from tablesync.storage.table import StoredTable
from tests.builders import values
from tests.shuffles import measure_shuffle_write_bytes


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key int, label string")


@pytest.fixture
def table(spark, tmp_path, frame) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path / "a table"))
    stored_table.overwrite(frame((1, "old"), (1, "old"), (2, "old"), (None, "old")))
    return stored_table


def read_version_rows(table: StoredTable, version: int | None = None) -> list[tuple]:
    return values(table.read(version), "key", "label")


def test_writes_apply_in_order_and_earlier_versions_stay_readable(table, frame):
    initial_rows = read_version_rows(table)
    table.upsert(frame((1, "new"), (None, "new")), ["key"])
    table.append(frame((1, "added")))
    table.replace(frame((2, "")).select("key"), frame((3, "new")))
    assert read_version_rows(table) == [
        (None, "new"),
        (1, "added"),
        (1, "new"),
        (3, "new"),
    ]
    assert read_version_rows(table, version=1) == initial_rows


def test_writes_can_use_different_merge_keys(table, frame):
    table.upsert(frame((1, "new")), ["key"])
    table.replace(frame((0, "old")).select("label"), frame((5, "old")))
    assert read_version_rows(table) == [(1, "new"), (5, "old")]


def test_staged_write_is_invisible_until_committed(table, frame):
    initial_rows = read_version_rows(table)
    snapshot_df = table.read()
    staged = table.stage(frame((1, "new")), replacing=frame((1, "")).select("key"))
    assert read_version_rows(table) == initial_rows
    table.commit(staged)
    assert read_version_rows(table) == [(None, "old"), (1, "new"), (2, "old")]
    assert values(snapshot_df, "key", "label") == initial_rows


def test_failed_write_leaves_table_unchanged(spark, table):
    initial_rows = read_version_rows(table)
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "int(id) AS key", "if(id = 7, raise_error('lost'), 'new') AS label"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, ["key"])
    assert read_version_rows(table) == initial_rows


def test_append_with_same_label_is_idempotent(table, frame):
    for _ in range(2):
        table.append(frame((9, "new")), label="batch-7")
    assert read_version_rows(table).count((9, "new")) == 1


def test_random_writes_match_in_memory_model_across_compactions(
    spark, tmp_path, frame, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_LAYERS", 4)
    rng = Random(11)
    table = StoredTable(spark, str(tmp_path))
    expected = [(key, f"v{key % 9}") for key in range(20_000)]
    (large_file,) = table.overwrite(frame(*expected).coalesce(1)).inputFiles()
    for batch_id in range(9):
        key_index = batch_id % 2
        deleted, inserted = (
            (rng.randrange(6), f"v{rng.randrange(6)}") for _ in range(2)
        )
        table.replace(
            frame(deleted).select(["key", "label"][key_index]),
            frame(inserted),
            label=f"batch-{batch_id}",
        )
        expected = [row for row in expected if row[key_index] != deleted[key_index]] + [
            inserted
        ]

    assert read_version_rows(table) == sorted(expected)
    assert table.has_applied("batch-8")
    files = table.read().inputFiles()
    assert large_file in files and len({path.rsplit("/", 2)[0] for path in files}) <= 4


def test_read_after_small_upsert_does_not_shuffle_every_key(
    spark, tmp_path, as_if_large
):
    table = StoredTable(spark, str(tmp_path))
    table.overwrite(
        spark.range(50_000).selectExpr("nullif(id, 1) AS key", "'old' AS label")
    )
    table.upsert(
        spark.range(3).selectExpr("nullif(id, 1) AS key", "'new' AS label"), ["key"]
    )
    counts = {}
    assert (
        measure_shuffle_write_bytes(
            spark,
            lambda: counts.update(table.read().groupBy("label").count().collect()),
        )
        < 20_000
    )
    assert counts == {"old": 49_997, "new": 3}


def test_repeated_bulk_upserts_keep_read_amplification_bounded(table, frame):
    for label in ("second", "third", "fourth", "fifth"):
        table.upsert(frame(*((key, label) for key in range(2, 5000))), ["key"])
    scanned_df = table.spark.read.parquet(*map(unquote, table.read().inputFiles()))
    assert scanned_df.count() < 2.5 * table.read().count()
    assert {label for _, label in read_version_rows(table)} == {"old", "fifth"}


def test_expired_folders_exclude_external_data_and_retained_versions(
    spark, tmp_path, frame
):
    input_df = frame((1, "given"))
    input_df.write.parquet(str(tmp_path / "input" / "rows"))
    table = StoredTable(spark, str(tmp_path / "table")).start_from(
        str(tmp_path / "input" / "rows"), input_df.schema
    )
    files = [
        table.overwrite(frame((1, label)).coalesce(1)).inputFiles()[0]
        for label in ("old", "previous", "new")
    ]
    (expired_folder,) = table.expired_folders(keep_versions=2)
    assert expired_folder.rpartition("/")[2] in files[0]
    assert len(table.expired_folders(keep_versions=0)) == 2


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_concurrent_writers_do_not_lose_updates(spark, tmp_path):
    def write_entry(name: str) -> None:
        VersionLog(spark, str(tmp_path)).update(lambda state: {**state, name: True})

    writer_names = [f"writer {i}" for i in range(12)]
    run_concurrently(spark, *(partial(write_entry, name) for name in writer_names))
    assert set(VersionLog(spark, str(tmp_path)).read()) == set(writer_names)


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_temporary_steps_cleans_up_only_its_own_checkpoints(spark, tmp_path):
    def checkpoint() -> str:
        return materialize(spark.range(3).coalesce(1)).inputFiles()[0]

    table = StoredTable(spark, str(tmp_path))
    existing_file = checkpoint()
    with temporary_steps(spark), ThreadPoolExecutor(1) as pool:
        outer_files = [checkpoint(), *run_concurrently(spark, checkpoint)]
        other_job_file = pool.submit(checkpoint).result()
        with pytest.raises(RuntimeError), temporary_steps(spark):
            inner_file = checkpoint()
            raise RuntimeError
        assert [paths.exists(spark, file) for file in (inner_file, *outer_files)] == [
            False,
            True,
            True,
        ]
        outer_files.append(checkpoint())
        table.overwrite(materialize(spark.range(3)))
    assert not any(paths.exists(spark, file) for file in outer_files)
    assert all(
        paths.exists(spark, file)
        for file in (existing_file, other_job_file, checkpoint())
    )
    assert table.read().count() == 3


def test_temporary_settings_restores_original_config(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with temporary_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf
