"""Tests that blocks split identically via joins or within tasks, and blocks that fit a task are shuffled only once."""

from random import Random

import pytest

from tablesync.learning import relink
from tablesync.model import ATTRIBUTE_COLUMNS
from tablesync.storage.scratch import materialize
from tests.builders import values
from tests.shuffles import measure_shuffle_write_bytes

PAIR_COUNT = 150


@pytest.fixture
def pairs(spark):
    """Return edited rows with low-cardinality columns, so identifying a row requires several columns."""
    rng, rows = Random(6), []
    for key in range(PAIR_COUNT):
        old = [rng.randrange(3) for _ in ATTRIBUTE_COLUMNS]
        rows.append(
            (
                "parks",
                "trees",
                key,
                False,
                [value if rng.random() < 0.8 else 7 for value in old],
                old,
            )
        )
    rows.append(
        ("parks", "trees", PAIR_COUNT, False, [9] * len(ATTRIBUTE_COLUMNS), rows[0][-1])
    )
    schema = "table_owner string, table_name string, record_id long, known boolean, new array<long>, old array<long>"
    return materialize(
        spark.createDataFrame(rows, schema).selectExpr(
            "*", "xxhash64(new) AS new_id", "xxhash64(old) AS old_id"
        )
    )


def test_rows_are_not_reshuffled_for_each_column(spark, pairs, as_if_large):
    assert (
        measure_shuffle_write_bytes(
            spark, lambda: materialize(relink.candidate_pairs(pairs))
        )
        < 10_000 * PAIR_COUNT
    )


def test_candidate_pairs_do_not_depend_on_block_split_strategy(pairs, monkeypatch):
    def collect_candidates(max_rows_per_task: int) -> list[tuple]:
        monkeypatch.setattr(relink, "TASK_CONTENTS", max_rows_per_task)
        candidates_df = relink.candidate_pairs(pairs)
        return values(candidates_df, *candidates_df.columns)

    join_candidates = collect_candidates(1)
    assert len(join_candidates) > PAIR_COUNT
    assert (
        collect_candidates(60) == join_candidates
        and collect_candidates(10_000) == join_candidates
    )
