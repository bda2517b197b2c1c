"""Tests that the approximate jobs stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from tablesync.plans import estimates
from tests.builders import FleetBuilder, read_table, values
from tests.compare import select


@pytest.fixture(scope="module")
def large_tables(tmp_path_factory) -> str:
    """Write datasets that are much larger than any of the sketches that summarize them."""
    rng = Random(7)
    rows = [
        {
            "record_id": i,
            "address": rng.randbytes(16).hex(),
            "amount": Decimal(rng.randrange(-999, 9999)),
        }
        for i in range(40_000)
    ]
    builder = (
        FleetBuilder()
        .dataset("half", rows[:30_000], rows[10_000:])
        .dataset("same", rows[::-1] + rows[:99], rows)
    )
    return builder.write(tmp_path_factory.mktemp("large_tables"))


@pytest.fixture(params=["sample_fleet", "odd_fleet", "large_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_count_estimates_are_within_tolerance(spark, data_dir):
    values_by_key = defaultdict(list)
    for row in read_table(data_dir, "source_rows"):
        owner = row["table_owner"]
        name = row["table_name"]
        for scope in (
            ("dataset", owner, name),
            ("owner", owner, "*"),
            ("fleet", "*", "*"),
        ):
            for column in estimates.LIKELY_INDEX_FIELDS:
                values_by_key[*scope, column] += (
                    [] if row[column] is None else [row[column]]
                )

    result = estimates.approx_distinct_profile(spark, data_dir)
    rows = values(result, *result.columns)
    assert len(rows) == len(values_by_key)
    for *key, non_null_count, estimate in rows:
        non_null_values = values_by_key[tuple(key)]
        assert non_null_count == len(non_null_values)
        assert estimate == pytest.approx(
            len(set(non_null_values)), rel=0.05, abs=2 if non_null_values else 0
        )


def test_overlap_estimates_are_within_tolerance(spark, data_dir):
    exact = select(
        data_dir,
        """-- uses: content_copies
        SELECT table_owner, table_name, sum(source_copies) AS s, sum(viewer_copies) AS v,
            avg((source_copies > 0 AND viewer_copies > 0)::INT)
        FROM content_copies GROUP BY ALL HAVING s > 0 AND v > 0""",
    )
    result = estimates.approx_overlap(spark, data_dir)
    assert values(result, *result.columns) == [
        (*counts, 1 if overlap == 1 else pytest.approx(overlap, abs=0.06))
        for *counts, overlap in sorted(exact)
    ]


def test_quantile_estimates_are_within_rank_error_bound(spark, data_dir):
    amounts = defaultdict(lambda: ([], []))
    for side, table in enumerate(("source_rows", "viewer_rows")):
        for row in read_table(data_dir, table):
            if row["amount"] is not None:
                amounts[row["table_owner"], row["table_name"]][side].append(
                    row["amount"]
                )

    result = estimates.approx_amount_quantiles(spark, data_dir)
    rows = values(result, *result.columns)
    assert len(rows) == len(amounts) * len(estimates.AMOUNT_PERCENTS)
    for owner, name, pct, *stats in rows:
        for sorted_amounts, count, estimate in zip(
            map(sorted, amounts[owner, name]), stats[:2], stats[2:], strict=True
        ):
            assert count == len(sorted_amounts)
            if sorted_amounts:
                ranks = range(
                    bisect_left(sorted_amounts, estimate) + 1,
                    bisect_right(sorted_amounts, estimate) + 1,
                )
                assert (
                    min(abs(rank - count * pct / 100) for rank in ranks)
                    <= count / 100 + 1
                )
            else:
                assert estimate is None


def test_new_rows_are_never_overestimated_and_rarely_missed(spark, data_dir):
    exact = select(
        data_dir,
        """-- uses: content_copies
        SELECT table_owner, table_name, sum(source_copies) AS s, sum(if(viewer_copies = 0, source_copies, 0)),
            sum(viewer_copies)
        FROM content_copies GROUP BY ALL HAVING s > 0""",
    )
    result = estimates.approx_new_rows(spark, data_dir)
    rows = values(result, *result.columns)
    missed_count = 0
    for (*actual, estimate), (*expected, new_count, published_count) in zip(
        rows, sorted(exact), strict=True
    ):
        assert actual == expected
        assert 0 <= estimate <= new_count if published_count else estimate == new_count
        missed_count += new_count - estimate
    assert missed_count <= max(5, 0.02 * sum(row[3] for row in exact))


def test_bloom_filter_is_much_smaller_than_input(spark, large_tables, options):
    def get_parquet_size(directory: str) -> int:
        return sum(path.stat().st_size for path in Path(directory).rglob("*.parquet"))

    estimates.approx_new_rows(spark, large_tables, options)
    assert (
        get_parquet_size(options.output_dir)
        < get_parquet_size(f"{large_tables}/viewer_rows.parquet") / 10
    )
