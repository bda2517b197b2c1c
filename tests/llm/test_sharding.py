"""Tests for the external shuffle: its permutation against a sequential Fisher-Yates, and its output shards."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tablesync.llm import queries
from tablesync.llm.sharding import (
    swap_index,
    fisher_yates,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_corpus,
    load_sample_corpus,
    sample_dir,
)


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


def test_permutation_matches_sequential_fisher_yates(spark):
    sizes_df = spark.createDataFrame(
        enumerate([1, 2, 2, 3, 3, 4, 5, 17, 64, 3000]), "bucket bigint, size bigint"
    )
    swap_indices_col = F.transform(
        F.sequence(F.lit(0), F.col("size") - 1),
        lambda step: swap_index(9, F.col("bucket"), step),
    )
    rows = (
        fisher_yates(sizes_df, seed=9)
        .join(sizes_df, "bucket")
        .select("positions", swap_indices_col)
        .collect()
    )
    assert len(rows) == 10
    for positions, swap_indices in rows:
        permutation = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            permutation[i], permutation[j] = permutation[j], permutation[i]
        assert positions == np.argsort(permutation).tolist()


def test_edge_case_rows_are_written_once_and_order_depends_only_on_seed(
    spark, tmp_path
):
    corpus = [*make_edge_case_corpus(), (9, "long " * 200_000)]
    docs_df = make_docs_df(
        spark,
        corpus,
        **{name: [name] * len(corpus) for name in ("bucket", "row", "slot", "a.b")},
    )
    rows = write_shards(
        shuffle_into_shards(docs_df, 5, bucket_bytes=50_000), str(tmp_path / "shards")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(corpus)
    assert {(row.bucket, row.row, row["a.b"]) for row in rows} == {
        ("bucket", "row", "a.b")
    }
    assert_balanced_and_contiguous(rows, 5)
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = pq.read_table(file, columns=["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)

    assert set(
        shuffle_into_shards(docs_df.repartition(4), 5, bucket_bytes=50_000).collect()
    ) == set(rows)
    assert set(
        shuffle_into_shards(docs_df, 5, seed=1, bucket_bytes=50_000).collect()
    ) != set(rows)


def test_handles_small_and_empty_input_without_python_udfs(spark, tmp_path):
    shuffled_df = shuffle_into_shards(make_docs_df(spark, [(1, "a"), (2, "b")]), 8)
    assert_balanced_and_contiguous(shuffled_df.collect(), 8)
    assert not any(
        keyword in shuffled_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert (
        write_shards(
            shuffle_into_shards(make_docs_df(spark, []), 8), str(tmp_path / "shards")
        ).collect()
        == []
    )


def test_report_shuffles_sample_into_balanced_shards(spark):
    rows = queries.sharding(spark, sample_dir()).collect()
    expected_sizes = {
        doc_id: len(text.encode()) + 1 for doc_id, text in load_sample_corpus()
    }
    assert {row.doc_id: row.size for row in rows} == expected_sizes
    assert_balanced_and_contiguous(rows, 8)
    doc_ids = [
        row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert abs(np.corrcoef(doc_ids, range(len(doc_ids)))[0, 1]) < 0.25
