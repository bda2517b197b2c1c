"""Tests for block-max WAND against exhaustive scoring, and for benchmark contamination detection."""

import random

import numpy as np
import pytest

from tablesync.llm import bm25, queries
from tablesync.llm.arrays import lengths_to_offsets
from tablesync.llm.decontamination import detect_contamination
from tests.llm.corpora import (
    make_docs_df,
    apply_random_edits,
    random_text,
    load_sample_corpus,
    sample_dir,
    load_sample_table,
)

ITEM_SCHEMA = "item_id bigint, text string, answer string"


@pytest.mark.parametrize("share", [0.05, 0.3, 0.5, 0.9])
def test_search_matches_exhaustive_scoring(share):
    rng = np.random.default_rng(0)
    term_counts = rng.poisson(3 / np.arange(1, 121), (61, 120))
    term_counts[:, 0] += 1
    term_counts[0, -1] += 1
    items, terms = np.nonzero(term_counts)
    impacts = bm25.bm25_impacts(
        items,
        term_counts[items, terms],
        (term_counts > 0).sum(axis=0)[terms],
        61,
        term_counts.sum() / 61,
    )
    impact_matrix = np.zeros_like(term_counts)
    impact_matrix[items, terms] = impacts
    query_terms = [
        np.flatnonzero(rng.random(120) < density) for density in np.linspace(0, 1, 200)
    ]

    threshold = int(share * bm25.FULL_SCORE)
    index = bm25.build_index(terms, items, impacts, threshold)
    matches = bm25.search(
        index,
        np.concatenate(query_terms),
        lengths_to_offsets([len(query) for query in query_terms]),
    )
    scores = np.array([impact_matrix[:, query].sum(axis=1) for query in query_terms])
    assert sorted(matches) == [
        (query, item, scores[query, item])
        for query, item in np.argwhere(scores >= threshold)
    ]


def test_impacts_favour_rare_terms_and_saturate():
    rare, common, repeated = bm25.bm25_impacts(
        np.zeros(3, int), np.array([1, 1, 9]), np.array([1, 50, 50]), 100, 11
    )
    assert common < repeated < (bm25.K1 + 1) * common < rare


@pytest.mark.parametrize("shard_bytes", [10**6, 4000])
def test_detects_injected_items_without_false_positives(spark, shard_bytes):
    rng = random.Random(2)
    items = [
        (item_id, random_text(rng, 10), random_text(rng, 3)) for item_id in range(40)
    ]
    items += [
        (40, random_text(rng, 150), None),
        (None, random_text(rng, 20), None),
        (42, None, None),
        (43, "ka", "lo"),
    ]

    def format_item(index: int) -> str:
        return f"{items[index][1]} {items[index][2] or ''}"

    def pad_with_noise(passage: str, words_before: int = 100) -> str:
        return f"{random_text(rng, words_before)} {passage} {random_text(rng, 100)}"

    cases = [
        *(
            (pad_with_noise(format_item(1), words_before), [1])
            for words_before in range(50, 140, 9)
        ),
        (pad_with_noise(format_item(2).upper().replace(" ", " -\n")), [2]),
        (pad_with_noise(f"{items[3][1]} The answer is: {items[3][2]}"), [3]),
        (pad_with_noise(f"{format_item(4)} {format_item(5)}"), [4, 5]),
        (pad_with_noise(apply_random_edits(rng, format_item(40), 10)), [40]),
        (f"{random_text(rng, 50_000)} {format_item(41)}", [None]),
        (format_item(6), [6]),
        (pad_with_noise(items[7][1]), []),
        (pad_with_noise(" ".join(reversed(format_item(8).split()))), []),
        *((text, []) for text in (pad_with_noise("ka lo"), "", None, "?!")),
    ]
    docs_df = make_docs_df(
        spark, enumerate(text for text, _ in cases), leaks=["old"] * len(cases)
    )
    benchmark_df = spark.createDataFrame([*items, items[1]], ITEM_SCHEMA).coalesce(1)
    rows = sorted(
        detect_contamination(
            docs_df, benchmark_df, answer="answer", shard_bytes=shard_bytes
        ).collect()
    )
    assert [sorted(leak.item_id for leak in row.leaks) for row in rows] == [
        expected_ids for _, expected_ids in cases
    ]
    assert [row.contaminated for row in rows] == [
        bool(expected_ids) for _, expected_ids in cases
    ]
    assert tuple(rows[0].leaks[0]) == (1.0, 1.0, 1.0, 1)


def test_report_flags_only_sample_documents_containing_benchmark_items(spark):
    items = [row["text"].upper() for row in load_sample_table("benchmark")]
    expected_counts = {
        doc_id: sum(item in text.upper() for item in items)
        for doc_id, text in load_sample_corpus()
    }
    assert any(expected_counts.values())
    assert {
        row.doc_id: row.n_items
        for row in queries.decontamination(spark, sample_dir()).collect()
    } == expected_counts


def test_empty_inputs_produce_no_leaks(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "one two three four five six seven", None)], ITEM_SCHEMA
    ).coalesce(1)
    assert detect_contamination(make_docs_df(spark, []), benchmark_df).collect() == []
    row = detect_contamination(
        make_docs_df(spark, [(None, "one two three four five six seven")]),
        benchmark_df.limit(0),
    ).first()
    assert (row.leaks, row.contaminated) == ([], False)
