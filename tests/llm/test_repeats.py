"""Tests for byte-level and word-level deduplication against a brute-force index of all sliding windows."""

import hashlib
import random
from collections import Counter
from collections.abc import Sequence
from itertools import compress, groupby

import pytest
from pyspark.sql import functions as F

from tablesync.llm import queries
from tablesync.llm.blocks import BlockConfig
from tablesync.llm.substring_dedup import remove_repeated_words
from tablesync.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    Doc,
    make_docs_df,
    make_edge_case_corpus,
    random_text,
    rank,
    load_sample_corpus,
    sample_dir,
    words_of,
)

# The second plan simulates a large corpus: many blocks, multi-stage shuffles, and skewed minimiser keys.
PLANS = [
    {},
    {"blocking": BlockConfig(block_bytes=9000, max_fan_out=3), "hot_minimiser": 10},
]


def reference_keep_masks(
    doc_ids: list[int | None], sequences: list[Sequence], window_size: int
) -> list[list[bool]]:
    min_ranks = {}
    for doc_id, tokens in zip(doc_ids, sequences, strict=True):
        for start in range(len(tokens) - window_size + 1):
            min_ranks[tokens[start : start + window_size]] = min(
                rank(doc_id),
                min_ranks.get(tokens[start : start + window_size], rank(None)),
            )
    masks = [[True] * len(tokens) for tokens in sequences]
    for doc_id, tokens, mask in zip(doc_ids, sequences, masks, strict=True):
        for start in range(len(tokens) - window_size + 1):
            if min_ranks[tokens[start : start + window_size]] < rank(doc_id):
                mask[start : start + window_size] = [False] * window_size
    return masks


def by_bytes(corpus: list[Doc]) -> list[tuple]:
    doc_ids = [doc_id for doc_id, _ in corpus]
    texts = [(text or "").encode() for _, text in corpus]
    return [
        (
            doc_id,
            len(text),
            mask.count(False),
            sum(not keep for keep, _ in groupby(mask)),
            bytes(compress(text, mask)),
        )
        for doc_id, text, mask in zip(
            doc_ids, texts, reference_keep_masks(doc_ids, texts, 50), strict=True
        )
    ]


def by_words(corpus: list[Doc]) -> list[tuple]:
    doc_ids = [doc_id for doc_id, _ in corpus]
    texts = [tuple(words_of(text)) for _, text in corpus]
    return [
        (
            doc_id,
            len(words),
            mask.count(False),
            " ".join(compress(words, mask)).encode(),
        )
        for doc_id, words, mask in zip(
            doc_ids, texts, reference_keep_masks(doc_ids, texts, 13), strict=True
        )
    ]


@pytest.mark.parametrize("plan", PLANS)
def test_remove_repeated_bytes_matches_reference(spark, plan):
    deduped_df = remove_repeated_bytes(
        make_docs_df(spark, make_edge_case_corpus()), **plan
    )
    actual = deduped_df.select(
        "doc_id", "n_bytes", "n_removed", F.size("removed_spans"), "kept_bytes"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(by_bytes(make_edge_case_corpus()))


@pytest.mark.parametrize("plan", PLANS)
def test_remove_repeated_words_matches_reference(spark, plan):
    deduped_df = remove_repeated_words(
        make_docs_df(spark, make_edge_case_corpus()), **plan
    )
    actual = deduped_df.select(
        "doc_id", "n_words", "n_removed", F.col("text").cast("binary")
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(by_words(make_edge_case_corpus()))


@pytest.mark.parametrize(
    ("query", "expected"),
    [(queries.suffix_dedup, by_bytes), (queries.substring_dedup, by_words)],
)
def test_reports_return_hashes_of_deduplicated_sample(spark, query, expected):
    expected_rows = [
        (*fields, hashlib.sha256(kept_bytes).hexdigest())
        for *fields, kept_bytes in expected(load_sample_corpus())
    ]
    assert sorted(map(tuple, query(spark, sample_dir()).collect())) == sorted(
        expected_rows
    )


def test_splitting_multibyte_character_leaves_valid_utf8(spark):
    shared_text = "0123456789" * 6
    docs_df = make_docs_df(spark, [(1, f"é{shared_text}é"), (2, f"<©{shared_text}è>")])
    row = remove_repeated_bytes(docs_df).filter("doc_id = 2").first()
    assert (row.text, row.kept_bytes) == ("<>", b"<\xc2\xa8>")
    assert [tuple(span) for span in row.removed_spans] == [(2, 64)]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_long_texts_are_deduplicated_in_full(spark, operator):
    long_text = random_text(random.Random(0), 60_000)
    repetitive_text = "a " * 100_000
    docs_df = make_docs_df(
        spark,
        [
            (1, long_text),
            (2, f"New {long_text}"),
            (3, repetitive_text),
            (4, repetitive_text),
            (5, long_text[-300:].split(" ", 1)[1]),
        ],
    )
    actual = dict(operator(docs_df).select("doc_id", F.trim("text")).collect())
    assert actual == {1: long_text, 2: "New", 3: repetitive_text.strip(), 4: "", 5: ""}


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_preserves_extra_columns_and_handles_empty_input(spark, operator):
    extra_columns = {
        "place": ["a"],
        "row": [[1.5]],
        "result": [True],
        "a.b": [3],
        "n_removed": ["old"],
    }
    docs_df = make_docs_df(spark, [(1, "short")], **extra_columns).withColumn(
        "seen", F.timestamp_seconds(F.lit(5))
    )
    row = operator(docs_df).first()
    assert row.asDict().items() >= {**docs_df.first().asDict(), "n_removed": 0}.items()
    assert operator(make_docs_df(spark, [])).collect() == []
