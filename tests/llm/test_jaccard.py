"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm import queries
from tablesync.llm.blocks import BlockConfig
from tablesync.llm.jaccard import JaccardJoin
from tablesync.llm.token_groups import (
    NO_CLUSTER,
    Group,
    build_groups,
    candidate_pairs,
    compare,
    pairs_with_leaders,
)
from tests.llm.corpora import (
    Doc,
    make_docs_df,
    apply_random_edits,
    make_edge_case_corpus,
    random_text,
    rank,
    load_sample_corpus,
    sample_dir,
    words_of,
)


def shingles(text: str | None) -> set[tuple]:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def similar(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def reference_clusters(corpus: list[Doc]) -> list[list[Doc]]:
    shingle_sets, labels = [shingles(text) for _, text in corpus], list(
        range(len(corpus))
    )
    for i, j in combinations(range(len(corpus)), 2):
        if similar(shingle_sets[i], shingle_sets[j]):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    return [
        [doc for doc, label in zip(corpus, labels, strict=True) if label == cluster_id]
        for cluster_id in set(labels)
    ]


def components(corpus: list[Doc]) -> Counter:
    return Counter(
        (
            doc_id,
            len(shingles(text)),
            min((member_id for member_id, _ in members), key=rank),
        )
        for members in reference_clusters(corpus)
        for doc_id, text in members
    )


@pytest.fixture(scope="module")
def corpus() -> list[Doc]:
    """Extend the edge-case corpus with an edit chain, a very long pair, and pairs at and just below the threshold."""
    rng = random.Random(3)
    edit_chain = [random_text(rng, 60)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    long_text = random_text(rng, 30_000)
    unique_words = [f"n{i}" for i in range(300)]
    boundary_texts = [
        " ".join(part)
        for part in (
            unique_words[:104],
            unique_words[:79],
            unique_words[150:254],
            unique_words[150:228],
        )
    ]
    return [
        *make_edge_case_corpus(),
        *enumerate(
            [
                *edit_chain,
                long_text,
                apply_random_edits(rng, long_text, 300),
                *boundary_texts,
            ],
            start=1000,
        ),
    ]


@pytest.fixture(scope="module")
def join(spark, corpus) -> JaccardJoin:
    """Build a join that exercises the large-corpus code paths: many blocks, and split families and clusters."""
    docs_df = make_docs_df(
        spark,
        corpus,
        **{name: [name] * len(corpus) for name in ("digest", "row", "size", "a.b")},
    )
    return JaccardJoin(
        docs_df, blocking=BlockConfig(block_bytes=100_000), group_members=4
    )


def test_connected_components_match_reference(join, corpus):
    assert Counter(map(tuple, join.components().collect())) == components(corpus)


def test_links_include_all_similar_pairs_of_distinct_texts(join, corpus):
    doc_id_by_text = {}
    for doc_id, text in sorted(corpus, key=lambda doc: rank(doc[0])):
        doc_id_by_text.setdefault(text or "", doc_id)
    shingle_sets = [(doc_id, shingles(text)) for text, doc_id in doc_id_by_text.items()]
    expected = [
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if similar(x, y)
    ]
    assert (1015, 1016, 75, 100) in expected
    assert Counter(map(tuple, join.links().collect())) == Counter(expected)
    expected_members = Counter(
        (doc_id, doc_id_by_text[text or ""]) for doc_id, text in corpus
    )
    assert Counter(map(tuple, join.members().collect())) == expected_members


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(join, corpus):
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == join.docs.columns
    expected_ids = Counter(
        min((doc_id for doc_id, _ in members), key=rank)
        for members in reference_clusters(corpus)
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected_ids


def test_sample_report_matches_reference(spark):
    assert Counter(
        map(tuple, queries.jaccard_join(spark, sample_dir()).collect())
    ) == components(load_sample_corpus())


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(make_docs_df(spark, [])).components().collect() == []


def test_compare_prunes_queries_by_group_token_union():
    def make_group(*token_sets: range) -> Group:
        union = np.unique(np.concatenate(token_sets))
        bitmaps = np.packbits([np.isin(union, tokens) for tokens in token_sets], axis=1)
        return Group(
            np.arange(len(token_sets)),
            np.array([len(tokens) for tokens in token_sets]),
            union,
            bitmaps,
        )

    indexed_group = make_group(range(10), range(5, 15))
    assert compare(make_group(range(9, 19)), indexed_group, 75) is None
    comparison = compare(
        make_group(range(9, 19), range(3, 13), range(1, 10)), indexed_group, 75
    )
    assert comparison.queries.tolist() == [1, 2]
    assert comparison.similar.tolist() == [[False, False], [True, False]]


def test_candidate_pairs_exclude_groups_in_same_cluster(spark):
    tokens = np.arange(20)
    token_sets_df = spark.range(201).select(
        F.col("id").alias("node"),
        F.lit(20).alias("size"),
        F.lit(tokens.tobytes()).alias("tokens"),
        F.lit(tokens[:6].tobytes()).alias("prefix"),
        F.lit(99).alias("family"),
        F.when(F.col("id") < 200, 0).otherwise(NO_CLUSTER).alias("cluster"),
    )
    groups_df = build_groups(token_sets_df, 75, group_members=10)
    assert [pair.queries for pair in candidate_pairs(groups_df).collect()] == [200] * 20
    assert 20 <= pairs_with_leaders(groups_df).count() <= 2 * 21
