"""Tests for line-level cleaning: metrics against a Python reference, individual rules, and accuracy against labels."""

import os
import random
import re
from collections import Counter

from tablesync.llm import queries
from tablesync.llm.quality import QualityRules, clean_lines
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_corpus,
    random_text,
    load_sample_corpus,
    load_sample_table,
    words_of,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark):
    long_text = random_text(random.Random(0), 150_000)
    corpus = [
        *make_edge_case_corpus(),
        *load_sample_corpus(),
        (1, long_text),
        (2, "a\r\na\n\n \n \na\n😀 <b>"),
        (3, "x y"),
        (3, "z x y z"),
    ]
    rows = (
        clean_lines(make_docs_df(spark, corpus))
        .select(*METRIC_COLUMNS, "kept")
        .collect()
    )
    assert Counter(tuple(row)[:-1] for row in rows) == Counter(
        reference_metrics(*doc) for doc in corpus
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_rules_remove_matching_lines_and_reject_documents_over_loss_threshold(spark):
    rng = random.Random(1)
    body = [random_text(rng, 60), "", f"{random_text(rng, 60)} And a fragment"]
    noise_lines = [
        "Home | News | About us | Contact",
        "Back to top",
        "a caption without an end",
        "buy$$$ now### today!!!",
        "THIS LINE SHOUTS AT YOU.",
        "Copyright by nobody. All rights reserved.",
    ]
    texts = [
        "\n".join([*noise_lines, *body, "Again.", "Again."]),
        "\n".join([*noise_lines, random_text(rng, 25)]),
    ]
    low_loss_row, high_loss_row = (
        clean_lines(make_docs_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert low_loss_row.kept and low_loss_row.text == "\n".join([*body, "Again."])
    expected_counts = {
        "navigation": 2,
        "punctuation": 2,
        "capitals": 1,
        "boilerplate": 1,
        "repeated": 1,
    }
    assert low_loss_row.removed_lines.asDict() == expected_counts
    assert (
        not high_loss_row.kept
        and not high_loss_row.base_failed
        and high_loss_row.lost_share > QualityRules().max_lost_share
    )


def test_lines_are_evaluated_independently(spark):
    texts = ["Wait!\n! Really?", "? Yes."]
    assert [
        row.text
        for row in clean_lines(
            make_docs_df(spark, enumerate(texts)).coalesce(1)
        ).collect()
    ] == texts


def test_filter_results_agree_with_quality_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    is_high_quality = {
        row["doc_id"]: row["quality"] == 1
        for row in load_sample_table("labels", data_dir)
    }
    rows = queries.quality_rules(spark, data_dir).filter("NOT base_failed").collect()
    confusion_matrix = Counter(
        (is_high_quality[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in is_high_quality
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]


def test_overwrites_conflicting_columns_and_handles_empty_input(spark):
    row = clean_lines(
        make_docs_df(spark, [(None, None)], kept=["old"], **{"a.b": [1]})
    ).first()
    assert (row.text, row.kept, row["a.b"]) == ("", False, 1)
    assert clean_lines(make_docs_df(spark, [])).collect() == []
