"""Tests for language identification: feature extraction, scoring and accuracy on held-out documents."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablesync.llm import queries
from tablesync.llm.language import NgramFeatures, train
from tests.llm.corpora import make_docs_df, load_sample_table


def feature_counts(texts: list[str]) -> list[Counter]:
    features = NgramFeatures()
    counts = [Counter() for _ in texts]
    for offsets, feature_ids in features.of(pa.array(texts)):
        for row, row_features in enumerate(
            np.split(feature_ids, offsets[1:-1], axis=1)
        ):
            counts[row].update(row_features[row_features != features.count].tolist())
    return counts


def test_features_match_full_text_ngrams_regardless_of_batching():
    texts = ["ab", "", "Ünï😀" * 20_000, "c", "ABAB"]
    batch_counts = feature_counts(texts)
    assert batch_counts == [feature_counts([text.lower()])[0] for text in texts]
    for text, counts in zip(texts, batch_counts, strict=True):
        ngram_counts = Counter(
            text[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) - n + 1)
        )
        assert sorted(counts.values()) == sorted(ngram_counts.values())


def test_scores_are_naive_bayes_posteriors_and_texts_without_letters_are_undetermined(
    spark,
):
    training_docs = [(1, "aa"), (1, "aa"), (2, "b"), (3, None), (4, "zzz")]
    model = train(
        make_docs_df(spark, training_docs, lang=["x", "x", "y", "w", None]), smoothing=1
    )
    assert model.languages == ["x", "y"]

    texts = ["a", "b" * 300_000, None, "", "12 - 3"]
    rows = sorted(
        model.predict(
            make_docs_df(spark, enumerate(texts), score=["old"] * 5)
        ).collect()
    )
    raw_score_x = 2 * 5 / (6 + NgramFeatures().count)
    raw_score_y = 1 / (1 + NgramFeatures().count)
    assert (rows[0].lang_pred, rows[0].score) == (
        "x",
        pytest.approx(raw_score_x / (raw_score_x + raw_score_y), rel=1e-5),
    )
    assert [(row.lang_pred, row.score) for row in rows[1:]] == [
        ("y", 1.0),
        *[("und", 0.0)] * 3,
    ]
    assert model.predict(make_docs_df(spark, [])).collect() == []


def test_ties_resolve_to_first_language_and_empty_training_set_predicts_undetermined(
    spark,
):
    docs_df = make_docs_df(spark, [(None, "same"), (None, "same")], lang=["y", "x"])
    assert {
        (row.lang_pred, row.score) for row in train(docs_df).predict(docs_df).collect()
    } == {("x", 0.5)}
    assert {
        row.lang_pred for row in train(docs_df.limit(0)).predict(docs_df).collect()
    } == {"und"}
    with pytest.raises(ValueError, match="at most 1 languages"):
        train(docs_df, NgramFeatures(bits=25))


def test_held_out_accuracy_meets_threshold(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    true_labels = {
        row["doc_id"]: row["lang"] for row in load_sample_table(folder=data_dir)
    }
    rows = queries.language_id(spark, data_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and len(is_correct) > 0.2 * len(rows)
    assert sum(is_correct) >= 0.97 * len(is_correct)
