"""Detect benchmark contamination in training documents."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablesync.llm import bm25
from tablesync.llm.arrays import (
    equal_run_offsets,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
)
from tablesync.llm.documents import (
    Columns,
    map_text_chunks,
    valid_text,
    with_struct_fields,
)
from tablesync.llm.words import split_terms
from tablesync.storage.scratch import materialize

_MIN_STRIDE = 64
_UNKNOWN_TERM = -1


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding whether a passage contains a benchmark item.

    An item is a candidate if the passage's BM25 score is at least `min_score` of the item's self-match score. A
    question or answer term overlaps if it is part of an n-gram of size `gram` that also occurs in the passage. A
    leak requires a question overlap of at least `min_overlap`, plus either an answer overlap of at least
    `min_overlap` or at least `telling_terms` overlapping question terms. Items with fewer than `min_item_terms`
    terms are skipped because they match by chance.
    """

    min_score: float = 0.5
    gram: int = 4
    min_overlap: float = 0.5
    telling_terms: int = 13
    min_item_terms: int = 6


class _IndexShard(NamedTuple):
    """Indexed benchmark items, stored as flattened term ids. Item i's first `questions[i]` terms are its question."""

    index: bm25.InvertedIndex
    vocabulary: pa.Array
    item_ids: list
    terms: np.ndarray
    offsets: np.ndarray
    questions: np.ndarray


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    question: str = "text",
    answer: str | None = None,
    rules: ContaminationRules = ContaminationRules(),
    shard_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Add `leaks` (matched benchmark items, best match first) and a `contaminated` flag to each document.

    `benchmark` must have `item_id` and the columns named by `question` and `answer`. If an item has no answer,
    its last quarter is used as the answer. Each text is split into overlapping passages, sized so that any item
    fits entirely within one. Each passage queries a BM25 index of the items, and every candidate is verified by
    n-gram overlap. Case and punctuation are ignored. Each leak holds the `item_id` and the `question_overlap`,
    `answer_overlap` and `score` (all from 0 to 1) of its best-matching passage.

    Documents are not shuffled. The index is broadcast in shards covering about `shard_bytes` of items each, so a
    larger benchmark takes one pass over the documents per shard.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Rows are checked independently,
    and duplicate items count once. Empty input returns no rows. Existing columns with the output names are
    overwritten.
    """
    items_df = materialize(
        _tokenize_benchmark(benchmark, question, answer).filter(
            F.size("terms") >= max(1, rules.min_item_terms)
        )
    )
    item_length = F.size("terms")
    stats = items_df.agg(
        F.count("*").alias("items"),
        F.avg(item_length).alias("mean_length"),
        F.max(item_length).alias("max_length"),
        F.sum(F.octet_length(F.concat_ws(" ", "terms"))).alias("bytes"),
    ).first()
    doc_freqs_df = (
        items_df.select(F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    leaks_type = f"array<struct<question_overlap: double, answer_overlap: double, score: double, item_id: {id_type}>>"
    checked_df = docs.withColumn("leaks", F.array().cast(leaks_type))
    num_shards = math.ceil((stats["bytes"] or 0) / shard_bytes)
    for shard_id in range(num_shards):
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "terms"), F.lit(num_shards)) == shard_id
        )
        vocabulary = doc_freqs_df.join(
            shard_df.select(F.explode("terms").alias("term")).distinct(), "term"
        ).toArrow()
        if len(vocabulary):
            shard = _index_shard(shard_df.toArrow(), vocabulary, stats, rules)
            shard_leaks = _leaks_column(
                docs, shard, max(_MIN_STRIDE, stats["max_length"]), rules, leaks_type
            )
            checked_df = (
                materialize(checked_df) if shard_id else checked_df
            ).withColumn("leaks", F.concat("leaks", shard_leaks))
    result_col = F.struct(
        F.sort_array("leaks", asc=False).alias("leaks"),
        (F.size("leaks") > 0).alias("contaminated"),
    )
    return with_struct_fields(checked_df, result_col)


def _tokenize_benchmark(
    benchmark: DataFrame, question: str, answer: str | None
) -> DataFrame:
    def tokenize_chunk(texts: pa.Array) -> Columns:
        vocabulary, term_ids, offsets = split_terms(texts)
        return {
            "terms": pa.LargeListArray.from_arrays(offsets, vocabulary.take(term_ids))
        }

    def tokenize_column(text_col: Column) -> Column:
        return map_text_chunks(tokenize_chunk, "terms array<string>", text_col)["terms"]

    tokenized_df = benchmark.select(
        "item_id",
        tokenize_column(valid_text(question)).alias("question"),
        (
            tokenize_column(valid_text(answer))
            if answer
            else F.array().cast("array<string>")
        ).alias("answer"),
    )
    question_len = F.size("question")
    question_len = F.when(F.size("answer") > 0, question_len).otherwise(
        question_len - F.floor(question_len / 4)
    )
    return tokenized_df.select(
        "item_id",
        F.concat("question", "answer").alias("terms"),
        question_len.alias("question"),
    ).distinct()


def _index_shard(
    items: pa.Table, doc_freqs: pa.Table, stats: Row, rules: ContaminationRules
) -> _IndexShard:
    """Build a shard's BM25 index using benchmark-wide statistics, so that scores do not depend on sharding."""
    vocabulary = doc_freqs["term"].combine_chunks()
    lengths = pc.list_value_length(items["terms"]).to_numpy()
    term_ids = pc.index_in(pc.list_flatten(items["terms"]), vocabulary).to_numpy()
    postings, term_freqs = np.unique(
        run_indices(lengths) * len(vocabulary) + term_ids, return_counts=True
    )
    posting_items, posting_terms = np.divmod(postings, len(vocabulary))
    posting_doc_freqs = doc_freqs["count"].to_numpy()[posting_terms]
    impacts = bm25.bm25_impacts(
        posting_items,
        term_freqs,
        posting_doc_freqs,
        stats["items"],
        stats["mean_length"],
    )
    index = bm25.build_index(
        posting_terms,
        posting_items,
        impacts,
        max(1, round(rules.min_score * bm25.FULL_SCORE)),
    )
    item_ids = items["item_id"].to_pylist()
    question_lengths = items["question"].to_numpy()
    return _IndexShard(
        index,
        vocabulary,
        item_ids,
        term_ids,
        lengths_to_offsets(lengths),
        question_lengths,
    )


def _leaks_column(
    docs: DataFrame,
    shard: _IndexShard,
    stride: int,
    rules: ContaminationRules,
    leaks_type: str,
) -> Column:
    # Unlike task closures, broadcasts cannot pickle classes by value, so broadcast plain tuples.
    broadcast_shard = docs.sparkSession.sparkContext.broadcast(
        (tuple(shard.index), shard[1:])
    )

    def find_leaks(texts: pa.Array) -> Columns:
        index_fields, shard_fields = broadcast_shard.value
        return {
            "leaks": _find_leaks_in_texts(
                texts,
                _IndexShard(bm25.InvertedIndex(*index_fields), *shard_fields),
                stride,
                rules,
            )
        }

    return map_text_chunks(find_leaks, f"leaks {leaks_type}", valid_text())["leaks"]


def _find_leaks_in_texts(
    texts: pa.Array, shard: _IndexShard, stride: int, rules: ContaminationRules
) -> list[list[tuple]]:
    vocabulary, term_ids, offsets = split_terms(texts)
    term_ids = (
        pc.index_in(vocabulary, shard.vocabulary.cast(vocabulary.type))
        .fill_null(_UNKNOWN_TERM)
        .to_numpy()[term_ids]
    )
    passage_counts = np.maximum(1, (np.diff(offsets) - 1) // stride)
    text_indices = run_indices(passage_counts)
    starts = offsets[text_indices] + stride * concat_ranges(0, passage_counts)
    ends = np.minimum(starts + 2 * stride, offsets[text_indices + 1])

    best_matches = [{} for _ in range(len(texts))]
    for passage_idx, item_idx, score in bm25.search(
        shard.index, *_build_queries(term_ids, starts, ends)
    ):
        if overlaps := _verify_leak(
            term_ids[starts[passage_idx] : ends[passage_idx]].tolist(),
            shard,
            item_idx,
            rules,
        ):
            matches = best_matches[text_indices[passage_idx]]
            matches[item_idx] = max(
                matches.get(item_idx, ()),
                (*overlaps, min(1.0, score / bm25.FULL_SCORE)),
            )
    return [
        [(*metrics, shard.item_ids[item_idx]) for item_idx, metrics in matches.items()]
        for matches in best_matches
    ]


def _build_queries(
    term_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's distinct in-vocabulary term ids as a flat array, with per-passage offsets."""
    known_positions = np.flatnonzero(term_ids != _UNKNOWN_TERM)
    known_starts = np.searchsorted(known_positions, starts)
    lengths = np.searchsorted(known_positions, ends) - known_starts
    keys = np.sort(
        run_indices(lengths) << 32
        | term_ids[known_positions][concat_ranges(known_starts, lengths)]
    )
    keys = keys[equal_run_offsets(keys)[:-1]]
    return keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(starts) + 1) << 32)


def _verify_leak(
    passage: list[int], shard: _IndexShard, item_idx: int, rules: ContaminationRules
) -> tuple[float, float] | None:
    """Return the item's question and answer overlap with the passage, or None if it does not qualify as a leak."""
    term_ids = shard.terms[
        shard.offsets[item_idx] : shard.offsets[item_idx + 1]
    ].tolist()
    question_len = int(shard.questions[item_idx])
    question_overlap, answer_overlap = (
        _ngram_overlap(part, passage, rules.gram)
        for part in (term_ids[:question_len], term_ids[question_len:])
    )
    is_confirmed = (
        answer_overlap >= rules.min_overlap
        or round(question_overlap * question_len) >= rules.telling_terms
    )
    return (
        (question_overlap, answer_overlap)
        if question_overlap >= rules.min_overlap and is_confirmed
        else None
    )


def _ngram_overlap(term_ids: list[int], passage: list[int], n: int) -> float:
    """Return the fraction of `term_ids` covered by the passage's n-grams. Inputs shorter than `n` must match in full."""
    if not term_ids:
        return 1.0
    n = min(n, len(term_ids))
    passage_ngrams = set(zip(*(passage[shift:] for shift in range(n)), strict=False))
    starts = [
        start
        for start in range(len(term_ids) - n + 1)
        if tuple(term_ids[start : start + n]) in passage_ngrams
    ]
    return len({start + offset for start in starts for offset in range(n)}) / len(
        term_ids
    )
