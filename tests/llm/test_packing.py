"""Tests for encoding against `tokenizers`, scheduling against a simulation, and sequence packing round trips."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer, normalizers

from tablesync.llm import queries
from tablesync.llm.blocks import BlockConfig
from tablesync.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from tablesync.llm.round_robin import CREDIT, DeficitRoundRobin
from tablesync.llm.tokens import CachingEncoder, tokenizer_file
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_corpus,
    random_text,
    load_sample_corpus,
    sample_dir,
)

TEXT_FRAGMENTS = [
    "a",
    "B",
    "s",
    "'",
    "1",
    ".",
    ",",
    "!",
    " ",
    "  ",
    "\n",
    "\xa0",
    "　",
    "́",
    "é",
    "Σ",
    "<|endoftext|>",
]


@cache
def tokenizer(name: str = queries.TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def encoder(name: str) -> CachingEncoder:
    return CachingEncoder(tokenizer(name).to_str(), cache_bytes=2000)


def encode_text(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1]


def group_by_sequence(segments: list[Row], sequence_length: int) -> list[list[Row]]:
    """Group segments by sequence and assert that they fill consecutive sequences without gaps."""
    sequences, position = defaultdict(list), 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(
            position, sequence_length
        )
        assert 0 < segment.length <= sequence_length - segment.offset
        sequences[segment.sequence_id].append(segment)
        position += segment.length
    return list(sequences.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(name, texts):
    assert encoder(name).by_word
    ids, offsets = encoder(name).encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer(name).encode_batch(texts, add_special_tokens=False)
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_trailing_whitespace_is_encoded_independently_of_next_text():
    name = "byte_bpe_50k.json"
    texts = ["\n\n", "a", ""]
    ids, offsets = encoder(name).encode(pa.array(texts))
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    prefix_tokenizer = Tokenizer.from_str(tokenizer().to_str())
    prefix_tokenizer.normalizer = normalizers.Prepend("x")
    ids, _ = CachingEncoder(prefix_tokenizer.to_str()).encode(pa.array(["one two"]))
    assert (
        ids.tolist() == prefix_tokenizer.encode("one two", add_special_tokens=False).ids
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 40)), min_size=1, max_size=5),
    st.integers(1, 16),
)
def test_closed_form_schedule_matches_simulation(queues, round_tokens):
    totals, weights = zip(*queues, strict=True)
    schedule = DeficitRoundRobin(totals, weights, round_tokens)
    expected_stream = []
    deficits = [0] * len(totals)
    sent_counts = [0] * len(totals)
    while len(expected_stream) < sum(totals):
        for queue, quantum in enumerate(schedule.quanta):
            deficits[queue] += quantum
            while deficits[queue] >= CREDIT and sent_counts[queue] < totals[queue]:
                expected_stream.append((queue, sent_counts[queue]))
                deficits[queue], sent_counts[queue] = (
                    deficits[queue] - CREDIT,
                    sent_counts[queue] + 1,
                )

    spans = [
        (queue, start, min(7, total - start))
        for queue, total in enumerate(totals)
        for start in range(0, total, 7)
    ]
    scheduled_tokens = [
        (position + step, (spans[span_index][0], spans[span_index][1] + start + step))
        for span_index, start, length, position in zip(
            *schedule.turns(*np.array(spans).T), strict=True
        )
        for step in range(length)
    ]
    assert sorted(scheduled_tokens) == list(enumerate(expected_stream))


def test_report_covers_all_sample_tokens_and_preserves_source_mix_per_sequence(spark):
    segments = queries.packing(spark, sample_dir()).collect()
    expected = {doc_id: encode_text(text) for doc_id, text in load_sample_corpus()}
    tokens_per_doc = Counter()
    tokens_per_source = Counter()
    for segment in sorted(segments):
        ids = expected[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            tokens_per_doc[segment.doc_id],
            len(ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            np.array(
                ids[segment.start : segment.start + segment.length], "<u4"
            ).tobytes()
        )
        tokens_per_doc[segment.doc_id] += segment.length
        tokens_per_source[segment.source] += segment.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in expected.items()}
    for sequence in group_by_sequence(segments, 2048)[:-1]:
        for source, total in tokens_per_source.items():
            token_count = sum(
                segment.length for segment in sequence if segment.source == source
            )
            assert abs(token_count - 2048 * total / tokens_per_source.total()) <= len(
                tokens_per_source
            )


def test_edge_case_rows_round_trip_regardless_of_input_order(spark):
    corpus = [*make_edge_case_corpus(), (5, random_text(random.Random(0), 20_000))]
    sources = [[None, "a", "b", "c", "a"][len(text or "") % 5] for _, text in corpus]
    docs_df = make_docs_df(spark, corpus, source=sources, ids=sources, queue=sources)
    path = tokenizer_file(queries.TOKENIZER)
    pack_options = {"max_queues": 2, "blocking": BlockConfig(block_bytes=20_000)}
    segments_df = pack_documents(docs_df, path, 1, 100, **pack_options)
    rows = segments_df.collect()
    assert Counter(rows) == Counter(
        pack_documents(docs_df.repartition(2), path, 1, 100, **pack_options).collect()
    )

    unpacked_docs = defaultdict(list)
    sequences = group_by_sequence(rows, 100)
    for segment in (segment for sequence in sequences for segment in sequence):
        if segment.start == 0:
            unpacked_docs[segment.source].append([segment.source, segment.doc_id])
        unpacked_docs[segment.source][-1].extend(
            np.frombuffer(segment.ids, ID_TYPE).tolist()
        )
    expected = [
        (source, doc_id, *encode_text(text))
        for source, (doc_id, text) in zip(sources, corpus, strict=True)
    ]
    assert Counter(
        tuple(doc) for source_docs in unpacked_docs.values() for doc in source_docs
    ) == Counter(expected)

    padded_sequences = [
        b"".join(segment.ids for segment in sequence).ljust(400, b"\0")
        for sequence in sequences
    ]
    assert [
        row.ids for row in sorted(assemble_sequences(segments_df, 100).collect())
    ] == padded_sequences


def test_weights_apply_until_source_is_exhausted(spark):
    docs_df = make_docs_df(
        spark, enumerate(["a " * 99] * 20), source=["books", "web"] * 10
    )
    path = tokenizer_file(queries.TOKENIZER)
    sequences = group_by_sequence(
        pack_documents(docs_df, path, 1, 100, {"books": 4, None: 1}).collect(), 100
    )
    book_token_counts = [
        sum(segment.length for segment in sequence if segment.source == "books")
        for sequence in sequences
    ]
    assert book_token_counts == [80] * 12 + [40] + [0] * 7
    with pytest.raises(ValueError, match="positive weight"):
        pack_documents(docs_df, path, 1, 100, {"books": 4})
    assert pack_documents(docs_df.limit(0), path, 1).collect() == []
