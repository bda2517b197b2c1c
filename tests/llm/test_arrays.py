"""Tests for the vectorised primitives against pure Python reference implementations."""

import random
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablesync.llm.arrays import slices_by_size, spans_to_mask, lengths_to_offsets
from tablesync.llm.minimisers import TextUnits, split_by_minimisers
from tablesync.llm.suffix_sort import PrefixHashes, SuffixSorter, random_bases
from tablesync.llm.words import split_terms, split_words
from tests.llm.corpora import words_of

quick_settings = settings(max_examples=60, deadline=None, database=None)
TEXTS = st.lists(st.text("ab é\t\n\x0b\x1c\xa0", max_size=40), max_size=6)


@quick_settings
@given(TEXTS)
def test_split_words_matches_regex_without_hash_collisions(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = words.strings().to_pylist()
    assert [actual[start:end] for start, end in pairwise(words.offsets)] == list(
        map(words_of, texts)
    )
    assert (
        len(set(zip(actual, words.hashes(), strict=True)))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_terms_ignore_case_and_punctuation():
    vocabulary, term_ids, offsets = split_terms(
        pa.array(["“Straße,” it's -- CAFÉ!", "", "STRASSE it’s café"])
    )
    actual = vocabulary.take(term_ids).to_pylist()
    assert offsets.tolist() == [0, 4, 4, 8]
    assert actual[:4] == actual[4:]


@quick_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 9)), max_size=8))
def test_spans_to_mask_marks_union_of_spans(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    covered_positions = {
        pos for start, length in spans for pos in range(start, start + length)
    }
    assert spans_to_mask(starts, starts + lengths, 40).tolist() == [
        pos in covered_positions for pos in range(40)
    ]


def test_slices_respect_size_limit_except_for_single_oversized_items():
    assert list(slices_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_equal_windows_share_minimiser_regardless_of_position():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(np.array([0, 5, 12, 40_000, 11, 0, 30_000]))
    data = rng.integers(0, 2, offsets[-1]).astype(np.uint8)
    minimiser_by_window, window_positions = {}, []
    for text_index, start, num_windows, anchor, key in zip(
        *split_by_minimisers(TextUnits(data, offsets), 12, 5), strict=True
    ):
        for step in range(num_windows):
            assert minimiser_by_window.setdefault(
                data[start + step :][:12].tobytes(), (key, anchor - step)
            ) == (key, anchor - step)
            window_positions.append((text_index, start + step))
    assert window_positions == [
        (text_index, pos)
        for text_index, (start, end) in enumerate(pairwise(offsets))
        for pos in range(start, end - 11)
    ]


def sorted_suffixes(
    text: bytes, depth: int, group_offsets: list[int], bases=None
) -> list[list[bytes]]:
    starts = np.arange(len(text))
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), bases)
    order, run_offsets = sorter.sort(
        starts, np.minimum(depth, len(text) - starts), np.array(group_offsets)
    )
    suffixes = [text[start : start + depth] for start in order]
    boundaries = {
        *group_offsets,
        *(pos for pos in range(1, len(text)) if suffixes[pos - 1] != suffixes[pos]),
    }
    assert run_offsets.tolist() == sorted(boundaries)
    return [suffixes[start:end] for start, end in pairwise(group_offsets)]


@quick_settings
@given(st.text("ab\0", min_size=1, max_size=90), st.integers(1, 100), st.data())
def test_suffixes_are_sorted_within_their_groups(text, depth, data):
    text = text.encode()
    group_offsets = sorted(
        {0, len(text), *data.draw(st.lists(st.integers(0, len(text)), max_size=3))}
    )
    expected = [
        sorted(text[pos : pos + depth] for pos in range(start, end))
        for start, end in pairwise(group_offsets)
    ]
    assert sorted_suffixes(text, depth, group_offsets) == expected


def test_suffix_sort_retries_on_hash_collision():
    # With base 1, the hash is the sum of the bytes, so all anagrams collide.
    hashes = PrefixHashes(np.frombuffer(b"abba", np.uint8), base=1)
    assert hashes.common_extensions(
        np.array([0]), np.array([2]), np.array([2])
    ).tolist() == [2]

    text = bytes(random.Random(1).choices(b"ab", k=300))
    actual = sorted_suffixes(text, 8, [0, 300], chain([1], random_bases()))
    assert actual == [sorted(text[pos : pos + 8] for pos in range(300))]
