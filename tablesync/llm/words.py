"""Vectorised word splitting on ASCII whitespace: space and the control characters from tab to carriage return."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablesync.llm.arrays import (
    as_bytes,
    as_text,
    factorize,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from tablesync.llm.hashing import hash_spans


class Words(NamedTuple):
    """The bytes of a batch of texts, the byte span of each word, and each text's offset into the word arrays."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.Array:
        return as_text(
            from_bytes(self.data[self.in_word], lengths_to_offsets(self.lengths))
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def split_words(texts: pa.Array) -> Words:
    data, text_offsets = as_bytes(texts)
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        data, in_word, starts, ends - starts, np.searchsorted(starts, text_offsets)
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into lowercase, NFKD-normalised alphanumeric terms.

    Return an array of term strings, the texts' terms as indices into it, and each text's offset. Normalisation
    is slow, so it runs once per distinct word.
    """
    words = split_words(texts)
    word_ids, distinct_words = factorize(words.strings())
    normalised = pc.utf8_lower(pc.utf8_normalize(distinct_words, "NFKD"))
    # The sharp s uppercases to SS, so case-fold it to "ss" to make both forms match.
    terms = split_words(
        pc.replace_substring_regex(
            pc.replace_substring(normalised, "ß", "ss"), r"[^\pL\pM\pN]+", " "
        )
    )
    counts = np.diff(terms.offsets)[word_ids]
    return (
        terms.strings(),
        concat_ranges(terms.offsets[word_ids], counts),
        lengths_to_offsets(counts)[words.offsets],
    )
