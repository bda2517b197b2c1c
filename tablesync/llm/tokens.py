"""Encoding of texts into token ids using the `tokenizers` library."""

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tablesync.llm.arrays import (
    as_bytes,
    as_mask,
    as_text,
    factorize,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from tablesync.llm.documents import Columns, chunk_texts, map_text_chunks
from tablesync.llm.words import is_space

ENCODED_CHUNK_BYTES = 3 * 1024**2

_BYTES_PER_CALL = 32 * 1024
_CACHE_BYTES = 48 * 1024**2

# Leading bytes of non-ASCII whitespace and of special tokens.
_UNSAFE_WORD_STARTS = b"\xc2\xe1\xe2\xe3<"

# Per-word encoding is enabled only if it gives the same ids as whole-text encoding on this sample.
_PROBE_TEXT = "It's  a test, isn't it?!\n\nYes... 1,234.5 Déjà vu!\t(ok) 日本語 ΟΔΟΣ. \r\n End.\nx,'s "


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class CachingEncoder:
    """Tokenizer wrapper that caches the ids of each distinct word. Output matches the tokenizer's, without added special tokens."""

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.cache_bytes = cache_bytes
        self.words = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.uint32)
        self.offsets = np.zeros(1, np.int64)
        probe = pa.array([_PROBE_TEXT])
        self.by_word = np.array_equal(
            self._encode_whole(probe)[0], self._encode_by_word(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset."""
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for chunk in chunk_texts(texts, _BYTES_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = as_bytes(texts)
        boundaries = _token_boundaries(data, text_offsets)
        word_ids, distinct_words = factorize(as_text(from_bytes(data, boundaries)))
        entries = self._look_up(distinct_words)
        starts = self.offsets[entries]
        lengths = self.offsets[entries + 1] - self.offsets[entries]
        # Gather into a compact table first so that the large gather stays within the CPU cache.
        table = self.ids[concat_ranges(starts, lengths)]
        counts = lengths[word_ids]
        ids = table[concat_ranges(lengths_to_offsets(lengths)[word_ids], counts)]
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct words, adding any misses. A full cache evicts its newer half."""
        if self.words.nbytes + self.ids.nbytes + self.offsets.nbytes > self.cache_bytes:
            half = len(self.words) // 2
            self.words, self.offsets = self.words[:half], self.offsets[: half + 1]
            self.ids = self.ids[: self.offsets[-1]]
        matches = pc.index_in(self.words, words)
        entries = np.full(len(words), -1)
        entries[matches.drop_null().to_numpy()] = np.flatnonzero(
            as_mask(matches.is_valid())
        )
        misses = np.flatnonzero(entries < 0)
        entries[misses] = len(self.words) + np.arange(len(misses))
        new_words = words.take(misses)
        ids, offsets = self._encode_whole(new_words)
        self.offsets = np.concatenate([self.offsets, len(self.ids) + offsets[1:]])
        self.words, self.ids = pa.concat_arrays(
            [self.words, new_words]
        ), np.concatenate([self.ids, ids])
        return entries


def _token_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no token spans: before a word's leading space, and between a letter and one of `.,!?`."""
    can_start_word = (data > ord(" ")) & ~np.logical_or.reduce(
        [data == byte for byte in _UNSAFE_WORD_STARTS]
    )
    # A trailing space in one text must not count as the leading space of the next text's first word.
    can_start_word[text_offsets[text_offsets < len(data)]] = False
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = np.logical_or.reduce([data == byte for byte in b".,!?"])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space(data[:-1]) & can_start_word[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Vocabulary:
    """A tokenizer loaded on the driver and broadcast to executors. `id_type` is the smallest dtype that fits its ids."""

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.size = tokenizer.get_vocab_size()
        self.id_type = np.dtype("<u2" if self.size < 2**16 else "<u4")
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encode(self, text: Column, eos_id: int) -> Column:
        """Return a struct of the text's token `ids`, with `eos_id` appended and packed as `id_type`, and their count `tokens`."""
        return map_text_chunks(
            self.chunk_encoder(eos_id),
            "ids binary, tokens bigint",
            text,
            ENCODED_CHUNK_BYTES,
        )

    def chunk_encoder(self, eos_id: int) -> Callable[[pa.Array], Columns]:
        """Return the function used by `encode`, for tasks that already run in Python."""
        broadcast, id_type = self._shared, self.id_type

        def encode_chunk(texts: pa.Array) -> Columns:
            # Workers keep broadcast values between tasks, so storing the encoder there preserves its cache.
            if "encoder" not in broadcast.value:
                os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
                broadcast.value["encoder"] = CachingEncoder(
                    broadcast.value["definition"]
                )
            ids, offsets = broadcast.value["encoder"].encode(texts)
            ids_with_eos = np.insert(ids.astype(id_type), offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            return {
                "ids": from_bytes(
                    ids_with_eos.view(np.uint8),
                    lengths_to_offsets(token_counts) * id_type.itemsize,
                ),
                "tokens": token_counts,
            }

        return encode_chunk
