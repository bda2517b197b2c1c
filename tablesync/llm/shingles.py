"""Build word shingle sets and prune them for a prefix-filtered similarity join."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablesync.llm import census
from tablesync.llm.arrays import lengths_to_offsets, concat_ranges, run_counts
from tablesync.llm.blocks import PARCEL_SCHEMA, BlockLayout
from tablesync.llm.documents import chunk_texts
from tablesync.llm.hashing import mix64, window_hashes
from tablesync.llm.words import split_words

_SETS_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "size": pa.int64(),
        "tokens": pa.binary(),
        "prefix": pa.binary(),
        "family": pa.int64(),
        "crowded": pa.bool_(),
    }
)


def text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than `shingle_size` words has one shingle, or none if it has no words.
    """
    sets = []
    for chunk in chunk_texts(texts):
        words = split_words(pc.ascii_lower(chunk))
        word_counts = np.diff(words.offsets)
        offsets = lengths_to_offsets(
            np.maximum(
                word_counts, np.where(word_counts > 0, shingle_size, shingle_size - 1)
            )
        )
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], word_counts)] = words.hashes()
        tokens = mix64(window_hashes(padded_hashes, shingle_size))
        for start, end in pairwise(offsets.tolist()):
            shingles = np.sort(tokens[start : end - shingle_size + 1])
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
    return np.concatenate([np.zeros(0, np.uint64), *sets]), lengths_to_offsets(
        np.array([len(shingles) for shingles in sets], int)
    )


def build_shared_shingle_sets(
    keyed_df: DataFrame,
    texts_df: DataFrame,
    layout: BlockLayout,
    shingle_size: int,
    threshold_percent: int,
    hot_threshold: int,
) -> DataFrame:
    """Compute the shingle set `size` of each distinct text in `texts_df` (`node`, `digest`, one copy's shuffle key `lot`).

    Global document frequencies identify the shingles shared by multiple texts. A text can only be similar to another
    if at least `threshold_percent` percent of its shingles are shared, so only those texts get the remaining columns:

    - `tokens`: the text's shared shingles.
    - `prefix`: the rarest shared shingles in order, enough to guarantee that the prefixes of similar texts intersect.
    - `crowded`: whether any prefix shingle is hot, meaning it occurs in more than `hot_threshold` texts.
    - `family`: a MinHash of the prefix (or of its hot shingles, if any), which similar texts are likely to share.
    """

    def count_shingles(key: tuple, block: pa.Table, metadata: pa.Table) -> pa.Table:
        return census.emit_partial_counts(
            layout,
            key[0].as_py(),
            shingle_sets(_select_representatives(block, metadata)[1], shingle_size)[0],
        )

    def summarize_sets(block: pa.Table, metadata: pa.Table) -> pa.Table:
        nodes, texts = _select_representatives(block, metadata)
        tokens, offsets = shingle_sets(texts, shingle_size)
        frequencies = census.lookup_frequencies(layout, tokens, metadata)
        sizes = np.diff(offsets)
        prefix_lengths = (
            run_counts(frequencies > 1, offsets)
            - np.maximum(1, -(-threshold_percent * sizes // 100))
            + 1
        )
        rows = [
            {"node": node, "size": size}
            for node, size in zip(nodes.to_pylist(), sizes.tolist(), strict=True)
        ]
        for index in np.flatnonzero(prefix_lengths > 0):
            token_slice = slice(offsets[index], offsets[index + 1])
            rows[index] |= _summarize_shared_tokens(
                tokens[token_slice],
                frequencies[token_slice],
                prefix_lengths[index],
                hot_threshold,
            )
        return pa.Table.from_pylist(rows, _SETS_SCHEMA)

    blocks = keyed_df.select(
        layout.place_of("lot"), F.coalesce("row.text", F.lit("")).alias("text")
    )
    blocks = layout.grouped(blocks.withColumn("digest", text_digest()))
    representatives_df = texts_df.select(layout.place_of("lot"), "digest", "node")
    counts_df = census.aggregate_counts(
        layout,
        blocks.cogroup(layout.grouped(representatives_df)).applyInArrow(
            count_shingles, PARCEL_SCHEMA
        ),
    )
    metadata_df = representatives_df.unionByName(counts_df, allowMissingColumns=True)
    return blocks.cogroup(layout.grouped(metadata_df)).applyInArrow(
        summarize_sets, from_arrow_schema(_SETS_SCHEMA)
    )


def _select_representatives(
    block: pa.Table, metadata: pa.Table
) -> tuple[pa.Array, pa.Array]:
    """Return the node IDs and texts of the representative documents in this block."""
    representatives = metadata.filter(metadata["node"].is_valid())
    row_indices = pc.index_in(representatives["digest"], block["digest"])
    return (
        representatives["node"].combine_chunks(),
        block["text"].take(row_indices).combine_chunks(),
    )


def _summarize_shared_tokens(
    tokens: np.ndarray, frequencies: np.ndarray, prefix_length: int, hot_threshold: int
) -> dict:
    tokens = tokens[frequencies > 1]
    frequencies = frequencies[frequencies > 1]
    # Bin frequencies by powers of two and break ties by hash, so near-duplicates rank their shared tokens alike.
    prefix_indices = np.argsort(np.frexp(frequencies)[1], kind="stable")[:prefix_length]
    prefix = tokens[prefix_indices]
    hot_tokens = prefix[frequencies[prefix_indices] > hot_threshold]
    min_hash = int((hot_tokens if len(hot_tokens) else prefix).min() >> 1)
    return {
        "tokens": tokens.tobytes(),
        "prefix": prefix.tobytes(),
        "family": min_hash,
        "crowded": len(hot_tokens) > 0,
    }
