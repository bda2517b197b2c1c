"""Word-level substring deduplication across documents, using super-k-mer partitioning."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablesync.llm.arrays import (
    as_bytes,
    as_mask,
    as_text,
    spans_to_mask,
    from_bytes,
    lengths_to_offsets,
    run_counts,
    true_spans,
)
from tablesync.llm.blocks import BlockConfig
from tablesync.llm.documents import Columns
from tablesync.llm.minimisers import TextUnits
from tablesync.llm.repeats import (
    HOT_MINIMISER_THRESHOLD,
    DedupStrategy,
    Sorter,
    remove_duplicate_spans,
)
from tablesync.llm.words import split_words

_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint"


def remove_repeated_words(
    docs: DataFrame,
    window: int = 13,
    *,
    blocking: BlockConfig = BlockConfig(),
    hot_minimiser: int = HOT_MINIMISER_THRESHOLD
) -> DataFrame:
    """Remove every span of `window` consecutive words that also occurs in a document with a smaller `doc_id`.

    Consecutive windows that share a minimiser are shuffled to its bucket as one packed string, then sorted to
    find duplicates. Words are compared exactly, ignoring the whitespace between them. Windows never cross
    document boundaries, and are matched against the original input rather than the deduplicated text.

    Adds `n_words` and `n_removed`, and replaces `text` with the remaining words joined by single spaces.

    Null text has no words, and no words are removed from a text shorter than `window`. Matches within a document
    or between rows with the same ID are not treated as duplicates. Null IDs sort last. Empty input returns no
    rows, and existing columns with the names above are overwritten.
    """

    def remove_windows(units: TextUnits, is_duplicate: np.ndarray) -> Columns:
        starts, ends = true_spans(is_duplicate)
        return _remove_words(
            units, spans_to_mask(starts, ends + window - 1, units.size)
        )

    strategy = DedupStrategy(
        window,
        max(1, window // 2),
        _split_into_words,
        _make_sorter,
        remove_windows,
        _RESULT_SCHEMA,
        hot_minimiser,
    )
    return remove_duplicate_spans(docs, strategy, blocking)


def _split_into_words(texts: pa.Array) -> TextUnits:
    """Split texts into words, each with one trailing space, so that equal word sequences are equal strings."""
    words = split_words(texts)
    empty, space = pa.array(["", " "], pa.large_string())
    data, byte_offsets = as_bytes(
        pc.binary_join_element_wise(words.strings(), empty, space)
    )
    return TextUnits(data, words.offsets, byte_offsets)


def _make_sorter(units: TextUnits) -> Sorter:
    def sort_within_groups(
        starts: np.ndarray, lengths: np.ndarray, group_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        strings = units.strings(starts, lengths)
        sort_keys = pa.record_batch(
            {
                "group": np.repeat(group_offsets[:-1], np.diff(group_offsets)),
                "string": strings,
            }
        )
        order = pc.sort_indices(
            sort_keys, [("group", "ascending"), ("string", "ascending")]
        )
        strings = strings.take(order)
        is_run_start = np.ones(len(starts) + 1, bool)
        is_run_start[1:-1] = as_mask(pc.not_equal(strings[:-1], strings[1:]))
        return order.to_numpy(), np.flatnonzero(is_run_start)

    return sort_within_groups


def _remove_words(units: TextUnits, is_removed: np.ndarray) -> Columns:
    word_bytes = np.diff(units.bounds)
    retained_bytes = from_bytes(
        units.data[np.repeat(~is_removed, word_bytes)],
        lengths_to_offsets(word_bytes * ~is_removed)[units.offsets],
    )
    return {
        "text": pc.ascii_rtrim(as_text(retained_bytes), " "),
        "n_words": np.diff(units.offsets),
        "n_removed": run_counts(is_removed, units.offsets),
    }
