"""Exact substring deduplication across documents using suffix arrays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablesync.llm.arrays import (
    as_bytes,
    as_text,
    spans_to_mask,
    from_bytes,
    lengths_to_offsets,
    run_sums,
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
from tablesync.llm.suffix_sort import SuffixSorter

_RESULT_SCHEMA = """
    text string, kept_bytes binary, n_bytes bigint, n_removed bigint,
    removed_spans array<struct<start: bigint, end: bigint>>
"""


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    blocking: BlockConfig = BlockConfig(),
    hot_minimiser: int = HOT_MINIMISER_THRESHOLD
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that also occurs in a document with a smaller `doc_id`.

    Suffixes are bucketed by the minimiser of their first `min_bytes`, and each bucket sorts its part of the
    suffix array to that depth, so that equal substrings are adjacent. Matches never cross document boundaries,
    and are found in the original input rather than in the deduplicated text.

    Adds `n_bytes`, `n_removed`, the maximal `removed_spans` as byte offsets, and `kept_bytes`, the exact remaining
    bytes. `text` is replaced with those bytes, minus any partial UTF-8 characters left by the removal.

    A null text is treated as empty, and one shorter than `min_bytes` is unchanged. Duplicates within a text or
    between rows with the same id are not removed. Null ids sort last. Empty input returns no rows, and input
    columns with the names above are overwritten.
    """

    def remove_duplicates(units: TextUnits, duplicate_mask: np.ndarray) -> Columns:
        return _remove_spans(
            units, *_merge_duplicate_windows(units, duplicate_mask, min_bytes)
        )

    strategy = DedupStrategy(
        min_bytes,
        max(1, min_bytes // 2),
        _split_into_bytes,
        _make_sorter,
        remove_duplicates,
        _RESULT_SCHEMA,
        hot_minimiser,
    )
    return remove_duplicate_spans(docs, strategy, blocking)


def _split_into_bytes(texts: pa.Array) -> TextUnits:
    return TextUnits(*as_bytes(texts))


def _make_sorter(units: TextUnits) -> Sorter:
    return SuffixSorter(units.data).sort


def _merge_duplicate_windows(
    units: TextUnits, duplicate_mask: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent duplicate windows within each text."""
    starts, run_ends = true_spans(duplicate_mask)
    ends = run_ends + window_size - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | np.isin(starts[1:], units.offsets)
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _remove_spans(units: TextUnits, starts: np.ndarray, ends: np.ndarray) -> Columns:
    span_offsets = np.searchsorted(starts, units.offsets)
    text_starts = np.repeat(units.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )

    def drop_byte_ranges(range_starts: np.ndarray, range_ends: np.ndarray) -> pa.Array:
        remaining_bytes = units.data[
            ~spans_to_mask(range_starts, range_ends, units.size)
        ]
        return from_bytes(
            remaining_bytes,
            units.offsets - lengths_to_offsets(range_ends - range_starts)[span_offsets],
        )

    return {
        "text": as_text(
            drop_byte_ranges(*_align_to_utf8_boundaries(units, starts, ends))
        ),
        "kept_bytes": drop_byte_ranges(starts, ends),
        "n_bytes": np.diff(units.offsets),
        "n_removed": run_sums(ends - starts, span_offsets),
        "removed_spans": pa.LargeListArray.from_arrays(span_offsets, spans),
    }


def _align_to_utf8_boundaries(
    units: TextUnits, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans to UTF-8 character boundaries without letting them overlap."""
    is_continuation_byte = np.append(units.data & 0xC0 == 0x80, False)
    is_continuation_byte[units.offsets] = False
    for _ in range(3):
        starts = starts - is_continuation_byte[starts]
        ends = ends + is_continuation_byte[ends]
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return starts, ends
