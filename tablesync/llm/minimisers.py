"""Split texts into fragments so that identical windows always fall in fragments with the same key.

A window's minimiser is its k-mer (short fixed-length substring) with the smallest hash. Consecutive windows usually
share a minimiser and are merged into one fragment, known in genome assembly as a super-k-mer.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablesync.llm.arrays import substrings
from tablesync.llm.hashing import hash_spans, window_hashes

# Windows per chunk, small enough for the arrays to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class TextUnits(NamedTuple):
    """Texts flattened into one sequence of units (bytes or words).

    `offsets` holds the index of each text's first unit. `bounds` holds each unit's byte offset, or is None when
    the units are bytes.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray | None = None

    @property
    def size(self) -> int:
        return int(self.offsets[-1])

    def codes(self) -> np.ndarray:
        """Return an integer code for each unit. Identical units get the same code."""
        return (
            self.data
            if self.bounds is None
            else hash_spans(self.data, self.bounds[:-1], np.diff(self.bounds))
        )

    def strings(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return substrings(self.data, *self._in_bytes(starts, lengths))

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return hash_spans(
            self.data, *self._in_bytes(starts, np.full(len(starts), length))
        )

    def _in_bytes(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self.bounds is None:
            return starts, lengths
        return self.bounds[starts], self.bounds[starts + lengths] - self.bounds[starts]


class Fragments(NamedTuple):
    """Runs of `windows` consecutive windows starting at unit `start`, with the minimiser at relative offset `anchor`."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    minimiser_hash: np.ndarray


def split_by_minimisers(
    units: TextUnits, window_size: int, minimiser_size: int
) -> Fragments:
    """Assign each window that does not cross a text boundary to exactly one fragment."""
    codes = units.codes()
    num_windows = max(0, units.size - window_size + 1)
    is_start = np.zeros(units.size + 1, bool)
    is_start[units.offsets] = is_start[
        np.maximum(units.offsets - window_size + 1, 0)
    ] = is_start[::_CHUNK_SIZE] = True

    anchors = [np.zeros(0, np.int64)]
    for chunk_start in range(0, num_windows, _CHUNK_SIZE):
        positions = _minimiser_positions(
            codes[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1],
            window_size,
            minimiser_size,
        )
        is_start_view = is_start[chunk_start : chunk_start + len(positions)]
        is_start_view[1:] |= positions[1:] != positions[:-1]
        anchors.append(
            positions[np.flatnonzero(is_start_view)].astype(np.int64) + chunk_start
        )

    starts = np.flatnonzero(is_start[:num_windows])
    text_indices = np.searchsorted(units.offsets, starts, "right") - 1
    in_bounds = starts + window_size <= units.offsets[text_indices + 1]
    window_counts = np.diff(starts, append=num_windows)[in_bounds]
    anchors = np.concatenate(anchors)[in_bounds]
    starts = starts[in_bounds]
    return Fragments(
        text_indices[in_bounds],
        starts,
        window_counts,
        anchors - starts,
        units.hashes(anchors, minimiser_size),
    )


def _minimiser_positions(
    codes: np.ndarray, window_size: int, minimiser_size: int
) -> np.ndarray:
    """Return each window's minimiser position, using a sliding minimum over (hash, position) packed into a uint64."""
    hashes = window_hashes(codes.astype(np.uint32), minimiser_size)
    minima = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    num_compared = 1
    num_candidates = window_size - minimiser_size + 1
    while num_compared < num_candidates:
        step = min(num_compared, num_candidates - num_compared)
        minima = np.minimum(minima[:-step], minima[step:])
        num_compared += step
    return minima.astype(np.uint32)
