"""Vectorised hash functions that are deterministic across processes."""

import numpy as np

from tablesync.llm.arrays import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers."""
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_lanes(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _GOLDEN
        )

    hashes = hash_lanes(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_lanes = (lengths[long_spans] - 1) // 8
    lane_offsets = 8 * concat_ranges(1, extra_lanes)
    tail_hashes = hash_lanes(
        np.repeat(starts[long_spans], extra_lanes) + lane_offsets,
        np.repeat(lengths[long_spans], extra_lanes) - lane_offsets,
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(extra_lanes)[:-1]
    )
    return hashes


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `width` codes, modulo the range of their unsigned dtype."""
    modulus = 256**codes.itemsize
    base = _GOLDEN % modulus
    if width == 1:
        return codes * base
    half_width = width // 2
    half_hashes = window_hashes(codes, half_width)
    hashes = (
        half_hashes[:-half_width] * pow(base, half_width, modulus)
        + half_hashes[half_width:]
    )
    return (hashes[:-1] + codes[width - 1 :]) * base if width % 2 else hashes
