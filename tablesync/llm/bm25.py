"""A BM25 inverted index that finds, for a batch of queries, all items whose score reaches a threshold.

The search uses block-max WAND (Ding and Suel, 2011). Because the threshold is fixed, blocks whose upper bound
cannot reach it are pruned first, and the cursors then pivot within the remaining blocks.
"""

from typing import NamedTuple

import numpy as np

from tablesync.llm.arrays import (
    slices_by_size,
    equal_run_offsets,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    run_sums,
    stable_argsort,
)

# The standard BM25 constants for term saturation and length normalisation.
K1, B = 1.2, 0.75

# The score of an item queried with its own terms. Integer impacts keep the bounds free of rounding errors.
FULL_SCORE = 1 << 20

BLOCK_ITEMS = 8

_CELLS_PER_BATCH = 1 << 20


class InvertedIndex(NamedTuple):
    """Posting lists sorted by term and item, split into blocks of `BLOCK_ITEMS` consecutive items.

    A posting's key is `term * n_blocks * BLOCK_ITEMS + item`, and a block's key is `term * n_blocks + block`.
    An item's most common terms are weak as long as their combined score is below half the threshold. A block's
    `weak_bound` is an upper bound on that score, so block selection does not have to scan their long posting lists.
    """

    threshold: int
    keys: np.ndarray
    impacts: np.ndarray
    block_keys: np.ndarray
    block_offsets: np.ndarray
    block_maxima: np.ndarray
    strong_offsets: np.ndarray
    strong_blocks: np.ndarray
    strong_maxima: np.ndarray
    weak_bound: np.ndarray


def bm25_impacts(
    items: np.ndarray,
    term_freqs: np.ndarray,
    doc_freqs: np.ndarray,
    total_items: int,
    mean_length: float,
) -> np.ndarray:
    """Compute the BM25 weight of each posting, scaled so that each item's weights sum to `FULL_SCORE`.

    For each posting, `term_freqs` is its term's frequency in its item, and `doc_freqs` the number of items with the term.
    """
    idf = np.log1p((total_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
    lengths = np.bincount(items, term_freqs)[items]
    weights = (
        idf
        * term_freqs
        * (K1 + 1)
        / (term_freqs + K1 * (1 - B + B * lengths / mean_length))
    )
    return np.ceil(FULL_SCORE * weights / np.bincount(items, weights)[items]).astype(
        np.int64
    )


def build_index(
    terms: np.ndarray, items: np.ndarray, impacts: np.ndarray, threshold: int
) -> InvertedIndex:
    """Build an index from distinct postings with zero-based term and item ids."""
    n_blocks = int(items.max()) // BLOCK_ITEMS + 1
    frequency_order = np.lexsort((-np.bincount(terms)[terms], items))
    is_weak = np.empty(len(terms), bool)
    is_weak[frequency_order] = (
        2 * _running_sums(impacts[frequency_order], items[frequency_order]) < threshold
    )
    weak_scores = np.bincount(items, impacts * is_weak, n_blocks * BLOCK_ITEMS)

    keys = terms * n_blocks * BLOCK_ITEMS + items
    order = np.argsort(keys)
    keys = keys[order]
    impacts = impacts[order]
    is_weak = is_weak[order]
    block_offsets = equal_run_offsets(keys // BLOCK_ITEMS)
    block_keys = keys[block_offsets[:-1]] // BLOCK_ITEMS
    strong_maxima = np.maximum.reduceat(impacts * ~is_weak, block_offsets[:-1])
    strong_terms, strong_blocks = np.divmod(block_keys[strong_maxima > 0], n_blocks)
    return InvertedIndex(
        threshold=threshold,
        keys=keys,
        impacts=impacts,
        block_keys=block_keys,
        block_offsets=block_offsets,
        block_maxima=np.maximum.reduceat(impacts, block_offsets[:-1]),
        strong_offsets=np.searchsorted(strong_terms, np.arange(terms.max() + 2)),
        strong_blocks=strong_blocks,
        strong_maxima=strong_maxima[strong_maxima > 0],
        weak_bound=weak_scores.reshape(n_blocks, BLOCK_ITEMS).max(axis=1),
    )


def search(
    index: InvertedIndex, terms: np.ndarray, offsets: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return every (query, item, score) that reaches the threshold. A query is a run of distinct `terms`."""
    hits, query_lengths = [], np.diff(offsets)
    cells_per_query = len(index.weak_bound) + run_sums(
        np.diff(index.strong_offsets)[terms], offsets
    )
    for query_batch in slices_by_size(cells_per_query, _CELLS_PER_BATCH):
        queries, blocks = _candidate_blocks(
            index,
            terms[offsets[query_batch.start] : offsets[query_batch.stop]],
            query_lengths[query_batch],
        )
        queries += query_batch.start
        for pair_batch in slices_by_size(query_lengths[queries], _CELLS_PER_BATCH):
            lengths = query_lengths[queries[pair_batch]]
            batch_hits = _run_wand(
                index,
                terms[concat_ranges(offsets[queries[pair_batch]], lengths)],
                run_indices(lengths),
                blocks[pair_batch],
            )
            hits.extend(
                (int(queries[pair_batch][pair_id]), item, score)
                for pair_id, item, score in batch_hits
            )
    return hits


def _candidate_blocks(
    index: InvertedIndex, terms: np.ndarray, query_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, block) pairs whose score upper bound reaches the threshold."""
    n_blocks = len(index.weak_bound)
    lengths = np.diff(index.strong_offsets)[terms]
    rows = concat_ranges(index.strong_offsets[terms], lengths)
    cells = (
        np.repeat(run_indices(query_lengths) * n_blocks, lengths)
        + index.strong_blocks[rows]
    )
    bounds = np.bincount(
        cells, index.strong_maxima[rows], len(query_lengths) * n_blocks
    ).reshape(-1, n_blocks)
    return np.nonzero(bounds >= index.threshold - index.weak_bound)


def _run_wand(
    index: InvertedIndex, terms: np.ndarray, pair_ids: np.ndarray, blocks: np.ndarray
) -> list[tuple[int, int, int]]:
    """Run WAND over many (query, block) pairs, advancing their cursors in lockstep."""
    lookup_keys = terms * len(index.weak_bound) + blocks[pair_ids]
    list_ids = np.minimum(
        np.searchsorted(index.block_keys, lookup_keys), len(index.block_keys) - 1
    )
    is_present = index.block_keys[list_ids] == lookup_keys
    pair_ids = pair_ids[is_present]
    list_ids = list_ids[is_present]
    cursors, hits = index.block_offsets[list_ids], []
    while len(cursors):
        order = stable_argsort(
            pair_ids * BLOCK_ITEMS + index.keys[cursors] % BLOCK_ITEMS
        )
        pair_ids = pair_ids[order]
        list_ids = list_ids[order]
        cursors = cursors[order]

        # The pivot is the first item where the cumulative block maxima reach the threshold. A pair without one is done.
        reaches_threshold = (
            _running_sums(index.block_maxima[list_ids], pair_ids) >= index.threshold
        )
        pivots = np.full(len(blocks), BLOCK_ITEMS)
        np.minimum.at(
            pivots,
            pair_ids[reaches_threshold],
            index.keys[cursors[reaches_threshold]] % BLOCK_ITEMS,
        )
        is_active = pivots[pair_ids] < BLOCK_ITEMS
        pair_ids = pair_ids[is_active]
        list_ids = list_ids[is_active]
        cursors = cursors[is_active]

        pivot_keys = index.block_keys[list_ids] * BLOCK_ITEMS + pivots[pair_ids]
        before_pivot = index.keys[cursors] < pivot_keys
        cursors[before_pivot] = np.searchsorted(index.keys, pivot_keys[before_pivot])
        on_pivot = index.keys.take(cursors, mode="clip") == pivot_keys
        scores = np.bincount(pair_ids[on_pivot], index.impacts[cursors[on_pivot]])
        for pair_id in np.flatnonzero(scores >= index.threshold):
            hits.append(
                (
                    pair_id,
                    int(blocks[pair_id] * BLOCK_ITEMS + pivots[pair_id]),
                    int(scores[pair_id]),
                )
            )

        cursors += on_pivot
        is_active = cursors < index.block_offsets[list_ids + 1]
        pair_ids = pair_ids[is_active]
        list_ids = list_ids[is_active]
        cursors = cursors[is_active]
    return hits


def _running_sums(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of values within each run of equal keys."""
    prefix_sums = lengths_to_offsets(values)
    offsets = equal_run_offsets(keys)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
