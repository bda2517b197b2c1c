"""Compute the corpus-wide frequency of each block's hashes.

Most strings occur only once and need no further shuffling. Each block pre-aggregates its counts, so even the
most frequent hash adds only one record per block to its bucket. Hashes are truncated for the shuffle, so
collisions can overcount but never undercount, and all blocks receive the same count.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablesync.llm.arrays import equal_run_offsets, stable_argsort
from tablesync.llm.blocks import PARCEL_SCHEMA, BlockLayout, deserialize_records

_COUNTS_SCHEMA = pa.schema(
    {"to": pa.int32(), "sender": pa.int32(), "tag": pa.uint32(), "count": pa.uint32()}
)


def emit_partial_counts(
    layout: BlockLayout, partition_id: int, hashes: np.ndarray
) -> pa.Table:
    """Count the hashes of the block at `partition_id`, and route the partial counts to their buckets."""
    keys = np.sort(_pack_keys(layout.bucket_of(hashes), hashes))
    offsets = equal_run_offsets(keys)
    distinct_keys = keys[offsets[:-1]]
    return layout.post(
        _build_counts_batch(
            distinct_keys >> 32, partition_id, distinct_keys, np.diff(offsets)
        ),
        partition_id,
    )


def aggregate_counts(layout: BlockLayout, partial_counts: DataFrame) -> DataFrame:
    """Sum the partial counts, and send each block the totals for its hashes that occur more than once."""

    def sum_bucket_counts(key: tuple, payloads: pa.Table) -> pa.Table:
        partition_id = key[0].as_py()
        records = deserialize_records(payloads, _COUNTS_SCHEMA)
        order = stable_argsort(records["tag"].to_numpy())
        senders, tags, counts = (
            records[name].to_numpy()[order] for name in ("sender", "tag", "count")
        )
        offsets = equal_run_offsets(tags)
        totals = np.repeat(
            np.add.reduceat(counts, offsets[:-1], dtype=np.int64), np.diff(offsets)
        )
        is_duplicate = totals > 1
        return layout.post(
            _build_counts_batch(
                senders[is_duplicate],
                partition_id,
                tags[is_duplicate],
                totals[is_duplicate],
            ),
            partition_id,
        )

    aggregated = layout.grouped(
        layout.delivered(partial_counts, _COUNTS_SCHEMA)
    ).applyInArrow(sum_bucket_counts, PARCEL_SCHEMA)
    return layout.delivered(aggregated, _COUNTS_SCHEMA)


def lookup_frequencies(
    layout: BlockLayout, hashes: np.ndarray, payloads: pa.Table
) -> np.ndarray:
    """Look up a block's hashes in the aggregated counts it received, defaulting to 1."""
    records = deserialize_records(payloads, _COUNTS_SCHEMA)
    duplicate_keys = _pack_keys(records["sender"].to_numpy(), records["tag"].to_numpy())
    indices = pc.index_in(
        _pack_keys(layout.bucket_of(hashes), hashes), pa.array(duplicate_keys)
    )
    return records["count"].take(indices).fill_null(1).to_numpy()


def _pack_keys(buckets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return buckets.astype(np.uint64) << 32 | hashes.astype(np.uint32)


def _build_counts_batch(
    destinations: np.ndarray, sender: int, hashes: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    capped_counts = np.minimum(counts, 2**32 - 1).astype(np.uint32)
    senders = np.full(len(destinations), sender, np.int32)
    return pa.record_batch(
        [
            destinations.astype(np.int32),
            senders,
            hashes.astype(np.uint32),
            capped_counts,
        ],
        _COUNTS_SCHEMA,
    )
