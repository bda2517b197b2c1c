"""Exact detection of text windows that also occur in a document with a smaller ID.

Byte-level and word-level deduplication share this pipeline but use different sorters:

1. Shuffle the documents into blocks once, and compute global frequencies for the minimisers of all windows.
2. Route each fragment with a non-unique minimiser to that minimiser's bucket as a single string.
3. In each bucket, sort whole fragments, then the windows of the distinct ones, and send the matches to the blocks.
4. In each block, remove the duplicate spans from the texts.

A hot minimiser would skew its bucket, so its fragments are first deduplicated within their own block. Only the
distinct windows are shuffled, partitioned by window hash. Equality is always checked on content, never on hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesync.llm import census
from tablesync.llm.arrays import (
    slices_by_size,
    spans_to_mask,
    equal_run_offsets,
    run_indices,
    concat_ranges,
    run_sums,
    stable_argsort,
)
from tablesync.llm.blocks import (
    PARCEL_SCHEMA,
    BlockConfig,
    BlockLayout,
    deserialize_records,
)
from tablesync.llm.documents import Columns, to_record_batch, with_struct_fields
from tablesync.llm.lots import assign_shuffle_keys
from tablesync.llm.minimisers import TextUnits, split_by_minimisers

HOT_MINIMISER_THRESHOLD = 4096

# A sorter takes string starts, string lengths and group offsets, and sorts the strings within each group. It
# returns the sort indices and the offsets of the runs of equal strings in sorted order.
Sorter = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_SORT_BATCH_BYTES = 256 * 1024
_MAX_ID = 2**63 - 1

# Matched windows are either confirmed duplicates, or inherit the status of equal windows at `twin_of` in their block.
_REPEAT = -1
_VERDICT_FIELDS = {
    "to": pa.int32(),
    "start": pa.int32(),
    "windows": pa.int32(),
    "twin_of": pa.int32(),
}
_FRAGMENT_FIELDS = {
    "tag": pa.uint32(),
    "doc_id": pa.int64(),
    "block": pa.int32(),
    "anchor": pa.int32(),
}
_VERDICTS_SCHEMA = pa.schema(_VERDICT_FIELDS)
# Matches found locally in a block are shuffled along with its fragments, as records with a null `string`.
_FRAGMENTS_SCHEMA = pa.schema(
    {**_VERDICT_FIELDS, **_FRAGMENT_FIELDS, "string": pa.binary()}
)


@dataclass(frozen=True)
class DedupStrategy:
    """Parameters and callbacks for one variant of the deduplication pipeline.

    `split` tokenizes texts into the units that `window` and `minimiser` are measured in. `cut` takes a block's
    units and a mask of duplicate window starts, and returns the columns declared in `fields`. A minimiser that
    occurs more than `hot_minimiser` times has its windows distributed across buckets to avoid skew.
    """

    window: int
    minimiser: int
    split: Callable[[pa.Array], TextUnits]
    sorter: Callable[[TextUnits], Sorter]
    cut: Callable[[TextUnits, np.ndarray], Columns]
    fields: str
    hot_minimiser: int


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows, at unit offset `start` in their source block and `at` in the current batch."""

    doc_id: np.ndarray
    block: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    at: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Self:
        return self._make(column[indices] for column in self)

    def single_windows(self) -> Self:
        exploded = self.take(run_indices(self.windows))
        offsets = concat_ranges(0, self.windows)
        ones = np.ones_like(offsets)
        return exploded._replace(
            start=exploded.start + offsets,
            windows=ones,
            anchor=exploded.anchor - offsets,
            at=exploded.at + offsets,
        )


def remove_duplicate_spans(
    docs: DataFrame, strategy: DedupStrategy, blocking: BlockConfig
) -> DataFrame:
    """Find each document's duplicate windows and add the result columns computed by `strategy`."""
    if strategy.window < 1:
        raise ValueError("A window must be at least one unit long.")
    keyed_docs = assign_shuffle_keys(docs)
    layout = blocking.layout(
        docs.sparkSession, keyed_docs.text_bytes, keyed_docs.documents
    )
    assigned_df = keyed_docs.rows.select(
        layout.place_of("lot"),
        F.coalesce(F.col("row.doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("doc_id"),
        F.coalesce("row.text", F.lit("")).alias("text"),
        F.col("row").withField("text", F.lit("")).alias("row"),
    )
    result_type = StructType([assigned_df.schema["row"]]).add(
        "result", StructType.fromDDL(strategy.fields)
    )
    result_schema = to_arrow_schema(result_type)

    def count_minimisers(key: tuple, block: pa.Table) -> pa.Table:
        return _report(strategy, layout, key[0].as_py(), _sort_block(block))

    def route_fragments(
        key: tuple, block: pa.Table, global_counts: pa.Table
    ) -> pa.Table:
        return _route_fragments(
            strategy, layout, key[0].as_py(), _sort_block(block), global_counts
        )

    def find_duplicates(key: tuple, messages: pa.Table) -> pa.Table:
        return _find_bucket_duplicates(strategy, layout, key[0].as_py(), messages)

    def remove_duplicates(block: pa.Table, messages: pa.Table) -> pa.Table:
        return _remove_block_duplicates(
            strategy, result_schema, _sort_block(block), messages
        )

    # Spark reuses identical exchanges, so all three uses of `blocks` read the same shuffle output.
    blocks = layout.grouped(assigned_df)
    counts_df = census.aggregate_counts(
        layout, blocks.applyInArrow(count_minimisers, PARCEL_SCHEMA)
    )
    fragments_df = blocks.cogroup(layout.grouped(counts_df)).applyInArrow(
        route_fragments, PARCEL_SCHEMA
    )
    matches_df = layout.grouped(
        layout.delivered(fragments_df, _FRAGMENTS_SCHEMA)
    ).applyInArrow(find_duplicates, PARCEL_SCHEMA)
    result_df = blocks.cogroup(
        layout.grouped(layout.delivered(matches_df, _VERDICTS_SCHEMA))
    ).applyInArrow(remove_duplicates, result_type)
    return with_struct_fields(result_df, F.col("result"), "row.*")


def _report(
    strategy: DedupStrategy, layout: BlockLayout, block_id: int, block: pa.Table
) -> pa.Table:
    units = strategy.split(block["text"].combine_chunks())
    return census.emit_partial_counts(
        layout,
        block_id,
        split_by_minimisers(units, strategy.window, strategy.minimiser).minimiser_hash,
    )


def _route_fragments(
    strategy: DedupStrategy,
    layout: BlockLayout,
    block_id: int,
    block: pa.Table,
    global_counts: pa.Table,
) -> pa.Table:
    units = strategy.split(block["text"].combine_chunks())
    doc_indices, starts, n_windows, anchors, hashes = split_by_minimisers(
        units, strategy.window, strategy.minimiser
    )
    runs = _WindowRuns(
        block["doc_id"].to_numpy()[doc_indices],
        np.full(len(doc_indices), block_id),
        starts,
        n_windows,
        anchors,
        starts,
    )

    def build_batch(
        source_units: TextUnits, selected_runs: _WindowRuns, keys: np.ndarray
    ) -> pa.RecordBatch:
        strings = source_units.strings(
            selected_runs.at, selected_runs.windows + strategy.window - 1
        )
        routing_cols = {"to": layout.bucket_of(keys), "tag": keys.astype(np.uint32)}
        return to_record_batch(
            _FRAGMENTS_SCHEMA,
            {**selected_runs._asdict(), **routing_cols, "string": strings},
        )

    counts = census.lookup_frequencies(layout, hashes, global_counts)
    shared_indices = np.flatnonzero((counts > 1) & (counts <= strategy.hot_minimiser))
    batches = [build_batch(units, runs.take(shared_indices), hashes[shared_indices])]

    hot_indices = np.flatnonzero(counts > strategy.hot_minimiser)
    hot_indices = hot_indices[np.argsort(hashes[hot_indices], kind="stable")]
    for chunk in slices_by_size(
        n_windows[hot_indices] + strategy.window, _SORT_BATCH_BYTES
    ):
        for local_units, matches, distinct in _deduplicate_fragments(
            strategy,
            build_batch(
                units, runs.take(hot_indices[chunk]), hashes[hot_indices[chunk]]
            ),
        ):
            distinct = distinct._replace(anchor=np.zeros_like(distinct.anchor))
            batches.append(
                build_batch(
                    local_units,
                    distinct,
                    local_units.hashes(distinct.at, strategy.window),
                )
            )
            batches.extend(
                to_record_batch(_FRAGMENTS_SCHEMA, match_cols) for match_cols in matches
            )
    return layout.post(pa.concat_batches(batches), block_id)


def _find_bucket_duplicates(
    strategy: DedupStrategy, layout: BlockLayout, bucket_id: int, messages: pa.Table
) -> pa.Table:
    records = deserialize_records(messages, _FRAGMENTS_SCHEMA)
    batches = [
        records.select(_VERDICTS_SCHEMA.names).filter(records["string"].is_null())
    ]
    for _, matches, _ in _deduplicate_fragments(
        strategy, records.filter(records["string"].is_valid())
    ):
        batches.extend(
            to_record_batch(_VERDICTS_SCHEMA, match_cols) for match_cols in matches
        )
    return layout.post(pa.concat_batches(batches), bucket_id)


def _deduplicate_fragments(
    strategy: DedupStrategy, fragments: pa.RecordBatch
) -> Iterator[tuple[TextUnits, list[Columns], _WindowRuns]]:
    """Deduplicate fragments in batches of `tag` groups. Yield each batch's units, matches and remaining windows."""
    order = stable_argsort(fragments["tag"].to_numpy())
    group_offsets = equal_run_offsets(fragments["tag"].to_numpy()[order])
    group_bytes = run_sums(
        pc.binary_length(fragments["string"]).to_numpy()[order], group_offsets
    )
    for chunk in slices_by_size(group_bytes, _SORT_BATCH_BYTES):
        offsets = group_offsets[chunk.start : chunk.stop + 1]
        batch = fragments.take(order[offsets[0] : offsets[-1]])
        units = strategy.split(batch["string"])
        sorter = strategy.sorter(units)
        group_ids = run_indices(np.diff(offsets))
        runs = _WindowRuns(
            *(batch[name].to_numpy() for name in _WindowRuns._fields[:-1]),
            at=units.offsets[:-1],
        )
        fragment_matches, distinct_indices = _mark_duplicates(
            sorter, strategy.window, runs, group_ids
        )

        # Equal windows have the same minimiser offset, so add that offset to the grouping key.
        windows = runs.take(distinct_indices).single_windows()
        group_ids = (
            np.repeat(group_ids[distinct_indices], runs.windows[distinct_indices])
            * strategy.window
            + windows.anchor
        )
        window_matches, distinct_indices = _mark_duplicates(
            sorter, strategy.window, windows, group_ids
        )
        yield units, [fragment_matches, window_matches], windows.take(distinct_indices)


def _mark_duplicates(
    sorter: Sorter, window: int, runs: _WindowRuns, group_ids: np.ndarray
) -> tuple[Columns, np.ndarray]:
    """Match equal runs to a representative with the smallest `doc_id`. Return the matches and the unmatched indices."""
    candidates = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
    candidates = candidates[stable_argsort(group_ids[candidates])]
    lengths = runs.windows[candidates].astype(np.int64) + window - 1
    order, equal_offsets = sorter(
        runs.at[candidates], lengths, equal_run_offsets(group_ids[candidates])
    )
    candidates = candidates[order]

    doc_ids = runs.doc_id[candidates]
    sizes = np.diff(equal_offsets)
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, equal_offsets[:-1]), sizes
    )
    representatives = np.repeat(
        np.maximum.reduceat(np.where(is_duplicate, 0, candidates), equal_offsets[:-1]),
        sizes,
    )
    match_positions = np.flatnonzero(
        is_duplicate
        | (
            (candidates != representatives)
            & (runs.block[candidates] == runs.block[representatives])
        )
    )
    representative_starts = np.where(
        is_duplicate, _REPEAT, runs.start[representatives]
    )[match_positions]
    matched_indices = candidates[match_positions]
    matches = {
        "to": runs.block[matched_indices],
        "start": runs.start[matched_indices],
        "windows": runs.windows[matched_indices],
    }
    return {**matches, "twin_of": representative_starts}, np.delete(
        np.arange(len(group_ids)), matched_indices
    )


def _remove_block_duplicates(
    strategy: DedupStrategy, schema: pa.Schema, block: pa.Table, messages: pa.Table
) -> pa.Table:
    units = strategy.split(block["text"].combine_chunks())
    matches = deserialize_records(messages, _VERDICTS_SCHEMA)
    starts, n_windows, representative_starts = (
        matches[name].to_numpy() for name in ("start", "windows", "twin_of")
    )
    is_alias = representative_starts != _REPEAT
    is_duplicate = spans_to_mask(
        starts[~is_alias], (starts + n_windows)[~is_alias], units.size
    )
    aliases = concat_ranges(starts[is_alias], n_windows[is_alias])
    representatives = concat_ranges(
        representative_starts[is_alias], n_windows[is_alias]
    )
    while len(
        new_duplicates := aliases[
            is_duplicate[representatives] & ~is_duplicate[aliases]
        ]
    ):
        is_duplicate[new_duplicates] = True
    result = to_record_batch(
        pa.schema(schema.field("result").type), strategy.cut(units, is_duplicate)
    )
    return pa.table(
        [block["row"].cast(schema.field("row").type), result.to_struct_array()],
        schema=schema,
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that offsets into it are deterministic across stages and task retries."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
