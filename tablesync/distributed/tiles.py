"""Count links between many overlapping sets without materializing the edge list.

Sets are partitioned into tiles of bounded size. Each tile is stored as one bitmap per block, with one bit per
member. A matrix product then computes all pairwise overlaps between the members of two tiles.
"""

import sys
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.joins import lookup_join
from tablesync.functions.batched import apply_batched
from tablesync.storage.scratch import materialize

_BLOCKS_PER_BATCH = 4096


class _TileMembers(NamedTuple):
    node: np.ndarray
    copies: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, rows: list[dict]) -> Self:
        return cls._make(np.array([row[name] for row in rows]) for name in cls._fields)


def link_summaries(
    members_df: DataFrame, node_blocks_df: DataFrame, tile_pairs_df: DataFrame
) -> DataFrame:
    """Summarize links between sets that meet the overlap threshold, for each (`tile`, `other`) in `tile_pairs_df`.

    `members_df` has each set's `tile`, `node`, number of `copies` and overlap threshold (`needed`); a pair uses the
    lower of its two thresholds. `node_blocks_df` lists each `block` and its `weight` per `tile` and `node`.

    Returns one row per tile pair and linked `node`, with the number of copies it links to (`links`) and the smallest
    node reachable within that pair (`label`). Each pair's blocks are streamed, so sets can be arbitrarily large.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    sorted_members = F.sort_array(F.collect_list(F.struct("node", "copies", "needed")))
    tiles_df = materialize(
        members_df.groupBy("tile").agg(sorted_members.alias("members"))
    )
    postings_df = materialize(
        node_blocks_df.groupBy("tile", "block", "weight").agg(
            F.collect_list("node").alias("holders")
        )
    )
    bitmaps_df = lookup_join(postings_df, tiles_df, ["tile"]).select(
        "tile",
        "block",
        "weight",
        apply_batched(_bits, "binary", F.col("members.node"), F.col("holders")).alias(
            "bits"
        ),
    )
    tile_data_df = materialize(
        bitmaps_df.unionByName(tiles_df, allowMissingColumns=True)
    )

    pairs_df = tile_pairs_df.select(
        F.least("tile", "other").alias("first"),
        F.greatest("tile", "other").alias("second"),
    )
    pairs_by_tile_df = materialize(
        pairs_df.distinct().withColumn(
            "tile", F.explode(F.array_distinct(F.array("first", "second")))
        )
    )
    pair_data_df = lookup_join(tile_data_df, pairs_by_tile_df, ["tile"]).repartition(
        "first", "second"
    )
    pair_data_df = pair_data_df.sortWithinPartitions(
        "first", "second", F.asc_nulls_first("block"), "tile"
    )
    return pair_data_df.mapInArrow(
        _compare_tile_pairs, "node bigint, links bigint, label bigint"
    )


def _label_components(
    adjacency: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column node of an adjacency matrix with the smallest node in its connected component."""
    sentinel = np.iinfo(np.int64).max
    while True:
        col_labels = np.minimum(
            col_labels, np.where(adjacency, row_labels[:, None], sentinel).min(axis=0)
        )
        new_row_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, sentinel).min(axis=1)
        )
        if np.array_equal(new_row_labels, row_labels):
            return row_labels, col_labels
        row_labels = new_row_labels


def _bits(nodes: list[int], holders: list[int]) -> bytes:
    mask = np.zeros(len(nodes), bool)
    mask[np.searchsorted(nodes, holders)] = True
    return np.packbits(mask).tobytes()


def _compare_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (first, second), pair_rows in groupby(rows, itemgetter("first", "second")):
        # Each block has one row per tile containing it. Rows with a null block sort first and list the tile members.
        block_groups = (
            list(group) for _, group in groupby(pair_rows, itemgetter("block"))
        )
        shared_blocks = (
            (block_rows[0], block_rows[-1])
            for block_rows in block_groups
            if len(block_rows) == 2 or first == second
        )
        left, right = (_TileMembers.of(row["members"]) for row in next(shared_blocks))
        adjacency = _weighted_overlaps(
            shared_blocks, len(left.node), len(right.node)
        ) >= np.minimum.outer(left.needed, right.needed)
        is_same_node = left.node[:, None] == right.node
        labels = _label_components(adjacency | is_same_node, left.node, right.node)
        adjacency &= ~is_same_node
        link_counts = np.concatenate(
            [adjacency @ right.copies, left.copies @ adjacency * (first != second)]
        )
        summary = {
            "node": np.concatenate([left.node, right.node]),
            "links": link_counts,
            "label": np.concatenate(labels),
        }
        yield pa.record_batch(summary).filter(link_counts > 0)


def _weighted_overlaps(
    shared_blocks: Iterator[tuple[dict, dict]], *tile_sizes: int
) -> np.ndarray:
    """Sum the weights of shared blocks for every pair of members across two tiles."""
    overlaps = np.zeros(tile_sizes)
    for blocks in batched(shared_blocks, _BLOCKS_PER_BATCH):
        left, right = (
            np.unpackbits(
                [np.frombuffer(row["bits"], np.uint8) for row in rows],
                axis=1,
                count=size,
            )
            for rows, size in zip(zip(*blocks, strict=True), tile_sizes, strict=True)
        )
        overlaps += (
            left.T * np.array([row["weight"] for row, _ in blocks], float)
        ) @ right
    return overlaps
