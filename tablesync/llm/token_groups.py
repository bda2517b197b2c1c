"""The token-group matrix: groups of similar sets, each stored with the union of its tokens.

A query's overlap with the union is an upper bound on its overlap with any member, so a single check can prune the
whole group. Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablesync.distributed.joins import lookup_join
from tablesync.llm.arrays import (
    equal_run_offsets,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
)
from tablesync.llm.documents import Columns, to_record_batch
from tablesync.storage.scratch import materialize

GROUP_MEMBERS = 128
NO_CLUSTER = -1

# A member with more tokens than this counts proportionally more towards the group size limit.
_TOKENS_PER_MEMBER = 512
_ROWS_PER_BATCH = 256
_LEADERS_PER_GROUP = 2

_ENTRY_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "smallest": pa.int64(),
        "reach": pa.int64(),
        "indexed": pa.int64(),
    }
)
_GROUPS_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "cluster": pa.int64(),
        "matrix": pa.list_(pa.binary()),
        "entries": pa.list_(_ENTRY_TYPE),
    }
)


class Group(NamedTuple):
    """A group of sets: node ids, full set sizes, the union of their shared tokens, and a bitmap over that union per set."""

    nodes: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    bits: np.ndarray

    @classmethod
    def from_matrix(cls, matrix: list[bytes]) -> "Group":
        nodes, sizes, union = (np.frombuffer(buffer, np.int64) for buffer in matrix[:3])
        return cls(
            nodes,
            sizes,
            union,
            np.frombuffer(matrix[3], np.uint8).reshape(len(nodes), -1),
        )

    def holds(self, columns: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.bits, axis=1)[:, columns]


class Overlaps(NamedTuple):
    """Intersection size, union size and similarity flag for each query-member pair."""

    queries: np.ndarray
    members: np.ndarray
    shared: np.ndarray
    united: np.ndarray
    similar: np.ndarray


def build_groups(sets: DataFrame, threshold_pct: int, group_members: int) -> DataFrame:
    """Partition sets into groups of up to roughly `group_members`, by `cluster` or, if unclustered, by `family`.

    Each group has a `matrix` and index `entries` for its members' prefix tokens. In an entry, `smallest` is the
    minimum size of the members with that token, and `reach` is the maximum size of a set that could be similar to one
    of them if this were their first common token. `indexed` counts the members whose reach is at least their own size.
    """
    family = F.when(F.col("cluster") == NO_CLUSTER, F.col("family")).otherwise(
        F.col("cluster")
    )
    sets = sets.withColumn("family", family)
    member_weight = F.greatest(F.length("tokens") / (8 * _TOKENS_PER_MEMBER), F.lit(1))
    split_counts = (
        sets.groupBy("family")
        .agg(F.ceil(F.sum(member_weight) / group_members).alias("parts"))
        .where("parts > 1")
    )
    grouped = (
        lookup_join(sets, materialize(split_counts), ["family"], "left")
        .groupBy("cluster", "family", F.pmod(F.xxhash64("node"), "parts"))
        .agg(
            F.min("node").alias("group"),
            F.collect_list(F.struct("node", "size", "tokens", "prefix")).alias("sets"),
        )
    )

    def serialize_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            matrices, entries = zip(
                *(
                    _serialize_group(members, threshold_pct)
                    for members in batch["sets"].to_pylist()
                ),
                strict=True,
            )
            flat_entries = pa.StructArray.from_arrays(
                list(map(np.concatenate, zip(*entries, strict=True))),
                fields=_ENTRY_TYPE,
            )
            entry_lists = pa.LargeListArray.from_arrays(
                lengths_to_offsets([len(entry[0]) for entry in entries]), flat_entries
            )
            keys = {name: batch[name] for name in ("group", "cluster")}
            yield to_record_batch(
                _GROUPS_SCHEMA, {**keys, "matrix": matrices, "entries": entry_lists}
            )

    return materialize(
        grouped.select("group", "cluster", "sets").mapInArrow(
            serialize_groups, from_arrow_schema(_GROUPS_SCHEMA)
        )
    )


def _serialize_group(
    members: list[dict], threshold_pct: int
) -> tuple[list[bytes], list[np.ndarray]]:
    nodes, sizes = (
        np.array([member[name] for member in members]) for name in ("node", "size")
    )

    def flatten_field(name: str) -> tuple[np.ndarray, np.ndarray]:
        buffers = [member[name] for member in members]
        return np.frombuffer(b"".join(buffers), np.int64), np.array(
            [len(buffer) // 8 for buffer in buffers]
        )

    tokens, token_counts = flatten_field("tokens")
    union, columns = np.unique(tokens, return_inverse=True)
    membership = np.zeros((len(members), len(union)), bool)
    membership[run_indices(token_counts), columns] = True
    matrix = [
        array.tobytes()
        for array in Group(nodes, sizes, union, np.packbits(membership, axis=1))
    ]

    prefixes, lengths = flatten_field("prefix")
    order = np.argsort(prefixes)
    size = np.repeat(sizes, lengths)[order]
    remaining = (np.repeat(token_counts, lengths) - concat_ranges(0, lengths))[order]
    max_match_size = (100 + threshold_pct) * remaining // threshold_pct - size
    run_starts = equal_run_offsets(prefixes[order])[:-1]
    size_bounds = [
        np.minimum.reduceat(size, run_starts),
        np.maximum.reduceat(max_match_size, run_starts),
    ]
    return matrix, [
        prefixes[order[run_starts]],
        *size_bounds,
        np.add.reduceat(max_match_size >= size, run_starts, dtype=np.int64),
    ]


def _explode_entries(groups: DataFrame) -> DataFrame:
    return groups.select("group", "cluster", F.inline("entries"))


def _distinct_group_pairs(df: DataFrame, other_column: str) -> DataFrame:
    pairs = df.select(
        F.greatest("group", other_column).alias("queries"),
        F.least("group", other_column).alias("group"),
    )
    return materialize(pairs.where("queries != group").distinct())


def pairs_with_leaders(groups: DataFrame) -> DataFrame:
    """Pair each group with the most common leaders of its entries, as likely matches to check before `candidate_pairs`.

    A token's leader is one of the groups where the most members index it. Similar groups tend to share a leader.
    """
    entries = _explode_entries(groups)
    top_group = F.max(F.struct(F.floor(F.log2("indexed")), "group"))["group"]
    leaders = materialize(
        entries.where("indexed > 0").groupBy("token").agg(top_group.alias("leader"))
    )
    with_leaders = lookup_join(entries, leaders, ["token"]).where(
        F.col("group") != F.col("leader")
    )
    rank_window = Window.partitionBy("group").orderBy(
        F.sum(F.col("indexed") + 1).desc(), "leader"
    )
    ranked = with_leaders.groupBy("group", "leader").agg(
        F.row_number().over(rank_window).alias("rank")
    )
    return _distinct_group_pairs(
        ranked.where(F.col("rank") <= _LEADERS_PER_GROUP), "leader"
    )


def candidate_pairs(groups: DataFrame) -> DataFrame:
    """Find every pair of groups that could contain similar sets, excluding pairs in the same cluster.

    Entries are first filtered against one summary per token and cluster. Only matches are joined to the cluster's groups.
    """
    entries = _explode_entries(groups)
    index = entries.where("indexed > 0").select(
        "token",
        *(
            F.col(name).alias(f"their_{name}")
            for name in ("cluster", "group", "smallest", "reach")
        ),
    )
    summaries = index.groupBy("token", "their_cluster").agg(
        F.when(F.count("*") == 1, F.min("their_group")).alias("their_group"),
        F.min("their_smallest").alias("their_smallest"),
        F.max("their_reach").alias("their_reach"),
    )
    candidates = lookup_join(entries, materialize(summaries), ["token"]).where(
        _may_be_similar()
    )
    candidates = materialize(candidates.select(*entries.columns, "their_cluster"))
    return _distinct_group_pairs(
        lookup_join(candidates, index, ["token", "their_cluster"]).where(
            _may_be_similar()
        ),
        "their_group",
    )


def _may_be_similar() -> Column:
    not_same_cluster = (F.col("cluster") == NO_CLUSTER) | (
        F.col("cluster") != F.col("their_cluster")
    )
    within_size_bounds = (F.col("their_smallest") <= F.col("reach")) & (
        F.col("smallest") <= F.col("their_reach")
    )
    return (
        not_same_cluster
        & within_size_bounds
        & ~F.col("group").eqNullSafe(F.col("their_group"))
    )


def compare(queries: Group, group: Group, threshold_pct: int) -> Overlaps | None:
    """Prune queries using their overlap with the group's union as an upper bound, then compute exact overlaps for the rest."""
    _, query_columns, group_columns = np.intersect1d(
        queries.union, group.union, assume_unique=True, return_indices=True
    )
    membership = queries.holds(query_columns)
    max_overlap = membership.sum(axis=1, dtype=np.int64)
    min_union_sizes = queries.sizes + np.maximum(group.sizes.min() - max_overlap, 0)
    candidates = np.flatnonzero(100 * max_overlap >= threshold_pct * min_union_sizes)
    if not len(candidates):
        return None
    exact_dtype = np.float32 if len(group_columns) < 2**24 else np.float64
    overlap_sizes = (
        membership[candidates].astype(exact_dtype)
        @ group.holds(group_columns).astype(exact_dtype).T
    ).astype(np.int64)
    union_sizes = queries.sizes[candidates, None] + group.sizes - overlap_sizes
    return Overlaps(
        queries.nodes[candidates],
        group.nodes,
        overlap_sizes,
        union_sizes,
        100 * overlap_sizes >= threshold_pct * union_sizes,
    )


def search_groups(
    groups: DataFrame,
    pairs: DataFrame,
    threshold_pct: int,
    to_columns: Callable[[Overlaps], Columns],
    schema: pa.Schema,
) -> DataFrame:
    """Query each group with its own members and with the members of the groups matched to it in `pairs`.

    Returns the output of `to_columns` for every group that is not pruned. Clustered groups skip the self-comparison.
    """
    matrices = groups.select("group", "matrix")
    with_queries = lookup_join(
        pairs, matrices.toDF("queries", "query_matrix"), ["queries"]
    )
    cross_group = lookup_join(materialize(with_queries), matrices, ["group"]).select(
        "matrix", "query_matrix"
    )
    within_group = groups.where(F.col("cluster") == NO_CLUSTER).select("matrix")

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            results = []
            for matrix, query_matrix in zip(
                batch["matrix"].to_pylist(),
                batch["query_matrix"].to_pylist(),
                strict=True,
            ):
                if overlaps := compare(
                    Group.from_matrix(query_matrix or matrix),
                    Group.from_matrix(matrix),
                    threshold_pct,
                ):
                    results.append(to_columns(overlaps))
            if results:
                yield to_record_batch(
                    schema,
                    {
                        name: np.concatenate([result[name] for result in results])
                        for name in results[0]
                    },
                )

    return cross_group.unionByName(within_group, allowMissingColumns=True).mapInArrow(
        search_batches, from_arrow_schema(schema)
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _ROWS_PER_BATCH)
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
