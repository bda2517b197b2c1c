"""Exact Jaccard similarity self-join of documents on word shingles, using a token-group matrix."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.graph import connected_components
from tablesync.distributed.joins import lookup_join
from tablesync.llm.blocks import BlockConfig
from tablesync.llm.documents import Columns
from tablesync.llm.lots import KeyedDocuments, assign_shuffle_keys
from tablesync.llm.shingles import build_shared_shingle_sets, text_digest
from tablesync.llm.token_groups import (
    GROUP_MEMBERS,
    NO_CLUSTER,
    Overlaps,
    build_groups,
    candidate_pairs,
    pairs_with_leaders,
    search_groups,
)
from tablesync.storage.scratch import materialize

_EDGES_SCHEMA = pa.schema({"left": pa.int64(), "right": pa.int64()})
_LINKS_SCHEMA = pa.schema(
    {
        "left": pa.int64(),
        "right": pa.int64(),
        "n_shared": pa.int64(),
        "n_united": pa.int64(),
    }
)


class JaccardJoin:
    """Match documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    Exact duplicates are collapsed first, so each distinct text is one node. Similar nodes are grouped, and a
    group is searched only for queries that pass a filter on its token union. No matches are missed and candidates
    are not capped. Shingles are compared by 64-bit hash after ASCII lowercasing.

    A text with fewer than `shingle_words` words forms a single shingle. A null text or one with no words has no
    shingles and matches nothing. Each row is a separate document, even with a duplicate id; null ids sort last.
    Only `doc_id` and `text` are read, so other column names cannot conflict. Empty input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        percent: int = 75,
        *,
        blocking: BlockConfig = BlockConfig(),
        group_members: int = GROUP_MEMBERS,
    ):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity must be 1 to 100 percent."
            )
        self.docs = docs
        self.shingle_words = shingle_words
        self.percent = percent
        self.blocking = blocking
        self.group_members = group_members

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component."""
        component_id = F.when(F.col("size") > 0, F.col("component_id")).otherwise(
            F.col("doc_id")
        )
        return lookup_join(
            self._rows,
            self._labelled.select("digest", "size", "component_id"),
            ["digest"],
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Return one row per component, the one with the smallest id, plus all rows with no words."""
        canonical_df = self._labelled.filter("leads AND size > 0").select(
            "digest", "first_id"
        )
        has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
        keyed_df = self.docs.filter(has_words).select(
            text_digest().alias("digest"),
            F.struct(F.col("doc_id").alias("id")).alias("id"),
            F.struct("*").alias("row"),
        )
        # Wrap ids in a struct for a null-safe join. Deduplicate first to merge rows before the single shuffle.
        canonical_df = canonical_df.select(
            "digest", F.struct(F.col("first_id").alias("id")).alias("id")
        )
        deduplicated_df = keyed_df.dropDuplicates(["digest", "id"]).join(
            canonical_df, ["digest", "id"], "semi"
        )
        return deduplicated_df.select("row.*").union(self.docs.filter(~has_words))

    def members(self) -> DataFrame:
        """Return each row's `doc_id` and `text_id`, the smallest id among rows with identical text."""
        return lookup_join(self._rows, self._texts, ["digest"]).select(
            "doc_id", F.col("first_id").alias("text_id")
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct texts.

        `left` and `right` are `text_id`s; `n_shared` and `n_united` are the intersection and union sizes. Unlike
        the other results, this one grows quadratically with the size of the largest near-duplicate cluster.
        """
        groups_df = self._groups(
            self._candidates.withColumn("cluster", F.lit(NO_CLUSTER))
        )
        links_df = search_groups(
            groups_df,
            candidate_pairs(groups_df),
            self.percent,
            _all_links,
            _LINKS_SCHEMA,
        ).distinct()
        for side in ("left", "right"):
            text_ids = self._texts.select(
                F.col("node").alias(side), F.col("first_id").alias(f"{side}_id")
            )
            links_df = lookup_join(materialize(links_df), text_ids, [side])
        text_ids = F.array_sort(F.array("left_id", "right_id"))
        return links_df.select(
            text_ids[0].alias("left"),
            text_ids[1].alias("right"),
            "n_shared",
            "n_united",
        )

    @cached_property
    def _lots(self) -> KeyedDocuments:
        return assign_shuffle_keys(self.docs.select("doc_id", "text"))

    @cached_property
    def _rows(self) -> DataFrame:
        return materialize(
            self._lots.rows.select("lot", "row.*")
            .withColumn("digest", text_digest())
            .drop("text")
        )

    @cached_property
    def _texts(self) -> DataFrame:
        distinct_df = self._rows.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.min("lot").alias("lot")
        )
        return materialize(
            distinct_df.withColumn("node", F.monotonically_increasing_id())
        )

    @cached_property
    def _sets(self) -> DataFrame:
        keyed_df, num_docs, text_bytes = self._lots
        layout = self.blocking.layout(keyed_df.sparkSession, text_bytes, num_docs)
        return materialize(
            build_shared_shingle_sets(
                keyed_df,
                self._texts,
                layout,
                self.shingle_words,
                self.percent,
                self.group_members,
            )
        )

    @property
    def _candidates(self) -> DataFrame:
        return self._sets.filter("family IS NOT NULL")

    def _groups(self, sets_df: DataFrame) -> DataFrame:
        return build_groups(sets_df, self.percent, self.group_members)

    def _large_clusters(self) -> DataFrame:
        """Find large near-duplicate clusters in linear time, so that the full search can skip intra-cluster pairs."""
        dense_df = self._candidates.filter("crowded").withColumn(
            "cluster", F.lit(NO_CLUSTER).cast("bigint")
        )
        if dense_df.isEmpty():
            return dense_df.select("node", "cluster").filter(F.lit(False))
        groups_df = self._groups(dense_df)
        edges_df = search_groups(
            groups_df,
            pairs_with_leaders(groups_df),
            self.percent,
            _spanning_edges,
            _EDGES_SCHEMA,
        )
        membership_df = connected_components(edges_df).toDF("node", "cluster")
        large_clusters_df = (
            membership_df.groupBy("cluster")
            .count()
            .filter(F.col("count") >= self.group_members)
        )
        large_clusters_df = materialize(large_clusters_df.select("cluster"))
        roots_df = large_clusters_df.select(F.col("cluster").alias("node"), "cluster")
        return materialize(
            lookup_join(membership_df, large_clusters_df, ["cluster"], "semi").union(
                roots_df
            )
        )

    @cached_property
    def _labelled(self) -> DataFrame:
        """Distinct texts with their `size`, `component_id` and a `leads` flag for each component's canonical text."""
        clusters_df = self._large_clusters()
        groups_df = self._groups(
            self._candidates.join(clusters_df, "node", "left").fillna(
                {"cluster": NO_CLUSTER}
            )
        )
        edges_df = search_groups(
            groups_df,
            candidate_pairs(groups_df),
            self.percent,
            _spanning_edges,
            _EDGES_SCHEMA,
        )
        texts_df = materialize(
            self._texts.join(self._sets.select("node", "size"), "node")
            .join(connected_components(edges_df.union(clusters_df)), "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
        )
        canonical_df = texts_df.groupBy("component").agg(
            F.min("first_id").alias("component_id"),
            F.min_by(
                "node", F.struct(F.isnull("first_id"), "first_id", "digest")
            ).alias("leader"),
        )
        labelled_df = lookup_join(texts_df, canonical_df, ["component"]).withColumn(
            "leads", F.col("node") == F.col("leader")
        )
        return materialize(
            labelled_df.select("digest", "first_id", "size", "component_id", "leads")
        )


def _spanning_edges(overlaps: Overlaps) -> Columns:
    """Reduce a group's matches to one edge per node, to the smallest connected query, using label propagation."""
    no_label = np.iinfo(np.int64).max
    query_labels = overlaps.queries
    while True:
        member_labels = np.where(overlaps.similar, query_labels[:, None], no_label).min(
            axis=0
        )
        propagated_labels = np.where(overlaps.similar, member_labels, no_label).min(
            axis=1
        )
        if (propagated_labels >= query_labels).all():
            break
        query_labels = np.minimum(query_labels, propagated_labels)
    nodes = np.concatenate([overlaps.queries, overlaps.members])
    labels = np.concatenate([query_labels, member_labels])
    has_edge = (labels != no_label) & (labels != nodes)
    return {"left": nodes[has_edge], "right": labels[has_edge]}


def _all_links(overlaps: Overlaps) -> Columns:
    rows, columns = np.nonzero(
        overlaps.similar & (overlaps.queries[:, None] != overlaps.members)
    )
    queries = overlaps.queries[rows]
    members = overlaps.members[columns]
    return {
        "left": np.minimum(queries, members),
        "right": np.maximum(queries, members),
        "n_shared": overlaps.shared[rows, columns],
        "n_united": overlaps.united[rows, columns],
    }
