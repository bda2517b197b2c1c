"""Distributed graph algorithms that do not require a graph to fit in a single task."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.joins import lookup_join, semi_join
from tablesync.functions.batched import apply_batched
from tablesync.storage.scratch import materialize, materialize_and_count

MAX_EDGES_PER_SEARCH = 20_000

# Cap on path lengths, which keep doubling in cycles unreachable from the root. No real path comes close to it.
_INFINITE_DISTANCE = 2**61


def distances_from_root(
    edges: DataFrame, graph_key: Sequence[str], max_edges: int = MAX_EDGES_PER_SEARCH
) -> DataFrame:
    """Compute the unweighted shortest-path distance from the root to every reachable node, for many graphs at once.

    `edges` has the `graph_key` columns, `tail` and `head`; a null `tail` denotes the root. The result has
    the `graph_key` columns, `node` and `distance`.

    Graphs with up to `max_edges` edges each use a breadth-first search within one task, all in a single pass.
    Larger graphs use iterative joins, which distribute the work across the cluster.
    """
    edges = materialize(edges.select(*graph_key, "tail", "head"))
    large_graphs_df, num_large_graphs = materialize_and_count(
        edges.groupBy(*graph_key).count().filter(F.col("count") > max_edges)
    )
    distances_df = _bfs_per_graph(
        (
            lookup_join(edges, large_graphs_df, graph_key, "anti")
            if num_large_graphs
            else edges
        ),
        graph_key,
    )
    if num_large_graphs:
        distances_df = distances_df.union(
            _distances_by_joins(semi_join(edges, large_graphs_df, graph_key), graph_key)
        )
    return materialize(distances_df)


def _bfs_per_graph(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    result_type = f"array<struct<node: {edges.schema['head'].dataType.simpleString()}, distance: bigint>>"
    return (
        edges.groupBy(*graph_key)
        .agg(F.collect_list(F.struct("tail", "head")).alias("edges"))
        .select(
            *graph_key,
            apply_batched(_breadth_first, result_type, F.col("edges")).alias("reached"),
        )
        .select(*graph_key, F.inline("reached"))
    )


def _breadth_first(edges: list[dict]) -> list[tuple]:
    adjacency = defaultdict(set)
    for edge in edges:
        adjacency[edge["tail"]].add(edge["head"])
    distances, frontier, distance = {}, adjacency[None], 1
    while frontier:
        distances.update(dict.fromkeys(frontier, distance))
        frontier = {
            neighbor
            for node in frontier
            for neighbor in adjacency[node]
            if neighbor not in distances
        }
        distance += 1
    return list(distances.items())


def _distances_by_joins(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Iteratively extend known paths until no new or shorter path from the root is found.

    Each iteration also bypasses every node with in-degree 1 (pointer jumping). This halves a linear chain, so
    a chain of length n takes about log2(n) iterations rather than n.
    """
    paths_df = materialize(edges.withColumn("length", F.lit(1).cast("bigint")))
    improved = True
    while improved:
        paths_df, improved = materialize_and_count(
            _extend_paths(paths_df, graph_key), F.col("improved")
        )
    return (
        paths_df.filter(F.col("tail").isNull())
        .select(*graph_key, "head", "length")
        .toDF(*graph_key, "node", "distance")
    )


def _extend_paths(paths_df: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    from_root = F.col("tail").isNull()
    has_one_predecessor = F.count("*") == 1
    root_distance = F.min(F.when(from_root, F.col("length")))
    predecessors_df = (
        paths_df.groupBy(*graph_key, "head")
        .agg(
            has_one_predecessor.alias("bypass"),
            F.when(has_one_predecessor, F.min("tail")).alias("approach_tail"),
            F.when(has_one_predecessor, F.min("length"))
            .otherwise(root_distance)
            .alias("approach_length"),
        )
        .withColumnRenamed("head", "tail")
    )

    # If a non-root tail has no incoming edges, both expressions are null and the path is dropped.
    known_path = F.when(
        from_root | ~F.col("bypass"),
        F.struct("tail", "length", F.lit(True).alias("known")),
    )
    extended_path = F.when(
        F.isnotnull("approach_length"),
        F.struct(
            F.col("approach_tail").alias("tail"),
            F.least(
                F.col("length") + F.col("approach_length"), F.lit(_INFINITE_DISTANCE)
            ).alias("length"),
            F.lit(False).alias("known"),
        ),
    )
    min_length = F.min("length")
    min_known_length = F.min(F.when(F.col("known"), F.col("length")))
    return (
        lookup_join(paths_df, predecessors_df, [*graph_key, "tail"], "left")
        .select(*graph_key, "head", F.inline(F.array(known_path, extended_path)))
        .filter(F.isnotnull("length") & ~F.col("tail").eqNullSafe(F.col("head")))
        .groupBy(*graph_key, "tail", "head")
        .agg(
            min_length.alias("length"),
            (from_root & ~min_length.eqNullSafe(min_known_length)).alias("improved"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the undirected `edges` (`left`, `right`) with the smallest node in its component.

    The result has `node` and `component`, and excludes each component's smallest node. Uses the
    alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increases the edge count and shortens long paths geometrically.
    """
    links, num_links = materialize_and_count(
        edges.filter(F.col("left") != F.col("right"))
        .select(
            F.greatest("left", "right").alias("high"),
            F.least("left", "right").alias("low"),
        )
        .distinct()
    )
    steps = [_large_star, _small_star]
    unchanged_steps = 0
    while num_links and unchanged_steps < len(steps):
        links, num_changed = materialize_and_count(steps[0](links), F.col("moved"))
        unchanged_steps = 0 if num_changed else unchanged_steps + 1
        steps.reverse()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its smallest neighbor."""
    min_neighbor_df = links.groupBy("high").agg(F.min("low").alias("smallest"))
    relinked_df = lookup_join(
        links, min_neighbor_df, {"high": F.col("low")}, "left"
    ).select(
        "high",
        F.coalesce("smallest", "low").alias("low"),
        F.col("smallest").isNotNull().alias("moved"),
    )
    return _deduplicate_edges(relinked_df)


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbor_df = links.groupBy("high").agg(F.min("low").alias("smallest"))
    needs_relink = F.col("low") != F.col("smallest")
    relinked_df = lookup_join(links, min_neighbor_df, ["high"]).select(
        F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("smallest").alias("low"),
        needs_relink.alias("moved"),
    )
    return _deduplicate_edges(relinked_df)


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return links.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
