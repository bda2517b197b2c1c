"""Tests that the skew-resistant primitives match the standard operations they replace."""

from collections import defaultdict, deque
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablesync.distributed import filters, ordered
from tablesync.distributed.graph import connected_components, distances_from_root
from tablesync.distributed.joins import lookup_join
from tablesync.distributed.ordered import with_preceding_aggregates
from tablesync.distributed.similarity import edit_distance_join
from tablesync.storage.scratch import materialize
from tests.builders import values
from tests.compare import assert_same_rows
from tests.shuffles import measure_max_task_shuffle_rows


def create_skewed_df(spark):
    """Create a DataFrame in which half of the rows have key 0 and some have a null key."""
    return spark.range(0, 4000, 1, 16).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 101, 7)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_standard_join(spark, as_if_large, how):
    df = create_skewed_df(spark)
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (999, "e")], "key int, label string"
    )
    expected_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how).toArrow(), expected_df.toArrow()
    )


def test_salted_join_distributes_identical_rows_across_partitions(spark, as_if_large):
    joined_df = lookup_join(
        create_skewed_df(spark).select("key"), spark.range(101).toDF("key"), ["key"]
    )
    max_partition_size = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_size < joined_df.count() / 3


def test_salted_join_splits_hot_key_from_single_input_partition(spark, as_if_large):
    clustered_df = (
        create_skewed_df(spark)
        .withColumn("a.map", F.create_map("id", "key"))
        .repartition(8, "key")
    )
    joined_df = lookup_join(clustered_df, spark.range(101).toDF("key"), ["key"], "left")
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 4000 / 3


def test_small_lookup_is_broadcast_without_shuffle(spark):
    joined_df = lookup_join(
        create_skewed_df(spark), materialize(spark.range(10).toDF("key")), ["key"]
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_preceding_aggregates_match_window_functions(spark, as_if_large):
    df = (
        create_skewed_df(spark)
        .dropna()
        .withColumn("value", F.nullif(F.hash("id") % 50, F.lit(0)))
    )
    is_positive = F.col("value") > 0
    row_struct = F.struct("id", "value")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumns(
        {
            "positives": F.count_if(is_positive).over(preceding_window),
            "previous": F.last(row_struct).over(preceding_window),
        }
    )
    actual_df = with_preceding_aggregates(
        df,
        ["key"],
        ["id"],
        counts={"positives": is_positive},
        maxima={"previous": row_struct},
    )
    assert_same_rows(
        *(
            result.select("id", "positives", "previous.value").toArrow()
            for result in (actual_df, expected_df)
        )
    )


def test_consecutive_row_aggregation_limits_task_size_for_hot_key(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 500, raising=False)
    df = spark.range(20_000).withColumn("key", F.lit(1))
    runs = []

    def collect_runs() -> None:
        in_run = F.expr("id = 7 OR id BETWEEN 900 AND 12000 OR id >= 19000")
        result = ordered.aggregate_consecutive_rows(
            df, ["key"], ["id"], in_run, [F.min("id").alias("first")]
        )
        runs.extend(values(result, "first", "length", "at_end"))

    assert measure_max_task_shuffle_rows(spark, collect_runs) < 4000
    assert runs == [(7, 1, False), (900, 11_101, False), (19_000, 1000, True)]


def compute_bfs_distances(edges, start) -> dict:
    adjacency = defaultdict(list)
    distances = {start: 0}
    queue = deque([start])
    for src, dst in edges:
        adjacency[src].append(dst)
    while queue:
        node = queue.popleft()
        for dst in adjacency[node]:
            if dst not in distances:
                distances[dst] = distances[node] + 1
                queue.append(dst)
    return distances


@pytest.mark.parametrize("max_edges", [0, 20, 10_000])
def test_distances_match_breadth_first_search(spark, max_edges):
    rng = Random(3)
    graphs = {
        "long chain": [(None, 0), *((node, node + 1) for node in range(3000))],
        "chain with idle grantors": [
            (None, 0),
            *((src, n + 1) for n in range(500) for src in (n, -n - 1)),
        ],
        "cut-off cycle": [(None, 9), (1, 2), (2, 3), (3, 1), (3, 4), (5, 5)],
        "long way found first": [
            (None, 0),
            *((n, n + 1) for n in range(7)),
            (0, 20),
            (21, 20),
            (20, 21),
            (21, 7),
        ],
        **{
            f"random {i}": [
                (None, 0),
                *((rng.randrange(25), rng.randrange(25)) for _ in range(45)),
            ]
            for i in range(20)
        },
    }
    edges = [(name, *edge) for name, graph in graphs.items() for edge in graph]
    result = distances_from_root(
        spark.createDataFrame(edges, "graph string, tail int, head int"),
        ["graph"],
        max_edges,
    )
    assert values(result, "graph", "node", "distance") == sorted(
        (name, node, distance)
        for name, graph in graphs.items()
        for node, distance in compute_bfs_distances(graph, None).items()
        if node is not None
    )


def test_connected_components_match_breadth_first_search(spark):
    rng = Random(4)
    path = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((rng.randrange(150), rng.randrange(150)) for _ in range(90)),
    ]
    undirected_edges = edges + [(right, left) for left, right in edges]
    component_ids = {
        node: min(compute_bfs_distances(undirected_edges, node))
        for node, _ in undirected_edges
    }
    result = connected_components(spark.createDataFrame(edges, "left int, right int"))
    assert values(result, "node", "component") == sorted(
        item for item in component_ids.items() if item[0] != item[1]
    )


def compute_edit_distance(left: str, right: str) -> int:
    previous_row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.mark.parametrize("few_texts", [1, 1000])
def test_edit_distance_join_matches_brute_force(spark, few_texts):
    rng = Random(5)

    def generate_strings() -> set[str]:
        suffixes = (
            "".join(rng.choices("abś🚧", k=rng.randrange(7))) for _ in range(150)
        )
        return {
            rng.choice(["", "hub.parks.", "hub.prks.", "xhub.parks."]) + suffix
            for suffix in suffixes
        }

    names = generate_strings()
    queries = generate_strings()
    input_dfs = (
        spark.createDataFrame([(text,) for text in side], "text string")
        for side in (names, queries)
    )
    result = edit_distance_join(*input_dfs, max_edits=2, few_texts=few_texts).distinct()
    all_pairs = (
        (name, text, compute_edit_distance(name, text))
        for name in names
        for text in queries
    )
    assert values(result, "name", "typed", "distance") == sorted(
        pair for pair in all_pairs if pair[2] <= 2
    )


@pytest.mark.parametrize("words", [1, filters.FILTER_WORDS])
def test_bloom_filters_have_no_false_negatives_regardless_of_saturation(
    spark, as_if_large, monkeypatch, words
):
    monkeypatch.setattr(filters, "FILTER_WORDS", words)
    df = create_skewed_df(spark)
    keys_df = spark.range(0, 200, 3).selectExpr("int(nullif(id, 3)) AS key")
    expected = values(df.filter("key IS NULL OR key % 3 = 0 AND key != 3"), "id")
    assert values(filters.bloom_semi_join(df, keys_df, ["key"]), "id") == expected
    approx_matches = values(filters.approx_semi_join(df, keys_df, ["key"]), "id")
    assert (
        set(approx_matches) > set(expected)
        if words == 1
        else approx_matches == expected
    )
