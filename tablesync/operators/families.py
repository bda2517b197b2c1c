"""Cluster source tables into families of copies and overlapping extracts.

A self-join on row content would be quadratic in the number of copies. Four exact optimizations
reduce the candidate pairs that need to be compared:

* Distinct rows that occur in the same set of datasets are merged into one weighted *block*.
* Datasets with the same size and blocks (`twins`) are deduplicated to a single *representative*.
* Datasets that each contain most of the same *hub* dataset are guaranteed to be linked, so links between
  near-duplicates are counted without pairwise comparison.
* Prefix filtering generates candidates from only a dataset's rarer blocks, without which the rest cannot
  reach the overlap threshold. A boilerplate row found in many tables therefore generates no pairs.

The remaining pairs are never materialized. Representatives are compared tile by tile, producing only link
counts and spanning edges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.distributed.graph import connected_components
from tablesync.distributed.joins import lookup_join
from tablesync.distributed.tiles import link_summaries
from tablesync.functions.content import multiset_digest
from tablesync.model import DATASET_KEY
from tablesync.operators.records import has_key
from tablesync.operators.sides import with_digest
from tablesync.storage.scratch import materialize

MIN_SHARED_CONTENTS = 5
TILE_SIZE = 512

_SIGNATURE_KEY = ["blocks_digest", "size"]


def _min_required_overlap() -> Column:
    """Return the overlap required for a link: at least five distinct rows and half the smaller dataset's `size`."""
    return F.greatest(F.lit(MIN_SHARED_CONTENTS), F.shiftright(F.col("size") + 1, 1))


def find_families(source: DataFrame) -> DataFrame:
    """Return each linked dataset with its family's smallest member and size, and its own number of `links`."""
    dataset_digests = materialize(
        with_digest(source.filter(has_key()))
        .select(*DATASET_KEY, "digest")
        .distinct()
        .select(F.struct(*DATASET_KEY).alias("dataset"), "digest")
    )
    blocks = materialize(_shared_blocks(dataset_digests))
    members = materialize(_compute_member_stats(dataset_digests, blocks))
    representatives = materialize(
        _with_hubs(members, blocks)
        .groupBy(*_SIGNATURE_KEY, "shared", "first_block", "hub")
        .agg(F.min("dataset").alias("dataset"), F.count("*").alias("twins"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    representatives = materialize(_with_tiles(representatives))
    node_blocks = materialize(
        lookup_join(
            blocks,
            representatives.select("dataset", "size", "hub", "tile", "node"),
            ["dataset"],
        )
    )
    families = materialize(
        _assign_families(
            representatives, materialize(_summarize_links(representatives, node_blocks))
        )
    )

    family_stats = families.groupBy("family").agg(
        F.sum("twins").alias("family_size"), F.min("dataset").alias("smallest")
    )
    return lookup_join(
        lookup_join(members, families.drop("dataset"), _SIGNATURE_KEY),
        family_stats,
        ["family"],
    ).select(
        "dataset.*",
        F.col("smallest.table_owner").alias("family_owner"),
        F.col("smallest.table_name").alias("family_table"),
        "family_size",
        "links",
    )


def _shared_blocks(dataset_digests: DataFrame) -> DataFrame:
    """Group each dataset's shared rows into blocks, with a row count (`weight`) and dataset count (`holders`)."""
    shared_digests = (
        dataset_digests.groupBy("digest")
        .agg(
            F.count("*").alias("holders"),
            F.when(F.count("*") > 1, multiset_digest(F.col("dataset"))).alias("block"),
        )
        .filter(F.col("holders") > 1)
    )
    return (
        lookup_join(dataset_digests, materialize(shared_digests), ["digest"])
        .groupBy("dataset", "block", "holders")
        .agg(F.count("*").alias("weight"))
    )


def _compute_member_stats(dataset_digests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute statistics for datasets with enough `shared` rows to form a link.

    `typicality` is highest for a dataset that contains all the rows common among its neighbors and few others.
    `first_block` is a MinHash, which tends to match for datasets with high overlap.
    """
    sizes = dataset_digests.groupBy("dataset").agg(F.count("*").alias("size"))
    return (
        blocks.groupBy("dataset")
        .agg(
            multiset_digest(F.col("block")).alias("blocks_digest"),
            F.min(F.xxhash64("block")).alias("first_block"),
            F.sum("weight").alias("shared"),
            (F.sum(F.col("weight") * F.col("holders")) / F.sqrt(F.sum("weight"))).alias(
                "typicality"
            ),
        )
        .filter(F.col("shared") >= MIN_SHARED_CONTENTS)
        .join(sizes, "dataset")
    )


def _with_hubs(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add a `hub` to datasets that contain most of the highest-`typicality` dataset for one of their blocks.

    Two datasets containing a and b of a hub's n shared rows overlap by at least a + b - n. If both 2a - n
    and 2b - n meet the link threshold, so does that overlap.
    """
    hub_candidates = (
        lookup_join(blocks, members, ["dataset"])
        .groupBy("block")
        .agg(F.max(F.struct("typicality", "dataset", "shared")).alias("holder"))
    )
    closest_hubs = (
        lookup_join(blocks, materialize(hub_candidates), ["block"])
        .groupBy("dataset", "holder")
        .agg((2 * F.sum("weight") - F.col("holder.shared")).alias("margin"))
        .groupBy("dataset")
        .agg(F.max(F.struct("margin", "holder.dataset")).alias("closest"))
    )
    hub = F.when(
        F.col("closest.margin") >= _min_required_overlap(), F.col("closest.dataset")
    )
    return members.join(closest_hubs, "dataset").withColumn("hub", hub)


def _prefix_filter_blocks(node_blocks: DataFrame) -> DataFrame:
    """Keep each representative's prefix blocks. Any linked dataset of equal or greater size must share one of them.

    Accumulate weights by descending frequency up to the link threshold; earlier blocks cannot form a link on their own.
    """
    frequency_window = Window.partitionBy("dataset").orderBy(F.desc("holders"))
    cutoffs = (
        node_blocks.groupBy("dataset", "size", "holders")
        .agg(F.sum(F.sum("weight")).over(frequency_window).alias("covered"))
        .filter(F.col("covered") >= _min_required_overlap())
        .groupBy("dataset")
        .agg(F.max("holders").alias("max_holders"))
    )
    return lookup_join(node_blocks, cutoffs, ["dataset"]).filter(
        F.col("holders") <= F.col("max_holders")
    )


def _with_tiles(representatives: DataFrame) -> DataFrame:
    """Partition representatives into bounded-size tiles by hub, or else first block. `anchor` is one node per hub."""
    group_key = F.xxhash64("hub", F.when(F.isnull("hub"), F.col("first_block")))
    representatives = representatives.withColumn("kin", group_key)
    groups = representatives.groupBy("kin").agg(
        F.ceil(F.count("*") / TILE_SIZE).alias("tiles"), F.min("node").alias("anchor")
    )
    return lookup_join(representatives, groups, ["kin"]).withColumns(
        {
            "tile": F.xxhash64("kin", F.pmod(F.xxhash64("dataset"), "tiles")),
            "anchor": F.when(F.isnotnull("hub"), F.col("anchor")),
        }
    )


def _summarize_links(representatives: DataFrame, node_blocks: DataFrame) -> DataFrame:
    """Compare tiles that share a prefix block, skipping pairs with the same hub."""
    block_index = materialize(
        node_blocks.select("block", "hub", "tile")
        .distinct()
        .toDF("block", "other_hub", "other")
    )
    prefix_blocks = materialize(
        _prefix_filter_blocks(node_blocks).select("block", "hub", "tile").distinct()
    )
    # Join at the hub level first, so that same-hub matches are dropped before expanding to tiles.
    other_hubs = lookup_join(
        prefix_blocks, block_index.drop("other").distinct(), ["block"]
    ).filter(F.isnull("hub") | ~F.equal_null("hub", "other_hub"))
    tile_pairs = lookup_join(other_hubs, block_index, ["block", "other_hub"]).select(
        "tile", "other"
    )
    members = representatives.select(
        "tile",
        "node",
        F.col("twins").alias("copies"),
        _min_required_overlap().alias("needed"),
    )
    return link_summaries(
        members, node_blocks.select("tile", "node", "block", "weight"), tile_pairs
    )


def _assign_families(representatives: DataFrame, summaries: DataFrame) -> DataFrame:
    """Assign each linked representative a `family` label and the number of `links` per dataset it represents."""
    hub_links = (
        representatives.filter(F.isnotnull("hub"))
        .groupBy("hub")
        .agg((F.sum("twins") - 1).alias("hub_links"))
    )
    duplicate_links = F.when(
        F.col("shared") >= _min_required_overlap(), F.col("twins") - 1
    )
    verified_links = summaries.groupBy("node").agg(
        F.sum("links").alias("verified_links")
    )
    total_links = F.coalesce("hub_links", duplicate_links, F.lit(0)) + F.coalesce(
        "verified_links", F.lit(0)
    )

    edges = (
        summaries.select("node", "label")
        .union(representatives.select("node", "anchor"))
        .toDF("left", "right")
    )
    return (
        lookup_join(representatives, hub_links, ["hub"], "left")
        .join(connected_components(edges), "node", "left")
        .join(verified_links, "node", "left")
        .select(
            *_SIGNATURE_KEY,
            "dataset",
            "twins",
            F.coalesce("component", "node").alias("family"),
            total_links.alias("links")
        )
        .filter(F.col("links") > 0)
    )
