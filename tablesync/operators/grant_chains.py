"""Trace SELECT privileges delegated between roles back to the table owner."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.graph import distances_from_root
from tablesync.distributed.joins import lookup_join
from tablesync.model import DATASET_KEY, TABLE
from tablesync.operators.grants import (
    SYSTEM_ROLE,
    grants_on_viewer_tables,
    wanted_role_list,
)
from tablesync.storage.scratch import materialize


def _filter_select_grants(grants: DataFrame) -> DataFrame:
    return grants.filter(F.col("privilege_type") == "SELECT")


def _shortest_chains(grants: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Return the `depth` and `granted_by` of each grantee's shortest grant chain, both null if unreachable.

    `grants` must have a `tableowner` for each `graph_key`. Only the few grantable grants can extend a chain,
    so only those are traversed. The rest are resolved with a single join.
    """
    grants = grants.filter(F.col("grantee") != F.col("tableowner"))
    granted_by_owner = F.col("grantor") == F.col("tableowner")
    grantable_edges = grants.filter(F.col("is_grantable") == "YES").select(
        *graph_key,
        F.when(~granted_by_owner, F.col("grantor")).alias("tail"),
        F.col("grantee").alias("head")
    )
    grantor_distances = distances_from_root(
        grantable_edges, graph_key
    ).withColumnRenamed("node", "grantor")
    depth = F.when(granted_by_owner, 1).otherwise(F.col("distance") + 1).cast("int")
    chain = F.when(
        depth.isNotNull(),
        F.struct(depth.alias("depth"), F.col("grantor").alias("granted_by")),
    )
    return (
        lookup_join(grants, grantor_distances, [*graph_key, "grantor"], "left")
        .groupBy(*graph_key, "grantee")
        .agg(F.min(chain).alias("chain"))
        .select(*graph_key, "grantee", "chain.*")
    )


def compute_chain_depths(table_catalog: DataFrame, grants: DataFrame) -> DataFrame:
    """Compute the chain depth of each SELECT grantee per catalog table. A null `depth` marks an orphaned grant."""
    owners = table_catalog.select("schemaname", "tablename", "tableowner").toDF(
        *TABLE, "tableowner"
    )
    return _shortest_chains(
        lookup_join(_filter_select_grants(grants), owners, TABLE), TABLE
    )


def find_cascading_revokes(tables: DataFrame, grants: DataFrame) -> DataFrame:
    """Find the desired roles of `viewer_tables` whose grant chains all depend on a role about to be revoked.

    Each dataset has two grant graphs, before and after the revokes, which are traversed together.
    """
    existing_tables = tables.filter(F.col("tableowner").isNotNull()).withColumn(
        "wanted_roles", wanted_role_list()
    )
    is_retained = F.array_contains("wanted_roles", F.col("grantee")) | (
        F.col("grantee") == SYSTEM_ROLE
    )
    scenarios = F.when(is_retained, F.lit(["before", "after"])).otherwise(
        F.lit(["before"])
    )
    scenario_grants = materialize(
        grants_on_viewer_tables(existing_tables, _filter_select_grants(grants)).select(
            *DATASET_KEY,
            "tableowner",
            "grantor",
            "grantee",
            "is_grantable",
            F.explode(scenarios).alias("scenario")
        )
    )
    # Revoking grants never creates a chain, so a role reachable in only one graph has lost its access.
    lost_access = (
        _shortest_chains(scenario_grants, [*DATASET_KEY, "scenario"])
        .filter(F.col("depth").isNotNull())
        .groupBy(*DATASET_KEY, "grantee")
        .agg(
            F.count("*").alias("graphs"),
            F.min("depth").alias("depth_before"),
            F.min("granted_by").alias("granted_by"),
        )
        .filter(F.col("graphs") == 1)
        .drop("graphs")
    )
    desired_grantees = existing_tables.select(
        *DATASET_KEY, F.explode("wanted_roles").alias("grantee")
    )
    return lost_access.join(desired_grantees, [*DATASET_KEY, "grantee"], "semi")
