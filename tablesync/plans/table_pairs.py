"""Validate and publish tables whose individual schemas are discovered at runtime.

Counts and content digests have the same format for any schema, so a batch of tables is validated in one query plan,
using the same rules as the fleet. No configs or catalogs are required; see `own_schemas` for the full pipeline.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.model import SYSTEM_COLUMNS, DATASET_KEY
from tablesync.operators.counts import with_drift_verdict
from tablesync.operators.diffs import count_content_diffs
from tablesync.operators.sides import union_sides, with_digest
from tablesync.session import run_concurrently
from tablesync.storage.scratch import materialize, materialize_all

PASSING_VERDICTS = ("first_run", "equal", "within")

# Each table adds a branch to its batch's query plan, and planning time grows with the number of branches.
TABLES_PER_PLAN = 50


class Target(Protocol):
    """A table that can be overwritten atomically, such as a `StoredTable`."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def overwrite(self, df: DataFrame) -> object: ...


@dataclass(frozen=True)
class TablePair:
    """A source table and the target it is published to."""

    table_owner: str
    table_name: str
    source: DataFrame
    target: Target
    threshold_pct: int | None = None

    def named(self, df: DataFrame) -> DataFrame:
        """Add this pair's `table_owner` and `table_name` as columns."""
        return df.withColumns(
            {
                "table_owner": F.lit(self.table_owner),
                "table_name": F.lit(self.table_name),
            }
        )

    def published(self) -> DataFrame:
        """Read the target, or return an empty DataFrame with the source schema if it does not exist."""
        return (
            self.target.read()
            if self.target.exists()
            else self.source.filter(F.lit(False))
        )


def publish_table_pairs(spark: SparkSession, pairs: Sequence[TablePair]) -> DataFrame:
    """Validate each pair and, if it passes, atomically overwrite its target with its source.

    Returns both row counts, the `verdict`, `diff_rows` (distinct source rows missing from the target,
    computed only for equal counts), and `rows_after` (the target's row count after publishing).
    """
    return materialize_all(
        _publish_batch(spark, batch) for batch in batched(pairs, TABLES_PER_PLAN)
    )


def _publish_batch(spark: SparkSession, pairs: Sequence[TablePair]) -> DataFrame:
    validation_df = materialize(_validate_pairs(pairs))
    verdicts = {
        (row.table_owner, row.table_name): row.verdict
        for row in validation_df.take(len(pairs))
    }

    def filter_by_verdict(*allowed: str) -> list[TablePair]:
        return [
            pair
            for pair in pairs
            if verdicts[pair.table_owner, pair.table_name] in allowed
        ]

    comparison_df = materialize(
        _with_diff_rows(validation_df, filter_by_verdict("equal"))
    )
    run_concurrently(
        spark,
        *(
            partial(pair.target.overwrite, pair.source)
            for pair in filter_by_verdict(*PASSING_VERDICTS)
        )
    )
    final_counts_df = _union_by_name(
        [
            pair.named(pair.published().agg(F.count("*").alias("rows_after")))
            for pair in pairs
        ]
    )
    return comparison_df.join(final_counts_df, DATASET_KEY)


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _comparable_schema(df: DataFrame) -> dict[str, str]:
    """Map column names to types, ignoring column order, nullability and system columns."""
    return {
        name: data_type for name, data_type in df.dtypes if name not in SYSTEM_COLUMNS
    }


def _validate_pairs(pairs: Sequence[TablePair]) -> DataFrame:
    def compute_metrics(pair: TablePair) -> DataFrame:
        target_df = pair.published()
        return pair.named(
            union_sides(pair.source.select(), target_df.select()).agg(
                F.count_if("in_source").alias("source_count"),
                F.count_if(~F.col("in_source")).alias("target_count"),
                F.lit(pair.threshold_pct).cast("bigint").alias("threshold_pct"),
                F.lit(
                    _comparable_schema(pair.source) == _comparable_schema(target_df)
                ).alias("same_schema"),
            )
        )

    verdict = F.when(F.col("same_schema"), F.col("verdict")).otherwise(
        "schema_mismatch"
    )
    return with_drift_verdict(
        _union_by_name([compute_metrics(pair) for pair in pairs])
    ).select(*DATASET_KEY, "source_count", "target_count", verdict.alias("verdict"))


def _with_diff_rows(validation_df: DataFrame, pairs: Sequence[TablePair]) -> DataFrame:
    def hash_rows(df: DataFrame) -> DataFrame:
        return with_digest(df, sorted(_comparable_schema(df))).select("digest")

    if not pairs:
        return validation_df.withColumn("diff_rows", F.lit(None).cast("bigint"))
    digests_df = _union_by_name(
        [
            pair.named(union_sides(hash_rows(pair.source), hash_rows(pair.published())))
            for pair in pairs
        ]
    )
    diff_counts_df = count_content_diffs(digests_df).select(
        *DATASET_KEY, F.col("added_distinct").alias("diff_rows")
    )
    return validation_df.join(diff_counts_df, DATASET_KEY, "left")
