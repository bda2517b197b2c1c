"""Profile source and published columns to detect data quality issues that do not affect the row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.joins import lookup_join
from tablesync.distributed.sizing import bounded_repartition_args
from tablesync.functions.content import value_token
from tablesync.model import CONTENT_COLUMNS, DATASET_KEY
from tablesync.operators.sides import (
    count_occurrences,
    on_source,
    on_viewer,
    side_sum_aggs,
)
from tablesync.storage.scratch import materialize_and_count

# A column has drifted if its null rate changes by more than 1 / NULL_DRIFT_ONE_IN.
NULL_DRIFT_ONE_IN = 10

# Approximate row limit per value-counting task. Datasets that would fill much of a task are split by salting.
ROWS_PER_TASK = 128_000
PARTS_PER_TASK = 4

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _count_values(sides: DataFrame) -> DataFrame:
    """Count occurrences of each value per dataset and side, keyed by column `position` and value `token`.

    Rows are repartitioned before counting, so the data held per task does not depend on the scan size.
    """
    tokens = F.array(
        *(
            value_token(F.col(name), sides.schema[name].dataType)
            for name in CONTENT_COLUMNS
        )
    ).alias("tokens")
    repartition_args = bounded_repartition_args(sides, ROWS_PER_TASK)
    value_key = ["position", "token"]

    def count_tokens(df: DataFrame, group_key: Sequence[str]) -> DataFrame:
        # With a non-outer explode, Spark would recompute the tokens just to check that the array is not empty.
        exploded_tokens = F.posexplode_outer("tokens").alias(*value_key)
        return count_occurrences(
            df.repartition(*repartition_args, *group_key).select(
                *group_key, "in_source", exploded_tokens
            ),
            [*group_key, *value_key],
        )

    salt_buckets = sides.groupBy(*DATASET_KEY).agg(
        F.ceil(F.count("*") * PARTS_PER_TASK / ROWS_PER_TASK).alias("parts")
    )
    large_datasets, num_large = materialize_and_count(
        salt_buckets.filter(F.col("parts") > 1)
    )
    small_dataset_rows = (
        lookup_join(sides, large_datasets, DATASET_KEY, "anti") if num_large else sides
    )
    small_counts = count_tokens(
        small_dataset_rows.select(*DATASET_KEY, "in_source", tokens), DATASET_KEY
    )
    if not num_large:
        return small_counts

    # Including the input partition ID spreads out even identical rows and is stable across retries.
    salt = F.pmod(F.xxhash64("tokens", F.spark_partition_id()), "parts")
    salted_rows = (
        lookup_join(sides, large_datasets, DATASET_KEY)
        .select(*DATASET_KEY, "in_source", "parts", tokens)
        .withColumn("part", salt)
    )
    partial_counts = count_tokens(salted_rows, [*DATASET_KEY, "part"]).repartition(
        *repartition_args, *DATASET_KEY, *value_key
    )
    return small_counts.unionByName(
        partial_counts.groupBy(*DATASET_KEY, *value_key).agg(*side_sum_aggs())
    )


def profile_columns(sides: DataFrame) -> DataFrame:
    """Compute exact null and distinct counts per column, for datasets with rows on both sides."""
    is_null = F.col("token").isNull()

    def build_profile_aggs(side: str) -> tuple[Column, Column]:
        row_count = F.col(f"{side}_count")
        return (
            F.sum(F.when(is_null, row_count).otherwise(0)).alias(f"{side}_nulls"),
            F.count_if(~is_null & (row_count > 0)).alias(f"{side}_distinct"),
        )

    def multiply_as_decimal(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")

    # Compare null rates by cross-multiplying to keep the arithmetic exact.
    scaled_rate_diff = F.abs(
        multiply_as_decimal("source_nulls", "viewer_count")
        - multiply_as_decimal("viewer_nulls", "source_count")
    )
    return (
        _count_values(sides)
        .groupBy(*DATASET_KEY, "position")
        .agg(
            *side_sum_aggs(),
            *build_profile_aggs("source"),
            *build_profile_aggs("viewer"),
        )
        .filter(F.least("source_count", "viewer_count") > 0)
        .select(
            *DATASET_KEY,
            F.get(F.lit(CONTENT_COLUMNS), "position").alias("column_name"),
            "source_nulls",
            "viewer_nulls",
            "source_distinct",
            "viewer_distinct",
            (
                scaled_rate_diff * NULL_DRIFT_ONE_IN
                > multiply_as_decimal("source_count", "viewer_count")
            ).alias("drifted"),
        )
    )


def estimate_amount_quantiles(
    sides: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate `amount` percentiles for each side using bounded-size sketches instead of a sort."""
    amounts = {
        "source": on_source(F.col("amount")),
        "viewer": on_viewer(F.col("amount")),
    }
    probabilities = [pct / 100 for pct in percentiles]
    return (
        sides.filter(F.col("amount").isNotNull())
        .groupBy(*DATASET_KEY)
        .agg(
            *(F.count(amounts[side]).alias(f"{side}_values") for side in amounts),
            *(
                F.percentile_approx(
                    amounts[side], probabilities, QUANTILE_ACCURACY
                ).alias(side)
                for side in amounts
            ),
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("position", "pct"))
        .select(
            *DATASET_KEY,
            "pct",
            *(f"{side}_values" for side in amounts),
            *(F.get(side, "position").alias(f"{side}_amount") for side in amounts),
        )
    )
