"""Combine source and published rows in one DataFrame for comparison.

Nearly every comparison of the two is a union followed by an aggregation. Unlike a join, this allows
partial aggregation before the shuffle, so duplicate rows and skewed keys are cheap to handle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.content import content_digest
from tablesync.model import CONTENT_COLUMNS


def union_sides(source: DataFrame, published: DataFrame) -> DataFrame:
    """Union the source and published rows, adding an `in_source` flag to distinguish them."""
    return source.withColumn("in_source", F.lit(True)).unionByName(
        published.withColumn("in_source", F.lit(False))
    )


def on_source(value: Column) -> Column:
    """Return `value` for source rows and null for published rows."""
    return F.when(F.col("in_source"), value)


def on_viewer(value: Column) -> Column:
    """Return `value` for published rows and null for source rows."""
    return F.when(~F.col("in_source"), value)


def side_name(in_source: Column) -> Column:
    """Return the side label used in reports: `source` or `viewer`."""
    return F.when(in_source, "source").otherwise("viewer")


def side_count_aggs() -> list[Column]:
    """Return aggregate expressions that count each side's rows as `source_count` and `viewer_count`."""
    return [
        F.count_if("in_source").alias("source_count"),
        F.count_if(~F.col("in_source")).alias("viewer_count"),
    ]


def side_sum_aggs() -> list[Column]:
    """Return aggregate expressions that roll up the `side_count_aggs` counts to a coarser grouping."""
    return [F.sum(name).alias(name) for name in ("source_count", "viewer_count")]


def with_digest(
    df: DataFrame, columns: Sequence[str] = tuple(CONTENT_COLUMNS)
) -> DataFrame:
    """Add the `digest` of each row's content."""
    return df.withColumn("digest", content_digest(df.schema, columns))


def count_occurrences(sides: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows on each side for every combination of values in `columns`."""
    return sides.groupBy(*columns).agg(*side_count_aggs())
