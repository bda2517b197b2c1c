"""Approximate jobs that accept a small, known error to avoid shuffling or rescanning the rows."""

from pyspark.sql import DataFrame, SparkSession

from tablesync.fleet import DEFAULT_OPTIONS, Fleet, Options
from tablesync.operators import sketches
from tablesync.operators.profiles import estimate_amount_quantiles
from tablesync.session import temporary_settings

LIKELY_INDEX_FIELDS = ("record_id", "address", "category", "opened_on", "attrs")
AMOUNT_PERCENTS = (10, 50, 90, 99)

# By default a task falls back to sort-based aggregation at 128 groups. Sketches are small, so raise the threshold.
MANY_SKETCHES_PER_TASK = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768"
}


def approx_distinct_profile(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate distinct counts of candidate index fields per dataset, owner and fleet.

    The rows are scanned once to build the `distinct_sketches` table, from which all three scopes are derived.
    """
    fleet = Fleet(spark, data_dir, options)
    hll_sketches = sketches.build_hll_sketches(fleet.source_rows(), LIKELY_INDEX_FIELDS)
    with temporary_settings(spark, MANY_SKETCHES_PER_TASK):
        saved_sketches = fleet.save("distinct_sketches", hll_sketches)
    return sketches.estimate_distinct_counts(saved_sketches)


def approx_overlap(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate each source's content overlap with its published copy from `source_sketches` and `viewer_sketches`."""
    fleet = Fleet(spark, data_dir, options)
    with temporary_settings(spark, MANY_SKETCHES_PER_TASK):
        source_sketches, viewer_sketches = fleet.save_all(
            source_sketches=sketches.build_theta_sketches(fleet.source_rows()),
            viewer_sketches=sketches.build_theta_sketches(fleet.published_rows()),
        )
    return sketches.estimate_overlap(source_sketches, viewer_sketches)


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare approximate amount percentiles between each source and its published copy to detect distribution drift."""
    return estimate_amount_quantiles(
        Fleet(spark, data_dir, options).sides(), AMOUNT_PERCENTS
    )


def approx_new_rows(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute a lower bound on each source's unpublished row count using a Bloom filter of the published rows.

    The filter uses two bytes per row and is stored in `published_filter_sizes` and `published_filter`.
    """
    fleet = Fleet(spark, data_dir, options)
    published = fleet.published_rows()
    sizes = fleet.save(
        "published_filter_sizes", sketches.compute_bloom_sizes(published)
    )
    bloom_filters = fleet.save(
        "published_filter", sketches.build_bloom_filters(published, sizes)
    )
    return sketches.count_new_rows(fleet.source_rows(), sizes, bloom_filters)
