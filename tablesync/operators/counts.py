"""Row count and row version metrics, which are cheap because they read no content columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.drift import tolerance_bounds, breach, default_pct
from tablesync.functions.text import first_matching_label
from tablesync.model import DATASET_KEY
from tablesync.operators.sides import side_count_aggs, on_source

FAILING_VERDICTS = ["empty_source", "too_few", "too_many"]


def with_row_count(datasets: DataFrame, rows: DataFrame, output_col: str) -> DataFrame:
    """Add each dataset's count of `rows` as `output_col`, defaulting to 0."""
    counts = rows.groupBy(*DATASET_KEY).agg(F.count("*").alias(output_col))
    return datasets.join(counts, DATASET_KEY, "left").fillna(0, [output_col])


def is_self_compared() -> Column:
    """Return whether a dataset is checked against its own source rather than its published copy."""
    return F.col("check_schema") == F.col("table_owner")


def count_datasets(sides: DataFrame) -> DataFrame:
    """Return `source_count`, `viewer_count` and the latest source `xmin_num` for each non-empty dataset."""
    return sides.groupBy(*DATASET_KEY).agg(
        *side_count_aggs(), F.max(on_source(F.col("xmin"))).alias("xmin_num")
    )


def with_counts(datasets: DataFrame, sides: DataFrame) -> DataFrame:
    """Add the columns from `count_datasets`, plus `target_count` for the comparison table."""
    target_count = F.when(is_self_compared(), F.col("source_count")).otherwise(
        F.col("viewer_count")
    )
    return (
        datasets.join(count_datasets(sides), DATASET_KEY, "left")
        .fillna(0, ["source_count", "viewer_count"])
        .withColumn("target_count", target_count)
    )


def with_drift_verdict(counted: DataFrame) -> DataFrame:
    """Check whether `source_count` is within `threshold_pct` percent of `target_count`.

    Adds `verdict`, plus `used_pct`, `lower_bound` and `upper_bound` where the tolerance applies.
    Too few rows suggest an incomplete load; too many suggest a duplicate load.
    """
    count = F.col("source_count")
    baseline = F.col("target_count")
    early_verdict = first_matching_label(
        {
            "empty_source": count == 0,
            "first_run": baseline == 0,
            "equal": count == baseline,
        }
    )
    tolerance_pct = F.when(
        early_verdict.isNull(),
        F.coalesce("threshold_pct", default_pct(count, baseline)),
    )
    lower, upper = tolerance_bounds(baseline, F.col("used_pct"))
    verdict = F.coalesce(
        early_verdict, breach(count, baseline, F.col("used_pct")), F.lit("within")
    )
    return counted.withColumn("used_pct", tolerance_pct).withColumns(
        {"verdict": verdict, "lower_bound": lower, "upper_bound": upper}
    )


def summarize_row_versions(source: DataFrame) -> DataFrame:
    """Summarize transactions per source table, including the number of rows written by the latest one."""
    return (
        source.groupBy(*DATASET_KEY, "xmin")
        .count()
        .groupBy(*DATASET_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.max("xmin").alias("xmin_num"),
            F.max_by("count", "xmin").alias("newest_rows"),
            F.count("*").alias("transactions"),
        )
    )
