"""Row count forecasts for each run, with a prediction interval fitted to similar tables.

The forecast starts from a baseline derived from the last three counts. The ratio of actual count to baseline is
modelled with quantiles, segmented by table size and recent behaviour.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.joins import lookup_join
from tablesync.functions.drift import DEFAULT_PCT
from tablesync.functions.text import first_matching_label
from tablesync.model import DATASET_KEY, RUN_KEY
from tablesync.operators.history import with_prior_run_stats
from tablesync.storage.scratch import materialize

# The prediction interval targets 94% coverage.
QUANTILES = {"lower_bound": 0.03, "predicted": 0.5, "upper_bound": 0.97}
# A count that changes by more than this factor is treated as a bad load that the next run will revert.
JUMP_FACTOR = 1.3
# Weight of the pooled quantiles, in runs, when shrinking a segment's quantiles towards them.
POOLED_RUNS = 5

_SEGMENT_KEY = ["digits", "behaviour"]


def describe_runs(runs: DataFrame) -> DataFrame:
    """Compute the `baseline` and segment of each complete run that has three prior runs, using only those runs."""
    previous_count = F.col("previous.row_count")
    history = materialize(
        with_prior_run_stats(runs).select(
            *RUN_KEY, "checked_at", "row_count", "earlier_runs", "previous"
        )
    )
    lagged_counts = history.filter(previous_count.isNotNull()).select(
        *DATASET_KEY,
        (F.col("earlier_runs") + 2).alias("earlier_runs"),
        F.array("row_count", previous_count).alias("before_last"),
    )
    recent_counts = F.sort_array(F.array_append("before_last", previous_count))
    median = recent_counts[1]
    is_outlier = (
        F.greatest(previous_count, median)
        > F.least(previous_count, median) * JUMP_FACTOR
    )
    behaviour = first_matching_label(
        {"jumped": is_outlier, "still": recent_counts[0] == recent_counts[2]},
        otherwise="moving",
    )
    baseline = F.when(is_outlier, median).otherwise(previous_count)
    return history.join(lagged_counts, [*DATASET_KEY, "earlier_runs"]).select(
        *RUN_KEY,
        "checked_at",
        "row_count",
        baseline.alias("baseline"),
        F.least(F.length(baseline.cast("string")), F.lit(3)).alias("digits"),
        behaviour.alias("behaviour"),
    )


def fit(training: DataFrame) -> DataFrame:
    """Fit quantiles of the count-to-baseline ratio for each of the nine segments, plus a pooled row with null keys."""
    ratios = F.percentile_approx(
        F.col("row_count") / F.col("baseline"), list(QUANTILES.values())
    )
    groups = training.groupingSets([_SEGMENT_KEY, []], *_SEGMENT_KEY)
    return groups.agg(F.count("*").alias("training_runs"), ratios.alias("ratios"))


def pooled_quantiles(model: DataFrame) -> tuple[int, list[float]]:
    """Return the total number of training runs and their quantiles, or the default interval if there were none."""
    pooled_row = (
        model.filter(F.isnull("behaviour")).select("training_runs", "ratios").first()
    )
    return (
        tuple(pooled_row)
        if pooled_row
        else (0, [1 - DEFAULT_PCT / 100, 1.0, 1 + DEFAULT_PCT / 100])
    )


def forecast(run_features: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each run's row count and interval. Segments with fewer runs give more weight to the pooled quantiles."""
    segment_weight = F.col("training_runs") / (F.col("training_runs") + POOLED_RUNS)
    bounds = {
        name: F.col("baseline")
        * F.coalesce(pooled + segment_weight * (F.col("ratios")[i] - pooled), pooled)
        for i, (name, pooled) in enumerate(
            zip(QUANTILES, map(F.lit, pooled_quantiles(model)[1]), strict=True)
        )
    }
    is_anomaly = ~F.col("row_count").between(F.col("lower_bound"), F.col("upper_bound"))
    return (
        lookup_join(run_features, model, _SEGMENT_KEY, "left")
        .withColumns(bounds)
        .select(
            *RUN_KEY,
            "row_count",
            "predicted",
            "lower_bound",
            "upper_bound",
            is_anomaly.alias("unusual"),
        )
    )


def evaluate_coverage(forecasts: DataFrame) -> DataFrame:
    """Count the runs within their prediction interval, and compute its median width relative to the row count."""
    relative_width = (F.col("upper_bound") - F.col("lower_bound")) / F.col("row_count")
    return forecasts.agg(
        F.count("*").alias("test_runs"),
        F.count_if(~F.col("unusual")).alias("covered_runs"),
        F.percentile_approx(relative_width, 0.5).alias("median_width"),
    )
