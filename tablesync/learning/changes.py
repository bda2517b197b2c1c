"""Predict the probability that a dataset's next run detects a change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.clock import to_local_timestamp
from tablesync.learning.logistic import LogisticModel
from tablesync.model import RUN_KEY
from tablesync.operators.history import with_prior_run_stats

REG_PARAM = 0.001
_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def _log_hours_since(timestamp_col: str) -> Column:
    """Bucket elapsed hours on a log2 scale. This loses little information and lets most training rows be merged."""
    hours = (F.unix_seconds("checked_at") - F.unix_seconds(timestamp_col)) / 3600
    return F.coalesce(F.floor(F.log2(hours + 1)), F.lit(0))


def _feature_columns() -> dict[str, Column]:
    changed_runs = F.col("earlier_changes")
    unchanged_runs = F.col("earlier_runs") - F.col("earlier_changes")
    weekday = F.weekday(to_local_timestamp(F.col("checked_at"), "UTC").cast("date"))
    return {
        "past_log_odds": F.log((changed_runs + 0.5) / (unchanged_runs + 1)),
        "log_earlier_runs": F.log1p("earlier_runs"),
        "is_first_run": F.isnull("previous"),
        "previous_changed": F.col("previous.different").eqNullSafe(True),
        "never_changed": F.isnull("last_change"),
        "log_hours_since_run": _log_hours_since("previous.checked_at"),
        "log_hours_since_change": _log_hours_since("last_change"),
        "is_manual": F.col("run_id").startswith("manual__"),
        **{f"is_{name}": weekday == index for index, name in enumerate(_WEEKDAYS)},
    }


def build_run_features(runs_df: DataFrame) -> DataFrame:
    """Build features for each complete run, using only information available before it was checked."""
    features = (
        feature.cast("double").alias(name)
        for name, feature in _feature_columns().items()
    )
    return with_prior_run_stats(runs_df).select(
        *RUN_KEY, "checked_at", "different", *features
    )


def fit(train_df: DataFrame) -> LogisticModel:
    """Fit on `build_run_features` output. With only one class, fall back to each dataset's historical change rate."""
    feature_names = [
        name
        for name in train_df.columns
        if name not in (*RUN_KEY, "checked_at", "different")
    ]
    prior = LogisticModel(
        0.0, {name: float(name == "past_log_odds") for name in feature_names}
    )
    return prior.refit(train_df, F.col("different"), REG_PARAM)


def evaluate_predictions(predictions_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and of a baseline that always predicts the training base rate."""
    label = F.col("different").cast("double")
    base_rate = F.lit(train_df.agg(F.avg(label)).first()[0]).cast("double")
    return predictions_df.agg(
        F.count("*").alias("test_runs"),
        F.avg((F.col("probability") - label) ** 2).alias("model_error"),
        F.avg((base_rate - label) ** 2).alias("constant_error"),
    )
