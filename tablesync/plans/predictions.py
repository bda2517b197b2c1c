"""Jobs that train a model, score held-out data, and write an evaluation report.

Each report also records whether the model was `fitted` and the number of `training_rows`.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.distributed.joins import lookup_join
from tablesync.fleet import DEFAULT_OPTIONS, Fleet, Options
from tablesync.functions.clock import timestamp_literal, midnight_before
from tablesync.learning import changes, refresh, relink, row_counts, titles
from tablesync.learning.logistic import LogisticModel
from tablesync.model import RUN_KEY
from tablesync.operators.facts import get_complete_runs
from tablesync.operators.portal import feature_services
from tablesync.operators.records import get_updated_records
from tablesync.storage.scratch import materialize

# Runs from today and the previous seven full days are held out from training.
HELD_OUT_DAYS = 7
# Portal items created at or after this time are held out from training.
HELD_OUT_ITEMS_SINCE = datetime(2023, 1, 1, tzinfo=UTC)


def _is_training_run(options: Options) -> Column:
    return F.col("checked_at") < timestamp_literal(
        midnight_before(options.now, HELD_OUT_DAYS)
    )


def _save_and_reload_model(
    fleet: Fleet, name: str, model: LogisticModel
) -> LogisticModel:
    """Save and reload a model, so that scoring uses the same model that later runs will load."""
    model_dir = f"{fleet.output_dir}/models/{name}"
    model.save(fleet.spark, model_dir)
    return LogisticModel.load(fleet.spark, model_dir)


def _save_report(
    fleet: Fleet, name: str, metrics_df: DataFrame, training_rows: int
) -> None:
    training_columns = {
        "fitted": F.lit(training_rows > 0),
        "training_rows": F.lit(training_rows).cast("bigint"),
    }
    fleet.save(name, metrics_df.withColumns(training_columns))


def _compute_accuracy(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    counts_df = df.agg(
        F.count(label_col).alias("tested"),
        F.count_if(F.col(label_col) == F.col(prediction_col)).alias("correct"),
    )
    return counts_df.withColumn("accuracy", F.try_divide("correct", "tested"))


def change_prediction(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Predict the change probability of each run in the last week, so that likely changes can be prioritized.

    Saves the model to `models/changes` and its error metrics to `change_prediction_report`.
    """
    fleet = Fleet(spark, data_dir, options)
    features_df = materialize(
        changes.build_run_features(get_complete_runs(fleet.logged_facts()))
    )
    train_df = features_df.filter(_is_training_run(options))
    test_df = features_df.filter(~_is_training_run(options))
    model = _save_and_reload_model(fleet, "changes", changes.fit(train_df))
    predictions_df = test_df.select(
        *RUN_KEY, "different", model.probability().alias("probability")
    )
    _save_report(
        fleet,
        "change_prediction_report",
        changes.evaluate_predictions(predictions_df, train_df),
        model.training_rows,
    )
    return predictions_df


def row_count_forecast(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Forecast row counts for the last week's runs, with a prediction interval that can replace the fixed threshold.

    Saves the model to `models/row_counts` and the interval coverage to `row_count_forecast_report`.
    """
    fleet = Fleet(spark, data_dir, options)
    features_df = materialize(
        row_counts.describe_runs(get_complete_runs(fleet.logged_facts()))
    )
    model = fleet.save(
        "models/row_counts",
        row_counts.fit(features_df.filter(_is_training_run(options))),
    )
    forecasts_df = row_counts.forecast(
        features_df.filter(~_is_training_run(options)), model
    )
    _save_report(
        fleet,
        "row_count_forecast_report",
        row_counts.evaluate_coverage(forecasts_df),
        row_counts.pooled_quantiles(model)[0],
    )
    return forecasts_df


def refresh_profiles(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Group datasets into four profiles by run frequency, change rate, retry rate and size."""
    runs_df = get_complete_runs(Fleet(spark, data_dir, options).logged_facts())
    return refresh.assign_profiles(materialize(refresh.build_dataset_features(runs_df)))


def portal_title_matcher(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Predict which table each portal item serves, using only its title.

    Trains on older items whose service name matches a table name and scores all other items. Saves the
    model to `models/titles` and its accuracy on the newer linked items to `title_matcher_report`.
    """
    fleet = Fleet(spark, data_dir, options)
    names_df = materialize(
        fleet.work_list().select(F.col("table_name").alias("name")).distinct()
    )
    items_df = feature_services(fleet.read("portal_items")).filter(F.isnotnull("title"))
    linked_df = lookup_join(
        items_df,
        names_df.withColumn("known_name", F.col("name")),
        {"name": F.col("service_name")},
        "left",
    )
    is_training = F.isnotnull("known_name") & (
        F.col("created_at") < timestamp_literal(HELD_OUT_ITEMS_SINCE)
    )

    vocabulary_df = materialize(titles.vocabulary(names_df))
    candidates_df = materialize(
        titles.candidate_pairs(items_df, names_df, vocabulary_df)
    )
    model = _save_and_reload_model(
        fleet,
        "titles",
        titles.fit(linked_df.filter(is_training), candidates_df, vocabulary_df),
    )
    scored_df = lookup_join(
        linked_df.filter(~is_training),
        titles.predict_names(candidates_df, model),
        ["title"],
        "left",
    )
    predictions_df = materialize(
        scored_df.select("item_id", "known_name", "predicted_name", "score")
    )
    accuracy_df = _compute_accuracy(predictions_df, "known_name", "predicted_name")
    _save_report(fleet, "title_matcher_report", accuracy_df, model.training_rows)
    return predictions_df


def keyless_row_relink(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Link updated source rows to their published versions without using IDs.

    Updated records provide the ground truth: even IDs form the training set and the rest the test set.
    Saves the model to `models/relink` and its accuracy to `row_relink_report`.
    """
    fleet = Fleet(spark, data_dir, options)
    pairs_df = materialize(
        relink.hash_record_pairs(
            get_updated_records(fleet.sides()), known=F.col("record_id") % 2 == 0
        )
    )
    candidates_df = materialize(relink.candidate_pairs(pairs_df))
    model = _save_and_reload_model(fleet, "relink", relink.fit(candidates_df, pairs_df))
    matches_df = materialize(relink.best_matches(candidates_df, pairs_df, model))
    _save_report(
        fleet,
        "row_relink_report",
        _compute_accuracy(matches_df, "record_id", "matched_record_id"),
        model.training_rows,
    )
    return matches_df
