"""Cluster datasets with similar run and change patterns so they can share schedules and thresholds."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.model import DATASET_KEY
from tablesync.operators.facts import RUN_ORDER
from tablesync.session import run_concurrently

NUM_PROFILES = 4
MIN_RUNS = 3
# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 40


def build_dataset_features(runs_df: DataFrame) -> DataFrame:
    """Aggregate complete runs into features for each dataset with at least `MIN_RUNS` runs."""
    return (
        runs_df.groupBy(*DATASET_KEY)
        .agg(
            F.count("*").alias("runs"),
            (F.count_if("different") / F.count("*")).alias("change_rate"),
            (F.count_if(F.col("tries") > 1) / F.count("*")).alias("retry_rate"),
            F.max_by("row_count", F.struct(*RUN_ORDER)).alias("last_count"),
        )
        .filter(F.col("runs") >= MIN_RUNS)
    )


def _standardize_features(
    datasets_df: DataFrame, features: list[Column]
) -> list[Column]:
    """Scale features to zero mean and unit variance. Constant features do not affect distances and are dropped."""
    stats = datasets_df.agg(
        *(
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in features
        )
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, stats, strict=True)
        if has_variance
    ]


def assign_profiles(datasets_df: DataFrame) -> DataFrame:
    """Add the k-means cluster ID as a `profile` column to the materialized output of `build_dataset_features`."""
    features = [
        F.col("change_rate"),
        F.col("retry_rate"),
        F.log("runs"),
        F.log("last_count"),
    ]
    scaled_features = _standardize_features(datasets_df, features)
    if not scaled_features:
        return datasets_df.withColumn("profile", F.lit(0))
    features_df = datasets_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = [
        KMeans(
            k=NUM_PROFILES, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="profile"
        )
        for seed in SEEDS
    ]
    models = run_concurrently(
        datasets_df.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
