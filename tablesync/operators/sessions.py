"""Group edits into sessions separated by an inactivity gap.

Spark's session windows would shuffle all rows of a dataset to one task. Edits within a time bucket as
wide as the session gap always belong to the same session, so rows are pre-aggregated into buckets
in parallel, and only the buckets (at most 48 per day) are sorted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.clock import floor_timestamp
from tablesync.model import DATASET_KEY

SESSION_GAP = timedelta(minutes=30)
TIME_BUCKET_KEY = [*DATASET_KEY, "cell"]


def bucket_edits(df: DataFrame) -> DataFrame:
    """Aggregate the timestamped edits of a batch or streaming DataFrame to one row per dataset and time bucket."""
    return (
        df.filter(F.isnotnull("edited_at"))
        .withColumn("cell", floor_timestamp(F.col("edited_at"), SESSION_GAP))
        .groupBy(*TIME_BUCKET_KEY)
        .agg(
            F.min("edited_at").alias("first_edit"),
            F.max("edited_at").alias("last_edit"),
            F.count("*").alias("edits"),
            F.max("xmin").alias("xmin_num"),
        )
    )


def sessionize_buckets(buckets: DataFrame) -> DataFrame:
    """Merge the buckets from `bucket_edits` into sessions. A gap of exactly `SESSION_GAP` does not end a session."""
    bucket_window = Window.partitionBy(*DATASET_KEY).orderBy("cell")
    gap_micros = F.unix_micros("first_edit") - F.unix_micros(
        F.lag("last_edit").over(bucket_window)
    )
    return (
        buckets.withColumn(
            "after_pause", gap_micros > SESSION_GAP // timedelta(microseconds=1)
        )
        .withColumn("session", F.count_if("after_pause").over(bucket_window))
        .groupBy(*DATASET_KEY, "session")
        .agg(
            F.min("first_edit").alias("first_edit"),
            F.max("last_edit").alias("last_edit"),
            F.sum("edits").alias("edits"),
            F.max("xmin_num").alias("xmin_num"),
        )
        .drop("session")
    )
