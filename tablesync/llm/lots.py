"""Seeded shuffle keys that distribute documents evenly and are deterministic across retries."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.content import content_digest
from tablesync.llm.documents import text_bytes
from tablesync.storage.scratch import materialize

MAX_ROWS_PER_KEY = 100

# Any key outside the 1,000 most frequent accounts for at most 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_COPIES_PER_RUN = 1000


class KeyedDocuments(NamedTuple):
    """Documents as `row` structs with the shuffle key `lot`, plus the document count and total text size."""

    rows: DataFrame
    documents: int
    text_bytes: int


def assign_shuffle_keys(docs: DataFrame, seed: int = 0) -> KeyedDocuments:
    """Key each row by a hash of `doc_id` and `text`, so that neither a frequent id nor a frequent text causes skew.

    Hot keys, shared by more than `MAX_ROWS_PER_KEY` rows, are salted by numbering and rehashing their rows.
    """
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot")
    key_stats_df = materialize(
        docs.groupBy(shuffle_key).agg(
            F.count("*").alias("rows"), F.sum(text_bytes()).alias("bytes")
        )
    )
    num_docs, total_bytes = key_stats_df.agg(F.sum("rows"), F.sum("bytes")).first()
    hot_keys = (
        key_stats_df.filter(F.col("rows") > MAX_ROWS_PER_KEY)
        .orderBy(F.desc("rows"), "lot")
        .take(_MAX_HOT_KEYS)
    )
    keyed_df = docs.select(shuffle_key, F.struct("*").alias("row"))
    if hot_keys:
        is_hot_key = F.col("lot").isin([row["lot"] for row in hot_keys])
        keyed_df = keyed_df.filter(~is_hot_key).union(
            _salt_duplicates(keyed_df.filter(is_hot_key))
        )
    return KeyedDocuments(keyed_df, num_docs or 0, total_bytes or 0)


def _salt_duplicates(df: DataFrame) -> DataFrame:
    """Collapse duplicate rows to a count before the shuffle, then re-expand them across tasks with salted keys."""
    grouped = df.groupBy("lot", content_digest(df.schema, ["row"]).alias("digest"))
    grouped = grouped.agg(F.any_value("row").alias("row"), F.count("*").alias("copies"))
    salt_ranges_df = grouped.withColumn(
        "first",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_RUN))),
    )
    salts = F.sequence("first", F.least(F.col("first") + _COPIES_PER_RUN, "copies") - 1)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = salt_ranges_df.repartition(
        num_partitions, "digest", "first"
    ).withColumn("number", F.explode(salts))
    return salted_df.select(F.xxhash64("lot", "digest", "number").alias("lot"), "row")
