"""Tests that shuffle keys avoid skew even when most of the table is duplicates of one row."""

from pyspark.sql import functions as F

from tablesync.llm.lots import assign_shuffle_keys
from tests.llm.corpora import make_docs_df


def test_heavily_duplicated_rows_get_distinct_shuffle_keys(spark):
    docs_df = make_docs_df(
        spark,
        [(None, "same")] * 2500 + [(1, "other"), (2, None)],
        source=["a"] * 2400 + ["b"] * 102,
    )
    docs_df = docs_df.withColumn("tags", F.create_map(F.lit("from"), "source"))
    keyed_df, num_docs, text_bytes = assign_shuffle_keys(docs_df)
    assert (num_docs, text_bytes) == (2502, 10_005)
    rows_by_key = dict(keyed_df.collect())
    assert sorted(map(repr, rows_by_key.values())) == sorted(
        map(repr, docs_df.collect())
    )
    assert (
        dict(assign_shuffle_keys(docs_df.repartition(5)).rows.collect()) == rows_by_key
    )
