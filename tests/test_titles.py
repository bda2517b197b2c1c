"""Tests that title matching avoids broadcast joins, as Spark greatly underestimates the size of its join keys."""

from tablesync.learning import titles
from tablesync.storage.scratch import materialize


def test_candidate_pairs_match_titles_to_names_without_broadcast(spark):
    names_df = materialize(
        spark.createDataFrame([("tree_permits",), ("hydrants",)], "name string")
    )
    title_rows = [
        ("Permits of Tere",),
        ("Tree Perm.",),
        ("Tree Perm.",),
        ("Hydrnts",),
        ("Picnic",),
        ("",),
    ]
    items_df = materialize(spark.createDataFrame(title_rows, "title string"))
    pairs_df = titles.candidate_pairs(
        items_df, names_df, materialize(titles.vocabulary(names_df))
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        ("Hydrnts", "hydrants"),
        ("Permits of Tere", "tree_permits"),
        ("Tree Perm.", "tree_permits"),
    ]
    assert "Broadcast" not in pairs_df._jdf.queryExecution().executedPlan().toString()
