"""Tests that the deduplication reports exactly match their reference SQL queries."""

import pytest

from tablesync.llm import queries
from tests.compare import assert_matches_sql
from tests.llm.corpora import make_docs_df, make_edge_case_corpus, load_sample_corpus


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write the sample and edge-case documents, whose IDs partly overlap, to a temporary directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_docs_df(
        spark, [*load_sample_corpus(), *make_edge_case_corpus(seed=4)]
    ).write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize(
    "report", [queries.suffix_dedup, queries.substring_dedup, queries.jaccard_join]
)
def test_report_matches_reference_sql(spark, data_dir, report):
    assert_matches_sql(
        report(spark, data_dir), data_dir, queries.reference_sql(report.__name__)
    )
