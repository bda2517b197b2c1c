"""Tests for the corpus pipeline, using documents that each trigger a specific stage."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tablesync.storage.scratch import materialize
from tests.llm.corpora import apply_random_edits, random_text


def write_tables(data_dir, texts: list[str | None], benchmark_text: str) -> None:
    documents = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(
            [["web", None][i % 2] for i in range(len(texts))], pa.string()
        ),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
        "kept": pa.array(["own column"] * len(texts), pa.string()),
    }
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        data_dir / "benchmark.parquet",
    )


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = random.Random(5)
    first, second, third, fourth, passage, benchmark_text = (
        random_text(rng, n_words) for n_words in (90, 90, 90, 90, 55, 25)
    )
    texts = [
        f"{first}\n{passage}",
        apply_random_edits(rng, f"{first}\n{passage}", 1),
        f"Home | News | Contact\n{second}",
        f"{passage} {third}",
        f"{fourth} {benchmark_text}",
        "Too short.",
        None,
    ]
    write_tables(tmp_path, texts, benchmark_text)
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        rows = sorted(docs_df.collect())
        assert docs_df.dtypes == input_dtypes
        assert all(
            (row.n_chars, row.kept) == (len(row.text), "own column") for row in rows
        )
        doc_ids_by_stage.append([row.doc_id for row in rows])
    assert doc_ids_by_stage == [[0, 1, 2, 3, 4], [0, 2, 3, 4], [0, 2, 3, 4], [0, 2, 3]]
    assert [row.text for row in rows] == [texts[0], second, f" {third}"]
    assert {
        segment.doc_id
        for segment in corpus_pipeline.STAGES[-1][1](
            spark, docs_df, str(tmp_path)
        ).collect()
    } == {0, 2, 3}


def test_fully_filtered_corpus_returns_no_sequences(spark, tmp_path):
    write_tables(tmp_path, ["Too short.", None], "one two three four five six seven")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_run_retains_only_one_checkpoint_per_stage(spark, tmp_path):
    text = random_text(random.Random(6), 90)
    write_tables(tmp_path, [text, text], "one two three four five six seven")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    assert {
        segment.doc_id
        for segment in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {0}
    checkpoint_names = [
        path.name.partition("-")[0]
        for path in set(checkpoint_dir.glob("*/*")) - existing_paths
    ]
    assert sorted(checkpoint_names) == sorted(
        name for name, _ in corpus_pipeline.STAGES
    )
