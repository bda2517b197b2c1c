"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. Every stage
except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.decontamination import detect_contamination
from tablesync.llm.jaccard import JaccardJoin
from tablesync.llm.quality import clean_lines
from tablesync.llm.queries import packing_plan, read_table
from tablesync.llm.suffix_dedup import remove_repeated_bytes
from tablesync.storage.scratch import scratch_folder, temporary_steps, write_and_read


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are too short, too repetitive or lose too much text."""
    return _restore_document_columns(
        clean_lines(_nest_document_columns(docs)).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return JaccardJoin(docs).deduplicated()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty as a result."""
    return _restore_document_columns(
        remove_repeated_bytes(_nest_document_columns(docs)).filter(
            "n_removed = 0 OR text != ''"
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    flagged_df = detect_contamination(
        _nest_document_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_document_columns(flagged_df.filter("NOT contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token to a sequence so that each sequence matches the corpus's source distribution."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written to the shared checkpoint directory under the stage name. Its temporary files
    are deleted as soon as the write completes.
    """
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_steps(spark):
            docs = write_and_read(
                stage(spark, docs, sf_dir), scratch_folder(spark, name)
            )
    return docs


def _nest_document_columns(docs: DataFrame) -> DataFrame:
    """Nest the document columns in a struct so that an operator's output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("document")
    )


def _restore_document_columns(df: DataFrame) -> DataFrame:
    """Unnest the document columns with the updated text, and recompute `n_chars` if present."""
    docs = df.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
