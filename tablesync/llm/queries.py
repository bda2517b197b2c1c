"""Report queries that each run one operator on a directory of tables, returning hashes instead of full text."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import language
from tablesync.llm.decontamination import detect_contamination
from tablesync.llm.documents import text_bytes
from tablesync.llm.jaccard import JaccardJoin
from tablesync.llm.packing import pack_documents
from tablesync.llm.quality import clean_lines
from tablesync.llm.sharding import shuffle_into_shards, write_shards
from tablesync.llm.substring_dedup import remove_repeated_words
from tablesync.llm.suffix_dedup import remove_repeated_bytes
from tablesync.llm.tokens import tokenizer_file
from tablesync.storage.scratch import scratch_folder

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SHARDS = 8


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def reference_sql(report_name: str) -> str:
    """Return the brute-force DuckDB reference query for the named deduplication report."""
    return (files(__package__) / "sql" / f"{report_name}.sql").read_text("utf-8")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings seen in earlier documents, and hash the rest."""
    return remove_repeated_bytes(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.75)."""
    return JaccardJoin(read_table(spark, data_dir)).components()


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, removed line counts and whether it passes the quality filter."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    cleaned_df = clean_lines(read_table(spark, data_dir))
    return cleaned_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "lost_share", "removed_lines"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of matched benchmark items and best match."""
    contamination_df = detect_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    contamination_df = contamination_df.withColumns(
        {"n_items": F.size("leaks"), "best": F.get("leaks", 0)}
    )
    return contamination_df.select("doc_id", "contaminated", "n_items", "best.*")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-grams seen in earlier documents, and hash the rest."""
    deduplicated_df = remove_repeated_words(read_table(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each segment with a checksum of its token IDs."""
    return pack_documents(docs, tokenizer_file(TOKENIZER), END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document segment's position in packed sequences that each preserve the corpus's source mix."""
    return packing_plan(read_table(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on a 75% split and predict on all documents. Null IDs are in neither split."""
    docs = read_table(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions_df = language.train(docs.filter(~is_held_out)).predict(docs)
    return predictions_df.select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards balanced by row count, write them, and report the written rows."""
    shuffled_df = shuffle_into_shards(read_table(spark, data_dir), SHARDS)
    return write_shards(shuffled_df, scratch_folder(spark, "shards")).select(
        "doc_id",
        (text_bytes() + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
