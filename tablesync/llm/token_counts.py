"""Per-document token counts for flat, unindexed token files."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablesync.llm.files import open_file
from tablesync.storage.scratch import materialize

_BLOCKS_PER_TASK = 16

_SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "first": pa.int64(),
        "ends": pa.list_(pa.int64()),
        "open_end": pa.bool_(),
    }
)


def count_tokens(
    files: DataFrame,
    separator: int,
    id_type: np.dtype | str = "<u2",
    block_tokens: int = 4 * 1024**2,
) -> DataFrame:
    """Count the tokens of each `separator`-terminated document in `files` (`path`, `length` in bytes) of `id_type` ids.

    Blocks of `block_tokens` are scanned for the separator independently, so files can be any size. A prefix scan
    over per-block summaries then gives each block the number of preceding documents and the end offset of the
    last one, which handles documents that span blocks.

    Returns one row per document: `path`, the zero-based `doc_index` within the file, the `start` token offset,
    `n_tokens` excluding the separator, and a `terminated` flag. Consecutive separators produce an empty document.
    Ids after the last separator form an unterminated document, and a trailing partial id is ignored. Duplicate
    paths are read once. Empty files, rows with a null, and empty input produce no rows. Other columns are ignored.
    """
    id_type = np.dtype(id_type)
    file_sizes = (
        files.select("path", "length")
        .dropna()
        .groupBy("path")
        .agg(F.max("length").alias("length"))
    )
    file_sizes = materialize(
        file_sizes.selectExpr("path", f"length DIV {id_type.itemsize} AS tokens").where(
            "tokens > 0"
        )
    )
    block_starts = F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens))
    blocks = file_sizes.select("path", "tokens", F.explode(block_starts).alias("first"))
    n_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        blocks.count() // _BLOCKS_PER_TASK,
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield _scan_document_ends(
                    **block,
                    separator=separator,
                    id_type=id_type,
                    block_tokens=block_tokens,
                )

    scanned = materialize(
        blocks.repartition(n_partitions, "path", "first").mapInArrow(
            scan_blocks, from_arrow_schema(_SCAN_SCHEMA)
        )
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned.select(
        "path", "first", F.size("ends").alias("docs"), F.array_max("ends").alias("end")
    ).select(
        "path",
        "first",
        F.coalesce(F.sum("docs").over(preceding_window), F.lit(0)).alias("docs_before"),
        F.coalesce(F.max("end").over(preceding_window), F.lit(-1)).alias("end_before"),
    )
    start = F.coalesce(F.get("ends", F.col("number") - 1), "end_before") + 1
    return (
        scanned.join(block_offsets, ["path", "first"])
        .select("*", F.posexplode("ends").alias("number", "end"))
        .select(
            "path",
            (F.col("docs_before") + F.col("number")).alias("doc_index"),
            start.alias("start"),
            (F.col("end") - start).alias("n_tokens"),
            (~F.col("open_end") | (F.col("number") < F.size("ends") - 1)).alias(
                "terminated"
            ),
        )
    )


def _scan_document_ends(
    path: str,
    tokens: int,
    first: int,
    separator: int,
    id_type: np.dtype,
    block_tokens: int,
) -> pa.RecordBatch:
    """Return the document end offsets in one block. EOF also ends a document."""
    count = min(block_tokens, tokens - first)
    with open_file(path) as file:
        ids = np.frombuffer(
            file.read_at(count * id_type.itemsize, first * id_type.itemsize),
            id_type,
            count,
        )
    ends = first + np.flatnonzero(ids == separator)
    is_unterminated = bool(first + count == tokens and ids[-1] != separator)
    return pa.record_batch(
        [
            [path],
            [first],
            [np.append(ends, tokens) if is_unterminated else ends],
            [is_unterminated],
        ],
        _SCAN_SCHEMA,
    )
