"""Pack documents into training sequences that each follow a weighted mixture of sources."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablesync.llm.arrays import (
    as_bytes,
    from_bytes,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
)
from tablesync.llm.blocks import BlockConfig
from tablesync.llm.documents import to_record_batch, valid_text
from tablesync.llm.lots import assign_shuffle_keys
from tablesync.llm.round_robin import DeficitRoundRobin
from tablesync.llm.tokens import Vocabulary
from tablesync.storage.scratch import materialize

ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source": pa.string(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    seq_len: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    *,
    sequences_per_round: int = 1,
    max_queues: int = 256,
    seed: int = 0,
    blocking: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and pack them into sequences of `seq_len` tokens.

    Each `source` is a queue of documents shuffled by `seed`, and deficit round-robin draws from the queues in
    proportion to `weights`. Weights default to the sources' token counts, so all queues are exhausted together.
    Explicit weights apply until a source is exhausted; its share is then redistributed to the others, so no token
    is dropped or repeated. Only the last sequence can be short. Increasing `sequences_per_round` splits documents
    into longer pieces, but meets the proportions across that many sequences rather than within each one.

    Without weights, the `max_queues` sources with the most documents get their own queues. All other sources,
    including null, share a fallback queue whose weight is keyed by None.

    Returns one row per piece: `doc_id`, `source`, `doc_tokens`, its `start` and `length` within the document, its
    `sequence_id` and `offset` within that sequence, and its `ids` encoded as `ID_TYPE`. The output is independent
    of input order. A null or empty text encodes to just `eos_id`. Every row is packed, including duplicates and
    rows with a null id. Other columns are not read. Empty input returns no rows.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(spark, tokenizer_path)
    sources = [
        *(
            _largest_sources(docs, max_queues)
            if weights is None
            else sorted(weights.keys() - {None})
        ),
        None,
    ]
    keyed_docs = assign_shuffle_keys(docs.select("doc_id", "source", "text"), seed)
    tokenized_df = materialize(
        keyed_docs.rows.select("lot", "row.*")
        .withColumn("encoded", vocabulary.encode(valid_text(), eos_id))
        .select(
            "doc_id", "source", _queue_index(sources).alias("queue"), "lot", "encoded.*"
        )
    )

    tokens_by_queue = dict(tokenized_df.groupBy("queue").agg(F.sum("tokens")).collect())
    if not tokens_by_queue:
        return spark.createDataFrame([], from_arrow_schema(_PIECES_SCHEMA))
    token_totals = [tokens_by_queue.get(queue, 0) for queue in range(len(sources))]
    schedule = DeficitRoundRobin(
        token_totals,
        _queue_shares(sources, token_totals, weights),
        seq_len * sequences_per_round,
    )

    # Queues span all blocks so that large sources are spread evenly. Each block gets its starting offset per queue.
    id_type = vocabulary.id_type
    layout = blocking.layout(
        spark, sum(token_totals) * id_type.itemsize, keyed_docs.documents
    )
    blocks_df = tokenized_df.withColumn("place", layout.place_of("lot"))
    running_total = F.sum(F.sum("tokens")).over(
        Window.partitionBy("queue").orderBy("place")
    )
    # The two sides of a cogroup must not share column lineage, so re-alias the columns with toDF.
    offsets_df = (
        blocks_df.groupBy("place", "queue")
        .agg(running_total - F.sum("tokens"))
        .toDF("place", "queue", "ahead")
    )

    def split_block(block: pa.Table, queue_offsets: pa.Table) -> pa.Table:
        return _split_into_pieces(block, queue_offsets, schedule, seq_len, id_type)

    return (
        layout.grouped(blocks_df)
        .cogroup(layout.grouped(offsets_df))
        .applyInArrow(split_block, from_arrow_schema(_PIECES_SCHEMA))
    )


def assemble_sequences(
    pieces_df: DataFrame, seq_len: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate `pack_documents` pieces into sequences: `sequence_id`, `tokens`, `piece_offsets` and padded `ids`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_ids = F.rpad(
        token_ids,
        seq_len * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        "tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        padded_ids.alias("ids"),
    )


def _largest_sources(docs: DataFrame, limit: int) -> list[str]:
    counts_df = (
        docs.select(F.col("source").cast("string")).dropna().groupBy("source").count()
    )
    return [
        row["source"]
        for row in counts_df.orderBy(F.desc("count"), "source").take(limit)
    ]


def _queue_index(sources: list[str | None]) -> Column:
    position = F.array_position(
        F.lit(sources[:-1]).cast("array<string>"), F.col("source").cast("string")
    )
    return F.when(position > 0, position - 1).otherwise(len(sources) - 1)


def _queue_shares(
    sources: list[str | None],
    token_totals: list[int],
    weights: Mapping[str | None, float] | None,
) -> list[float]:
    if weights is None:
        return token_totals
    shares = [
        weights.get(source, 0) if total else 0
        for source, total in zip(sources, token_totals, strict=True)
    ]
    if any(
        total and share <= 0 for total, share in zip(token_totals, shares, strict=True)
    ):
        raise ValueError(
            "Every source needs a positive weight. The key None stands for all that are not named."
        )
    return shares


def _split_into_pieces(
    block: pa.Table,
    queue_offsets: pa.Table,
    schedule: DeficitRoundRobin,
    seq_len: int,
    id_type: np.dtype,
) -> pa.Table:
    block = block.sort_by(
        [(name, "ascending") for name in ("queue", "lot", "doc_id", "source")]
    )
    queues = block["queue"].to_numpy()
    token_counts = block["tokens"].to_numpy()
    base_offsets = np.zeros_like(schedule.totals)
    offsets_in_block = lengths_to_offsets(token_counts)[:-1]
    base_offsets[queue_offsets["queue"].to_numpy()] = queue_offsets["ahead"].to_numpy()
    offsets_in_queue = (
        base_offsets[queues]
        + offsets_in_block
        - offsets_in_block[np.searchsorted(queues, queues)]
    )
    row_indices, starts, lengths, positions = schedule.turns(
        queues, offsets_in_queue, token_counts
    )

    sequences_per_turn = (positions + lengths - 1) // seq_len - positions // seq_len + 1
    turn_indices = run_indices(sequences_per_turn)
    sequence_ids = concat_ranges(positions // seq_len, sequences_per_turn)
    piece_positions = np.maximum(positions[turn_indices], sequence_ids * seq_len)
    lengths = (
        np.minimum((positions + lengths)[turn_indices], (sequence_ids + 1) * seq_len)
        - piece_positions
    )

    # Pieces are in the same order as the token id buffer, so only the offsets need recomputing.
    token_ids = as_bytes(block["ids"].combine_chunks())[0].view(id_type).astype(ID_TYPE)
    pieces = {
        **{
            name: block[name].take(row_indices[turn_indices]).combine_chunks()
            for name in ("doc_id", "source")
        },
        "doc_tokens": token_counts[row_indices[turn_indices]],
        "start": starts[turn_indices] + piece_positions - positions[turn_indices],
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": piece_positions % seq_len,
        "ids": from_bytes(
            token_ids.view(np.uint8), lengths_to_offsets(lengths) * ID_TYPE.itemsize
        ),
    }
    return pa.table(to_record_batch(_PIECES_SCHEMA, pieces))
