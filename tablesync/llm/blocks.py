"""Partition a corpus into blocks of bounded size, and shuffle records between them in compressed batches.

Deduplication emits a record for every few bytes of text. As individual rows these would be many times the size
of the corpus, so a block serializes all its records for one destination into a single compressed payload row.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.arrays import equal_run_offsets, stable_argsort

PARCEL_SCHEMA = "place int, parcel binary"

# Estimated overhead per row, excluding its text. It limits the row count of a block of short texts.
_ROW_BYTES = 64
_MIN_BLOCK_BYTES = 128 * 1024
_MAX_BLOCKS_PER_TASK = 32


@dataclass(frozen=True)
class BlockLayout:
    """Logical partitions, identified by `place`. Each holds one block of documents and receives one hash bucket."""

    fan_out: int
    hops: int
    tasks: int

    @property
    def places(self) -> int:
        return self.fan_out**self.hops

    def place_of(self, key_col: str) -> Column:
        return (
            F.pmod(F.xxhash64(key_col), F.lit(self.places)).cast("int").alias("place")
        )

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Partition hashes by their upper 32 bits, leaving the lower 32 to distinguish them within a partition."""
        return ((hashes >> 32) * self.places >> 32).astype(np.int32)

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group rows by `place`, distributing the logical partitions evenly across tasks."""
        return df.repartitionById(self.tasks, "place").groupBy("place")

    def post(
        self, records: pa.RecordBatch, partition_id: int, hop: int = 0
    ) -> pa.Table:
        """Serialize records into payloads routed by their `to` column. Each hop resolves one digit of the destination."""
        stride = self.fan_out**hop
        next_hops = (
            partition_id
            + (
                records["to"].to_numpy() // stride % self.fan_out
                - partition_id // stride % self.fan_out
            )
            * stride
        )
        order = stable_argsort(next_hops)
        records, next_hops, codec = (
            records.take(order),
            next_hops[order],
            pa.Codec("zstd"),
        )
        offsets = equal_run_offsets(next_hops)
        messages = (
            records[start:end].serialize() for start, end in pairwise(offsets.tolist())
        )
        payloads = [
            message.size.to_bytes(8) + codec.compress(message, asbytes=True)
            for message in messages
        ]
        return pa.table(
            {
                "place": pa.array(next_hops[offsets[:-1]], pa.int32()),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )

    def delivered(
        self, payloads: DataFrame, schema: pa.Schema, hop: int = 1
    ) -> DataFrame:
        """Re-batch payloads over the remaining hops until each is keyed by its records' destination partition."""
        if hop == self.hops:
            return payloads

        def forward(key: tuple, incoming: pa.Table) -> pa.Table:
            return self.post(deserialize_records(incoming, schema), key[0].as_py(), hop)

        return self.delivered(
            self.grouped(payloads).applyInArrow(forward, PARCEL_SCHEMA), schema, hop + 1
        )


@dataclass(frozen=True)
class BlockConfig:
    """Corpus partitioning settings. These only affect memory use and speed.

    A task processes one block of about `block_bytes` of text at a time. A block emits at most `max_fan_out`
    payloads, so they stay large regardless of the block count; with more blocks, records take multiple hops.
    """

    block_bytes: int = 4 * 1024**2
    max_fan_out: int = 1024

    def layout(
        self, spark: SparkSession, text_bytes: int, n_documents: int
    ) -> BlockLayout:
        total_bytes = text_bytes + n_documents * _ROW_BYTES
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_blocks = max(
            1,
            math.ceil(total_bytes / self.block_bytes),
            min(shuffle_partitions, total_bytes // _MIN_BLOCK_BYTES),
        )
        hops = max(1, math.ceil(math.log(n_blocks, self.max_fan_out)))
        fan_out = math.ceil(n_blocks ** (1 / hops))
        return BlockLayout(
            fan_out,
            hops,
            tasks=min(
                n_blocks, max(shuffle_partitions, n_blocks // _MAX_BLOCKS_PER_TASK)
            ),
        )


def empty_batch(schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([], schema)


def deserialize_records(payloads: pa.Table, schema: pa.Schema) -> pa.RecordBatch:
    """Decompress and deserialize all payloads into a single record batch."""
    codec = pa.Codec("zstd")
    buffers = (payload.as_buffer() for payload in payloads["parcel"].drop_null())
    messages = (
        codec.decompress(buffer[8:], int.from_bytes(buffer[:8])) for buffer in buffers
    )
    return pa.concat_batches(
        [
            empty_batch(schema),
            *(pa.ipc.read_record_batch(message, schema) for message in messages),
        ]
    )
