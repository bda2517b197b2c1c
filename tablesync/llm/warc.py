"""Reading and parsing of WARC (web archive) records."""

import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.files import list_files, open_file

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = zlib.MAX_WBITS | 16
_BLANK_LINE = "\r\n\r\n"
_READ_CHUNK_BYTES = 64 * 1024
_BATCH_BYTES = 16 * 1024**2


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Stream plain or gzipped WARC files from a directory or glob pattern into rows of `path` and `record`.

    A truncated file yields its records up to the truncation point, and an empty file yields none. Corrupt gzip data
    fails the job with the file name, because the remaining records would otherwise be silently lost.
    """
    schema = pa.schema({"path": pa.string(), "record": pa.binary()})

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            with open_file(uri) as file:
                try:
                    for records in _batch_records(split_records(file)):
                        yield pa.record_batch([[uri] * len(records), records], schema)
                except zlib.error as error:
                    raise OSError(f"The archive {uri} is damaged: {error}") from error

    return list_files(spark, path).mapInArrow(
        read_archives, "path string, record binary"
    )


def split_records(file: BinaryIO) -> Iterator[bytes]:
    """Split an archive into records by Content-Length. Lines between records are skipped, and a truncated record is kept."""
    is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(0)
    stream = io.BufferedReader(
        _GzipReader(file) if is_gzipped else file, _READ_CHUNK_BYTES
    )
    for version_line in stream:
        if version_line.startswith(b"WARC/"):
            header_lines, content_length = [version_line], 0
            for line in stream:
                header_lines.append(line)
                name, _, value = line.partition(b":")
                if name.lower() == b"content-length" and value.strip().isdigit():
                    content_length = int(value)
                if not line.strip():
                    break
            yield b"".join([*header_lines, *_read_chunks(stream, content_length)])


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Read up to `length` bytes without preallocating, since a record's declared length may far exceed its actual size."""
    while chunk := stream.read(min(length, _READ_CHUNK_BYTES)):
        length -= len(chunk)
        yield chunk


def _batch_records(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Batch records by byte size, so that consecutive large records do not exhaust a task's memory."""
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record)
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class _GzipReader(io.RawIOBase):
    """Streaming reader for multi-member gzip files. Treats truncation as EOF instead of raising."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._member = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            unconsumed = self._member.unconsumed_tail
            if self._member.eof:
                unconsumed, self._member = self._member.unused_data, zlib.decompressobj(
                    _GZIP_FORMAT
                )
            compressed = unconsumed or self._file.read(_READ_CHUNK_BYTES)
            decompressed = self._member.decompress(compressed, len(buffer))
            if decompressed or not compressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary `record` into its WARC and HTTP fields.

    Returns `record_id`, `warc_type`, `url`, `captured_at`, `profile` and a `truncated` flag, plus the HTTP message's
    `status`, text `http_head` and binary `payload`. Missing or malformed fields are null. A record is truncated if
    it has a WARC-Truncated header or is shorter than its declared Content-Length.
    """
    df = records.select(_header_block(F.col("record")).alias("head"), "record")
    df = df.select(
        F.make_valid_utf8("head").alias("head"),
        _message_body(F.col("record"), "head").alias("block"),
    )

    def get_warc_header(name: str) -> Column:
        return get_header(F.col("head"), name)

    df = df.withColumn("stated", get_warc_header("Content-Length").try_cast("bigint"))
    df = df.withColumn(
        "block",
        F.coalesce(F.substring("block", 1, F.col("stated").try_cast("int")), "block"),
    )
    df = df.withColumn(
        "http_head",
        F.when(
            F.substring("block", 1, 5) == F.lit(b"HTTP/"), _header_block(F.col("block"))
        ),
    )
    http_head = F.make_valid_utf8("http_head")
    return df.select(
        get_warc_header("WARC-Record-ID").alias("record_id"),
        F.lower(get_warc_header("WARC-Type")).alias("warc_type"),
        F.btrim(get_warc_header("WARC-Target-URI"), F.lit("<>")).alias("url"),
        get_warc_header("WARC-Date").try_cast("timestamp").alias("captured_at"),
        get_warc_header("WARC-Profile").alias("profile"),
        (
            get_warc_header("WARC-Truncated").isNotNull()
            | (F.length("block") < F.nvl("stated", F.lit(0)))
        ).alias("truncated"),
        F.regexp_extract(http_head, r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        http_head.alias("http_head"),
        _message_body(F.col("block"), "http_head").alias("payload"),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of the named header (case-insensitive), or null."""
    return F.nullif(
        F.trim(F.regexp_extract(headers, rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1)),
        F.lit(""),
    )


def parse_headers(headers: Column) -> Column:
    """Return all headers after the first line, in order, as structs of a lowercase `name` and a `value`."""
    lines = F.regexp_extract_all(
        F.regexp_replace(headers, r"\r\n[ \t]+", " "), F.lit(r"\n([^:\r\n]+:[^\r\n]*)")
    )

    def parse_header_line(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.substr(line, F.instr(line, ":") + 1)
        return F.struct(
            F.lower(name).alias("name"), F.btrim(value, F.lit(" \t")).alias("value")
        )

    return F.transform(lines, parse_header_line)


def _header_block(message: Column) -> Column:
    return F.substring_index(message.cast("string"), _BLANK_LINE, 1)


def _message_body(message: Column, header_column: str) -> Column:
    return F.substr(message, F.octet_length(header_column) + len(_BLANK_LINE) + 1)
