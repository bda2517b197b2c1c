"""Helpers for applying vectorised functions to document text and adding the results as columns."""

from collections.abc import Callable, Iterator, Mapping
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesync.llm.arrays import slices_by_size

# Bytes of text passed to a function per call. Its intermediate arrays use tens of times as much memory.
CHUNK_BYTES = 1024**2

Columns = Mapping[str, np.ndarray | pa.Array | list]


def valid_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split a batch into chunks of about `chunk_bytes` without splitting individual texts."""
    return (
        texts[chunk_slice]
        for chunk_slice in slices_by_size(
            pc.binary_length(texts).to_numpy(), chunk_bytes
        )
    )


def to_record_batch(schema: pa.Schema, columns: Columns) -> pa.RecordBatch:
    """Build a record batch by selecting and casting the columns in `schema`. Missing columns are filled with nulls."""
    num_rows = len(next(iter(columns.values())))

    def cast_column(field: pa.Field) -> pa.Array:
        values = columns.get(field.name, pa.nulls(num_rows))
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    return pa.record_batch([cast_column(field) for field in schema], schema)


def map_text_chunks(
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    text_col: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of non-null texts in an Arrow UDF, returning a struct column matching `schema_ddl`."""
    result_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(result_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            to_record_batch(schema, func(chunk))
            for chunk in chunk_texts(texts, chunk_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(text_col)


def with_struct_fields(
    df: DataFrame, struct_col: Column, columns: str = "*"
) -> DataFrame:
    """Select `columns` and flatten `struct_col` into top-level columns, overwriting any with the same name."""
    temp_name = f"result_{uuid4().hex}"
    df = df.select(columns, struct_col.alias(temp_name))
    return df.withColumns(
        {name: F.col(temp_name)[name] for name in df.schema[temp_name].dataType.names}
    ).drop(temp_name)
