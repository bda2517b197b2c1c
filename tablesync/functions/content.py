"""Row content digests, so that comparisons shuffle 32 bytes instead of the full row.

Two rows have the same digest if and only if they are equal under set operation semantics: null equals
null, NaN equals NaN, -0.0 equals 0.0, arrays compare in order, and strings and binary values compare
exactly. The encoding is injective and the hash is SHA-256, which has no known collisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tablesync.functions.text import quoted_col

DIGEST_BYTES = 32

# 160 bits in total. Each lane is narrow enough to sum 17 trillion rows without overflowing a bigint.
_LANES = 8
_LANE_BITS = 20


def canonicalize(value: Column, data_type: DataType) -> Column:
    """Normalize a value so that its JSON serialization is lossless and identical for equal values."""
    match data_type:
        case FloatType() | DoubleType():
            return value + F.lit(0.0)
        case TimestampType():
            return F.unix_micros(value)
        case DateType():
            return F.unix_date(value)
        case TimestampNTZType():
            return value.cast("string")
        case VariantType():
            return F.to_json(value)
        case ArrayType(elementType=StringType() | IntegralType()):
            return value
        case ArrayType():
            return F.transform(
                value, lambda element: canonicalize(element, data_type.elementType)
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return F.array_sort(
                canonicalize(F.map_entries(value), ArrayType(entry_type))
            )
        case StructType():
            return F.when(
                value.isNotNull(),
                _positional_struct([(value[f.name], f.dataType) for f in data_type]),
            )
    return value


def _positional_struct(fields: Sequence[tuple[Column, DataType]]) -> Column:
    return F.struct(
        *(
            canonicalize(*field).alias(str(position))
            for position, field in enumerate(fields)
        )
    )


def sha256(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a string or binary column."""
    return F.unhex(F.sha2(value, 256))


def content_digest(schema: StructType, column_names: Sequence[str]) -> Column:
    """Compute a per-row SHA-256 digest of the given columns."""
    row_struct = _positional_struct(
        [(quoted_col(name), schema[name].dataType) for name in column_names]
    )
    return sha256(F.to_json(row_struct, {"ignoreNullFields": "true"}))


def content_hash(schema: StructType, column_names: Sequence[str]) -> Column:
    """Compute a 64-bit hash of the given columns. Cheaper than a digest and sufficient for estimates."""
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    values = [
        _serialize_if_nested(quoted_col(name), schema[name].dataType)
        for name in column_names
    ]
    return F.xxhash64(*values, *(F.isnull(quoted_col(name)) for name in column_names))


def _serialize_if_nested(value: Column, data_type: DataType) -> Column:
    value = canonicalize(value, data_type)
    return (
        F.to_json(value)
        if isinstance(data_type, (ArrayType, MapType, StructType))
        else value
    )


def value_token(value: Column, data_type: DataType) -> Column:
    """Encode a value as a binary token: its own bytes if shorter than a digest, otherwise its digest."""
    value = _serialize_if_nested(value, data_type)
    if not isinstance(data_type, BinaryType):
        value = value.cast("string").cast("binary")
    return F.when(F.length(value) < DIGEST_BYTES, value).otherwise(sha256(value))


def multiset_digest(value: Column) -> Column:
    """Aggregate a column into an order-independent digest of its values and their frequencies.

    Independent hashes of each value are summed exactly. This allows partial aggregation in each task,
    and duplicate rows do not cancel out as they would with XOR.
    """
    lanes = [
        F.shiftright(F.xxhash64(F.lit(lane), value), 64 - _LANE_BITS)
        for lane in range(_LANES)
    ]
    return sha256(F.to_json(F.array(F.count("*"), *map(F.sum, lanes))))
