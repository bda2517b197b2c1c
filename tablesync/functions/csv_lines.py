r"""Lossless encoding and decoding of CSV lines.

Values are quoted, with embedded quotes doubled, and null is an unquoted `\N`. Backslashes, line feeds and carriage
returns are escaped as `\\`, `\n` and `\r`, so each row is one line and large files can be read in parallel.
Timestamps are ISO 8601 in UTC, arrays are JSON, and binary values are hexadecimal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, TimestampType

from tablesync.functions.clock import to_local_timestamp

NULL_MARKER = r"\N"

_ESCAPES = {"\\": r"\\", "\n": r"\n", "\r": r"\r", '"': '""'}
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|\\N'


def encode_field(value: Column, data_type: DataType) -> Column:
    match data_type:
        case TimestampType():
            text = F.concat(
                F.translate(to_local_timestamp(value, "UTC").cast("string"), " ", "T"),
                F.lit("Z"),
            )
        case ArrayType():
            text = F.to_json(value)
        case BinaryType():
            text = F.hex(value)
        case _:
            text = value.cast("string")
    for char, escaped in _ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit(NULL_MARKER))


def decode_field(field: Column, data_type: DataType) -> Column:
    def unescape(part: Column) -> Column:
        for char, escaped in _ESCAPES.items():
            part = F.replace(part, F.lit(escaped), F.lit(char))
        return part

    # Split on escaped backslashes first so they cannot form an escape sequence with the next character.
    parts = F.split(
        F.when(field != NULL_MARKER, F.substr(field, F.lit(2), F.length(field) - 2)),
        r"\\\\",
    )
    text = F.array_join(F.transform(parts, unescape), "\\")
    match data_type:
        case ArrayType():
            return F.from_json(text, data_type)
        case BinaryType():
            return F.unhex(text)
    return text.cast(data_type)


def split_fields(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(_FIELD_PATTERN), 0)


def is_header(line: Column) -> Column:
    """Check whether a line is a header of unquoted column names."""
    return ~line.startswith('"') & ~line.startswith(NULL_MARKER)
