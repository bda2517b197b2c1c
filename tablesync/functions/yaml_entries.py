"""Parse the top-level entries of a YAML document into a Spark struct."""

import yaml
from pyspark.sql import Column

from tablesync.functions.batched import apply_batched

_ENTRY_SCHEMA = "struct<position: int, is_null: boolean, is_set: boolean, text: string, integer: string, real: double>"
_DOCUMENT_SCHEMA = (
    f"struct<is_empty: boolean, problem: string, entries: map<string, {_ENTRY_SCHEMA}>>"
)

# Besides YAMLError, the loader propagates any exception raised while constructing a tagged value or a date.
_LOAD_ERRORS = (
    yaml.YAMLError,
    ArithmeticError,
    AttributeError,
    LookupError,
    RecursionError,
    TypeError,
    ValueError,
)


def yaml_entries(body: Column) -> Column:
    """Parse YAML 1.1 into a struct of `is_empty`, `problem` and `entries`. Malformed input never fails the job.

    `entries` maps each top-level string key to its `position` in the file and to fields describing its value:
    `is_null`, `is_set` (not null, false, zero or empty), and `text`, `integer` (as a string) or `real`, by type.
    """
    return apply_batched(_parse_document, _DOCUMENT_SCHEMA, body)


def _parse_document(body: str | None) -> dict:
    if body is None:
        return {"is_empty": False, "problem": "the file cannot be read as UTF-8 text"}
    try:
        document = yaml.safe_load(body)
        if not document:
            return {"is_empty": True, "problem": "the file holds no settings"}
        if not isinstance(document, dict):
            return {
                "is_empty": False,
                "problem": "the file is not a mapping of keys to values",
            }
        entries = [
            (key.encode(), _build_entry(position, value))
            for position, (key, value) in enumerate(document.items())
            if isinstance(key, str)
        ]
    except _LOAD_ERRORS as error:
        return {
            "is_empty": False,
            "problem": "the file is not valid YAML: " + " ".join(str(error).split()),
        }
    return {"is_empty": False, "entries": entries}


def _build_entry(position: int, value: object) -> tuple:
    text = value.encode() if isinstance(value, str) else None
    integer = (
        str(value) if isinstance(value, int) and not isinstance(value, bool) else None
    )
    return (
        position,
        value is None,
        bool(value),
        text,
        integer,
        value if isinstance(value, float) else None,
    )
