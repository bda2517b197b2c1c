"""Semantic comparison of JSON strings."""

import json
from decimal import Decimal

from pyspark.sql import Column

from tablesync.functions.batched import apply_batched


def same_json_value(left: Column, right: Column) -> Column:
    """Check whether two strings encode the same JSON value. Return null unless both are strictly valid JSON.

    Whitespace, key order, escaping and number formatting are ignored. For duplicate keys, the
    last value is used.
    """
    return apply_batched(_same_value, "boolean", left, right)


def _same_value(left: str | None, right: str | None) -> bool | None:
    if left is None or right is None:
        return None
    try:
        return _decode(left) == _decode(right)
    except (ArithmeticError, RecursionError, ValueError):
        return None


def _decode(text: str) -> object:
    return json.loads(
        text,
        parse_int=_parse_number,
        parse_float=_parse_number,
        parse_constant=_reject_constant,
    )


def _parse_number(text: str) -> tuple[Decimal]:
    # Wrap numbers in a tuple to distinguish them from booleans, since 1 == True and 0 == False in Python.
    return (Decimal(text),)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
