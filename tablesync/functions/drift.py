"""Tolerance checks for row count drift between consecutive publications of a table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.functions.text import first_matching_label

# Default tolerances in percent. Small tables get a much higher one, since a few rows are a large relative change.
DEFAULT_PCT = 15
SMALL_TABLE_PCT = 200
SMALL_TABLE_ROWS = 50


def default_pct(count: Column, baseline: Column) -> Column:
    """Return the tolerance percentage for a dataset that does not configure one."""
    return F.when(
        F.greatest(count, baseline) < SMALL_TABLE_ROWS, SMALL_TABLE_PCT
    ).otherwise(DEFAULT_PCT)


def tolerance_bounds(baseline: Column, pct: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum allowed row counts.

    The bounds are computed as doubles and truncated toward zero, so operation order affects edge cases:
    a 15% tolerance on 100 rows allows 85 to 114.
    """
    fraction = pct * F.lit(0.01)
    return _truncate_toward_zero(baseline * (1 - fraction)), _truncate_toward_zero(
        baseline * (1 + fraction)
    )


def _truncate_toward_zero(value: Column) -> Column:
    # Unlike a cast, floor and ceil saturate at the bigint limits instead of failing on overflow.
    return F.when(value < 0, F.ceil(value)).otherwise(F.floor(value))


def breach(count: Column, baseline: Column, pct: Column) -> Column:
    """Return `too_many` or `too_few` if the count is out of tolerance, otherwise null."""
    lower, upper = tolerance_bounds(baseline, pct)
    return first_matching_label({"too_many": count > upper, "too_few": count < lower})
