"""Parse cron expressions for schedules that repeat every week."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.functions.text import strip

_STEP_PATTERN = r"^\*/([0-9]+)\z"
_RANGE_LIST_PATTERN = r"^[0-9]+(?:-[0-9]+)?(?:,[0-9]+(?:-[0-9]+)?)*+\z"


def cron_fields(schedule: Column) -> Column:
    """Split a cron expression into its five fields. Return null unless day-of-month and month are both `*`."""
    fields = F.split(
        F.when(schedule == "@daily", "0 0 * * *").otherwise(strip(schedule)), r"\s+"
    )
    repeats_weekly = (
        (F.size(fields) == 5) & (F.get(fields, 2) == "*") & (F.get(fields, 3) == "*")
    )
    return F.when(repeats_weekly, fields)


def cron_values(field: Column, max_value: int) -> Column:
    """Expand a cron field into a sorted array of the values it matches, from 0 to `max_value`.

    Supports `*`, `*/n`, and comma-separated numbers and ascending ranges. Returns null for anything else.
    """

    def parse_range(token: Column) -> Column:
        low, high = (
            F.substring_index(token, "-", index).try_cast("int") for index in (1, -1)
        )
        return F.struct(low.alias("low"), high.alias("high"))

    step = F.when(field == "*", 1).otherwise(
        F.regexp_extract(field, _STEP_PATTERN, 1).try_cast("int")
    )
    ranges = F.transform(F.split(field, ","), parse_range)
    in_bounds = F.forall(
        ranges, lambda bounds: (bounds.low <= bounds.high) & (bounds.high <= max_value)
    )
    range_values = F.flatten(
        F.transform(ranges, lambda bounds: F.sequence(bounds.low, bounds.high))
    )
    return F.when(step > 0, F.sequence(F.lit(0), F.lit(max_value), step)).when(
        field.rlike(_RANGE_LIST_PATTERN) & in_bounds,
        F.array_sort(F.array_distinct(range_values)),
    )
