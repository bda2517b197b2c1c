"""Compare each dataset's cron schedule with its actual runs."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.joins import lookup_join
from tablesync.functions.clock import parse_wall_text
from tablesync.functions.cron import cron_fields, cron_values
from tablesync.model import DATASET_KEY
from tablesync.operators.tracker import tracker_key, with_tracked
from tablesync.storage.scratch import materialize

MINUTES_PER_DAY = 24 * 60

_SCHEDULED_PREFIX = "scheduled__"
_SCHEDULED_RUN_PATTERN = (
    rf"^{_SCHEDULED_PREFIX}(\d\d\d\d-\d\d-\d\dT\d\d:\d\d:00)\+00:00\z"
)


def _parse_schedules(datasets: DataFrame, start_date: date, num_days: int) -> DataFrame:
    """Return datasets with a supported schedule, parsed into `minutes`, `hours` and `days` (offsets from `start_date`)."""
    fields = F.col("fields")
    scheduled_days = F.filter(
        F.sequence(F.lit(0), F.lit(num_days - 1)),
        lambda day_offset: F.array_contains(
            "weekdays", (day_offset + start_date.isoweekday()) % 7
        ),
    )
    schedules = (
        datasets.select("schedule")
        .distinct()
        .withColumn("fields", cron_fields(F.col("schedule")))
    )
    parsed = schedules.select(
        "schedule",
        cron_values(F.get(fields, 0), 59).alias("minutes"),
        cron_values(F.get(fields, 1), 23).alias("hours"),
        cron_values(F.get(fields, 4), 6).alias("weekdays"),
    )
    valid_schedules = materialize(parsed.withColumn("days", scheduled_days)).dropna()
    return lookup_join(
        datasets.select(*DATASET_KEY, "schedule"), valid_schedules, ["schedule"]
    )


def _collect_run_minutes(
    run_log: DataFrame, start_date: date, num_days: int
) -> DataFrame:
    """Collect each dataset's scheduled runs as minute offsets into the period. The period length bounds the set size."""
    run_id = F.col("run_id")
    period_start = F.lit(start_date).cast("timestamp_ntz")
    in_period = run_id.between(
        f"{_SCHEDULED_PREFIX}{start_date}",
        f"{_SCHEDULED_PREFIX}{start_date + timedelta(days=num_days)}",
    )

    def parse_minute_offset(scheduled_run_id: Column) -> Column:
        scheduled_at = parse_wall_text(
            F.regexp_extract(scheduled_run_id, _SCHEDULED_RUN_PATTERN, 1)
        )
        return ((scheduled_at - period_start).cast("bigint") / 60).cast("int")

    return (
        run_log.filter(in_period & run_id.rlike(_SCHEDULED_RUN_PATTERN))
        .groupBy(*(key.alias(name) for name, key in tracker_key().items()))
        .agg(
            F.transform(F.collect_set(run_id), parse_minute_offset).alias(
                "served_minutes"
            )
        )
    )


def _minute_to_slot(minute: Column) -> Column:
    """Convert a minute offset in the period to a zero-based slot index, or null if that minute is not scheduled."""
    time_parts = {
        "days": F.floor(minute / MINUTES_PER_DAY),
        "hours": F.floor(minute / 60) % 24,
        "minutes": minute % 60,
    }
    slot_index = F.lit(0)
    for array_col, time_part in time_parts.items():
        slot_index = (
            slot_index * F.size(array_col)
            + F.nullif(F.array_position(array_col, time_part.cast("int")), F.lit(0))
            - 1
        )
    return slot_index.cast("int")


def _slot_to_minute(slot_index: Column) -> Column:
    """Convert a slot index to a minute offset in the period. Inverse of `_minute_to_slot`."""
    hour_index = F.floor(slot_index / F.size("minutes")).cast("int")
    day_offset = F.get("days", F.floor(hour_index / F.size("hours")).cast("int"))
    hour = F.get("hours", hour_index % F.size("hours"))
    return (
        day_offset * MINUTES_PER_DAY
        + hour * 60
        + F.get("minutes", slot_index % F.size("minutes"))
    )


def count_missed_slots(
    datasets: DataFrame, run_log: DataFrame, start_date: date, num_days: int
) -> DataFrame:
    """Count each dataset's schedule slots over a period of whole UTC days, and how many had no scheduled run.

    Slots are indexed rather than enumerated, so the cost scales with the number of runs instead of slots.
    The last missed slot is either the final slot or immediately precedes one that had a run.
    """
    executed_slots = F.array_compact(
        F.transform(F.coalesce("served_minutes", F.array()), _minute_to_slot)
    )
    num_slots = F.size("days") * F.size("hours") * F.size("minutes")
    candidate_slots = F.transform(
        F.array_append("served", num_slots), lambda slot_index: slot_index - 1
    )
    last_missed_slot = F.nullif(
        F.array_max(F.array_except(candidate_slots, "served")), F.lit(-1)
    )
    start_epoch_seconds = (start_date - date(1970, 1, 1)) // timedelta(seconds=1)
    last_missed_at = F.timestamp_seconds(
        _slot_to_minute(F.col("last_number")).cast("bigint") * 60 + start_epoch_seconds
    )
    return (
        _parse_schedules(datasets, start_date, num_days)
        .transform(
            with_tracked,
            _collect_run_minutes(run_log, start_date, num_days),
            served_minutes="served_minutes",
        )
        .withColumn("served", executed_slots)
        .withColumn("last_number", last_missed_slot)
        .select(
            *DATASET_KEY,
            num_slots.cast("bigint").alias("slots"),
            (num_slots - F.size("served")).cast("bigint").alias("missed"),
            last_missed_at.alias("last_missed"),
        )
    )
