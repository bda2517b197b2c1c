"""Timestamp and local time expressions, all independent of the session time zone."""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The external catalogs display local time in this zone.
LOCAL_ZONE = "America/New_York"

_LOCAL_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def timestamp_literal(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal. It must be timezone-aware."""
    if moment.tzinfo is None:
        raise ValueError(f"The time {moment} has no time zone.")
    return F.lit(moment)


def midnight_before(moment: datetime, days: int = 0) -> datetime:
    """Return midnight UTC, `days` days before the UTC date of `moment`."""
    return datetime.combine(
        moment.astimezone(UTC).date() - timedelta(days=days), time(), UTC
    )


def to_local_timestamp(moment: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to local time in `zone`, as a `timestamp_ntz`."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    microsecond = F.expr("INTERVAL '0.000001' SECOND")
    return F.convert_timezone(
        F.lit("UTC"), F.lit(zone), epoch + microsecond * F.unix_micros(moment)
    )


def wall_text(moment: Column, zone: str = LOCAL_ZONE) -> Column:
    """Format a timestamp as `yyyy-MM-ddTHH:mm:ss` in `zone`, truncating fractional seconds."""
    whole_seconds = F.substring_index(
        to_local_timestamp(moment, zone).cast("string"), ".", 1
    )
    return F.translate(whole_seconds, " ", "T")


def parse_wall_text(text: Column) -> Column:
    """Parse the exact `wall_text` format. Return null for any other format or an invalid date."""
    return F.when(text.rlike(_LOCAL_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def floor_timestamp(moment: Column, period: timedelta) -> Column:
    """Round a timestamp down to a multiple of `period` since the epoch."""
    micros = F.unix_micros(moment)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_to_microseconds(period))))


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the time from `start` to `end` in whole units, rounded toward negative infinity."""
    elapsed_micros = F.unix_micros(end) - F.unix_micros(start)
    unit_micros = F.lit(_to_microseconds(unit))
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, unit_micros), unit_micros
    )


def _to_microseconds(period: timedelta) -> int:
    return period // timedelta(microseconds=1)
