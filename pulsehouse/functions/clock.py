"""Date and timestamp arithmetic that does not depend on the session time zone.

Device times are local wall-clock timestamps (`timestamp_ntz`), so 02:30 exists on every day regardless of DST.
`date_trunc` and `timestampdiff` convert such values through the session time zone, so they are avoided here.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsehouse.settings import STUDY_ZONE

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_IANA_AREA_PATTERN = r"\A(?:Africa|America|Antarctica|Arctic|Asia|Atlantic|Australia|Europe|Indian|Pacific)/"


def _epoch() -> Column:
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")


def add_seconds(local_ts: Column, seconds: Column | int) -> Column:
    """Add `seconds` to a local timestamp. A date is treated as midnight at the start of that day."""
    return F.timestamp_add("SECOND", F.lit(seconds), local_ts.cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two local timestamps."""
    return (end - start).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional minutes between two local timestamps. `start` may be a date, treated as midnight."""
    return (end - start.cast("timestamp_ntz")).cast("decimal(18,6)").cast(
        "double"
    ) / MINUTE


def bucket_end(local_ts: Column, width_seconds: int = HOUR) -> Column:
    """Return the exclusive end of a timestamp's bucket. By default, 04:00:00 and 04:59:59 both map to 05:00."""
    return add_seconds(
        _epoch(),
        (F.floor(seconds_between(_epoch(), local_ts) / width_seconds) + 1)
        * width_seconds,
    )


def hour_start(hour_end: Column) -> Column:
    """Convert an hour-ending timestamp to the start of that hour. Use this before extracting a date or weekday."""
    return add_seconds(hour_end, -HOUR)


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def monday_of(day: date) -> date:
    """Return the Monday on or before a Python date, matching `week_start`."""
    return day - timedelta(days=day.weekday())


def is_weekend(day: Column) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def to_wall_clock(instant: Column, zone: Column | str) -> Column:
    """Convert an instant to a local timestamp in `zone`."""
    utc_ts = F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)


def to_instant(utc_ts: Column) -> Column:
    """Convert a `timestamp_ntz` in UTC to an instant, with microsecond precision."""
    return F.timestamp_seconds((utc_ts - _epoch()).cast("decimal(18,6)"))


def to_epoch_seconds(local_ts: Column, zone: Column) -> Column:
    """Convert a local timestamp in `zone` to epoch seconds. DST gaps and overlaps use the pre-transition offset."""
    return seconds_between(_epoch(), F.convert_timezone(zone, F.lit("UTC"), local_ts))


def local_date(instant: Column, zone: str = STUDY_ZONE) -> Column:
    """Return the local date of an instant in `zone`."""
    return to_wall_clock(instant, zone).cast("date")


def is_known_zone(time_zone: Column) -> Column:
    """Return whether a string is exactly an IANA Area/City time zone name. Never null."""
    dummy_ts_parts = [F.lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    return (
        time_zone.rlike(_IANA_AREA_PATTERN)
        & F.try_make_timestamp(*dummy_ts_parts, time_zone).isNotNull()
    )


def zone_or_default(time_zone: Column, fallback: str = STUDY_ZONE) -> Column:
    """Return `time_zone` if it is a known zone, otherwise `fallback`."""
    return F.when(is_known_zone(time_zone), time_zone).otherwise(fallback)
