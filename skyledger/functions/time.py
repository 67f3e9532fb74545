"""Timestamp and date helpers. All results are independent of the session time zone."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.settings import DAY, HOUR

GRAINS = ("day", "week", "month", "quarter", "year")

_FIXED_OFFSET = re.compile(r"UTC|(?P<sign>[+-])(?P<hours>\d\d):(?P<minutes>\d\d)")

# Timestamps hold 64-bit microseconds, which overflow a little beyond this many seconds.
_MAX_EPOCH_SECONDS = 9_000_000_000_000


def epoch_to_timestamp(epoch: Column) -> Column:
    """Convert epoch seconds to a timestamp. Out-of-range values return null instead of failing."""
    return F.timestamp_seconds(
        F.when(epoch.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), epoch)
    )


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic. Exact for negative values and cannot overflow."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def seconds_between(start_epoch: Column, end_epoch: Column) -> Column:
    """Return the seconds between two epochs as a decimal, so that 64-bit inputs cannot overflow."""
    return end_epoch.cast("decimal(20,0)") - start_epoch.cast("decimal(20,0)")


def to_epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - date(1970, 1, 1)).days


def local_timestamp(timestamp: Column, zone: str) -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``timestamp_ntz``."""
    utc = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_date(timestamp: Column, zone: str) -> Column:
    """Return a timestamp's date in ``zone``. Fixed offsets use a single-division fast path."""
    offset_match = _FIXED_OFFSET.fullmatch(zone)
    if not offset_match:
        return local_timestamp(timestamp, zone).cast("date")
    offset = (
        int(offset_match["hours"] or 0) * HOUR + int(offset_match["minutes"] or 0) * 60
    )
    seconds = F.unix_seconds(timestamp) + (
        -offset if offset_match["sign"] == "-" else offset
    )
    return F.date_from_unix_date(floor_div(seconds, DAY).cast("int"))


def format_local_time(timestamp: Column, zone: str, seconds: bool = True) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` in ``zone``; ``seconds=False`` truncates to the minute."""
    formatted = local_timestamp(timestamp, zone).cast("string")
    return formatted if seconds else F.substring_index(formatted, ":", 2)


def utc_month(epoch: Column) -> Column:
    """Convert epoch seconds to the UTC month, formatted as ``yyyy-MM``."""
    return F.substring_index(
        local_date(epoch_to_timestamp(epoch), "UTC").cast("string"), "-", 2
    )


def period_start(day: Column, grain: str) -> Column:
    """Truncate ``day`` to the first date of its ``grain`` period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(
            f"unknown time grain {grain!r}; choose from {', '.join(GRAINS)}"
        )
    return day if grain == "day" else F.trunc(day, grain)
