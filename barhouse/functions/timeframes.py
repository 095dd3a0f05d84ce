"""Timeframes, bucket grids and time conversions.

Two rollup grids exist.  The *session* grid counts intraday buckets from the
anchor 2000-01-02 22:00 UTC (so 4-hour bars start at 22, 02, 06, ... UTC all
year) and groups days by the New York 17:00 session date.  The *UTC* grid uses
plain epoch-aligned buckets: UTC midnight days and Monday weeks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchor of the session grid: 2000-01-02 22:00:00 UTC as unix seconds.
SESSION_ORIGIN_SECONDS = 946850400

# Chart resolution text -> stored timeframe name.
RESOLUTION_TO_TF = {
    "1": "1m",
    "5": "5m",
    "15": "15m",
    "30": "30m",
    "60": "1h",
    "240": "4h",
    "D": "1d",
    "1D": "1d",
    "W": "1w",
    "1W": "1w",
}

INTRADAY_MINUTES = {"5m": 5, "15m": 15, "30m": 30, "1h": 60, "4h": 240}
ALL_TIMEFRAMES = ["1m", "5m", "15m", "30m", "1h", "4h", "1d", "1w"]
HIGHER_TIMEFRAMES = ALL_TIMEFRAMES[1:]

# New York session day: a bar at or after 17:00 local time belongs to the next date.
SESSION_ZONE = "America/New_York"
SESSION_SHIFT_HOURS = 7

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def resolution_to_tf(resolution: Column) -> Column:
    """Map a resolution text (exact) to its timeframe, null when unknown."""
    mapping = F.create_map(*[F.lit(x) for kv in RESOLUTION_TO_TF.items() for x in kv])
    return F.try_element_at(mapping, resolution)


def epoch_seconds(ts: Column) -> Column:
    """Naive UTC timestamp -> unix seconds (floor)."""
    return F.unix_seconds(ts.cast("timestamp"))


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Unix seconds -> naive UTC timestamp."""
    return F.timestamp_seconds(seconds).cast("timestamp_ntz")


def grid_bucket(ts: Column, width_seconds: int, origin_seconds: int = 0) -> Column:
    """Start of the tumbling bucket of ``width_seconds`` that holds ``ts``.

    Buckets are consecutive spans counted from ``origin_seconds``.  The
    expression reads ``ts`` once, so predicates that the optimizer pushes
    through a cascade of rollups stay small.  The floor of the quotient is
    exact while ``ts`` lies within 2**53 microseconds (about 285 years) of the
    origin.
    """
    width_us = width_seconds * 1_000_000
    origin_us = origin_seconds * 1_000_000
    us = F.unix_micros(ts.cast("timestamp"))
    k = F.floor((us - F.lit(origin_us)) / F.lit(float(width_us)))
    return F.timestamp_micros(k * F.lit(width_us) + F.lit(origin_us)).cast("timestamp_ntz")


def session_bucket(ts: Column, minutes: int) -> Column:
    """Intraday bucket start on the session grid."""
    return grid_bucket(ts, minutes * 60, SESSION_ORIGIN_SECONDS)


def utc_bucket(ts: Column, minutes: int) -> Column:
    """Intraday bucket start on the epoch-aligned UTC grid."""
    return grid_bucket(ts, minutes * 60, 0)


def utc_week_start(ts: Column) -> Column:
    """Monday 00:00 UTC of the week holding ``ts`` (1970-01-05 was a Monday)."""
    return grid_bucket(ts, 7 * 86400, 4 * 86400)


def session_date(ts: Column) -> Column:
    """New York 17:00 session date: local date of ``ts`` plus seven hours."""
    local = F.from_utc_timestamp(ts.cast("timestamp"), SESSION_ZONE)
    return F.to_date(local + F.expr(f"INTERVAL {SESSION_SHIFT_HOURS} HOURS"))


def date_start(d: Column) -> Column:
    """A date at 00:00 as a naive timestamp."""
    return d.cast("timestamp_ntz")


def parse_day(text: Column) -> Column:
    """Strict calendar date ``yyyy-MM-dd`` (one-digit month/day allowed) at 00:00.

    Anything around the date, impossible dates and other separators give null.
    """
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    parsed = F.try_to_timestamp(text, F.lit("yyyy-M-d")).cast("timestamp_ntz")
    return F.when(shaped, parsed)
