"""Time-of-day, Lima wall-clock and duration columns.

Instants are UTC. Lima is a fixed UTC-5 (no daylight saving), so its wall
clock is a constant shift; no time-zone database lookup is needed. These
expressions assume the session time zone is UTC (see ``flotaspark.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flotaspark.functions.text import col_of

# Lima's offset from UTC, in seconds and as ISO-8601 text.
LIMA_OFFSET_SECONDS = -5 * 3600
LIMA_OFFSET_TEXT = "-05:00"
SECONDS_PER_DAY = 86400


def lima_local(ts: Column | str) -> Column:
    """Lima wall-clock time of a UTC instant, as TIMESTAMP_NTZ; NULL stays NULL."""
    shifted = F.timestamp_micros(F.unix_micros(col_of(ts)) + F.lit(LIMA_OFFSET_SECONDS * 1_000_000))
    return shifted.cast("timestamp_ntz")


def lima_date(ts: Column | str) -> Column:
    """Calendar date in Lima of a UTC instant."""
    return F.to_date(lima_local(ts))


def lima_seconds_of_day(ts: Column | str) -> Column:
    """Seconds since Lima midnight, fractions of a second dropped."""
    return F.pmod(F.unix_seconds(col_of(ts)) + F.lit(LIMA_OFFSET_SECONDS), F.lit(SECONDS_PER_DAY))


def trip_duration(departure: Column | str, arrival: Column | str) -> Column:
    """Arrival minus departure by Lima time of day, wrapping at midnight, as '{h}h {m}m'.

    NULL without an arrival; '-' with an arrival but no departure. A trip of
    more than a day reads as its remainder (25 h -> '1h 0m').
    """
    dep, arr = col_of(departure), col_of(arrival)
    d = F.pmod(lima_seconds_of_day(arr) - lima_seconds_of_day(dep), F.lit(SECONDS_PER_DAY))
    text = F.format_string("%dh %dm", F.floor(d / 3600).cast("int"),
                           F.floor(F.pmod(d, F.lit(3600)) / 60).cast("int"))
    return (F.when(arr.isNull(), F.lit(None).cast("string"))
            .when(dep.isNull(), F.lit("-"))
            .otherwise(text))


def lima_clock(ts: Column | str, pattern: str = "HH:mm") -> Column:
    """Lima wall-clock time formatted with a datetime pattern."""
    return F.date_format(lima_local(ts), pattern)


def lima_iso(ts: Column | str) -> Column:
    """ISO-8601 text with Lima's offset: 2025-05-31T22:00:00-05:00.

    Non-zero fractions are written as six digits (…:00.250000-05:00).
    """
    t = col_of(ts)
    micros = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    fraction = F.when(micros == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.date_format(lima_local(t), "yyyy-MM-dd'T'HH:mm:ss"), fraction,
                 F.lit(LIMA_OFFSET_TEXT)))
