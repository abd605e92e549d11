"""Timetable clocks and event times.

Timetable clocks are ``H:MM:SS`` with no date; hours run past 24 for calls
after midnight. Anchoring puts them on a service date as midnight plus the
clock's seconds, so any hour rolls into later days, month and year ends
included. All times are local wall-clock values held as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_PATTERN = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])\z"

# 1 January of the year 10000.
LAST_SECOND = 253_402_300_800


def is_well_formed_clock(clock: Column) -> Column:
    return F.coalesce(clock.rlike(CLOCK_PATTERN), F.lit(False))


def clock_seconds(clock: Column) -> Column:
    """Seconds after midnight of an ``H:MM:SS`` clock; null when malformed."""
    hours = F.regexp_extract(clock, CLOCK_PATTERN, 1).try_cast("bigint")
    minutes = F.regexp_extract(clock, CLOCK_PATTERN, 2).try_cast("bigint")
    seconds = F.regexp_extract(clock, CLOCK_PATTERN, 3).try_cast("bigint")
    total = F.try_add(F.try_multiply(hours, F.lit(3600)), minutes * 60 + seconds)
    return F.when(is_well_formed_clock(clock), total)


def anchor_clock(service_date: Column, clock: Column) -> Column:
    """Timestamp of a clock on a service date: its midnight plus the clock's seconds.

    Null for hours so large that no timestamp can hold the sum.
    """
    return anchor_seconds(service_date, clock_seconds(clock))


def anchor_seconds(service_date: Column, seconds: Column) -> Column:
    """:func:`anchor_clock` for a clock already read as seconds after midnight."""
    midnight = F.unix_date(service_date).cast("bigint") * 86400
    moment = F.try_add(midnight, seconds)
    return F.timestamp_seconds(F.when(moment < LAST_SECOND, moment))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970 of a timestamp held as UTC."""
    return F.unix_seconds(ts)


def event_second(ts: Column) -> Column:
    """The timestamp truncated to a whole second."""
    return F.date_trunc("second", ts)


def deviation_seconds(event_ts: Column, planned_ts: Column, float32_ping_epoch: bool = False) -> Column:
    """Absolute gap in whole seconds between an observed and a planned time; early counts as late.

    ``float32_ping_epoch=True`` rounds the observed epoch to a 32-bit float first
    (128-second steps at current dates), reproducing delays stored by
    deployments that kept the ping time in single precision.
    """
    observed = epoch_seconds(event_ts)
    if float32_ping_epoch:
        # abs() keeps the value in single precision; a bare cast pair would be simplified away.
        observed = F.abs(observed.cast("float")).cast("double")
        return F.abs(observed - epoch_seconds(planned_ts).cast("double")).cast("bigint")
    return F.abs(observed - epoch_seconds(planned_ts))


def iso_utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` text of a UTC-held timestamp (session zone UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def parse_iso_utc(text: Column) -> Column:
    """Timestamp of ISO 8601 text ending in ``Z``, with optional milliseconds; null otherwise."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")),
    )
