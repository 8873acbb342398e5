"""Arithmetic on event timestamps, which are microseconds since 1970. None of it depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, trunc

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def floor_timestamp(micros: Column, width: int) -> Column:
    """The start of the period of ``width`` microseconds that holds the timestamp."""
    return micros - pmod(micros, lit(width))


def utc_hour(micros: Column) -> Column:
    """The hour of the day, 0 to 23."""
    return (pmod(micros, lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def epoch_day(micros: Column) -> Column:
    """The whole days since 1970."""
    return (floor_timestamp(micros, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")


def utc_date(micros: Column) -> Column:
    """The calendar day."""
    return date_from_unix_date(epoch_day(micros))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return trunc(day, "week")
