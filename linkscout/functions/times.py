"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_micros,
)

DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the ``width``-sized bucket for ``timestamp``, from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    width_micros = lit(to_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday that starts the UTC week containing ``timestamp``."""
    return trunc(utc_day(timestamp), "week")
