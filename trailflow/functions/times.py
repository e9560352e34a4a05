"""Expressions on the time columns of screen hits.

Times have no time zone, so differences are taken directly; converting them to epoch values would
bring in the session's time zone and its clock changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, negative if ``end`` comes first."""
    seconds = (end - start).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def time_slot(time: Column, width: dt.timedelta) -> Column:
    """Number of the slot of that width, counted from 1970, in which a time lies."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = width // dt.timedelta(microseconds=1)
    passed = micros_between(epoch, time)
    return ((passed - F.pmod(passed, F.lit(micros))) / micros).cast("bigint")


def plausible_time(time: Column, loaded: Column, max_delay: dt.timedelta) -> Column:
    """``time``, or NULL where the clock was wrong: after loading, or too long before it."""
    return F.when((time <= loaded) & (time >= loaded - F.lit(max_delay)), time)
