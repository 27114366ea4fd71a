"""Parsing and formatting of the envelope's text times (UTC session)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time text: 'yyyy-MM-dd HH:mm:ss' with an optional 1 to 6 digit fraction.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Ingestion time text: the same with a 'T' between date and time.
INGEST_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _parse(c: Column, shape: str) -> Column:
    # A cast takes a fraction of the time that a formatter needs.
    return F.when(c.rlike(shape), c.try_cast("timestamp"))


def parse_event_time(c: Column | str) -> Column:
    """Event time text to a timestamp; NULL for NULL or text of another shape."""
    c = F.col(c) if isinstance(c, str) else c
    return _parse(c, EVENT_TIME_SHAPE)


def event_time_ok(c: Column | str) -> Column:
    """True when the event time is NULL or parses."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | parse_event_time(c).isNotNull()


def parse_ingest_time(c: Column | str) -> Column:
    """Ingestion time text ('T' separated) to a timestamp; NULL when it does not parse."""
    c = F.col(c) if isinstance(c, str) else c
    return _parse(c, INGEST_TIME_SHAPE)


def clock_text(c: Column, sep: str = " ") -> Column:
    """A clock as 'yyyy-MM-dd HH:mm:ss.ffffff', the fraction left out when it is zero.

    ``sep`` is the text between date and time: a space for event times, 'T' for
    ingestion times.
    """
    sep_pattern = "'T'" if sep == "T" else sep
    base = F.date_format(c, f"yyyy-MM-dd{sep_pattern}HH:mm:ss")
    frac = F.date_format(c, "SSSSSS")
    return F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))


def stamp_text(c: Column) -> Column:
    """The compact id stamp 'yyyyMMddHHmmss' of a clock."""
    return F.date_format(c, "yyyyMMddHHmmss")


def date_text(c: Column) -> Column:
    """The 'yyyy-MM-dd' date of a clock."""
    return F.date_format(c, "yyyy-MM-dd")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, fraction kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)
