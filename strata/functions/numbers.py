"""Strict parsing of payload text into decimals and epoch times, and the exact
rounded mean used by the daily reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Whole numbers only.
INTEGER_SHAPE = r"^[+-]?[0-9]+$"
# The text the mappers store for a missing value.
MISSING_TEXT = "None"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """NULL or the text 'None'."""
    c = _col(c)
    return c.isNull() | (c == MISSING_TEXT)


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Decimal text rounded half away from zero to ``scale`` places.

    NULL for a missing value, for text that is not a decimal number and for a
    value that does not fit; use :func:`decimal_ok` to tell those apart.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_SHAPE), c.try_cast(f"decimal({precision},{scale})"))


def decimal_ok(c: Column | str, precision: int, scale: int) -> Column:
    """True when the text is missing or is a decimal number that fits."""
    return is_missing(c) | to_decimal(c, precision, scale).isNotNull()


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds text, fraction allowed, to a UTC timestamp."""
    c = _col(c)
    return F.when(
        c.rlike(DECIMAL_SHAPE), F.timestamp_seconds(c.try_cast("decimal(18,6)"))
    )


def epoch_ok(c: Column | str) -> Column:
    return is_missing(c) | epoch_to_timestamp(c).isNotNull()


def whole_epoch_to_timestamp(c: Column | str) -> Column:
    """Whole epoch seconds text to a UTC timestamp."""
    c = _col(c)
    return F.when(
        c.rlike(INTEGER_SHAPE),
        F.timestamp_seconds(c.try_cast("decimal(12,0)").cast("long")),
    )


def whole_epoch_ok(c: Column | str) -> Column:
    return is_missing(c) | whole_epoch_to_timestamp(c).isNotNull()


def rounded_mean(c: str, scale: int = 2, precision: int = 20) -> Column:
    """Exact mean of a decimal column rounded half away from zero (an aggregate).

    ``avg`` on decimals keeps only a few extra places and would round twice, so
    the mean is taken on the unscaled integers: with S their sum and n the
    count, the rounded mean is sign(S) * floor((2|S| + n) / 2n).  The floor is
    taken with a remainder, as ``div`` would give a 64-bit integer.
    """
    factor = 10**scale
    units = f"CAST(`{c}` * {factor} AS DECIMAL(38,0))"
    s = f"sum({units})"
    n = f"count(`{c}`)"
    x, y = f"CAST(2 * abs({s}) + {n} AS DECIMAL(38,0))", f"CAST(2 * {n} AS DECIMAL(20,0))"
    q = f"(({x} - {x} % {y}) / {y})"
    return F.expr(
        f"CAST(CAST(CASE WHEN {n} = 0 THEN NULL WHEN {s} < 0 THEN -{q} ELSE {q} END "
        f"AS DECIMAL(38,0)) / {factor} AS DECIMAL({precision},{scale}))"
    )
