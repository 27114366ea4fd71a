"""Correlations of many series at once, each with values on days of its own."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

CORRELATIONS = "coin_a string, coin_b string, days bigint, correlation double"
_COLUMNS = pa.schema([("coin_a", "string"), ("coin_b", "string"), ("days", "int64"), ("correlation", "float64")])
#: Series compared with all others at a time, which bounds the memory of a task.
STEP = 250
#: Least share of the sum of squares that the variance must be for the sums to tell it well.
CLEAR = 1e-4


def _matrices(days: pa.Array, changes: pa.Array, calendar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Series by day: whether they have a value, and the value (else 0), moved and scaled."""
    has, values = np.zeros((len(days), len(calendar))), np.zeros((len(days), len(calendar)))
    which = np.repeat(np.arange(len(days)), np.diff(days.offsets.to_numpy()))
    at = np.searchsorted(calendar, days.flatten().to_numpy())
    has[which, at], values[which, at] = 1, changes.flatten().to_numpy()
    # Correlations don't depend on where a series is centred nor on its unit.
    values = (values - (values.sum(1) / has.sum(1))[:, None]) * has
    most = np.abs(values).max(1)
    return has, values / np.where(most > 0, most, 1)[:, None]


def _exact(x: np.ndarray, ys: np.ndarray, shared: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The correlations of one series with some others from deviations, NaN if one doesn't vary."""
    low = lambda v: np.where(shared, v, np.inf).min(1)
    high = lambda v: np.where(shared, v, -np.inf).max(1)
    vary = (low(x) < high(x)) & (low(ys) < high(ys))
    unit = lambda d: d / np.maximum(np.abs(d).max(1), np.finfo(float).tiny)[:, None]
    a = unit((x - ((x * shared).sum(1) / n)[:, None]) * shared)
    b = unit((ys - ((ys * shared).sum(1) / n)[:, None]) * shared)
    return np.where(vary, (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1)), np.nan)


def correlate(coins: pa.Table, least_days: int) -> pa.Table:
    """Correlations of each coin of the group ``_low`` with each of ``_high``, or of
    every two coins if these are the same group.

    Sums over shared days are products of matrices.  Where they can't tell the variance
    of nearly equal values, it is computed from the values themselves.
    """
    coins = coins.combine_chunks().sort_by("coin_name")  # by code points
    names, group = coins["coin_name"].combine_chunks(), coins["_group"].to_numpy()
    days, changes = coins["days"].combine_chunks(), coins["changes"].combine_chunks()
    has, values = _matrices(days, changes, np.unique(days.flatten().to_numpy()))
    low, high = coins["_low"][0].as_py(), coins["_high"][0].as_py()
    first, second = np.flatnonzero(group == low), np.flatnonzero(group == high)
    has_b, b = has[second], values[second]
    found = [_COLUMNS.empty_table()]
    for start in range(0, len(first), STEP):
        rows = first[start : start + STEP]
        has_a, a = has[rows], values[rows]
        n = has_a @ has_b.T
        sum_a, sum_b = a @ has_b.T, has_a @ b.T
        squares_a, squares_b = (a * a) @ has_b.T, has_a @ (b * b).T
        var_a, var_b = squares_a - sum_a**2 / n, squares_b - sum_b**2 / n
        corr = (a @ b.T - sum_a * sum_b / n) / np.sqrt(var_a * var_b)
        wanted = n >= max(least_days, 1)
        if low == high:
            wanted &= rows[:, None] < second
        unclear = wanted & ~((var_a > CLEAR * squares_a) & (var_b > CLEAR * squares_b))
        for i in np.flatnonzero(unclear.any(1)):
            others = np.flatnonzero(unclear[i])
            corr[i, others] = _exact(a[i], b[others], (has_a[i] * has_b[others]) > 0, n[i, others])
        i, j = np.nonzero(wanted)
        lesser, greater = np.minimum(rows[i], second[j]), np.maximum(rows[i], second[j])
        value = np.clip(corr[i, j], -1, 1)
        columns = [names.take(pa.array(lesser)), names.take(pa.array(greater)), pa.array(n[i, j].astype("int64")), pa.array(value, mask=np.isnan(value))]
        found.append(pa.table(columns, schema=_COLUMNS))
    return pa.concat_tables(found)


def correlate_groups(least_days: int) -> Callable[[pa.Table], pa.Table]:
    """:func:`correlate` for one pair of groups at a time."""

    def run(coins: pa.Table) -> pa.Table:
        with np.errstate(divide="ignore", invalid="ignore"):
            return correlate(coins, least_days)

    return run
