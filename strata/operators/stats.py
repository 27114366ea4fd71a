"""Daily statistics and closing values per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import rounded_mean


def daily_stats(
    df: DataFrame, key: str, day: Column, measures: list[str], scale: int = 2
) -> DataFrame:
    """Per key and day: exact rounded mean, minimum and maximum of each measure.

    A NULL key is its own group.  Columns are ``key, report_date`` then
    ``average_x, min_x, max_x`` for each measure ``x``.  All aggregates are
    partial-then-final, so a hot key costs one buffer per map task.
    """
    aggs = []
    for m in measures:
        aggs += [
            rounded_mean(m, scale).alias(f"average_{m}"),
            F.min(m).alias(f"min_{m}"),
            F.max(m).alias(f"max_{m}"),
        ]
    return df.groupBy(F.col(key), day.alias("report_date")).agg(*aggs)
