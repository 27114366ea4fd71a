"""Keep the newest row per key (top 1 per group).

Written as ``row_number() = 1`` so Catalyst plans a partial
``WindowGroupLimit`` before the shuffle: each map task forwards at most one
row per key, which also tames hot keys such as the group of NULL ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """One row per distinct ``key`` (NULL keys form one group): the first by ``order``.

    ``order`` should end with enough columns to make the winner unique, so the
    result does not depend on input order or partitioning.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_seq", F.row_number().over(w)).where(F.col("_seq") == 1).drop("_seq")


def newest_event_order(tiebreak: list[Column]) -> list[Column]:
    """Latest event time first, a NULL time counting as latest, then ``tiebreak``."""
    return [F.col("event_occurred_timestamp").desc_nulls_first(), *tiebreak]
