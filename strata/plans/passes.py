"""Passes of the station over a place, from its typed positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.times import seconds_between

EARTH_RADIUS_KM = 6371.0


def distance_km(latitude: Column, longitude: Column, place: tuple[float, float]) -> Column:
    """Great-circle distance to ``place`` (latitude, longitude) by the haversine formula."""
    lat, lon = F.radians(latitude.cast("double")), F.radians(longitude.cast("double"))
    lat0, lon0 = F.radians(F.lit(float(place[0]))), F.radians(F.lit(float(place[1])))
    square = lambda x: x * x
    half = square(F.sin((lat - lat0) / 2)) + F.cos(lat) * F.cos(lat0) * square(F.sin((lon - lon0) / 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def _runs(rows: DataFrame, within: list[str], gap: dt.timedelta) -> DataFrame:
    """Merge rows (``pass_start``, ``pass_end``, ``readings``, ``closest_km``) that
    follow each other by at most ``gap`` within the columns ``within``."""
    along = Window.partitionBy(*within).orderBy("pass_start")
    pause = seconds_between(F.col("pass_start"), F.lag("pass_end").over(along))
    numbered = rows.withColumn("_new", F.coalesce(pause > gap.total_seconds(), F.lit(True)).cast("int"))
    return numbered.withColumn("_run", F.sum("_new").over(along)).groupBy(*within, "_run").agg(
        F.min("pass_start").alias("pass_start"),
        F.max("pass_end").alias("pass_end"),
        F.sum("readings").alias("readings"),
        F.min("closest_km").alias("closest_km"),
    )


def station_passes(
    events: DataFrame,
    place: tuple[float, float] = (51.5, 0.0),
    radius_km: float = 2000.0,
    gap: dt.timedelta = dt.timedelta(minutes=20),
) -> DataFrame:
    """One row per pass: a longest run of readings within ``radius_km`` of ``place``,
    each at most ``gap`` after the one before.

    Readings merge within each day first.  What is left, at most one run for every
    ``gap`` of the calendar, is merged across midnights in one window.
    """
    known = events.where("timestamp is not null and longitude is not null and abs(latitude) <= 90")
    near = known.select("timestamp", distance_km(F.col("latitude"), F.col("longitude"), place).alias("km")).where(F.col("km") <= radius_km)
    readings = near.groupBy("timestamp").agg(F.min("km").alias("closest_km")).select(
        F.to_date("timestamp").alias("_day"),
        F.col("timestamp").alias("pass_start"),
        F.col("timestamp").alias("pass_end"),
        F.lit(1).cast("long").alias("readings"),
        "closest_km",
    )
    return _runs(_runs(readings, ["_day"], gap).drop("_day", "_run"), [], gap).drop("_run")
