"""Who stayed on which craft, from consecutive crew rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.payload import only_value, payload_map
from strata.functions.times import parse_ingest_time
from strata.operators.mappers import map_people


def crew_stays(responses: DataFrame) -> DataFrame:
    """One row for each longest run of consecutive rosters that list a person on the
    same craft, with the time of the next roster, null if they are still aboard.

    A roster is a successful response with a list of people, which may be empty;
    those fetched at the same time are one.
    """
    landed = responses.where("source_name = 'crew_roster' and status = 200")
    body = landed.where(F.col("body").rlike(r"^\s*\{")).select("fetched_at", only_value(F.col("body"), "variant").alias("body"))
    rosters = body.where(F.try_variant_get("body", "$.people", "array<variant>").isNotNull()).select("fetched_at").distinct()
    order = Window.orderBy("fetched_at")  # one row per roster
    rosters = rosters.select("fetched_at", F.row_number().over(order).alias("k"), F.lead("fetched_at").over(order).alias("next"))

    people = map_people(landed).select("entity_id", payload_map("entity")["craft"].alias("craft"), parse_ingest_time("_ingestion_timestamp").alias("fetched_at"))
    listed = people.distinct().join(rosters, "fetched_at")
    run = F.col("k") - F.row_number().over(Window.partitionBy("entity_id", "craft").orderBy("k"))
    return listed.withColumn("run", run).groupBy("entity_id", "craft", "run").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("rosters"),
        F.max_by("next", "k").alias("gone_by"),
    ).drop("run")
