"""Malformed payloads, very large numbers, late landings and changed schemas.

All rows are made up for these tests.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.numbers import rounded_mean
from strata.functions.payload import payload_map
from strata.operators import mappers
from strata.plans import ingest, jobs, refresh
from strata.schemas import RESPONSES
from strata.session import run_folder
from strata.sources import sinks
from strata.sources.tables import read_staging

from helpers import staging_df, staging_row


def test_only_one_json_object_is_a_payload(spark):
    texts = ['{"a":"b"}', ' {"a":"b"} ', "{'a':'b'}", '{"a":"b"} and more', '{"a":"b"},{"a":"c"}', '{"a":"b"', '{"a":"b"}]zzz', '{"a":NaN}', "[]", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, entity string")
    assert {r.i for r in rows.where(payload_map("entity").isNotNull()).collect()} == {0, 1}


def test_bodies_with_trailing_text_give_no_rows(spark):
    bodies = ['{"coin":{"gbp":1}}', '{"coin":{"gbp":1}} trailing', "{'coin':{'gbp':1}}", '{"coin":{"gbp":1}}]zzz']
    landed = spark.createDataFrame([("quotes", "/p", "", 200, b) for b in bodies], "source_name string, endpoint string, query string, status int, body string")
    assert mappers.map_prices(landed.withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp"))).count() == 1


def test_array_bodies_end_with_the_array(spark):
    bodies = ['[{"id":"a","name":"A"}]', '[{"id":"a","name":"A"}]]', '[{"id":"a","name":"A"}] more', "[]"]
    landed = spark.createDataFrame([("exchanges", "/x", "", 200, b) for b in bodies], "source_name string, endpoint string, query string, status int, body string")
    assert mappers.map_exchanges(landed.withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp"))).count() == 1


def test_an_append_without_rows_adds_nothing(spark):
    folder = run_folder(spark, "empty-append")
    nothing = staging_df(spark, [])
    assert sinks.append_staging(nothing, folder)["rows"] == 0
    sinks.append_staging(staging_df(spark, [staging_row("a", "2024-01-10 09:00:00", "2024-01-10T09:00:30")]), folder)
    assert sinks.append_staging(nothing, folder)["rows"] == 0
    assert read_staging(spark, folder).count() == 1


def test_ingest_without_responses_gives_an_empty_table(spark):
    landed = spark.createDataFrame([], RESPONSES)
    assert ingest.ingest_feed(spark, landed, "prices", run_folder(spark, "no-responses")).count() == 0


def test_mean_of_very_large_amounts(spark):
    for values in (["500000000000000000.00"], ["999999999999999999.99", "999999999999999999.98"], ["-0.01", "-0.02"]):
        table = spark.createDataFrame([(Decimal(v),) for v in values], "x decimal(20,2)")
        mean = sum(map(Decimal, values)) / len(values)
        assert table.agg(rounded_mean("x").alias("m")).first().m == mean.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")


def test_rows_landed_before_the_mark_are_loaded(spark):
    layers = refresh.Layers(spark, run_folder(spark, "landed"), refresh.PRICE)
    refresh.load_bronze(layers, staging_df(spark, [staging_row("a", "2024-01-10 09:00:00", "2024-01-10T09:00:30")]))
    refresh.load_bronze(layers, staging_df(spark, [staging_row("b", "2024-01-10 10:00:00", "2024-01-04T10:00:30")]))
    assert {r.event_id for r in layers.bronze_rows().collect()} == {"a", "b"}


def test_schema_check_reads_the_stored_columns(spark):
    folder = run_folder(spark, "changed")
    staged = staging_df(spark, [staging_row("a", "2024-01-10 09:00:00", "2024-01-10T09:00:30")])
    changed = staged.drop("_raw_json").withColumn("added", F.lit(1)).withColumn("_ingestion_date", F.to_date("_ingestion_date"))
    for name in ("price_staging", "position_staging"):
        changed.write.parquet(f"{folder}/{name}.parquet")
    found = jobs.check_schema_changes(spark, folder).where("column_name not like 'entity.%'").select("column_name", "change").distinct().collect()
    assert {tuple(r) for r in found} == {("added", "added"), ("_raw_json", "removed"), ("_ingestion_date", "retyped")}
