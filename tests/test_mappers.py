"""Feed mappers on made-up landed responses (golden cases)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from strata.operators import mappers
from strata.schemas import RESPONSES

CLOCK = dt.datetime(2024, 1, 10, 0, 0, 5)


def responses(spark, source, bodies, status=200, clock=CLOCK):
    rows = [(i, source, f"https://example.test/{source}", "", status, b, clock) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSES)


def by_id(df):
    return {r["event_id"]: r.asDict() for r in df.collect()}


def test_prices_one_row_per_coin_with_none_for_missing(spark):
    # Made-up quote response.
    body = ('{"alpha": {"gbp": 12.5, "gbp_market_cap": 1234567890123.45, "gbp_24h_vol": 900, '
            '"gbp_24h_change": -0.005, "last_updated_at": 1704844800}, '
            '"beta": {"gbp": 2.675, "gbp_market_cap": 5000, "gbp_24h_vol": 10.1, "last_updated_at": 1704844800}}')
    out = by_id(mappers.map_prices(responses(spark, "quote_service", [body])))
    alpha = out["SIMPLE_PRICE_20240110000005_alpha"]
    assert alpha["entity_id"] == "SIMPLE_PRICE_alpha"
    payload = json.loads(alpha["entity"])
    assert list(payload) == ["coin_name", "price", "market_cap", "volume", "change", "last_updated"]
    assert float(payload["market_cap"]) == 1234567890123.45
    assert payload["change"] == "-0.005"
    beta = json.loads(out["SIMPLE_PRICE_20240110000005_beta"]["entity"])
    assert beta["change"] == "None"
    assert alpha["event_occurred_timestamp"] == "2024-01-10 00:00:05"
    assert alpha["_ingestion_timestamp"] == "2024-01-10T00:00:05"
    assert alpha["_ingestion_date"] == "2024-01-10"
    assert alpha["_raw_json"] == ""


def test_failed_and_malformed_responses_give_nothing(spark):
    df = responses(spark, "quote_service", ['{"status": {"error_code": 429}}'], status=429)
    df = df.unionByName(responses(spark, "quote_service", ["<html>bad gateway</html>", "[1, 2]", None]))
    assert mappers.map_prices(df).count() == 0


def test_clock_fraction_is_written_only_when_nonzero(spark):
    clock = dt.datetime(2024, 1, 10, 0, 0, 5, 120)
    out = mappers.map_prices(responses(spark, "quote_service", ['{"a": {"gbp": 1}}'], clock=clock)).first()
    assert out["event_occurred_timestamp"] == "2024-01-10 00:00:05.000120"
    assert out["_ingestion_timestamp"] == "2024-01-10T00:00:05.000120"


def test_exchanges_keep_quotes_and_fill_missing_name(spark):
    body = '[{"id": "north_x", "name": "North \\"X\\" B\\u00f6rse"}, {"id": "south"}]'
    out = by_id(mappers.map_exchanges(responses(spark, "exchange_directory", [body, "[]", '{"id": "x"}'])))
    assert set(out) == {"EXCHANGE_LIST_20240110000005_north_x", "EXCHANGE_LIST_20240110000005_south"}
    assert json.loads(out["EXCHANGE_LIST_20240110000005_north_x"]["entity"])["name"] == 'North "X" Börse'
    assert json.loads(out["EXCHANGE_LIST_20240110000005_south"]["entity"])["name"] == "None"


def test_position_with_and_without_coordinates(spark):
    bodies = [
        '{"timestamp": 1704844800, "message": "success", "iss_position": {"latitude": "51.5", "longitude": "-179.1234565"}}',
        '{"timestamp": 1704844801, "message": "failure"}',
    ]
    out = by_id(mappers.map_position(responses(spark, "orbit_tracker", bodies)))
    first = out["ISS_NOW_20240110000005_1704844800"]
    assert first["entity_id"] == "ISS_NOW_1704844800"
    assert json.loads(first["entity"]) == {
        "timestamp": "1704844800", "message": "success", "latitude": "51.5", "longitude": "-179.1234565"}
    second = json.loads(out["ISS_NOW_20240110000005_1704844801"]["entity"])
    assert second["latitude"] == "None" and second["longitude"] == "None"


def test_people_key_drops_plain_spaces_only(spark):
    body = ('{"number": 2, "message": "success", "people": [{"name": "Ada van Test", "craft": "A"}, '
            '{"name": "Bo\\tSample", "craft": "B"}, {"craft": "C"}]}')
    out = by_id(mappers.map_people(responses(spark, "crew_roster", [body, '{"number": 0, "people": []}'])))
    assert set(out) == {
        "ISS_PEOPLE_20240110000005_AdavanTest",
        "ISS_PEOPLE_20240110000005_Bo\tSample",
        "ISS_PEOPLE_20240110000005_None",
    }
    ada = json.loads(out["ISS_PEOPLE_20240110000005_AdavanTest"]["entity"])
    assert ada == {"number": "2", "message": "success", "name": "Ada van Test", "craft": "A"}


def test_bands_stamp_last_and_none_for_null(spark):
    rows = spark.createDataFrame(
        [("Iron Öak", "120", "1990", "Sweden", "-", "Doom,Folk", "a/b.json"),
         ("Nameless", None, None, "X", None, "Doom", "a/c.json")],
        "band_name string, fans string, formed string, origin string, split string, style string, file_path string",
    )
    out = by_id(mappers.map_bands(rows, F.to_timestamp(F.lit("2024-01-10 00:00:05"))))
    assert "METAL_BANDS_Iron Öak_1990_20240110000005" in out
    none_row = out["METAL_BANDS_Nameless_None_20240110000005"]
    assert none_row["entity_id"] == "METAL_BANDS_Nameless_None"
    assert json.loads(none_row["entity"])["fans"] == "None"
    assert none_row["_source_path"] == "a/c.json"
    assert none_row["event_occurred_timestamp"] == "2024-01-10 00:00:05"


def test_user_mapper_runs_on_executors_and_skips_bad_bodies(spark):
    # A made-up user mapper: one record per reading in a list body.
    def readings(payload):
        if not isinstance(payload, dict):
            return []
        return [{"sensor": r.get("sensor"), "value": r.get("value")} for r in payload.get("readings", [])]

    bodies = ['{"readings": [{"sensor": "s1", "value": 1.5}, {"sensor": "s 2"}]}', "not json", "[1, 2]", None]
    df = responses(spark, "sensor_feed", bodies).unionByName(responses(spark, "sensor_feed", ['{"readings": [{"sensor": "x"}]}'], status=500))
    out = by_id(mappers.apply_mapper(df, readings, "SENSOR", ["sensor"]))
    assert set(out) == {"SENSOR_20240110000005_s1", "SENSOR_20240110000005_s 2"}
    assert json.loads(out["SENSOR_20240110000005_s 2"]["entity"]) == {"sensor": "s 2", "value": "None"}
    assert out["SENSOR_20240110000005_s1"]["_ingestion_timestamp"] == "2024-01-10T00:00:05"
