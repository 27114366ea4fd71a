"""Layer models: golden weekly report, typing edges, ranking independent of partitioning."""

import json

from pyspark.sql import functions as F

from strata.plans import position, price

from helpers import staging_df, staging_row


def quote(coin, last_updated, price_text, event_id, t="2024-01-10 00:00:00", ingest="2024-01-10T00:00:01"):
    payload = {"coin_name": coin, "price": price_text, "market_cap": "1", "volume": "1", "change": "None",
               "last_updated": str(last_updated)}
    return staging_row(event_id, t, ingest, payload=payload, entity_id=f"SIMPLE_PRICE_{coin}")


def test_weekly_report_golden(spark):
    rows = [
        quote("alpha", 1704239999, "9.00", "e1"),
        quote("alpha", 1704240000, "10.004", "e2"),
        quote("alpha", 1704243600, "10.005", "e3"),
        quote("alpha", 1704844800, "12.50", "e4"),
        quote("beta", 1704844800, "2.675", "e5"),
        quote("dust", 1704844800, "1.2e-05", "e6"),
    ]
    events = price.price_events(price.price_bronze(staging_df(spark, rows)))
    out = {
        (r["coin_name"], str(r["report_date"])): (str(r["average_coin_price"]), str(r["min_coin_price"]), str(r["max_coin_price"]))
        for r in price.weekly_daily_stats(events, "2024-01-10").collect()
    }
    assert out == {
        ("alpha", "2024-01-03"): ("10.01", "10.00", "10.01"),
        ("alpha", "2024-01-10"): ("12.50", "12.50", "12.50"),
        ("beta", "2024-01-10"): ("2.68", "2.68", "2.68"),
        ("dust", "2024-01-10"): ("0.00", "0.00", "0.00"),
    }
    change = price.weekly_daily_stats(events, "2024-01-10").where("coin_name = 'beta'").first()
    assert change["average_change"] is None


def test_bronze_ranking_rules(spark):
    rows = [
        quote("a", 1, "1", "x", t="2024-01-10 00:00:05", ingest="2024-01-10T00:00:06"),
        quote("a", 1, "2", "x", t=None, ingest="2024-01-10T00:00:01"),
        quote("a", 1, "3", "y", t="2024-01-10 00:00:05", ingest="2024-01-10T00:00:06"),
        quote("a", 1, "4", "y", t="2024-01-10 00:00:05", ingest="2024-01-10T00:00:07"),
        quote("a", 1, "5", None, t="2024-01-10 00:00:05", ingest="2024-01-10T00:00:07"),
        quote("a", 1, "6", None, t="2024-01-10 00:00:06", ingest="2024-01-10T00:00:07"),
        staging_row("z", "2024-01-10 00:00:05", "2024-01-10T00:00:01", raw_entity="{bad"),
        staging_row("w", "10/01/2024", "2024-01-10T00:00:01"),
    ]
    staging = staging_df(spark, rows)
    got = {r["event_id"]: r["coin_price"] for r in price.price_bronze(staging).collect()}
    assert got == {"x": "2", "y": "4", None: "6"}
    rejects = {r["event_id"]: r["reason"] for r in price.price_bronze_rejects(staging).collect()}
    assert rejects == {"z": "bad_json", "w": "bad_time"}
    # The winner does not depend on partitioning or order.
    shuffled = staging.repartition(7).orderBy(F.rand(3))
    assert {r["event_id"]: r["coin_price"] for r in price.price_bronze(shuffled).collect()} == got


def test_price_typing_rejects_bad_values(spark):
    def row(eid, **vals):
        payload = {"coin_name": "a", "price": "1", "market_cap": "1", "volume": "1", "change": "1",
                   "last_updated": "1704844800"}
        payload.update(vals)
        return staging_row(eid, "2024-01-10 00:00:00", "2024-01-10T00:00:01", payload=payload)

    staging = staging_df(spark, [row("ok"), row("big", price="1e30"), row("txt", volume="abc"),
                                 row("none", change="None"), row("frac", last_updated="1704844800.5")])
    bronze = price.price_bronze(staging)
    events = {r["event_id"]: r for r in price.price_events(bronze).collect()}
    assert set(events) == {"ok", "none", "frac"}
    assert events["none"]["change"] is None
    assert str(events["frac"]["last_updated"]) == "2024-01-10 00:00:00.500000"
    assert {r["event_id"] for r in price.price_events_rejects(bronze).collect()} == {"big", "txt"}


def test_position_typing(spark):
    def row(eid, lat, lon, ts="1704844800"):
        payload = {"timestamp": ts, "message": "success", "latitude": lat, "longitude": lon}
        return staging_row(eid, "2024-01-10 00:00:05", "2024-01-10T00:00:06", payload=payload,
                           entity_id=f"ISS_NOW_{ts}")

    staging = staging_df(spark, [row("p1", "51.5", "-179.1234565"), row("p2", "1000", "1"),
                                 row("p3", "None", "None"), row("p4", "1", "1", ts="17.5")])
    events = {r["event_id"]: r for r in position.position_events(position.position_bronze(staging)).collect()}
    assert set(events) == {"p1", "p3"}
    assert str(events["p1"]["longitude"]) == "-179.123457"
    assert str(events["p1"]["timestamp"]) == "2024-01-10 00:00:00"
    assert events["p3"]["latitude"] is None


def test_entities_prefer_null_time_then_later_ingestion(spark):
    rows = [
        quote("a", 1, "1", "e1", t="2024-01-10 00:00:05", ingest="2024-01-10T00:00:06"),
        quote("a", 1, "2", "e2", t=None, ingest="2024-01-09T00:00:06"),
        quote("b", 1, "3", "e3", t="2024-01-10 00:00:05", ingest="2024-01-10T00:00:06"),
        quote("b", 1, "4", "e4", t="2024-01-10 00:00:05", ingest="2024-01-10T00:00:07"),
    ]
    events = price.price_events(price.price_bronze(staging_df(spark, rows)))
    got = {r["entity_id"]: r["event_id"] for r in price.price_entities(events).collect()}
    assert got == {"SIMPLE_PRICE_a": "e2", "SIMPLE_PRICE_b": "e4"}


def test_entity_text_is_a_json_object_of_strings(spark):
    assert json.loads(staging_row("a", None, "2024-01-01T00:00:00")[2])["coin_name"] == "alpha"
