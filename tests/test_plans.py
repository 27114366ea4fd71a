"""Physical plan properties the design relies on."""

import os

import pytest

from strata.operators import mappers
from strata.plans import jobs, price
from strata.sources.http import fetch_requests
from strata.sources.tables import read_responses, read_staging, table_path


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_models_and_mappers_stay_in_the_jvm(spark, sf001):
    staging = read_staging(spark, table_path(sf001, "price_staging"))
    responses = read_responses(spark, table_path(sf001, "api_responses"))
    frames = [
        price.weekly_daily_stats(price.price_events(price.price_bronze(staging))),
        mappers.map_prices(responses),
        mappers.map_people(responses),
        mappers.map_exchanges(responses),
        mappers.map_position(responses),
    ]
    for df in frames:
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_newest_per_key_limits_before_the_shuffle(spark, sf001):
    staging = read_staging(spark, table_path(sf001, "price_staging"))
    text = plan(price.price_entities(price.price_events(price.price_bronze(staging))))
    assert text.count("WindowGroupLimit") >= 4
    partial = text.index("Partial")
    assert text.find("Exchange", partial) > partial


def test_payload_parsed_once_per_row(spark, sf001):
    staging = read_staging(spark, table_path(sf001, "price_staging"))
    text = plan(price.price_bronze(staging))
    assert text.count("from_json") == 1


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan(jobs.control_table_coverage(spark, sf001))
    assert "PushedFilters: [IsNotNull(coin_name)]" in text
    scan = plan(price.daily_price_stats(jobs.price_events_of(spark, sf001)))
    assert "_raw_json" not in scan


def test_fetch_fails_on_missing_secret_and_never_stores_it(spark):
    # Made-up requests and a made-up key; the transport answers locally.
    def transport(url, timeout):
        assert "k=not-a-real-key" in url
        return 200, "{}"

    reqs = spark.createDataFrame([("https://example.test/a", "x=1&k=ENVsecret")], "endpoint string, query string")
    os.environ.pop("STRATA_TEST_MISSING", None)
    with pytest.raises(Exception):
        fetch_requests(reqs, secrets={"k": "STRATA_TEST_MISSING"}, transport=transport).collect()
    os.environ["STRATA_TEST_KEY"] = "not-a-real-key"
    spark.sparkContext.environment["STRATA_TEST_KEY"] = "not-a-real-key"
    out = fetch_requests(reqs, secrets={"k": "STRATA_TEST_KEY"}, transport=transport).collect()
    assert out[0]["status"] == 200 and out[0]["query"] == "x=1&k=ENVsecret"
    assert "not-a-real-key" not in plan(fetch_requests(reqs, secrets={"k": "STRATA_TEST_KEY"}, transport=transport))


def test_layer_tables_keep_timestamp_statistics(spark, odd):
    import glob

    import pyarrow.parquet as pq

    from strata.plans import refresh
    from strata.session import run_folder

    layers = refresh.Layers(spark, run_folder(spark, "stats"), refresh.PRICE)
    refresh.build_layer(layers, read_staging(spark, table_path(odd, "price_staging")), "events")
    path = layers.events.path.replace("file:", "")
    files = glob.glob(f"{path}/*/*.parquet")
    assert files
    meta = pq.ParquetFile(files[0]).metadata.row_group(0)
    cols = {meta.column(i).path_in_schema: meta.column(i) for i in range(meta.num_columns)}
    for name in ["event_occurred_timestamp", "last_updated"]:
        assert cols[name].physical_type == "INT64"
        assert cols[name].statistics.has_min_max
