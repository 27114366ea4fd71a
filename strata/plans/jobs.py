"""Report and model jobs over a folder of landed Parquet tables.

Each job takes a Spark session and the folder holding the tables
(``price_staging.parquet``, ``position_staging.parquet``, ``api_responses.parquet``,
``band_rows.parquet``, ``coins.parquet``).  Reports and checks return a lazy
DataFrame; jobs that store tables (layers, gold reports, quarantine, ingest,
refreshes, exports) write them first and return the stored rows.  They write to
the folder ``target``, where later calls append to, overwrite or load
incrementally into what earlier ones left; without it, to a new folder under the
shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality
from strata.operators.requests import quote_requests
from strata.plans import archive, bands, crew, duplicates, ingest, markets, monitoring, nightly, passes, position, price, refresh, replay, reports, transfer
from strata.schemas import DAILY_STATS, ENVELOPE
from strata.session import path_exists, run_folder, use_conventions
from strata.sources import sinks
from strata.sources.tables import read_band_rows, read_coins, read_responses, read_staging, table_path


def _staging(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_conventions(spark)
    return read_staging(spark, table_path(folder, name))


def price_events_of(spark: SparkSession, folder: str) -> DataFrame:
    """The typed price history as a lazy plan (for reports that read it once)."""
    return price.price_events(price.price_bronze(_staging(spark, folder, "price_staging")))


def _built(spark: SparkSession, folder: str, feed: refresh.Feed, layer: str, target: str | None) -> refresh.Layers:
    """One layer table of a feed built from staging and stored; rejected rows are
    reported aside in the rejects table beside it."""
    layers = refresh.Layers(spark, target or run_folder(spark, f"{feed.name}-{layer}"), feed)
    refresh.build_layer(layers, _staging(spark, folder, f"{feed.name}_staging"), layer)
    return layers


def price_bronze(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the bronze price table (key event_id) and returns its rows."""
    return _built(spark, folder, refresh.PRICE, "bronze", target).bronze_rows()


def position_bronze(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the bronze position table (key event_id) and returns its rows."""
    return _built(spark, folder, refresh.POSITION, "bronze", target).bronze_rows()


def price_events(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the silver price event table (key event_id); returns its rows."""
    return _built(spark, folder, refresh.PRICE, "events", target).events.read()


def position_events(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the silver position event table (key event_id); returns its rows."""
    return _built(spark, folder, refresh.POSITION, "events", target).events.read()


def price_entities(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the silver price entity table (key entity_id); returns its rows."""
    return _built(spark, folder, refresh.PRICE, "entities", target).entities.read()


def position_entities(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the silver position entity table (key entity_id); returns its rows."""
    return _built(spark, folder, refresh.POSITION, "entities", target).entities.read()


def latest_prices(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Overwrites the gold latest-price table from the price models; returns it."""
    path = target or run_folder(spark, "latest-prices")
    sinks.rebuild_table(_latest_prices_of(spark, folder), path)
    return spark.read.parquet(path).select(
        "coin_name", "coin_price", "market_cap", "volume", "change", "last_updated"
    )


def _latest_prices_of(spark: SparkSession, folder: str) -> DataFrame:
    return price.latest_prices(price.price_entities(price_events_of(spark, folder)))


def current_price(spark: SparkSession, folder: str) -> DataFrame:
    """Report metric: latest price per coin, as the latest-price report holds it."""
    return _latest_prices_of(spark, folder).select("coin_name", "coin_price")


def change_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Report metric: the 24-hour change the quote service last reported."""
    return _latest_prices_of(spark, folder).select("coin_name", "change")


def weekly_daily_stats(
    spark: SparkSession, folder: str, as_of: str | dt.date = "2024-03-31", target: str | None = None
) -> DataFrame:
    """The weekly report (flagship): daily price statistics for the trailing week.

    Overwrites the gold weekly report from the price models and returns it.
    """
    path = target or run_folder(spark, "weekly-report")
    sinks.rebuild_table(weekly_report_of(spark, folder, as_of), path)
    return spark.read.schema(DAILY_STATS).parquet(path)


def weekly_report_of(spark: SparkSession, folder: str, as_of: str | dt.date = "2024-03-31") -> DataFrame:
    """The weekly report as one lazy plan over staging, without storing layers."""
    return price.weekly_daily_stats(price_events_of(spark, folder), as_of)


def daily_price_stats_all_dates(spark: SparkSession, folder: str) -> DataFrame:
    return price.daily_price_stats(price_events_of(spark, folder))


def daily_close(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_close(price_events_of(spark, folder))


def daily_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Report metric: each coin's share of the day's total market value, ranked."""
    return reports.daily_market_share(price_events_of(spark, folder))


def weekly_performance(
    spark: SparkSession, folder: str, as_of: str | dt.date = "2024-03-31"
) -> DataFrame:
    return reports.weekly_performance(price_events_of(spark, folder), as_of)


def year_on_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_on_year(daily_close(spark, folder))


def most_improved(
    spark: SparkSession, folder: str, as_of: str | dt.date = "2024-03-31", k: int = 10
) -> DataFrame:
    return reports.most_improved(weekly_performance(spark, folder, as_of), k)


def most_volatile(
    spark: SparkSession, folder: str, as_of: str | dt.date = "2024-03-31", k: int = 10
) -> DataFrame:
    return reports.most_volatile(daily_close(spark, folder), as_of, k)


def approx_daily_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_price_quantiles(price_events_of(spark, folder))


def approx_distinct_entities_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_entities_per_day(
        _staging(spark, folder, "price_staging"), "price_staging"
    ).unionByName(
        reports.approx_distinct_entities_per_day(
            _staging(spark, folder, "position_staging"), "position_staging"
        )
    )


def control_table_coverage(spark: SparkSession, folder: str) -> DataFrame:
    staging = _staging(spark, folder, "price_staging")
    return reports.control_table_coverage(read_coins(spark, table_path(folder, "coins")), staging)


# ------------------------------------------------------------ checks and monitoring

STAGING_TABLES = ["price_staging", "position_staging"]


def _as_stored(spark: SparkSession, folder: str, fn) -> DataFrame:
    """Like ``_both``, on the tables with the columns and types of their files."""
    first, *rest = (fn(spark.read.parquet(table_path(folder, name)), name) for name in STAGING_TABLES)
    for part in rest:
        first = first.unionByName(part)
    return first


def _both(spark: SparkSession, folder: str, fn) -> DataFrame:
    out = None
    for name in STAGING_TABLES:
        part = fn(_staging(spark, folder, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids occurring more than once in price staging."""
    return quality.check_unique(_staging(spark, folder, "price_staging"))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Price staging rows without an event id."""
    return quality.check_not_null(_staging(spark, folder, "price_staging"))


def check_freshness(
    spark: SparkSession, folder: str, as_of: str = "2024-04-01 00:00:00"
) -> DataFrame:
    return _both(spark, folder, lambda df, name: quality.check_freshness(df, name, as_of))


def check_volume_anomalies(spark: SparkSession, folder: str, as_of: str = "2024-04-01") -> DataFrame:
    return quality.check_volume_anomalies(_staging(spark, folder, "price_staging"), as_of)


def check_freshness_anomalies(
    spark: SparkSession, folder: str, as_of: str = "2024-04-01"
) -> DataFrame:
    return quality.check_freshness_anomalies(_staging(spark, folder, "price_staging"), as_of)


def check_schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _as_stored(
        spark,
        folder,
        lambda df, name: quality.check_schema_changes(
            spark, df, name, ENVELOPE, monitoring.PAYLOAD_KEYS[name]
        ),
    )


def run_staging_checks(
    spark: SparkSession, folder: str, as_of: str = "2024-04-01 00:00:00"
) -> DataFrame:
    """All six checks on both staging tables: one pass-or-fail row per table and check."""
    return _as_stored(spark, folder, lambda df, name: monitoring.staging_checks(spark, df, name, as_of))


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, monitoring.payload_key_profile)


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, monitoring.load_counts)


def response_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    use_conventions(spark)
    return monitoring.response_status_summary(
        read_responses(spark, table_path(folder, "api_responses"))
    )


def coin_staleness(
    spark: SparkSession, folder: str, as_of: str = "2024-04-01 00:00:00"
) -> DataFrame:
    """Per coin: age of its newest staged quote at ``as_of``, graded pass, warn or error."""
    return monitoring.coin_staleness(_staging(spark, folder, "price_staging"), as_of)


def exchange_directory_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Exchanges added or removed between consecutive landed directory lists."""
    use_conventions(spark)
    return monitoring.exchange_directory_changes(read_responses(spark, table_path(folder, "api_responses")))


def people_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest roster entry per person, from the landed crew responses mapped to envelopes."""
    people = ingest.map_feed(_responses(spark, folder), "people")
    return reports.people_latest(people)


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantine table: staging rows of both feeds the layers cannot
    load, with the reason; returns its rows."""
    path = run_folder(spark, "quarantine")
    _both(spark, folder, monitoring.quarantine).write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ ingest and transfer


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    use_conventions(spark)
    return read_responses(spark, table_path(folder, "api_responses"))


def _ingest(spark: SparkSession, folder: str, feed: str, target: str | None) -> DataFrame:
    root = target or run_folder(spark, f"ingest-{feed}")
    return ingest.ingest_feed(spark, _responses(spark, folder), feed, f"{root}/{ingest.FEEDS[feed][2]}")


def ingest_prices(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Landed quote responses to price envelopes, appended to price staging."""
    return _ingest(spark, folder, "prices", target)


def ingest_position(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _ingest(spark, folder, "position", target)


def ingest_exchanges(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _ingest(spark, folder, "exchanges", target)


def ingest_people(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _ingest(spark, folder, "people", target)


def hourly_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The hourly run: position responses, then quote responses, into staging."""
    return ingest.hourly_ingest(spark, _responses(spark, folder), target or run_folder(spark, "hourly"))


def requests_from_control_table(spark: SparkSession, folder: str) -> DataFrame:
    """Quote request rows from the coin control table, up to 100 ids each."""
    return quote_requests(read_coins(spark, table_path(folder, "coins")))


def export_staging_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Both staging tables exported to JSON Lines and TSV folders, read back."""
    tables = {name: _staging(spark, folder, name) for name in STAGING_TABLES}
    return transfer.export_staging_tables(spark, tables, target or run_folder(spark, "export"))


# ------------------------------------------------------------ layer refreshes

DEFAULT_CUTOFF = "2024-01-01T00:00:00"


def _before(staging: DataFrame, cutoff: str) -> DataFrame:
    return staging.where(F.col("_ingestion_timestamp") < F.lit(cutoff))


def _price_layers(spark: SparkSession, name: str, target: str | None = None) -> refresh.Layers:
    return refresh.Layers(spark, target or run_folder(spark, name), refresh.PRICE)


def refresh_price_layers_full(
    spark: SparkSession, folder: str, as_of: str = "2024-03-31", target: str | None = None
) -> DataFrame:
    """Rebuild bronze, events, entities and both gold reports; returns the weekly report."""
    layers = _price_layers(spark, "price-full", target)
    refresh.refresh_full(layers, _staging(spark, folder, "price_staging"))
    paths = refresh.rebuild_price_gold(layers, as_of)
    return spark.read.schema(DAILY_STATS).parquet(paths["weekly_daily_stats"])


def refresh_position_layers_full(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild the position layers; returns the entity table."""
    layers = refresh.Layers(spark, target or run_folder(spark, "position-full"), refresh.POSITION)
    refresh.refresh_full(layers, _staging(spark, folder, "position_staging"))
    return layers.entities.read()


def refresh_price_layers_incremental(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, as_of: str = "2024-03-31", target: str | None = None
) -> DataFrame:
    """Run 1 loads staging ingested before ``cutoff``, run 2 all of it; returns events."""
    staging = _staging(spark, folder, "price_staging")
    layers = _price_layers(spark, "price-incremental", target)
    for batch in (_before(staging, cutoff), staging):
        refresh.refresh_incremental(layers, batch)
        refresh.rebuild_price_gold(layers, as_of)
    return layers.events.read()


def refresh_position_layers_incremental(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, target: str | None = None
) -> DataFrame:
    staging = _staging(spark, folder, "position_staging")
    layers = refresh.Layers(spark, target or run_folder(spark, "position-incremental"), refresh.POSITION)
    for batch in (_before(staging, cutoff), staging):
        refresh.refresh_incremental(layers, batch)
    return layers.entities.read()


def restart_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """A refresh stopped after bronze, restarted, then run once more; returns events."""
    staging = _staging(spark, folder, "price_staging")
    layers = _price_layers(spark, "price-restart")
    refresh.refresh_incremental(layers, staging, stop_after="bronze")
    refresh.refresh_incremental(layers, staging)
    refresh.refresh_incremental(layers, staging)
    return layers.events.read()


def refresh_with_lookback(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, lookback_hours: float = 72
) -> DataFrame:
    """Incremental bronze refresh whose second run looks back ``lookback_hours``."""
    staging = _staging(spark, folder, "price_staging")
    layers = _price_layers(spark, "price-lookback")
    refresh.load_bronze(layers, _before(staging, cutoff))
    refresh.load_bronze(layers, staging, lookback=dt.timedelta(hours=lookback_hours))
    return layers.bronze_rows()


def late_rows(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Rows ingested from ``cutoff`` on that a bronze load built before it would lose."""
    staging = _staging(spark, folder, "price_staging")
    return refresh.late_rows(
        staging.where(F.col("_ingestion_timestamp") >= F.lit(cutoff)),
        price.price_bronze(_before(staging, cutoff)),
    )


def nightly_refresh_and_test(
    spark: SparkSession, folder: str, as_of: str = "2024-04-01 00:00:00"
) -> DataFrame:
    """Refresh every layer of both feeds, then run the staging checks."""
    report_day = dt.date.fromisoformat(as_of[:10]) - dt.timedelta(days=1)
    refresh_price_layers_full(spark, folder, report_day)
    refresh_position_layers_full(spark, folder)
    return run_staging_checks(spark, folder, as_of)


def _caught_up(spark: SparkSession, folder: str, target: str | None) -> refresh.Layers:
    layers = _price_layers(spark, "price-catch-up", target)
    layers.bronze.overwrite(
        replay.replay_daily_bronze(_staging(spark, folder, "price_staging"), keep_raw=True)
    )
    return layers


def catch_up_incremental_runs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The bronze table after one incremental run per ingestion date, in order
    (as after an outage), computed in one pass and stored as a layer table."""
    return _caught_up(spark, folder, target).bronze_rows()


def backfill_price_days(
    spark: SparkSession, folder: str, first: str = "2024-03-01", last: str = "2024-03-31", target: str | None = None
) -> DataFrame:
    """Repair a range of days that daily incremental runs left without their late
    rows: all price layers and reports follow; returns the bronze table."""
    layers = _caught_up(spark, folder, target)
    refresh.load_events(layers)
    refresh.load_entities(layers)
    refresh.backfill_days(layers, _staging(spark, folder, "price_staging"), first, last)
    refresh.rebuild_price_gold(layers, last)
    return layers.bronze_rows()


NIGHTS = ["2023-06-30", "2023-12-31", "2024-02-28", "2024-02-29", "2024-04-01"]


def nightly_runs_on_stored_tables(
    spark: SparkSession, folder: str, nights: list[str] = NIGHTS, target: str | None = None
) -> DataFrame:
    """Nightly runs on the same stored tables, from landed responses to reports;
    returns the latest-price report as each run left it."""
    root = target or run_folder(spark, "nightly")
    for night in nights:
        report = spark.read.parquet(nightly.nightly_run(spark, _responses(spark, folder), root, night))
        sinks.rebuild_table(report, f"{root}/reports/run_date={night}")
    reports_of = spark.read.parquet(f"{root}/reports")
    return reports_of.select(F.col("run_date").cast("date").alias("run_date"), *report.columns)


def archive_old_staging(
    spark: SparkSession, folder: str, cutoff: str = "2024-01-01", target: str | None = None
) -> DataFrame:
    """Move staged rows ingested before ``cutoff`` to an archive and merge small files.

    Works on stored copies of both staging tables; returns all rows with the place
    where they are now.
    """
    root, parts = target or run_folder(spark, "archive"), []
    for name in STAGING_TABLES:
        staging, archived = f"{root}/{name}", f"{root}/archive/{name}"
        if not path_exists(spark, staging):
            sinks.append_staging(_staging(spark, folder, name), staging)
        archive.archive_before(spark, staging, archived, cutoff)
        for place, rows in (("archive", archive.read_archive(spark, archived)), ("staging", read_staging(spark, staging))):
            parts.append(rows.select(F.lit(name).alias("table_name"), F.lit(place).alias("location"), "*"))
    return reduce(DataFrame.unionByName, parts)


def station_passes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replaces the report of the station's passes over a place; returns it."""
    path = target or run_folder(spark, "station-passes")
    events = position.position_events(position.position_bronze(_staging(spark, folder, "position_staging")))
    sinks.rebuild_table(passes.station_passes(events), path)
    return spark.read.parquet(path)


def band_style_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stores the current record of each band, then replaces the report of bands
    and fans per style; returns the report."""
    root = target or run_folder(spark, "bands")
    sinks.rebuild_table(bands.current_bands(read_band_rows(spark, table_path(folder, "band_rows"))), f"{root}/current")
    sinks.rebuild_table(bands.style_report(spark.read.parquet(f"{root}/current")), f"{root}/styles")
    return spark.read.parquet(f"{root}/styles")


def market_index(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replaces the daily index of the whole market's value; returns it."""
    path = target or run_folder(spark, "market-index")
    sinks.rebuild_table(markets.market_index(daily_market_share(spark, folder)), path)
    return spark.read.parquet(path)


def _quotes(spark: SparkSession, folder: str) -> DataFrame:
    return price.quotes(price.price_bronze(_staging(spark, folder, "price_staging")))


def coin_correlations(spark: SparkSession, folder: str, least_days: int = 30) -> DataFrame:
    """How closely the daily returns of each pair of coins move together."""
    return markets.coin_correlations(_quotes(spark, folder), least_days)


def check_reported_change(spark: SparkSession, folder: str, window_hours: int = 6, points: float = 1) -> DataFrame:
    """How far each coin's reported 24-hour change is from its own price history."""
    return markets.check_reported_change(_quotes(spark, folder), window_hours, points)


def price_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of the daily price report that changed after they were first published."""
    return markets.price_restatements(_staging(spark, folder, "price_staging"))


def crew_stays(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replaces the report of who stayed on which craft; returns it."""
    path = target or run_folder(spark, "crew-stays")
    sinks.rebuild_table(crew.crew_stays(_responses(spark, folder)), path)
    return spark.read.parquet(path)


def remove_staging_duplicates(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Remove copies from stored copies of both staging tables; returns their rows."""
    root, parts = target or run_folder(spark, "without-copies"), []
    for name in STAGING_TABLES:
        if not path_exists(spark, f"{root}/{name}"):
            sinks.append_staging(_staging(spark, folder, name), f"{root}/{name}")
        parts.append(duplicates.remove_duplicates(spark, f"{root}/{name}").select(F.lit(name).alias("table_name"), "n_copies", *ENVELOPE.fieldNames()))
    return reduce(DataFrame.unionByName, parts)
