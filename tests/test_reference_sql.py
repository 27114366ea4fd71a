"""Each model and report equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from strata.plans import jobs
from strata.plans import monitoring_sql as M
from strata.plans import position_sql as P
from strata.plans import price_sql as S

from helpers import assert_same_rows, duckdb_rows

CASES = {
    "price_bronze": (jobs.price_bronze, S.PRICE_BRONZE_SQL),
    "price_events": (jobs.price_events, S.PRICE_EVENTS_SQL),
    "price_entities": (jobs.price_entities, S.PRICE_ENTITIES_SQL),
    "latest_prices": (jobs.latest_prices, S.LATEST_PRICES_SQL),
    "current_price": (jobs.current_price, S.CURRENT_PRICE_SQL),
    "change_24h": (jobs.change_24h, S.CHANGE_24H_SQL),
    "weekly_daily_stats": (jobs.weekly_daily_stats, S.WEEKLY_DAILY_STATS_SQL),
    "daily_price_stats_all_dates": (jobs.daily_price_stats_all_dates, S.DAILY_PRICE_STATS_ALL_DATES_SQL),
    "daily_close": (jobs.daily_close, S.DAILY_CLOSE_SQL),
    "daily_market_share": (jobs.daily_market_share, S.DAILY_MARKET_SHARE_SQL),
    "weekly_performance": (jobs.weekly_performance, S.WEEKLY_PERFORMANCE_SQL),
    "year_on_year": (jobs.year_on_year, S.YEAR_ON_YEAR_SQL),
    "most_improved": (jobs.most_improved, S.MOST_IMPROVED_SQL),
    "most_volatile": (jobs.most_volatile, S.MOST_VOLATILE_SQL),
    "position_bronze": (jobs.position_bronze, P.POSITION_BRONZE_SQL),
    "position_events": (jobs.position_events, P.POSITION_EVENTS_SQL),
    "position_entities": (jobs.position_entities, P.POSITION_ENTITIES_SQL),
    "check_unique": (jobs.check_unique, M.CHECK_UNIQUE_SQL),
    "check_not_null": (jobs.check_not_null, M.CHECK_NOT_NULL_SQL),
    "check_freshness": (jobs.check_freshness, M.CHECK_FRESHNESS_SQL),
    "check_volume_anomalies": (jobs.check_volume_anomalies, M.CHECK_VOLUME_ANOMALIES_SQL),
    "load_counts": (jobs.load_counts, M.LOAD_COUNTS_SQL),
    "response_status_summary": (jobs.response_status_summary, M.RESPONSE_STATUS_SUMMARY_SQL),
    "control_table_coverage": (jobs.control_table_coverage, M.CONTROL_TABLE_COVERAGE_SQL),
    "payload_key_profile": (jobs.payload_key_profile, M.PAYLOAD_KEY_PROFILE_SQL),
    "late_rows": (jobs.late_rows, S.LATE_ROWS_SQL),
    "coin_staleness": (jobs.coin_staleness, M.COIN_STALENESS_SQL),
    "quarantine_bad_rows": (jobs.quarantine_bad_rows, M.QUARANTINE_BAD_ROWS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, which):
    import os

    folder = os.path.join(data_dir, which)
    job, sql = CASES[name]
    actual = job(spark, folder).collect()
    assert_same_rows(actual, duckdb_rows(folder, sql))
