"""Shared test helpers: staging rows built in the test and multiset comparison."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import ENVELOPE


def staging_row(
    event_id,
    t,
    ingest,
    payload=None,
    entity_id="SIMPLE_PRICE_alpha",
    raw_entity=None,
):
    """One made-up price staging row; ``t`` is the event time text."""
    payload = payload or {"coin_name": "alpha", "price": "1.00", "market_cap": "10", "volume": "5",
                          "change": "0.1", "last_updated": "1704844800"}
    entity = raw_entity if raw_entity is not None else json.dumps(payload)
    return (event_id, entity_id, entity, t, ingest[:10], ingest, "quote_service", "/price", "")


def staging_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, ENVELOPE)


def bag(df: DataFrame) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


def _key(row):
    return tuple((v is None, str(_norm(v))) for v in row)


def assert_same_rows(actual: list, expected: list, rel: float = 1e-9) -> None:
    """Multiset equality of row tuples, doubles compared with a relative tolerance."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted((tuple(r) for r in actual), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= rel * max(1.0, abs(x), abs(y)), (ra, re_)
            else:
                assert x == y, (ra, re_)


def duckdb_rows(folder: str, sql: str, tables=("price_staging", "position_staging", "api_responses", "coins")):
    import os

    import duckdb

    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
