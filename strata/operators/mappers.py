"""Feed mappers: landed payloads to envelopes, all as JVM-side expressions.

Each mapper takes landed responses (``source_name, endpoint, status, body,
fetched_at``) or file records and returns staging rows.  Failed or timed-out
responses and bodies of the wrong shape give no rows and no error.  The clock
of an API record is its response's ``fetched_at``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.payload import only_value
from strata.operators.envelope import envelope, with_lineage
from strata.schemas import BAND_FIELDS

OBJECT_BODY = r"^\s*\{"
ARRAY_BODY = r"^\s*\["


def _ok(responses: DataFrame, shape: str) -> DataFrame:
    return responses.where((F.col("status") == 200) & F.col("body").rlike(shape))


def _lineage(df: DataFrame) -> DataFrame:
    return with_lineage(df, F.col("fetched_at"), F.col("source_name"), F.col("endpoint"))


def _get(v: Column, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(v, path, kind)


def map_prices(responses: DataFrame, currency: str = "gbp") -> DataFrame:
    """Quote responses, an object keyed by coin id, to one price envelope per coin.

    Numbers keep their exact decimal value as text (the spelling may differ from
    the response, e.g. '4.0157E-6').
    """
    quotes = _ok(responses, OBJECT_BODY).select(
        "*", F.explode(only_value(F.col("body"), "map<string,variant>")).alias("_coin", "_quote")
    )
    q = F.col("_quote")
    fields = [
        ("coin_name", F.col("_coin")),
        ("price", _get(q, f"$.{currency}")),
        ("market_cap", _get(q, f"$.{currency}_market_cap")),
        ("volume", _get(q, f"$.{currency}_24h_vol")),
        ("change", _get(q, f"$.{currency}_24h_change")),
        ("last_updated", _get(q, "$.last_updated_at")),
    ]
    return _lineage(envelope(quotes, "SIMPLE_PRICE", [F.col("_coin")], fields, F.col("fetched_at")))


def map_exchanges(responses: DataFrame) -> DataFrame:
    """Exchange-list responses, a JSON array, to one envelope per listed exchange."""
    items = _ok(responses, ARRAY_BODY).select(
        "*", F.explode(only_value(F.col("body"), "array<variant>")).alias("_x")
    )
    exchange = _get(F.col("_x"), "$.id")
    fields = [("id", exchange), ("name", _get(F.col("_x"), "$.name"))]
    return _lineage(envelope(items, "EXCHANGE_LIST", [exchange], fields, F.col("fetched_at")))


def map_position(responses: DataFrame) -> DataFrame:
    """Position responses to one envelope each; an absent ``iss_position`` gives 'None' coordinates."""
    rows = _ok(responses, OBJECT_BODY).withColumn("_v", only_value(F.col("body"), "variant")).where(
        F.col("_v").isNotNull()
    )
    v = F.col("_v")
    ts = _get(v, "$.timestamp", "bigint").cast("string")
    fields = [
        ("timestamp", ts),
        ("message", _get(v, "$.message")),
        ("latitude", _get(v, "$.iss_position.latitude")),
        ("longitude", _get(v, "$.iss_position.longitude")),
    ]
    return _lineage(envelope(rows, "ISS_NOW", [ts], fields, F.col("fetched_at")))


def map_people(responses: DataFrame) -> DataFrame:
    """Crew responses to one envelope per listed person.

    The id key is the name with plain spaces removed; the payload repeats the
    parent's ``number`` and ``message`` beside ``name`` and ``craft``.
    """
    rows = _ok(responses, OBJECT_BODY).withColumn("_v", only_value(F.col("body"), "variant"))
    people = rows.select(
        "*", F.explode(_get(F.col("_v"), "$.people", "array<variant>")).alias("_p")
    )
    v, p = F.col("_v"), F.col("_p")
    name = _get(p, "$.name")
    key = F.replace(F.coalesce(name, F.lit("None")), F.lit(" "), F.lit(""))
    fields = [
        ("number", _get(v, "$.number")),
        ("message", _get(v, "$.message")),
        ("name", name),
        ("craft", _get(p, "$.craft")),
    ]
    return _lineage(envelope(people, "ISS_PEOPLE", [key], fields, F.col("fetched_at")))


def map_bands(records: DataFrame, clock: Column, source_name: str = "metal-bands-file") -> DataFrame:
    """Band records (text fields plus ``file_path``) to envelopes.

    The composite key is band name and formed year, and the stamp goes last.
    All records of one load share the load clock.
    """
    fields = [(c, F.col(c)) for c in BAND_FIELDS]
    mapped = envelope(
        records,
        "METAL_BANDS",
        [F.col("band_name"), F.col("formed")],
        fields,
        clock,
        stamp_last=True,
        event_clock=F.date_format(clock, "yyyy-MM-dd HH:mm:ss"),
    )
    return with_lineage(mapped, clock, F.lit(source_name), F.col("file_path"))


def apply_mapper(
    responses: DataFrame,
    mapper: Callable[[object], list[dict]],
    type_name: str,
    key_fields: list[str],
) -> DataFrame:
    """Run a user-written payload mapper over landed responses.

    ``mapper`` receives a parsed JSON body and returns zero or more flat
    records; each becomes an envelope keyed by ``key_fields``, with every
    record value as text ('None' when missing).  Only the mapper itself runs in
    Python, in Arrow batches on the executors (``mapInPandas``); ids, clock
    and lineage are JVM expressions.  The mapper must be importable on the
    executors and hold no state between calls.
    """
    import json

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                try:
                    payload = json.loads(row.body)
                except (TypeError, ValueError):
                    continue
                for rec in mapper(payload) or []:
                    text = {k: ("None" if v is None else str(v)) for k, v in rec.items()}
                    out.append(
                        (
                            row.fetched_at,
                            row.source_name,
                            row.endpoint,
                            [text.get(k, "None") for k in key_fields],
                            json.dumps(text, ensure_ascii=False),
                        )
                    )
            yield pd.DataFrame(
                out, columns=["fetched_at", "source_name", "endpoint", "_keys", "_entity"]
            )

    recs = (
        responses.where(F.col("status") == 200)
        .select("fetched_at", "source_name", "endpoint", "body")
        .mapInPandas(
            run,
            "fetched_at timestamp_ntz, source_name string, endpoint string, "
            "_keys array<string>, _entity string",
        )
    )
    keys = [F.col("_keys")[i] for i in range(len(key_fields))]
    mapped = envelope(recs, type_name, keys, [], F.col("fetched_at")).withColumn(
        "entity", F.col("_entity")
    )
    return _lineage(mapped)
