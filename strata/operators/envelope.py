"""The standard event envelope and its lineage columns.

Every feed maps a record to two ids, a payload of strings and an event time,
then adds five lineage columns.  All nine columns are text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.payload import json_object_text, text_or_none
from strata.functions.times import clock_text, date_text, stamp_text
from strata.schemas import ENVELOPE_COLUMNS


def envelope(
    df: DataFrame,
    type_name: str,
    keys: list[Column],
    fields: list[tuple[str, Column]],
    clock: Column,
    stamp_last: bool = False,
    event_clock: Column | None = None,
) -> DataFrame:
    """Add ``event_id``, ``entity_id``, ``entity`` and ``event_occurred_timestamp``.

    ``entity_id`` is ``TYPE_key1_key2``; ``event_id`` puts the clock's
    'yyyyMMddHHmmss' stamp after the type, or after the keys when
    ``stamp_last``.  Missing keys and values become the text 'None'.
    ``event_clock`` is the text event time, by default the clock as
    'yyyy-MM-dd HH:mm:ss.ffffff'.
    """
    key_text = [text_or_none(k) for k in keys]
    stamp = stamp_text(clock)
    entity_id = F.concat_ws("_", F.lit(type_name), *key_text)
    if stamp_last:
        event_id = F.concat_ws("_", entity_id, stamp)
    else:
        event_id = F.concat_ws("_", F.lit(type_name), stamp, *key_text)
    entity = json_object_text([(k, text_or_none(v)) for k, v in fields])
    return df.withColumns(
        {
            "event_id": event_id,
            "entity_id": entity_id,
            "entity": entity,
            "event_occurred_timestamp": event_clock if event_clock is not None else clock_text(clock, " "),
        }
    )


def with_lineage(
    df: DataFrame,
    clock: Column,
    source_name: Column,
    source_path: Column,
    ingest_clock: Column | None = None,
) -> DataFrame:
    """Add the five lineage columns and keep the nine envelope columns in order.

    ``_ingestion_timestamp`` is the clock as 'yyyy-MM-ddTHH:mm:ss.ffffff'
    (fraction left out when zero), or ``ingest_clock`` text when given.
    """
    ingest = ingest_clock if ingest_clock is not None else clock_text(clock, "T")
    return df.withColumns(
        {
            "_ingestion_date": date_text(clock),
            "_ingestion_timestamp": ingest,
            "_source_name": source_name,
            "_source_path": source_path,
            "_raw_json": F.lit(""),
        }
    ).select(*ENVELOPE_COLUMNS)
