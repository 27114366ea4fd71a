"""The envelope's ``entity`` payload: a JSON object of strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.numbers import MISSING_TEXT

PAYLOAD_MAP = "map<string,string>"


def only_value(text: Column, kind: str) -> Column:
    """Text that is one JSON value of ``kind``, else NULL: text after the value,
    single quotes and numbers such as NaN are refused.

    Spark's parsers stop after the first value, so the text is read as the first
    of two elements of an array, and only counts if the second one, an end mark,
    is found where the text ends.
    """
    end = '["end"]' if kind.startswith("array") else '{"end": ""}'
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), text, F.lit(f", {end}]")), f"array<{kind}>", strict)
    # As a lambda's argument the parsed array is computed once, not at each use.
    return F.transform(F.array(values), lambda v: F.when(F.size(v) == 2, v[0]))[0]


def payload_map(c: Column | str) -> Column:
    """The payload as a map of text values; NULL unless it is a JSON object.

    Values that are JSON strings come back unchanged, JSON null becomes NULL,
    and any other value comes back as its JSON text.
    """
    return only_value(F.col(c) if isinstance(c, str) else c, PAYLOAD_MAP)


def text_or_none(c: Column) -> Column:
    """A value as text, with the text 'None' for a missing value."""
    return F.coalesce(c.cast("string"), F.lit(MISSING_TEXT))


def json_string(c: Column) -> Column:
    """A non-null text value as a JSON string literal, quotes and escapes included."""
    return F.regexp_replace(F.to_json(F.array(c)), r"^\[|\]$", "")


def json_object_text(fields: list[tuple[str, Column]]) -> Column:
    """A JSON object of string values, written as '{"k": "v", "k2": "v2"}'.

    Keys are fixed names; values must be non-null text.
    """
    parts = [F.concat(F.lit(f'"{k}": '), json_string(v)) for k, v in fields]
    return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))
