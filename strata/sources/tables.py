"""Reading the landed tables with declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.schemas import BAND_ROWS, COINS, ENVELOPE, ENVELOPE_COLUMNS, RESPONSES


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet table; with ``schema``, read as declared and in that column order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """A staging table: the nine envelope text columns."""
    return read_table(spark, path, ENVELOPE).select(*ENVELOPE_COLUMNS)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, RESPONSES)


def read_coins(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, COINS)


def read_band_rows(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, BAND_ROWS)


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
