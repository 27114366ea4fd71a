"""Landed JSON files: every file under a folder, at any depth, any extension.

Two layouts are read, chosen explicitly: ``records`` (a JSON array of objects,
or one object, per file) and ``columns`` (one object per field, mapping the
record index as text to the value).  Field values are read as text exactly as
written, never with inferred types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType


def require_visible_files(spark: SparkSession, folder: str) -> None:
    """Raise when a file or folder under ``folder`` has a name that Spark skips
    (one that starts with ``_`` or ``.``), rather than lose its records.

    Empty files, such as the markers that jobs leave, do not count.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    level = folder.rstrip("/")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    while files.globStatus(path(f"{level}/*")):  # one step per depth of folders
        hidden = [f for f in files.globStatus(path(f"{level}/[_.]*")) if f.isDirectory() or f.getLen()]
        if hidden:
            raise ValueError(f"files with hidden names would be skipped: {[f.getPath().toString() for f in hidden]}")
        level += "/*"


def _file_path() -> Column:
    """The path of a row's file as it is named, without percent escapes."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file_path")


def read_json_records(spark: SparkSession, folder: str, fields: list[str]) -> DataFrame:
    """One row per record with text ``fields`` and the record's ``file_path``."""
    require_visible_files(spark, folder)
    schema = StructType([StructField(f, StringType()) for f in fields])
    df = (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .option("mode", "FAILFAST")
        .json(folder)
    )
    return df.select(*fields, _file_path())


def read_json_columns(spark: SparkSession, folder: str, fields: list[str]) -> DataFrame:
    """Column-oriented files to one row per record index, fields as text."""
    require_visible_files(spark, folder)
    schema = StructType([StructField(f, MapType(StringType(), StringType())) for f in fields])
    df = (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .option("mode", "FAILFAST")
        .json(folder)
        .select(*fields, _file_path())
    )
    index = F.array_distinct(F.concat(*[F.coalesce(F.map_keys(f), F.array().cast("array<string>")) for f in fields]))
    rows = df.select("*", F.explode(index).alias("_i"))
    return rows.select(*[F.try_element_at(F.col(f), F.col("_i")).alias(f) for f in fields], "file_path")
