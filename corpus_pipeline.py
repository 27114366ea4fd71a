"""From raw documents to token ids, stage by stage.

Each stage takes the documents that the one before it left and returns a
DataFrame, which is written as Parquet and read again for the next.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontaminate, line_dedup, quality, similarity_join
from strata.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that read as prose."""
    field = quality.fit_field(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.judge(docs, field).where("quality.kept").select(docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove repeated runs of lines, and documents of which nothing is left."""
    cut = line_dedup.remove_repeated_lines(docs).where("removed_lines = 0 or trim(text) <> ''")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    return similarity_join.one_of_each_class(docs)


def benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    ids = docs.select("doc_id", "lang", "source", bpe.encode(spark, F.col("text"), bpe.read_tokenizer()).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", quality_rules),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark items", benchmark_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
