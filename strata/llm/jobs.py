"""Jobs that prepare a folder's ``documents`` and ``pages`` for training.

Each takes a session and the folder of the tables, and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontaminate, html_text, licenses, line_dedup, quality, similarity_join, source_divergence, substring_dedup, token_files, url_rules, vector_codes, vector_dedup
from strata.session import run_folder

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies and its number of links."""
    return similarity_join.similarity_classes(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Surface measures of each document and whether to keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    field = quality.fit_field(docs, _table(spark, folder, "labels"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"]
    return quality.judge(docs, field).select("doc_id", *(f"quality.{x}" for x in names))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in each document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    tokenizer = bpe.read_tokenizer()
    encoded = _table(spark, folder, "documents").select("doc_id", bpe.encode(spark, F.col("text"), tokenizer).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode(spark, F.col("ids"), tokenizer).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that repeat in runs of three."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontaminate.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files and check them by reading back."""
    target = run_folder(spark, "tokens")
    index = token_files.write_tokens(_table(spark, folder, "documents"), target, bpe.read_tokenizer())
    return token_files.read_checksums(index, target)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules block."""
    rules = spark.createDataFrame(URL_RULES, url_rules.RULES)
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without passages of 35 words or more that occur elsewhere."""
    cut = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code and its error, with the total error of its label."""
    codes, books = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other, and by which terms."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings of the same label are near copies, and which to keep."""
    return vector_dedup.vector_links(_table(spark, folder, "embeddings"))
