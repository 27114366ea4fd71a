"""Block and allow URLs by host and path.

A URL is expanded into every pair of a host suffix and a path prefix that a rule
could name.  Rules and expressions meet on the first digits of their SHA-256
digests; whole digests confirm the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits that expressions and rules are joined on.
PREFIX = 8
RULES = "host string, path string, verdict string"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path without query or fragment; both
    empty for a null or a URL without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` (host and path, else
    null) and the ``verdict`` for each row of ``pages``.

    A rule (``host``, ``path``, ``verdict``) fits its host and all subdomains where
    the URL's path starts with the rule's.  The longest fitting rule decides;
    among equally long ones the longer host, then ``block``.  Without a rule the
    verdict is ``default``.  Repeated rows and null ids stay, further columns are
    ignored, and either table may be empty.
    """
    # Rules name few lengths of paths, at most as many as the longest has characters.
    lengths = sorted(r[0] for r in rules.select(F.length(F.coalesce("path", F.lit("")))).distinct().collect())
    listed = rules.select(
        F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"), F.length("host").alias("host_length"), F.col("verdict").alias("ruled")
    ).where("rule is not null")
    listed = listed.withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.substring("digest", 1, PREFIX))

    host, path = host_and_path(F.col("url"))
    own = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    own = own.select("page_id", host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("row"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array_distinct(F.array(F.lit(""), *(F.substring("path", 1, n) for n in lengths)))
    asked = own.withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
    asked = asked.withColumn("expression", F.sha2(F.concat("suffix", "prefix"), 256)).withColumn("short", F.substring("expression", 1, PREFIX))
    met = asked.join(listed, "short", "left").withColumn("fits", F.coalesce(F.col("expression") == F.col("digest"), F.lit(False)))
    rank = F.struct(F.length("rule"), "host_length", (F.col("ruled") == "block").alias("blocks"), "rule", "ruled")
    best = met.groupBy("row", "page_id", "host", "path").agg(F.max(F.when(F.col("fits"), rank)).alias("best"))
    return best.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.ruled", F.lit(default)).alias("verdict"))
