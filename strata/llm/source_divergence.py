"""How much the sources of each language differ in their use of words.

A ``CountVectorizer`` for each language finds the terms that enough of its documents
have, whatever their number, and turns every document into an exact sparse vector of
counts.  Vectors are summed within each source.  Two sources are then compared by
the terms that both have: what a term adds that only one of them has, or neither,
depends on the sources' totals alone and is worked out from how often each count
occurs.

A term's share of a source is an integer in billionths, smoothed by one occurrence
of every term, and two shares p and q differ by the whole part of (p - q)^2 / q.

The vocabulary of one language at a time passes through Spark's driver and is sent
to the executors.  It holds only terms of ``min_docs`` documents or more, and grows
much more slowly than the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import materialize, run_folder

#: For each byte of a text: letters in lower case, bytes beyond ASCII, and a space for all others.
PLAIN = bytes(ord(chr(x).lower()) if chr(x).isalpha() else 32 for x in range(128)) + bytes(range(128, 256))
ALL_TERMS = 2**31 - 1


def _share(count: str, total: str, terms: str) -> Column:
    """A count's smoothed share in billionths, from 1 up."""
    parts, of = (F.col(count) + 1) * 31_250, F.greatest(F.col(total) + F.col(terms), F.lit(1))
    # A billion is 31,250 times 32,000: in two steps, no product leaves 64 bits.
    return 1 + _div(parts, of) * 32_000 + _div(parts % of * 32_000, of)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _apart(p: Column | str, q: Column | str) -> Column:
    p, q = (F.col(x) if isinstance(x, str) else x for x in (p, q))
    return _div((p - q) * (p - q), q)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's terms in order."""
    for batch in batches:
        texts = batch.column(1)
        valid, offsets, letters = texts.buffers()
        plain = pa.py_buffer((letters.to_pybytes() if letters else b"").translate(PLAIN))
        texts = pa.Array.from_buffers(texts.type, len(texts), [valid, offsets, plain], offset=texts.offset)
        yield pa.RecordBatch.from_arrays([batch.column(0), pc.ascii_split_whitespace(texts)], ["source", "terms"])


def _term_counts(spark: SparkSession, texts: DataFrame, lang: str, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """The kept terms of one language (``lang``, ``place``, ``term``), and how often
    each of its sources has them (``lang``, ``source``, ``place``, ``count``)."""
    docs = texts.where(F.col("lang") == lang).select("source", "text").mapInArrow(_terms, "source string, terms array<string>")
    # An empty vocabulary is an error, so the empty term, which no text has, is always in it.
    filled = docs.select("terms").union(spark.range(0, min_docs, 1, 1).select(F.array(F.lit(""))))
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_docs, vocabSize=ALL_TERMS).fit(filled)
    stored = run_folder(spark, "vocabulary")
    model.save(stored)
    terms = spark.read.parquet(f"{stored}/data").select(F.lit(lang).alias("lang"), F.posexplode("vocabulary").alias("place", "term"))
    blank = terms.where("term = ''").first().place
    pairs = F.unwrap_udt("vector")
    found = model.transform(docs).select("source", F.explode(F.arrays_zip(pairs["indices"].alias("place"), pairs["values"].alias("count"))).alias("x"))
    sums = found.where(F.col("x.place") != blank).groupBy("source", F.col("x.place").alias("place")).agg(F.sum("x.count").cast("long").alias("count"))
    return terms.where("term <> ''"), materialize(sums.select(F.lit(lang).alias("lang"), "source", "place", "count"), "term-counts")


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Each group against every other source of its language, over all kept terms."""
    second = lambda df, *same: df.select(*same, *(F.col(c).alias(f"{c}_b") for c in df.columns if c not in same))
    both = groups.join(second(groups, "lang"), "lang").where("source <> source_b")
    neither = both.select("lang", "source", "source_b", ((F.col("terms") - F.col("used") - F.col("used_b")) * _apart("p0", "p0_b")).alias("value"))

    # How often each share occurs in a source, against the share of terms that the other one lacks.
    often = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    single = often.join(second(groups, "lang").select("lang", "source_b", "p0_b"), "lang").where("source <> source_b")
    mine = single.select("lang", "source", "source_b", (F.col("n") * _apart("p", "p0_b")).alias("value"))
    theirs = single.select("lang", "source_b", "source", (F.col("n") * _apart("p0_b", "p")).alias("value"))

    # Terms that both have were counted above as if each source lacked the other's.
    own = shares.select("lang", "place", "source", "p", "p0")
    shared = own.join(second(own, "lang", "place"), ["lang", "place"]).where("source < source_b")
    more = lambda p, q, p0, q0: F.sum(_apart(p, q) - _apart(p, q0) - _apart(p0, q) + _apart(p0, q0))
    shared = shared.groupBy("lang", "source", "source_b").agg(more("p", "p_b", "p0", "p0_b").alias("x"), more("p_b", "p", "p0_b", "p0").alias("y"))
    shared = materialize(shared, "shared-terms")
    every = [neither, mine, theirs, shared.select("lang", "source", "source_b", "x"), shared.select("lang", "source_b", "source", "y")]
    return reduce(DataFrame.union, every).groupBy("lang", "source", F.col("source_b").alias("item")).agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, min_docs: int = 3, top_terms: int = 200, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """How far each source of ``docs`` is from the others of its language, and by which terms.

    ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  In part 'pair', items
    are all other sources of the language and values are summed over all terms that
    ``min_docs`` of the language's documents have.  In part 'term', items are the
    ``top_terms`` terms that the source has more often than its language as a whole.
    Ranks count from the greatest value, equal ones in the order of the items.

    Terms are runs of letters and characters beyond ASCII; only A to Z are
    lower-cased.  Null texts, languages and sources are read as ''.  A source without
    terms takes part in pairs; a language without kept terms gives pairs of value 0.
    Rows may repeat and count each time, texts may have any length, and further
    columns are ignored.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    known = materialize(texts.select("lang", "source").distinct(), "sources")
    langs = [r.lang for r in known.select("lang").distinct().collect()]  # as many as there are languages
    empty = spark.createDataFrame([], "lang string, place int, term string"), spark.createDataFrame([], "lang string, source string, place int, count long")
    terms, counts = (reduce(DataFrame.union, parts) for parts in zip(empty, *(_term_counts(spark, texts, x, min_docs) for x in langs)))

    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("used"))
    groups = known.join(totals, ["lang", "source"], "left").join(terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").na.fill(0)
    groups = groups.withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang"))).withColumn("none", F.lit(0))
    groups = materialize(groups.withColumn("p0", _share("none", "total", "terms")).drop("none"), "sources")

    counts = counts.withColumn("lang_count", F.sum("count").over(Window.partitionBy("lang", "place")))  # one row for each source
    p, q = _share("count", "total", "terms").alias("p"), _share("lang_count", "lang_total", "terms").alias("q")
    shares = materialize(counts.join(groups, ["lang", "source"]).select("lang", "source", "place", "p0", p, q), "term-shares")

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    typical = shares.where("p > q").withColumn("value", _apart("p", "q")).withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top_terms)
    typical = typical.join(terms, ["lang", "place"]).withColumnRenamed("term", "item")
    ranked = [
        rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best.orderBy(F.desc("value"), "item")).alias("rank"))
        for part, rows in (("pair", _pairs(groups, shares)), ("term", typical))
    ]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top_terms))
