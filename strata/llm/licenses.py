"""Find license notices in texts.

Every two consecutive words of a text are hashed and joined with the word pairs
of known notices.  Each hit votes for a diagonal, the place where the notice
would begin; a notice that is there word for word has all its votes on one.
For longer notices, neighbouring diagonals are merged, so that one with words added
or left out is found too.  Such a span is then verified: only the pairs that stand
in the notice's own order count, and enough of them must be there.  All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that count wherever their words stand consecutively.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
#: Notices that may differ by a few words.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "provided that the following conditions are met redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("cc0", "cc0 1 0 universal public domain dedication"),
    ("gpl", "this work is licensed under the gnu general public license version"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
]
#: Names of licenses that count right after one of UNDER.
NAMES = [
    ("apache", "apache license"),
    ("apache", "apache 2 0"),
    ("apache", "apache software license"),
    ("bsd", "bsd license"),
    *(("bsd", f"{kind} bsd license") for kind in ("simplified", "modified", "revised", "new")),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("cc-by", "creative commons attribution"),
    *(
        (f"cc-by-{label}", f"{start} {name}")
        for label, start, names in [
            ("nc", "creative commons attribution", ["noncommercial", "non commercial"]),
            ("nc-nd", "creative commons attribution", ["noncommercial noderivatives", "noncommercial noderivs", "non commercial no derivatives", "non commercial no derivs"]),
            ("nc-sa", "creative commons attribution", ["noncommercial sharealike", "noncommercial share alike", "non commercial share alike"]),
            ("nd", "creative commons attribution", ["noderivatives", "noderivs", "no derivatives", "no derivs"]),
            ("sa", "creative commons attribution", ["sharealike", "share alike"]),
            *((x, "cc by", [x.replace("-", " ")]) for x in ("nc", "nc-nd", "nc-sa", "nd", "sa")),
        ]
        for name in names
    ),
    ("cc0", "cc0 1 0"),
    ("cc0", "creative commons zero"),
    ("gpl", "gnu gpl"),
    ("gpl", "gpl license"),
    ("lgpl", "gnu lgpl"),
    ("lgpl", "lesser general public license"),
    ("lgpl", "lgpl license"),
    ("mit", "mit license"),
    ("mpl", "mozilla public license"),
]
UNDER = [
    *("under", "under the", "under a", "under an", "under either", "under either of", "under either the"),
    *("terms of the", "terms of a", "terms of either the", "conditions of the"),
    *("license or", "license or a", "license or the", "license and the", "0 or", "0 or the"),
]
#: Short names, which count word for word only.
SHORT = [
    *((label, f"under the {name}") for label, name in [("gpl", "gpl"), ("gpl", "gplv2"), ("gpl", "gplv3"), ("lgpl", "lgpl"), ("mpl", "mpl")]),
    *((label, f"{verb} under {name}") for verb in ("licensed", "released", "distributed", "available") for label, name in [("mit", "mit"), ("bsd", "bsd"), ("cc0", "cc0"), ("gpl", "gpl")]),
]
#: Share of the word pairs of one of NOTICES that must be there.
COVERED = 0.8
#: Votes on diagonals up to this far apart count together.
NEAR = 8
#: Pairs of words that stand in any text and so tell nothing.
COMMON = ["of the", "in the", "to the", "and the", "for the", "with the"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def _pairs(words: Column) -> Column:
    """A row for each word with the next; the last row is the end mark, an empty
    word, so a text without words has a row too."""
    ended = F.concat(words, F.array(F.lit("")))
    return F.posexplode(F.arrays_zip(ended.alias("a"), F.slice(ended, 2, F.size(ended)).alias("b"))).alias("at", "pair")


def _templates(spark: SparkSession) -> DataFrame:
    # Label, text, whether it is a phrase and the share of pairs needed.
    listed = [
        *((label, text, True, 1.0) for label, text in PHRASES),
        *((label, text, False, COVERED) for label, text in NOTICES),
        *((label, f"{under} {name}", False, 1.0) for label, name in NAMES for under in UNDER),
        *((label, text, False, 1.0) for label, text in SHORT),
        ("", "", False, 1.0),  # the end mark, as template -1
    ]
    rows = spark.createDataFrame([(i if x[1] else -1, *x) for i, x in enumerate(listed)], "template int, label string, text string, base boolean, needed double")
    pairs = rows.select("template", "label", "base", "needed", _pairs(words(F.col("text"))))
    telling = ~F.concat_ws(" ", "pair.a", "pair.b").isin(COMMON) & ((F.col("pair.b") != "") | (F.col("template") == -1))
    size = F.count("*").over(Window.partitionBy("template")).cast("int")
    return pairs.where(telling).select("template", "label", "base", "needed", size.alias("pairs"), F.col("at").alias("place"), F.xxhash64("pair.a", "pair.b").alias("hash"))


def _in_order(spans: Column) -> Column:
    """The most pairs of a notice that stand in its own order, from the places found
    on each diagonal of a span."""
    hit = lambda start: lambda place: F.struct((start + place).alias("at"), (-place).alias("back"), place.alias("place"))
    hits = F.array_sort(F.flatten(F.transform(spans, lambda x: F.transform(x["places"], hit(x["start"])))))
    # For each place, the longest run in order that ends there.
    before = lambda longest, place: F.coalesce(F.array_max(F.slice(longest, F.lit(1), place)), F.lit(0))
    longer = lambda longest, x: F.transform(longest, lambda n, i: F.when(i == x["place"], F.greatest(n, before(longest, x["place"]) + 1)).otherwise(n))
    places = F.array_max(F.transform(hits, lambda x: x["place"])) + 1
    return F.array_max(F.aggregate(hits, F.array_repeat(F.lit(0), places), longer))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_words``; ``n_base``, the places
    where a phrase of PHRASES stands, with the first words of the first and last
    as ``first_word`` and ``last_word``; ``base_labels`` and ``labels``, the latter
    with those of all notices, each sorted and joined by commas; and ``score``, the
    largest share of a notice or phrase that was found.

    A null or empty text has no words, no labels and a score of 0.  Repeated
    rows and null ids stay; further columns are ignored.
    """
    own = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), words(F.col(text_col)).alias("words"))
    pairs = own.select("doc_id", "row", _pairs(F.col("words"))).select("doc_id", "row", "at", F.xxhash64("pair.a", "pair.b").alias("hash"))
    # The templates are the lists above.
    hits = pairs.join(F.broadcast(_templates(docs.sparkSession)), "hash")

    start = (F.col("at") - F.col("place")).alias("start")
    votes = hits.groupBy("row", "doc_id", "template", "label", "base", "needed", "pairs", start).agg(F.collect_set("place").alias("places"))
    whole = votes.where("needed = 1").withColumn("found", F.size("places"))
    near = Window.partitionBy("row", "template").orderBy("start").rangeBetween(-NEAR, 0)
    merged = votes.where("needed < 1").withColumn("spans", F.collect_list(F.struct("start", "places")).over(near))
    enough = F.aggregate("spans", F.lit(0), lambda n, x: n + F.size(x["places"])) >= F.col("needed") * F.col("pairs")
    merged = merged.where(enough).withColumn("found", _in_order(F.col("spans"))).drop("spans")
    found = whole.unionByName(merged).withColumn("share", F.col("found") / F.col("pairs"))
    share, sure = F.col("share"), F.col("share") >= F.col("needed")
    end, base = F.col("template") == -1, sure & F.col("base")
    join = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    return found.groupBy("row", "doc_id").agg(
        F.max(F.when(end, F.col("start"))).cast("long").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        join(base).alias("base_labels"),
        join(sure & ~end).alias("labels"),
        F.coalesce(F.max(F.when(sure & ~end, share)), F.lit(0.0)).alias("score"),
    ).drop("row")
