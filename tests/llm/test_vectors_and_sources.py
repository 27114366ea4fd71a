"""Vector codes, vector links and the audit of sources against brute-force versions,
on rows made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F
from strata.llm import source_divergence, vector_codes, vector_dedup

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors():
    """Random vectors with copies, near copies, ties and unusable ones."""
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=16), int(i) % 3) for i in range(150)]
    rows += [(200 + i, rows[i % 5][1], i % 5 % 3) for i in range(20)]
    rows += [(300 + i, rows[7][1] + rng.normal(size=16) * 0.08, 1) for i in range(40)]
    rows += [(400, rows[7][1] * 1000, 1), (401, rows[7][1], 2), (402, rows[7][1], None), (403, np.zeros(16), 1), (404, np.zeros(16), 1), (7, rows[7][1], 1)]
    rows = [(i, v.tolist(), label) for i, v, label in rows]
    bad = [None, [None, *rows[0][1][1:]], [NAN, *rows[0][1][1:]], [*rows[0][1][1:], INF]]
    return rows + [(500 + i, v, 1) for i, v in enumerate(bad)]


@pytest.fixture(scope="module")
def vector_table(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    return table.withColumn("node", F.lit("x")).withColumn("code", F.lit(1)).repartition(5).cache()


def _usable(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v)


@pytest.mark.parametrize("rounds", [0, 1, 4])
def test_codes_equal_a_full_search(vector_table, vectors, rounds):
    rows = sorted((r for r in vectors if _usable(r[1])), key=lambda r: (r[0], r[1]))
    steps = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64).reshape(len(rows), 4, 4)
    entries = steps[:20].transpose(1, 0, 2).copy()
    for at in range(rounds + 1):
        distance = ((steps[:, :, None] - entries[None]) ** 2).sum(axis=3)
        code = distance.argmin(axis=2)
        for part, entry in np.ndindex(4, 20) if at < rounds else []:
            own = steps[code[:, part] == entry, part]
            if len(own):
                entries[part, entry] = own.sum(axis=0) // len(own)
    got, books = vector_codes.compress_vectors(vector_table, parts=4, entries=20, rounds=rounds)
    expected = Counter((r[0], r[2], bytes(c.tolist()), int(d)) for r, c, d in zip(rows, code, distance.min(axis=2).sum(axis=1)))
    assert Counter((r.vec_id, r.label, bytes(r.code), r.error) for r in got.collect()) == expected
    assert (books.entries == entries).all()


def test_codes_of_few_vectors(spark, vector_table):
    assert vector_codes.compress_vectors(vector_table.limit(0))[0].count() == 0
    table = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [3.0], 1), (3, [], 1), (None, [1.0, 2.0], 1)], "vec_id long, embedding array<double>, label int")
    codes, books = vector_codes.compress_vectors(table, parts=2)
    assert sorted((r.vec_id or 0, bytes(r.code), r.error) for r in codes.collect()) == [(0, b"\0\0", 0), (1, b"\0\0", 0)]
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(table, parts=3)


@pytest.mark.parametrize("block", [1000, 8])
def test_links_equal_all_pairs(vector_table, vectors, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    usable = [i for i, (_, v, label) in enumerate(vectors) if _usable(v) and any(v) and label is not None]
    links = {i: set() for i in range(len(vectors))}
    for i in usable:
        a = np.array(vectors[i][1])
        for j in usable:
            b = np.array(vectors[j][1])
            if i != j and vectors[i][2] == vectors[j][2] and a @ b >= 0.93 * np.linalg.norm(a) * np.linalg.norm(b):
                links[i].add(j)
    expected = Counter()
    for i, (vec_id, _, _) in enumerate(vectors):
        group, new = {i}, {i}
        while new:
            new = set().union(*(links[x] for x in new)) - group
            group |= new
        least = min(vectors[x][0] for x in group)
        expected[vec_id, len(links[i]), least, least == vec_id] += 1
    assert max(n for _, n, _, _ in expected) > 30
    assert Counter(map(tuple, vector_dedup.vector_links(vector_table).collect())) == expected


def test_links_of_odd_tables(spark, vector_table):
    assert vector_dedup.vector_links(vector_table.limit(0)).count() == 0
    rows = [(1, [1.0], 1), (2, [5.0], 1), (3, [-1.0], 1), (4, [1.0, 0.0], 1), (5, [1.0, 0.1], 1), (6, [1e300, 1e299], 1), (7, None, 1)]
    found = vector_dedup.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 2, 4), (5, 2, 4), (6, 2, 4), (7, 0, 7)]


def _audit(rows, min_docs, top):
    lower = str.maketrans({chr(x): chr(x + 32) for x in range(65, 91)})
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        terms = re.findall("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+", (text or "").translate(lower))
        group = (lang or "", source or "")
        groups.add(group)
        docs[group[0]].update(set(terms))
        counts[group].update(terms)
        counts[group[0]].update(terms)
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(key):
            total = sum(counts[key][t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[key][t] + 1) // total for t in kept}

        apart = lambda p, q: (p - q) ** 2 // q
        own, all_of = shares((lang, source)), shares(lang)
        values = {"pair": [], "term": [(-apart(own[t], all_of[t]), t.encode()) for t in kept if counts[lang, source][t] and own[t] > all_of[t]]}
        for other in (s for x, s in groups if x == lang and s != source):
            theirs = shares((lang, other))
            values["pair"].append((-sum(apart(own[t], theirs[t]) for t in kept), other.encode()))
        for part, found in values.items():
            for rank, (value, item) in enumerate(sorted(found)[: top if part == "term" else None], 1):
                yield lang, source, part, item.decode(), -value, rank


def test_sources_equal_brute_force(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcDÉé", k=rng.randint(1, 3)))
    rows = [(" ".join(word() + rng.choice(["", ",", "-x", "7"]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None]), rng.choice("abcd")) for _ in range(80)]
    rows += [rows[0]] * 5 + [(None, "en", "none"), ("", "en", None), ("only here", "it", "a"), (None, "it", "b"), ("w " * 50_000, "en", "a")]
    table = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("terms", F.lit(1)).withColumn("place", F.lit(1)).repartition(4)
    got = source_divergence.source_divergence(table, top_terms=9)
    assert Counter(map(tuple, got.collect())) == Counter(_audit(rows, 3, 9))
    assert source_divergence.source_divergence(table.limit(0)).count() == 0
