"""Operators on texts against brute-force versions, on rows made up here."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F
from strata.llm import bpe, decontaminate, html_text, licenses, line_dedup, quality, similarity_join, substring_dedup, token_files, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: copies, near copies, a shared passage, repeated lines,
    nulls, empty texts, repeated rows and one very long text."""
    rng = random.Random(3)
    base = _prose(rng, 120).split()
    shared = _prose(rng, 45)
    texts = [None, "", "  \n\t ", "one two", "one two", " ".join(base), " ".join(base), _prose(rng, 30_000)]
    for i in range(12):
        near = list(base)
        near[(i * 9) % 120] = f"changed{i}"
        texts.append(" ".join(near))
    texts += [f"{_prose(rng, 40)}\n{shared}\n{_prose(rng, 30)}" for _ in range(8)]
    lines = "\n".join(["first line here", "second", "third one"])
    texts += [f"{lines}\n{_prose(rng, 20)}", f"{_prose(rng, 20)}\n{lines}\n{lines}", "a\na\na\na\na", "\n\n\n\n", "x\n\n\n\ny"]
    texts += [_prose(rng, 60) for _ in range(20)]
    return [*enumerate(texts), (None, texts[5]), (5, texts[5]), (30, "another text under a used id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("x")).withColumn("n_words", F.lit(1)).repartition(3).cache()


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_repeated_passages(docs, rows):
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    seen = Counter(tuple(w[i : i + 35]) for _, w in words for i in range(len(w) - 34))
    expected = []
    for i, w in words:
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        expected.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    found = substring_dedup.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "text").collect()
    assert _sorted(found) == _sorted(expected)
    assert substring_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def _shingles(text):
    words = WORD.findall(text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similarity_classes(docs, rows):
    sets = [_shingles(t) for _, t in rows]
    links = {i: {j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}
    expected = []
    for i, (doc_id, _) in enumerate(rows):
        group, new = {i}, {i}
        while new:
            new = set().union(*(links[x] for x in new)) - group
            group |= new
        expected.append((doc_id, min((rows[x][0] for x in group if rows[x][0] is not None), default=None), len(links[i])))
    assert _sorted(similarity_join.similarity_classes(docs).collect()) == _sorted(expected)
    kept = similarity_join.one_of_each_class(docs)
    assert kept.columns == docs.columns
    heads = Counter(c for d, c, n in expected if n)
    assert kept.count() == len(heads) + sum(1 for _, _, n in expected if not n)
    assert similarity_join.similarity_classes(docs.limit(0)).count() == 0


def test_groups_above_a_block_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK", 10)
    monkeypatch.setattr(similarity_join, "SMALL_GROUP", 8)
    base = _prose(random.Random(5), 200).split()
    near = [(i, " ".join([*base[:-1], f"end{i}"])) for i in range(70)]
    found = similarity_join.similarity_classes(spark.createDataFrame(near, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 69)}


def test_benchmark_items(spark, docs, rows):
    items = [(1, " ".join((rows[5][1]).split()[20:50])), (2, _prose(random.Random(9), 20)), (3, "one two"), (4, None), (5, "")]
    expected = set()
    for item, text in items:
        wanted = _shingles(text)
        expected |= {(i, item, 1.0) for i, t in rows if wanted and len(wanted & _shingles(t)) == len(wanted)}
        expected |= {(i, item, len(wanted & _shingles(t)) / len(wanted)) for i, t in rows if wanted and 0.8 <= len(wanted & _shingles(t)) / len(wanted) < 1}
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, round(r.containment, 9)) for r in decontaminate.find_benchmark_items(docs, table).collect()}
    best = {}
    for i, item, share in expected:
        best[i, item] = max(round(share, 9), best.get((i, item), 0))
    assert found == {(*k, v) for k, v in best.items()}
    hit = {(i, t) for i, t in rows if any(_shingles(x) and len(_shingles(x) & _shingles(t)) >= 0.8 * len(_shingles(x)) for _, x in items)}
    rest = decontaminate.without_benchmark_items(docs, table).select("doc_id", "text").collect()
    assert _sorted(rest) == _sorted(x for x in rows if x not in hit)
    assert decontaminate.find_benchmark_items(docs, table.limit(0)).count() == 0


def test_an_opening_that_items_share_brings_no_candidates(spark):
    rng = random.Random(2)
    opening = "please answer the following question now"
    items = [(i, f"{opening} {_prose(rng, 30)}") for i in range(60)] + [(60, "yes no maybe"), (61, f"{opening} or never")]
    texts = [(i, f"{_prose(rng, 50)} {opening} {_prose(rng, 50)} {items[i][1] if i % 10 == 0 else ''}") for i in range(60)]
    docs = spark.createDataFrame([*texts, (60, "yes no maybe"), (61, f"so {opening} or never again")], "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, table).collect()}
    assert found == {(i, i) for i in (0, 10, 20, 30, 40, 50, 60, 61)}


def test_repeated_lines(docs, rows):
    seen, kept = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0, str(r[1]))):
        lines, gone = (text or "").split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if "".join(window).strip():
                gone |= {i, i + 1, i + 2} if window in seen else set()
                seen.add(window)
        kept[doc_id, text] = ("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text, len(gone))
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "removed_lines"]
    # Rows that share an id but not the text are ordered by a hash of the text.
    got = [(r.doc_id, r.text, r.removed_lines) for r in found.collect() if r.doc_id != 30]
    assert _sorted(got) == _sorted((i, *kept[i, t]) for i, t in rows if i != 30)


def test_license_notices(spark):
    texts = ["Licensed under CC BY-NC 4.0 and cc by", "GNU General  Public-License; all RIGHTS\nreserved", "by cc", "", None, "Released under the MIT License.", "Üall rights reserved"]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels) for i in range(7)] == [
        (10, 2, 2, 8, "cc-by"), (7, 2, 1, 4, "gpl,reserved"), (2, 0, None, None, ""), (0, 0, None, None, ""), (0, 0, None, None, ""), (5, 0, None, None, ""), (3, 0, None, None, ""),
    ]
    assert found[0].labels == "cc-by,cc-by-nc" and found[5].labels == "mit" and found[2].score == 0


def test_usual_wordings_of_licenses(spark):
    expected = {
        "Licensed under the MIT License": "mit",
        "released under the terms of the MIT License": "mit",
        "It lay under the table, under the chair and under the bed. Distributed under the terms and conditions of the MIT license.": "mit",
        "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "under the Creative Commons Attribution-ShareAlike 3.0 License": "cc-by,cc-by-sa",
        "Available under CC BY-NC-SA 4.0": "cc-by,cc-by-nc,cc-by-nc-sa",
        "Licensed under CC BY 4.0": "cc-by",
        "available under the Apache 2.0 license or a BSD license": "apache,bsd",
        "Released under the GPL.": "gpl",
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option": "apache,mit",
        "She studied at MIT, under the license of her school": "",
        "released under the usual license": "",
        "Read the MIT license under the old tree": "",
        "The keys lay under the desk and beside them a BSD license plate": "",
        "Permission is hereby granted, free of any charge, to any person who is obtaining a copy": "mit",
        "a copy obtaining person any to charge of free granted hereby is permission": "",
        "obtaining a copy, to any person free of charge; is hereby granted; permission is": "",
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")).collect()
    assert {text: r.labels for text, r in zip(expected, sorted(found))} == expected


def test_measures_of_quality(docs, rows):
    expected = []
    for i, text in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {k for j in range(len(words) - 2) if seen[tuple(words[j : j + 3])] > 1 for k in (j, j + 1, j + 2)}
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), len(words) < 50 or 2 * len(covered) > len(words)))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = quality.judge(docs, None).select("doc_id", *(f"quality.{x}" for x in names)).collect()
    assert _sorted(found) == _sorted(expected)


def test_line_field_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "labels"))
    training = labels.where("doc_id % 2 = 0")
    rows = quality.judge(docs, quality.fit_field(docs, training)).select("doc_id", F.col("quality").alias("q")).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not q.base_failed").collect()
    assert len(rows) > 100
    assert sum(r.q.kept == bool(r.quality) for r in rows) / len(rows) > 0.97


def test_training_lines_are_bounded(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "TRAINING_LINES", 1000)
    monkeypatch.setattr(quality, "train", lambda lines, labels: seen.append((np.diff(lines.first).tolist(), labels.mean())))
    texts = [(i, "\n".join(f"line {j} of {i}" for j in range(n))) for i, n in enumerate([2200, 30])]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    quality.fit_field(docs, spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, quality int"))
    monkeypatch.setattr(quality, "TRAINING_LINES", 10_000)
    quality.fit_field(docs, spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, quality int"))
    assert sorted(seen[0][0]) == [30, 250, 250, 250] and sorted(seen[1][0]) == [30, 200, *[250] * 8]


def test_main_text():
    page = (
        "<html><head><title>no</title><script>var t='</p>';</script></head><body><nav><a>no</a></nav><div class='ad'>no</div>"
        "<article><h1>Title &amp; more</h1><p>A  long\n<b>paragraph</b> with many words in it, and then some more of them.</p><p>Short."
        "<p>Another long paragraph that has no end tag but a good number of words.<div id='comments'><p>no</p></div></article>"
        "<aside>no</aside><footer>&copy; no</footer></body></html>"
    )
    assert html_text.main_text(page).split("\n") == [
        "Title & more", "A long paragraph with many words in it, and then some more of them.", "Short.", "Another long paragraph that has no end tag but a good number of words.",
    ]
    assert html_text.main_text("") == "" and html_text.main_text("plain <b>text") == "plain text" and html_text.main_text("<nav>x</nav>") == ""


LONG = "A long paragraph of the article with many words in it, and then some more of them."
ADVERT = "An advert. " * 30


@pytest.mark.parametrize(
    "body, expected",
    [
        (f"<div class='has-sidebar'><p>{LONG}</p><p>{LONG}</p><div class='sidebar'>no</div></div>", [LONG, LONG]),
        (f"<article class='post comments-open'><p>{LONG}</p></article><div id='comments'><p>{ADVERT}</p></div>", [LONG]),
        (f"<form action='/'><h1>Title</h1><p>{LONG}</p><form class='newsletter'>no</form></form>", ["Title", LONG]),
        (f"<article><header class='entry-header'><h1>Title</h1></header><p>{LONG}</p><form>no</form></article>", ["Title", LONG]),
        (f"<p class='share-a'>{LONG}</p><p class='share-b'>{LONG}</p><p class='share-c'>{LONG}</p>", [LONG] * 3),
        (f"<article><p>Short.</p></article><div class='ad'>{ADVERT}</div>", ["Short."]),
        (f"<article></article><div class='ad'>{ADVERT}</div>", [""]),
    ],
)
def test_names_around_an_article_do_not_hide_it(body, expected):
    assert html_text.main_text(f"<html><body><nav>no</nav>{body}<footer>no</footer></body></html>").split("\n") == expected


@pytest.mark.parametrize(
    "page, lines",
    [
        (f"<html><head><title>no</title><meta charset=utf-8><style>p {{}}</style><body><article><p>{LONG}</p></article></body></html>", 1),
        (f"<head><title>no</title><script>no()</script><article><h1>{LONG}</h1><p>{LONG}</article>", 2),
        (f"<head><title>no</title>{LONG}<p>{LONG}", 2),
        (f"<title>no</title><p>{LONG}<p>{LONG}<p>{LONG}", 3),
        (f"<body><table><thead><tr><th>{LONG}<th>{LONG}<tbody><tr><td>{LONG}<td>{LONG}<tr><td>{LONG}</table>", 5),
        (f"<body><ul><li>{LONG}<li>{LONG}</ul><dl><dt>{LONG}<dd>{LONG}<dt>{LONG}</dl><p>{LONG}", 6),
    ],
)
def test_end_tags_may_be_left_out(page, lines):
    assert html_text.main_text(page) == "\n".join([LONG] * lines)


def test_text_beside_the_longest_part_stays():
    menu = "<div><ul><li><a href='/a'>no</a></li><li><a href='/b'>no</a></li></ul></div>"
    body = f"<div><h1>Title</h1><div class='text'><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><div>The last short part.</div></div>"
    expected = ["Title", LONG, LONG, LONG, "The last short part."]
    assert html_text.main_text(f"<html><body>{menu}{body}{menu}</body></html>").split("\n") == expected
    assert html_text.main_text(f"<html><body>{menu}<div><h2><a href='/'>Title</a></h2></div>{body}</body></html>").split("\n")[-5:] == expected


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"), ("a.org", "/fr", "block")]
    urls = ["http://WWW.Example.net/en/1?x", "https://b.net/en/1", "https://b.net", "ftp://a.org/french", "http://a.org/fr/", "xnet/", None, "http://x.com/a://b.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, url_rules.RULES)).collect()}
    assert found == {
        0: ("www.example.net", "/en/1", "example.net/en/", "allow"), 1: ("b.net", "/en/1", "net/", "block"), 2: ("b.net", "", None, "allow"), 3: ("a.org", "/french", "a.org/fr", "block"),
        4: ("a.org", "/fr/", "a.org/fr", "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("x.com", "/a://b.net/", None, "allow"),
    }


ODD_TEXTS = ["", "a", "  a  b ", " \n\n x\n y", "foo<|endoftext|>bar", "it's I'LL 's", "\u3000 x \x1c y", "🙂 👩‍👩‍👧 x", "ab" * 900 + " " * 50, "12,0.5%%% ###", "tab\t\tx \t y", " \n", "naïve, ﬁne.\nnext"]


def test_encoding_equals_the_library(spark, docs, rows):
    tokenizer = bpe.read_tokenizer()
    library = Tokenizer.from_str(tokenizer)
    both = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, x) for i, x in enumerate(ODD_TEXTS)], "doc_id long, text string"))
    encoded = both.select("text", bpe.encode(spark, F.col("text"), tokenizer).alias("ids"))
    for text, ids, decoded in encoded.withColumn("decoded", bpe.decode(spark, F.col("ids"), tokenizer)).collect():
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, rows, scratch_dir):
    tokenizer = bpe.read_tokenizer()
    library = Tokenizer.from_str(tokenizer)
    index = token_files.write_tokens(docs, f"file://{scratch_dir}/tokens", tokenizer)
    found = sorted(token_files.read_checksums(index, f"file://{scratch_dir}/tokens").collect(), key=lambda r: r.start)
    wanted = {(i, t): np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in rows}
    assert _sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == _sorted((i, len(wanted[i, t]), zlib.crc32(wanted[i, t].tobytes())) for i, t in rows)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))


@pytest.mark.parametrize("high", [1, 2, 50_000, 2**32 - 1])
def test_blocks_round_trip(tmp_path, high):
    import pyarrow as pa

    ids = np.random.default_rng(1).integers(0, high, 5_000, dtype=np.uint64).astype(np.uint32)
    ids[::700] = 2**32 - 1
    blocks = token_files.pack_blocks(ids)
    starts = np.cumsum([0, *map(len, blocks[:-1])])
    (tmp_path / "x").write_bytes(b"".join(blocks) + starts.astype("<u8").tobytes() + np.array([len(ids), len(blocks)], "<u8").tobytes() + token_files.MAGIC)
    with pa.OSFile(str(tmp_path / "x")) as file:
        stored = token_files.TokenFile(file)
        assert stored.length == len(ids)
        assert (stored.read(0, 5_000) == ids).all() and (stored.read(1_500, 901) == ids[1_500:2_401]).all()
