"""URL rules and line labels against versions that try every choice, and the whole
pipeline, on rows made up here."""

import itertools
import random

import numpy as np

import corpus_pipeline
from strata.llm import quality, url_rules


def _judged(url, rules):
    """The verdict of the longest rule that fits, found by trying each one."""
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("#")[0].split("?")[0]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[4]) if fits else (host, path, None, "allow")


def test_url_rules_against_trying_each_rule(spark):
    rng = random.Random(5)
    names, parts = ["a", "b", "net", "org", "ab"], ["", "/", "/a", "/a/", "/a/b", "/ab"]
    host = lambda: ".".join(rng.choices(names, k=rng.randint(1, 4)))
    rules = list({(host(), rng.choice(parts)): None for _ in range(60)})
    rules = [(*r, rng.choice(["allow", "block"])) for r in rules]
    urls = [f"http://{host().upper() if rng.random() < 0.2 else host()}{rng.choice(parts)}{rng.choice(['', '?a/b', '#/a', '/a/b/c'])}" for _ in range(600)]
    urls += [None, "", "a.net/a", "://", "http://", "http:///a", urls[0], "http://net/" + "a/" * 5_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, url_rules.RULES)).collect()}
    assert found == {i: _judged(url, rules) for i, url in enumerate(urls)}


def test_url_rules_on_empty_tables(spark):
    pages, rules = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string"), spark.createDataFrame([], url_rules.RULES)
    assert [tuple(r) for r in url_rules.judge_urls(pages, rules).collect()] == [(1, "a.net", "/", None, "allow")]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_line_labels_have_the_best_score_of_all():
    rng = np.random.default_rng(7)
    sizes = np.array([0, 1, 2, 7, 0, 5, 5, 3, 0])
    first = np.concatenate([[0], np.cumsum(sizes)])
    lines = quality.Lines(first, np.ones(first[-1], np.int64), rng.normal(size=(first[-1], 3)))
    for _ in range(20):
        field = quality.Field(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)) * 2, rng.normal(size=3), rng.uniform(0.5, 2, 3))
        score = (lines.features - field.mean) / field.spread @ field.features

        def total(labels, start):
            return sum(score[start + i, x] for i, x in enumerate(labels)) + sum(field.change[x, y] for x, y in zip(labels, labels[1:]))

        best = [x for start, n in zip(first, sizes) for x in max(itertools.product((0, 1), repeat=int(n)), key=lambda labels: total(labels, start))]
        assert quality._decode(lines, field).tolist() == best


def test_pipeline(spark, scratch_dir):
    """Invented documents: one too short, two near copies, one with a benchmark item, and lines that two share."""
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))
    copied, item, shared = prose(150), prose(30), "\n".join(prose(8) for _ in range(3))
    texts = {1: prose(100), 2: prose(10), 3: copied, 4: f"{copied} end", 5: f"{prose(80)} {item} {prose(80)}", 6: f"{prose(90)}\n{shared}", 7: f"{prose(90)}\n{shared}", 8: None}
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts.items()], schema)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    left = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(left) == [1, 3, 6, 7]
    assert left[7] < left[6] and min(left.values()) > 90
