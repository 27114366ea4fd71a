"""Judge documents by labelling their lines as content or boilerplate.

A linear-chain conditional random field scores each line's surface features
together with the change from the line before; Viterbi decoding picks the best
sequence of labels.  A document is kept if enough of its words are in content
lines.  The field is trained on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, mix, ngrams, slices, span_hashes, words_of

SYMBOLS = "#*$%&|<>"
#: Labelled documents that the field is trained on, at most.
TRAINING_DOCUMENTS = 2000
#: Lines that it is trained on, at most: 80 bytes each on the driver.  Only training is bounded.
TRAINING_LINES = 1_000_000
#: Longer documents are trained on in runs of so many lines.
RUN_LINES = 250
#: Share of the words that must be in content lines.
CONTENT_SHARE = 0.5

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double"


def _table(characters: str) -> np.ndarray:
    found = np.zeros(256, np.int64)
    found[list(characters.encode())] = 1
    return found


_COUNTED = {
    "points": (np.arange(256) & 0xC0 != 0x80).astype(np.int64),
    "symbols": _table(SYMBOLS),
    "capitals": _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digits": _table("0123456789"),
    "marks": _table("!?;:_=+/\\^~@{}[]()"),
}


class Field(NamedTuple):
    """Weights of features for [boilerplate, content], of label changes
    (from, to), and each feature's mean and spread in the sample."""

    features: np.ndarray
    change: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


class Lines(NamedTuple):
    """Lines with a word: for text ``i`` lines ``first[i]:first[i + 1]``."""

    first: np.ndarray
    n_words: np.ndarray
    features: np.ndarray


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which values are found twice or more."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _measure(words: Words) -> tuple[dict[str, np.ndarray], Lines]:
    n, text = len(words.first) - 1, words.text
    per_text = lambda values, of: np.bincount(of, values, n).astype(np.int64)
    salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))

    at, triples = ngrams(words, 3)
    twice = at[_repeated(triples ^ salt[text[at]])]
    covered = np.zeros(len(text), bool)
    for i in range(3):
        covered[twice + i] = True

    breaks = np.flatnonzero(words.data == 0x0A)
    starts = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    line = np.searchsorted(starts, words.start, "right") - 1
    opens = np.flatnonzero(np.diff(line, prepend=-1))
    low = starts[line[opens]]
    stop = np.append(starts, len(words.data))
    ends = stop[line[opens] + 1]
    ends = ends - ((ends > low) & np.isin(ends - 1, breaks))
    of = text[opens]
    hashes = span_hashes(words.data, low, ends) ^ salt[of] if len(low) else np.zeros(0, np.uint64)
    _, once = np.unique(hashes, return_index=True)
    again = np.ones(len(hashes), bool)
    again[once] = False

    sums = {k: np.concatenate([[0], np.cumsum(v[words.data])]) for k, v in _COUNTED.items()}
    count = np.diff(np.append(opens, len(text)))
    within = lambda name: sums[name][ends] - sums[name][low]
    by_line = lambda values: np.add.reduceat(values.astype(np.int64), opens) if len(opens) else np.zeros(0, np.int64)
    same = np.zeros(len(text), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (line[1:] == line[:-1])
    points = np.maximum(within("points"), 1)
    features = np.stack(
        [
            np.ones(len(opens)),
            np.log1p(count),
            np.log1p(points / np.maximum(count, 1)),
            *(np.sqrt(within(x) / points) for x in ("symbols", "capitals", "digits", "marks")),
            by_line(same) / np.maximum(count, 1),
            by_line(covered) / np.maximum(count, 1),
            again.astype(float),
        ],
        axis=1,
    )
    in_words = sums["points"][words.end] - sums["points"][words.start]
    measures = {
        "n_words": np.diff(words.first),
        "word_chars": per_text(in_words, text),
        "n_symbols": sums["symbols"][words.offsets[1:]] - sums["symbols"][words.offsets[:-1]],
        "n_dup_lines": per_text(again, of),
        "n_repeat_words": per_text(covered, text),
    }
    return measures, Lines(np.searchsorted(of, np.arange(n + 1)), count, features)


def _steps(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each place in a text: the texts that have a line there, and the lines."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    for t in range(int(size.max(initial=0))):
        order = order[: np.searchsorted(-size[order], -t, "left")]
        yield order, first[order] + t


def _decode(lines: Lines, field: Field) -> np.ndarray:
    """The best label of each line (Viterbi)."""
    score = ((lines.features - field.mean) / field.spread) @ field.features
    back, steps = np.zeros((len(score), 2), np.int64), list(_steps(lines.first))
    for (_, before), (_, now) in zip(steps, steps[1:]):
        ways = score[before[: len(now)], :, None] + field.change
        back[now] = ways.argmax(axis=1)
        score[now] += ways.max(axis=1)
    label, last = np.zeros(len(score), np.int64), lines.first[1:] - 1
    for text, now in reversed(steps):
        ending = last[text] == now
        label[now] = np.where(ending, score[now].argmax(axis=1), label[now])
        label[now[now > lines.first[text]] - 1] = back[now, label[now]][now > lines.first[text]]
    return label


def train(lines: Lines, labels: np.ndarray, rounds: int = 80) -> Field:
    """Maximum likelihood with a small penalty, by adaptive gradient steps.
    ``labels`` holds 0 (boilerplate) or 1 (content) for each line."""
    mean, spread = lines.features.mean(axis=0), lines.features.std(axis=0) + 1e-3
    mean[0], spread[0] = 0, 1
    x, n, steps = (lines.features - mean) / spread, len(labels), list(_steps(lines.first))
    target = np.eye(2)[labels]
    weights, change = np.zeros((x.shape[1], 2)), np.zeros((2, 2))
    moments = [np.zeros_like(weights), np.zeros_like(change)]
    follows = np.ones(n, bool)
    follows[lines.first[:-1][np.diff(lines.first) > 0]] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[np.flatnonzero(follows) - 1], labels[follows]), 1)
    for _ in range(rounds):
        score, kernel = x @ weights, np.exp(change - change.max())
        local = np.exp(score - score.max(axis=1, keepdims=True))
        ahead, behind = local / local.sum(axis=1, keepdims=True), np.ones((n, 2))
        for (_, before), (_, now) in zip(steps, steps[1:]):
            reached = (ahead[before[: len(now)]] @ kernel) * local[now]
            ahead[now] = reached / reached.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for (_, before), (_, now) in reversed(list(zip(steps, steps[1:]))):
            coming = local[now] * behind[now]
            pair = ahead[before[: len(now)], :, None] * kernel * coming[:, None, :]
            expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            reached = coming @ kernel.T
            behind[before[: len(now)]] = reached / reached.sum(axis=1, keepdims=True)
        each = ahead * behind
        each /= each.sum(axis=1, keepdims=True)
        for value, slope, moment in ((weights, x.T @ (target - each) / n - 1e-4 * weights, moments[0]), (change, (seen - expected) / n - 1e-4 * change, moments[1])):
            moment += slope**2
            value += 0.5 * slope / np.sqrt(moment + 1e-12)
    return Field(weights, change, mean, spread)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch.column(0)):
            _, lines = _measure(words_of(batch.column(0).slice(low, high - low)))
            good = batch.column(1).slice(low, high - low).to_pylist()
            parts = np.split(lines.features, lines.first[1:-1])
            runs = [(y, i // RUN_LINES, x[i : i + RUN_LINES].tobytes()) for y, x in zip(good, parts) for i in range(0, len(x), RUN_LINES)]
            columns = zip([pa.int32(), pa.int32(), pa.binary()], zip(*runs) if runs else [[], [], []])
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for kind, x in columns], ["good", "run", "lines"])


def fit_field(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Field | None:
    """Train on at most ``limit`` documents with a label (``doc_id``, ``quality``: 1
    good, 0 bad), taken in the order of their ids' hashes, and on at most
    TRAINING_LINES of their lines: the first RUN_LINES of each document, then the
    next of each, and so on.  A document's label holds for all its lines.  None if
    the sample lacks good or bad lines."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "good")
    runs = texts.mapInArrow(_sampled, "good int, run int, lines binary").orderBy("run", F.xxhash64("lines"), "lines", "good").limit(TRAINING_LINES // RUN_LINES)
    # Grouped, so that the limit is applied before anything reaches the driver.
    rows = sorted((r["good"], bytes(x)) for r in runs.groupBy("good").agg(F.collect_list("lines").alias("lines")).collect() for x in r["lines"])
    if len({good for good, _ in rows}) < 2:
        return None
    width = _measure(words_of(pa.array(["a"])))[1].features.shape[1]
    parts = [np.frombuffer(x).reshape(-1, width) for _, x in rows]
    sizes = [len(x) for x in parts]
    lines = Lines(np.concatenate([[0], np.cumsum(sizes)]), np.ones(sum(sizes)), np.concatenate(parts))
    return train(lines, np.repeat([good for good, _ in rows], sizes))


def line_measures(text: Column, field: Field | None) -> Column:
    """Measures of a text, as a struct of MEASURES: words, their code points,
    symbols, lines with a word that equal an earlier line, words in three-word
    windows found twice or more, and the share of words in content lines.

    A null or empty text has zeros throughout.  Without a field every line is
    content."""

    @F.arrow_udf(MEASURES)
    def measured(texts: pa.Array) -> pa.Array:
        parts = []
        for low, high in slices(texts):
            found, lines = _measure(words_of(texts.slice(low, high - low)))
            label = _decode(lines, field) if field else np.ones(len(lines.n_words), np.int64)
            of = np.repeat(np.arange(high - low), np.diff(lines.first))
            found["content_share"] = np.bincount(of, label * lines.n_words, high - low) / np.maximum(found["n_words"], 1)
            parts.append(pa.StructArray.from_arrays([pa.array(x) for x in found.values()], list(found)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(x, pa.int64()) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [("content_share", pa.float64())]))

    return measured(text)


def judge(docs: DataFrame, field: Field | None, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality``: the measures, ``base_failed`` for a
    text of under 50 words or with over half of them in repeated three-word
    windows, and ``kept``.  Rows, repeated ones too, are judged one by one; a
    column of the name ``quality`` is replaced."""
    judged = docs.withColumn("quality", line_measures(F.col(text_col), field))
    failed = (F.col("quality.n_words") < 50) | (100 * F.col("quality.n_repeat_words") > 50 * F.col("quality.n_words"))
    kept = ~failed & (F.col("quality.content_share") >= CONTENT_SHARE)
    return judged.withColumn("quality", F.struct("quality.*", failed.alias("base_failed"), kept.alias("kept")))
