"""Byte-pair encoding of whole texts, and decoding.

A text is cut before every space that a word follows; no token crosses such a
cut, so each distinct word is encoded once per worker and texts are put
together from the results.

``PrefixTrie`` encodes the distinct words.  In order, words visit the trie of
their characters depth first.  Each prefix keeps one state, the last token of
its encoding: the only token that ends the prefix and that byte-pair merging
would leave next to the last token of what comes before it.  So the states of a
prefix shared by many words are computed once, and an encoding is read off from
its last token backwards.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Distinct words that a worker remembers; beyond it the memory starts anew.
REMEMBERED = 1_000_000
#: Characters of text that are put together at a time.
CHUNK = 4_000_000
#: Characters up to which neighbouring words are compared.
COMPARED = 24

_CUT = re.compile(r" (?=\S)")
_ODD_SPACE = re.compile(r" (?:\s|\Z)")


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default the byte-level vocabulary of
    50,000 merges in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte:
    itself if printable, else the next free one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _shared_prefixes(pieces: list[str]) -> list[int]:
    """How many characters each piece shares with the one before it; of longer
    prefixes the first COMPARED."""
    letters = np.array(["", *pieces], f"U{COMPARED}").view(np.uint32).reshape(-1, COMPARED)
    differs = np.ones((len(pieces), COMPARED + 1), bool)
    differs[:, :-1] = (letters[1:] != letters[:-1]) | (letters[1:] == 0)
    return differs.argmax(axis=1).tolist()


class PrefixTrie:
    """Encodes words with the vocabulary and merges of a tokenizer file."""

    def __init__(self, tokenizer: str) -> None:
        model = json.loads(tokenizer)
        self.code = {token: array("I", [i]).tobytes() for token, i in model["model"]["vocab"].items()}
        self.special = {x["content"]: array("I", [x["id"]]).tobytes() for x in model["added_tokens"]}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        self.rank = {tuple(pair): i for i, pair in enumerate(pairs)}
        self.letters = {byte: character for character, byte in byte_alphabet().items()}
        self.split = Tokenizer.from_str(tokenizer).pre_tokenizer.pre_tokenize_str
        self.parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.neighbours: defaultdict[str, dict[str, bool]] = defaultdict(dict)

    def _stay(self, left: str, right: str) -> bool:
        """Whether merging leaves just these two tokens (or one, if ``left`` is empty)."""
        if (left, right) in self.rank:
            return False
        rank, never, border = self.rank.get, len(self.rank), len(left)
        tokens = list(left + right)
        ranks = [rank(pair, never) for pair in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            if at == border - 1:
                return False  # merged across the border
            border -= at < border
            tokens[at : at + 2] = [tokens[at] + tokens[at + 1]]
            del ranks[at]
            for i in range(max(at - 1, 0), min(at + 1, len(ranks))):
                ranks[i] = rank((tokens[i], tokens[i + 1]), never)
        return tokens == ([left, right] if left else [right])

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """The ids of each piece, as little-endian 32-bit integers."""
        code, neighbours = self.code, self.neighbours
        if sum(map(len, neighbours.values())) > 2 * REMEMBERED:
            neighbours.clear()
        encoded, pieces = {}, sorted(pieces)
        # Of the prefix of each length: its last token, and what may follow that.
        last, follow = [""], [neighbours[""]]
        for piece, shared in zip(pieces, _shared_prefixes(pieces)):
            del last[shared + 1 :], follow[shared + 1 :]
            for end in range(shared + 1, len(piece) + 1):
                for start in range(end - 1, -1, -1):
                    token = piece[start:end]
                    stays = follow[start].get(token)
                    if stays is None and token in code:
                        stays = follow[start][token] = self._stay(last[start], token)
                    if stays:
                        last.append(token)
                        follow.append(neighbours[token])
                        break
            tokens, end = [], len(piece)
            while end:
                tokens.append(code[last[end]])
                end -= len(last[end])
            tokens.reverse()
            encoded[piece] = b"".join(tokens)
        return encoded

    def _pieces(self, word: str) -> list[str]:
        """The parts that merging doesn't cross, in the byte alphabet."""
        body, end = (word[:-1], word[-1:]) if word[-1:] in (".", ",") else (word, "")
        # Letters below U+0250 are letters in every version of Unicode.
        if body[:1] == " " and body[1:].isalpha() and max(body) < "\u0250":
            plain = self.letters[0x20] + body[1:] if body.isascii() else body.encode().decode("latin-1").translate(self.letters)
            return [plain, end] if end else [plain]
        return [piece for piece, _ in self.split(word)]

    def __call__(self, words: list[str]) -> list[bytes]:
        """The ids of each word; words may hold white space and special tokens."""
        cut = []
        for word in words:
            if self.parts and self.parts.search(word):
                parts = self.parts.split(word)
                cut.append([x for i, part in enumerate(parts) if part for x in ([part] if i % 2 else self._pieces(part))])
            else:
                cut.append(self._pieces(word))
        known = self.encode_pieces(set().union(*cut).difference(self.special)) | self.special
        return [b"".join(map(known.__getitem__, pieces)) for pieces in cut]


def library_encoder(tokenizer: str) -> Callable[[list[str]], list[bytes]]:
    """Encodes words with the tokenizers library.  Words that begin with their only
    space are passed many at a time; a token with that space starts the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library = Tokenizer.from_str(tokenizer)
    library.no_truncation()
    library.no_padding()
    space = next(character for character, byte in byte_alphabet().items() if byte == 0x20)
    starts = np.zeros(library.get_vocab_size(), bool)
    starts[[i for token, i in library.get_vocab(with_added_tokens=False).items() if token[0] == space]] = True

    def encode_each(texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(words: list[str]) -> list[bytes]:
        if not all(x.rfind(" ") == 0 for x in words):
            return encode_each(words)
        joined = b"".join(encode_each(["".join(words[i : i + 500]) for i in range(0, len(words), 500)]))
        cuts = [*(4 * np.flatnonzero(starts[np.frombuffer(joined, np.uint32)])).tolist(), len(joined)]
        return [joined[a:b] for a, b in zip(cuts, cuts[1:])]

    return encode


class TextEncoder:
    """Encodes texts word by word with ``encode``, remembering words."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]) -> None:
        self.encode = encode
        self.after_space: dict[str, bytes] = {}

    def _chunk(self, texts: list[str]) -> list[bytes]:
        cut = [(_CUT.split(x) if _ODD_SPACE.search(x) else x.split(" ")) for x in texts]
        known = self.after_space
        if len(known) > REMEMBERED:
            known.clear()
        new = list(set().union(*(x[1:] for x in cut)).difference(known))
        known.update(zip(new, self.encode([" " + x for x in new])))
        heads = self.encode([x[0] for x in cut])
        return [head + b"".join(map(known.__getitem__, x[1:])) for head, x in zip(heads, cut)]

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers; a null has none."""
        done, held, size = [], [], 0
        for text in texts:
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size >= CHUNK:
                done += self._chunk(held)
                held, size = [], 0
        return done + self._chunk(held) if held else done


_encoders: dict[tuple, TextEncoder] = {}


def encoder(kind: Callable, tokenizer: str) -> TextEncoder:
    """This worker's encoder, kept from one task to the next."""
    key = (kind.__name__, hash(tokenizer))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(kind(tokenizer))
    return _encoders[key]


def encode(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Token ids of whole texts as an array of integers, as the tokenizers
    library gives them without adding special tokens.  A null or empty text has
    no tokens.  ``tokenizer`` is the content of a byte-level BPE file."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        ids = encoder(PrefixTrie, shared.value)(texts)
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return encoded(text)


def decode(spark: SparkSession, ids: Column, tokenizer: str) -> Column:
    """The text of token ids, special tokens included.  Bytes that are not UTF-8
    become U+FFFD; null or no ids give an empty text."""
    model = json.loads(tokenizer)
    alphabet = byte_alphabet()
    size = 1 + max([*model["model"]["vocab"].values(), *(x["id"] for x in model["added_tokens"])])
    table = [b""] * size
    for token, i in model["model"]["vocab"].items():
        table[i] = bytes(alphabet[c] for c in token)
    for x in model["added_tokens"]:
        table[x["id"]] = x["content"].encode()
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        tokens = pa.array(shared.value, pa.large_binary())
        lists = lists.fill_null([]) if lists.null_count else lists
        ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        found = pc.take(tokens, lists.flatten())
        places = np.frombuffer(found.buffers()[1], np.int64)[: len(found) + 1] if len(found) else np.zeros(1, np.int64)
        data = found.buffers()[2] or b""
        whole = memoryview(data)
        bounds = places[ends]
        return pa.array([str(whole[a:b], "utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])], pa.string())

    return decoded(ids)
