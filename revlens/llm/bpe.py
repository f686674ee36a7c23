"""Byte-pair encoding with word ends, driven by an index of pair occurrences.

A tokenizer file gives vocabulary and ranked merges. Each task gathers the words
it has not met yet and encodes them together: an index maps every pair of
neighbouring symbols that has a rank to all its positions in those words. The
lowest active rank is applied to all its positions at once, which removes and
adds neighbouring pairs in the index, until no ranked pair is left. Texts are
then assembled from encoded words, so a word costs its merges once per task and
memory stays bounded by ``CACHE_WORDS``.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import map_arrow, slices

CACHE_WORDS = 600_000
BATCH_BYTES = 16 << 20
OUT_IDS = 1 << 20
# white space that separates words: the characters with the Unicode property White_Space
_GAPS = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
_ODD_SPACE = regex.compile(r"[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class WordEncoder:
    """Encodes texts as the tokenizer file says; words already met come from a bounded cache."""

    def __init__(self, file: str):
        spec = json.loads(file)
        model, self.suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab = model["vocab"]
        self.size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.names = [""] * self.size
        for token, i in chain(vocab.items(), ((t["content"], t["id"]) for t in spec["added_tokens"])):
            self.names[i] = token
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int32)
        self.final = np.array([vocab[s + self.suffix] for s in symbols], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        key = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        self.rank_of = np.argsort(key, kind="stable").astype(np.int32)
        self.keys = key[self.rank_of]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int32)
        self.right = np.array([vocab[b] for _, b in pairs], np.int32)
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.forget()

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where the pair is not merged."""
        key = a.astype(np.int64) * self.size + b
        at = np.searchsorted(self.keys, key)
        at[at == len(self.keys)] = 0
        return np.where((self.keys[at] == key) & (a >= 0) & (b >= 0), self.rank_of[at], -1)

    def merge(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty byte strings, end to end, and the offset of each string's ids."""
        length = np.fromiter(map(len, parts), np.int64, len(parts))
        end = np.cumsum(length)
        data = np.frombuffer(b"".join(parts), np.uint8)
        n = len(data)
        symbol = np.full(n + 1, -1, np.int32)
        symbol[:n] = self.inner[data]
        symbol[end - 1] = self.final[data[end - 1]]
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[end - 1] = n
        before[end - length] = n
        after[n] = before[n] = n
        rank = self.ranks(symbol[:n], symbol[after[:n]])
        where = np.flatnonzero(rank >= 0)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(rank: np.ndarray, where: np.ndarray) -> None:
            order = np.argsort(rank, kind="stable")
            rank, where = rank[order], where[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            starts = [0, *cuts.tolist()]
            for r, a, b in zip(rank[starts].tolist(), starts, [*starts[1:], len(rank)], strict=True):
                if r in index:
                    index[r].append(where[a:b])
                else:
                    index[r] = [where[a:b]]
                    heapq.heappush(active, r)

        if len(where):
            add(rank[where], where.astype(np.int32))
        while active:
            r = heapq.heappop(active)
            lists = index.pop(r)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            a, b = self.left[r], self.right[r]
            at = at[(symbol[at] == a) & (symbol[after[at]] == b)]
            if not len(at):
                continue
            if a == b and len(at) > 1:  # of overlapping pairs in a run, every second one counts
                opens = np.concatenate([[True], after[at[:-1]] != at[1:]])
                number = np.arange(len(at))
                at = at[(number - np.maximum.accumulate(np.where(opens, number, 0))) % 2 == 0]
            gone = after[at]
            follow = after[gone]
            symbol[at] = self.made[r]
            symbol[gone] = -1
            after[at] = follow
            before[follow] = at
            before[n] = n
            where = np.concatenate([before[at], at])
            where = where[where < n]
            rank = self.ranks(symbol[where], symbol[after[where]])
            found = rank >= 0
            if found.any():
                add(rank[found], where[found])
        alive = np.flatnonzero(symbol[:n] >= 0)
        return symbol[alive], np.concatenate([[0], np.searchsorted(alive, end)])

    def normal(self, text: str) -> str:
        """Composed and lower-cased character by character (a sigma has one small form)."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def forget(self) -> None:
        """Start with an empty cache of words and word pieces."""
        self.words: dict[str, int] = defaultdict(count().__next__)
        self.parts: dict[str, int] = defaultdict(count().__next__)
        self.word_ids, self.part_ids = Lists(), Lists()

    def learn(self) -> None:
        """Encode the words that were numbered but not encoded yet."""
        new = list(islice(self.words, len(self.word_ids), None))
        if not new:
            return
        plain = self.normal("\n".join(new)).split("\n")
        pieces, size = [], np.ones(len(new), np.int64)
        for k, word in enumerate(plain):
            if word.isalpha():
                pieces.append(word)
            else:
                found = self.pieces.findall(word)
                size[k] = len(found)
                pieces += found
        number = np.fromiter(map(self.parts.__getitem__, pieces), np.int64, len(pieces))
        fresh = [p.encode() for p in islice(self.parts, len(self.part_ids), None)]
        if fresh:
            self.part_ids.extend(*self.merge(fresh))
        ids, at = self.part_ids.take(number)
        self.word_ids.extend(ids, at[np.concatenate([[0], np.cumsum(size)])])

    def split(self, text: str) -> list[str]:
        return text.split() if not _ODD_SPACE.search(text) else [w for w in _GAPS.split(text) if w]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the offset of each text's ids."""
        if len(self.words) > CACHE_WORDS:
            self.forget()
        for mark in self.special:  # a special token is a word of its own, whatever surrounds it
            if any(mark in t for t in texts):
                return self._encode_marked(texts)
        runs = [np.fromiter(map(self.words.__getitem__, w), np.int64, len(w)) for w in map(self.split, texts)]
        self.learn()
        ids, at = self.word_ids.take(np.concatenate(runs)) if runs else (np.zeros(0, np.int32), np.zeros(1, np.int64))
        return ids, at[np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int64)]

    def _encode_marked(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.marks.split(t) for t in texts]
        plain = [p for row in parts for p in row if p not in self.special]
        ids, at = self.encode(plain)
        plain_ids = iter(zip(at[:-1], at[1:], strict=True))
        rows = [np.concatenate([[self.special[p]] if p in self.special else ids[slice(*next(plain_ids))] for p in row]) for row in parts]
        return np.concatenate(rows).astype(np.int32), np.concatenate([[0], np.cumsum(list(map(len, rows)))])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids as the vocabulary writes them, separated by spaces."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


class Lists:
    """Many short integer lists in one growing array."""

    def __init__(self):
        self.data, self.at = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.at) - 1

    def extend(self, data: np.ndarray, at: np.ndarray) -> None:
        self.at = np.concatenate([self.at, at[1:] + len(self.data)])
        self.data = np.concatenate([self.data, data])

    def take(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbered lists end to end, and the offset of each."""
        start = self.at[number]
        size = self.at[number + 1] - start
        at = np.concatenate([[0], np.cumsum(size)])
        return self.data[np.repeat(start - at[:-1], size) + np.arange(at[-1])], at


_encoders: dict[int, WordEncoder] = {}


def encoder(spec: str) -> WordEncoder:
    """The encoder of a tokenizer file's content; one per Python worker."""
    key = hash(spec)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(spec)
    return _encoders[key]


def encode_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and decode the ids again.

    ``tokenizer`` is the path of the tokenizer file on the driver. Returns one
    row per input row: the id, ``token_ids`` (binary, little-endian unsigned
    32-bit integers) and ``decoded``. A null or blank text has no ids and an
    empty ``decoded``; repeated rows each stay; other columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        bpe = encoder(spec.value)

        def step(batch):
            for part in slices(batch, "text", BATCH_BYTES):
                ids, at = bpe.encode(part.column("text").fill_null("").to_pylist())
                a = 0
                while a < part.num_rows:
                    b = max(a + 1, int(np.searchsorted(at, at[a] + OUT_IDS, "right")) - 1)
                    packed = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(((at[a:b + 1] - at[a]) * 4).astype(np.int32)), pa.py_buffer(ids[at[a]:at[b]].astype("<u4"))])
                    yield {"id": part.column("id").slice(a, b - a), "token_ids": packed, "decoded": [bpe.decode(ids[x:y]) for x, y in zip(at[a:b], at[a + 1:b + 1], strict=True)]}
                    a = b
        return step

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_arrow(rows, start, "id bigint, token_ids binary, decoded string").withColumnRenamed("id", id_col)
