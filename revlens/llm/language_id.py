"""Language identification by words first, then by ever shorter character n-grams.

A word seen in training scores with its log frequency in each language. For an
unseen word, each place of the word takes the longest known character n-gram that
starts there, four characters at most, and the word scores with the mean of their
log frequencies.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import map_arrow, mix, share_of

TRAIN_PER_LANGUAGE = 4000  # labelled texts used for each language, about
LEAST_SEEN = 3
MOST_GRAMS = 1_000_000  # words and n-grams of all languages that a model holds
LONGEST_GRAM = 4
SLICE_CHARS = 1 << 20
UNKNOWN = "und"
_BASE = 0x9E3779B97F4A7C15 | 1
_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


class Letters:
    """Words of lower-cased texts as arrays: letters keep their code point, all else is a gap."""

    def __init__(self, texts: list[str]):
        joined = "\n".join(t.lower().replace("\n", " ") for t in texts) + "\n\n"
        code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.flatnonzero(code == 10)[:len(texts)]
        inside = letters()[code]
        code = np.where(inside, code, 32)
        self.n = len(code)
        power = np.full(self.n + 1, pow(_BASE, -1, 2**64), np.uint64)
        power[0] = 1
        self.inverse = np.cumprod(power, dtype=np.uint64)
        power[1:] = _BASE
        self.prefix = np.zeros(self.n + 1, np.uint64)
        np.cumsum(mix(code.astype(np.uint64)) * np.cumprod(power, dtype=np.uint64)[:-1], out=self.prefix[1:])
        edge = np.diff(inside.astype(np.int8), prepend=0)
        self.start, self.end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        self.row = np.searchsorted(ends, self.start)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.prefix[end] - self.prefix[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def places(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the chosen words, with the gap before each word, and the word of each place."""
        begin, size = np.maximum(self.start[chosen] - 1, 0), self.end[chosen] - np.maximum(self.start[chosen] - 1, 0)
        at = np.cumsum(size) - size
        word = np.repeat(np.arange(len(chosen)), size)
        return (begin - at)[word] + np.arange(len(word)), word


def _parts(texts: list[str]):
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= SLICE_CHARS):
            size += len(texts[end])
            end += 1
        yield at, end
        at = end


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict:
    """Fit the model on about ``TRAIN_PER_LANGUAGE`` labelled texts of each language.

    Counting runs on the executors; the driver gets the counts of words and n-grams
    seen at least ``LEAST_SEEN`` times, the ``MOST_GRAMS`` most frequent of them.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).where("lang is not null and text is not null")
    sample = share_of(rows, "lang", TRAIN_PER_LANGUAGE, "id")

    def start():
        counts: dict[str, list[Counter]] = {}

        def step(batch):
            by = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                by.setdefault(lang, []).append(text)
            for lang, texts in by.items():
                for a, b in _parts(texts):
                    found = Letters(texts[a:b])
                    place, _ = found.places(np.arange(len(found.start)))
                    for size in range(LONGEST_GRAM + 1):
                        key = found.hash(place, np.minimum(place + size, found.n)) if size else found.hash(found.start, found.end)
                        value, count = np.unique(key, return_counts=True)
                        yield {"lang": [lang] * len(value), "size": np.full(len(value), size, np.int32), "gram": value, "n": count}
        return step

    seen = map_arrow(sample.select("text", "lang"), start, "lang string, size int, gram bigint, n bigint")
    table = seen.groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_SEEN).orderBy(F.desc("n"), "lang", "size", "gram").limit(MOST_GRAMS).toPandas()
    languages = sorted(table["lang"].unique())
    model = {"languages": languages, "tables": []}
    number = {lang: k for k, lang in enumerate(languages)}
    for size in range(LONGEST_GRAM + 1):
        part = table[table["size"] == size]
        gram, at = np.unique(part["gram"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        count = np.zeros((len(gram), len(languages)))
        np.add.at(count, (at, part["lang"].map(number).to_numpy(np.int64)), part["n"].to_numpy())
        model["tables"].append((gram, np.log((count + 0.5) / (count.sum(0) + 0.5 * max(len(gram), 1))).astype(np.float32)))
    return model


def _find(table: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Number of each key in a sorted table, -1 where absent."""
    if not len(table):
        return np.full(len(key), -1)
    at = np.minimum(np.searchsorted(table, key), len(table) - 1)
    return np.where(table[at] == key, at, -1)


def likelihoods(texts: list[str], model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each text in each language, and its number of words."""
    found, tables = Letters(texts), model["tables"]
    known = _find(tables[0][0], found.hash(found.start, found.end))
    score = np.zeros((len(found.start), len(model["languages"])), np.float32)
    score[known >= 0] = tables[0][1][known[known >= 0]]
    unseen = np.flatnonzero(known < 0)
    place, word = found.places(unseen)
    total, count = np.zeros((len(unseen), score.shape[1])), np.zeros(len(unseen))
    for size in range(LONGEST_GRAM, 0, -1):
        at = _find(tables[size][0], found.hash(place, np.minimum(place + size, found.n)))
        hit = at >= 0
        for k in range(score.shape[1]):
            total[:, k] += np.bincount(word[hit], tables[size][1][at[hit], k], len(unseen))
        count += np.bincount(word[hit], minlength=len(unseen))
        place, word = place[~hit], word[~hit]
    score[unseen] = total / np.maximum(count, 1)[:, None]
    out = np.stack([np.bincount(found.row, score[:, k], len(texts)) for k in range(score.shape[1])], 1) if score.shape[1] else np.zeros((len(texts), 0))
    return out, np.bincount(found.row, minlength=len(texts))


def identify(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of each whole text.

    Returns one row per input row: the id, ``language`` and ``score``, the
    language's probability among those learned. A text that is null or has no
    letter is ``und`` with score 0, as are all texts if nothing was learned; equally
    likely languages are decided by name. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def step(batch):
            texts = batch.column("text").fill_null("").to_pylist()
            for a, b in _parts(texts):
                value, words = likelihoods(texts[a:b], model)
                if value.shape[1]:
                    best = value.argmax(1)
                    score = 1 / np.exp(value - value.max(1, keepdims=True)).sum(1)
                    names = [model["languages"][k] if n else UNKNOWN for k, n in zip(best, words, strict=True)]
                else:
                    score, names = np.zeros(b - a), [UNKNOWN] * (b - a)
                yield {"id": batch.column("id").slice(a, b - a), "language": pa.array(names, pa.string()), "score": np.where(words > 0, score, 0.0)}
        return step

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_arrow(rows, start, "id bigint, language string, score double").withColumnRenamed("id", id_col)
