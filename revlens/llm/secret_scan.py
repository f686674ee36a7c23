"""Finding credentials in texts: known formats, and strings that look random rather than written.

Two character Markov models decide the second kind. One is trained on random
strings, the other on ordinary identifiers; a string is a secret when the mean
log-likelihood ratio per character reaches the model's level. The labelled samples
are the values that the known formats find in the corpus, together with strings
drawn from common key alphabets (random), and all other runs of key characters, together
with identifiers written from such words (ordinary). The level is taken from further
identifiers: all but a share of ``FALSE_ALARMS`` of them stay below it.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import map_arrow, slices, utf8

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
DIGIT, LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
FALSE_ALARMS = 0.002
KEY_CHARS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-="
_STATES = len(KEY_CHARS) + 1
_STATE = np.zeros(256, np.int64)
_STATE[list(KEY_CHARS.encode())] = np.arange(1, _STATES)


class Model(NamedTuple):
    """Log-likelihood ratio of each transition between key characters, and the mean from which a string is a secret."""

    ratio: np.ndarray
    level: float

    def score(self, text: str) -> float:
        state = _STATE[np.frombuffer(text.encode(), np.uint8)] - 1
        return self.ratio[state[:-1], state[1:]].mean()


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of each match of the known formats."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def transitions(data: np.ndarray) -> np.ndarray:
    """How often each character of a key follows each other one; other characters end a run."""
    state = _STATE[data]
    return np.bincount(state[:-1] * _STATES + state[1:], minlength=_STATES**2)


def random_samples(count: int, seed: int) -> list[str]:
    """Random strings over the alphabets that keys commonly use."""
    draw = np.random.default_rng(seed)
    alphabets = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", KEY_CHARS[:62], KEY_CHARS[:64]]
    return ["".join(draw.choice(list(alphabets[k % 4]), draw.integers(20, 41))) for k in range(count)]


def written_samples(follows: np.ndarray, count: int, seed: int) -> list[str]:
    """Identifiers as people write them, from words with the letter transitions of a corpus.

    Words are joined in camel case, with ``_``, ``-`` or ``/``, and may end in a number. Some samples
    are placeholders of one repeated character.
    """
    draw = np.random.default_rng(seed)
    letters = follows[1:27, 1:27] + 0.01 * follows[1:27, 1:27].sum(1, keepdims=True) + 0.01
    chain, common = np.cumsum(letters / letters.sum(1, keepdims=True), 1), np.cumsum(letters.sum(0) / letters.sum())

    def word() -> str:
        out = [int(np.searchsorted(common, draw.random() * common[-1]))]
        for _ in range(draw.integers(2, 9)):
            out.append(min(int(np.searchsorted(chain[out[-1]], draw.random())), 25))
        return "".join(KEY_CHARS[k] for k in out)

    found = []
    for k in range(count):
        number = str(draw.integers(0, 10 ** draw.integers(1, 6)))
        if k % 10 == 9:
            found.append(KEY_CHARS[draw.integers(0, 62)] * 20 + number)
            continue
        words = [word() for _ in range(draw.integers(3, 6))]
        if draw.random() < 0.2:
            words.insert(1, str(draw.integers(0, 1000)))
        join = "_-/"[k % 6 - 3] if k % 6 > 2 else None
        text = join.join(words) if join else words[0] + "".join(w.capitalize() for w in words[1:])
        found.append((text.upper() if k % 12 == 3 else text) + number)
    return found


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """The two models, as the ratio of random to ordinary for each transition, and the level of a secret.

    Counts cover all texts; only one number per transition reaches the driver.
    """
    def start():
        def step(batch):
            for part in slices(batch, "text"):
                data, _ = utf8(part.column("text"))
                secret = []
                for text in part.column("text").fill_null("").to_pylist():
                    secret += [text[a:b] for a, _, b in known_spans(text)]
                random = transitions(np.frombuffer(" ".join(secret).encode(), np.uint8))
                ordinary = np.maximum(transitions(data) - random, 0)
                used = np.flatnonzero(random + ordinary)
                yield {"pair": used, "random": random[used], "ordinary": ordinary[used]}
        return step

    counts = map_arrow(docs.select(F.col(text_col).cast("string").alias("text")), start, "pair bigint, random bigint, ordinary bigint")
    random, ordinary = np.zeros(_STATES**2), np.zeros(_STATES**2)
    for row in counts.groupBy("pair").agg(F.sum("random").alias("random"), F.sum("ordinary").alias("ordinary")).collect():
        random[row.pair], ordinary[row.pair] = row.random, row.ordinary

    def chances(seen: np.ndarray, samples: list[str]) -> np.ndarray:
        """Chance of each transition, half from the corpus and half from samples, however large the corpus is."""
        parts = [seen, transitions(np.frombuffer(" ".join(samples).encode(), np.uint8))]
        tables = [part.reshape(_STATES, _STATES)[1:, 1:] + 0.5 for part in parts]
        return sum(table / table.sum(1, keepdims=True) for table in tables) / 2

    follows = ordinary.reshape(_STATES, _STATES)
    ratio = np.log(chances(random, random_samples(4000, 7))) - np.log(chances(ordinary, written_samples(follows, 4000, 8)))
    scores = [Model(ratio, 0.0).score(text) for text in written_samples(follows, 4000, 9)]
    return Model(ratio, float(np.quantile(scores, 1 - FALSE_ALARMS)))


def random_spans(text: str, model: Model, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Strings of key characters that the models call random and no known format covers; ``taken`` is in order."""
    found, k, reach = [], 0, 0
    for match in CANDIDATE.finditer(text):
        a, b = match.span()
        while k < len(taken) and taken[k][0] < b:
            reach = max(reach, taken[k][2])
            k += 1
        if reach <= a and DIGIT.search(text, a, b) and LETTER.search(text, a, b) and model.score(match.group()) >= model.level:
            found.append((a, 3, b))
    return found


def _spans(text: str, model: Model) -> list[tuple[int, int, int]]:
    known = known_spans(text)
    return sorted(known + random_spans(text, model, known))


def scan(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All secrets of each whole text, by start and then kind.

    Returns one row per input row: the id and ``spans``, an array of (``kind``,
    ``start``, ``end``) in code points. Kinds are ``assign`` (a value given to a
    credential's name), ``access`` (cloud access keys), ``hex`` (long hexadecimal
    strings) and ``random``; spans of different known kinds may overlap. Null and
    empty texts have no spans; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def step(batch):
            for part in slices(batch, "text"):
                spans = [_spans(t, shared.value) if t else [] for t in part.column("text").to_pylist()]
                at = np.cumsum([0, *map(len, spans)]).astype(np.int32)
                flat = [s for row in spans for s in row]
                lists = {name: pa.ListArray.from_arrays(pa.array(at), pa.array(values, kind)) for name, values, kind in (
                    ("kinds", [KINDS[k] for _, k, _ in flat], pa.string()), ("starts", [a for a, _, _ in flat], pa.int64()), ("ends", [b for _, _, b in flat], pa.int64()))}
                yield {"id": part.column("id"), **lists}
        return step

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = map_arrow(rows, start, "id bigint, kinds array<string>, starts array<bigint>, ends array<bigint>")
    return found.select(F.col("id").alias(id_col), F.arrays_zip(F.col("kinds").alias("kind"), F.col("starts").alias("start"), F.col("ends").alias("end")).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, model: Model, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The same rows and columns with every secret replaced by ``mask``; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        out, at = [], 0
        for a, _, b in _spans(text, shared.value):
            if a >= at:
                out += [text[at:a], mask]
            at = max(at, b)
        return "".join([*out, text[at:]]) if out else text

    def start():
        def step(batch):
            for part in slices(batch, text_col):
                columns = {name: part.column(name) for name in part.schema.names}
                yield columns | {text_col: [clean(t) for t in part.column(text_col).to_pylist()]}
        return step

    return map_arrow(docs, start, docs.schema)
