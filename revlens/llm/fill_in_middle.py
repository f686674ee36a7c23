"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix, which are put in a new order.

Cuts fall between units: runs of ASCII letters, and every other character alone. Texts are
divided into chunks where a rolling hash over ``WINDOW`` bytes says so, so passages that many
texts share fall into equal chunks. What a cut needs to know of a chunk (where its units start,
and whether letters touch its ends) is worked out once and remembered by the chunk's content.
The chunks' unit counts add up to the place of each cut; a run of letters across the border of
two chunks counts once.

How a text is cut follows from its id alone, so a repeated run gives the same examples.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import map_arrow, prefix_hash, slices, span_hash, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WINDOW = 16
CHUNK_BYTES = 1 << 9  # mean length of a chunk
LONGEST_CHUNK = 1 << 12
REMEMBERED = 1 << 14  # chunks
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def chunk_ends(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Ends of the chunks of all texts: where the hash of the bytes before is small, and at each text's end."""
    end = np.arange(WINDOW, len(data) + 1)
    value = span_hash(prefix_hash(data), end - WINDOW, end)
    cuts = np.union1d(end[value < np.uint64(2**64 // CHUNK_BYTES)], at[1:])
    before = np.concatenate([[0], cuts[:-1]])
    long_ = np.flatnonzero(cuts - before > LONGEST_CHUNK)
    more = [np.arange(before[k] + LONGEST_CHUNK, cuts[k], LONGEST_CHUNK) for k in long_]
    return np.union1d(cuts, np.concatenate(more)) if more else cuts


@lru_cache(maxsize=REMEMBERED)
def chunk_units(chunk: bytes) -> tuple[np.ndarray, bool, bool]:
    """Where units start in a chunk, and whether it starts and ends with a letter."""
    data = np.frombuffer(chunk, np.uint8)
    letter = _LETTER[data]
    starts = ~letter & (data & 0xC0 != 0x80)  # a character's further bytes start nothing
    starts[0] |= letter[0]
    starts[1:] |= letter[1:] & ~letter[:-1]
    return np.flatnonzero(starts).astype(np.uint16), bool(letter[0]), bool(letter[-1])


class Units:
    """The units of one text, from the summaries of its chunks."""

    def __init__(self, text: bytes, ends: list[int]):
        self.size, self.begins, self.chunks, self.joined, self.before = len(text), [0, *ends[:-1]], [], [], [0]
        open_ = False
        for a, b in zip(self.begins, ends, strict=True):
            starts, first, last = chunk_units(text[a:b])
            self.chunks.append(starts)
            self.joined.append(int(open_ and first))  # its first letters belong to the unit before
            self.before.append(self.before[-1] + len(starts) - self.joined[-1])
            open_ = last
        self.count = self.before[-1]

    def offset(self, unit: int) -> int:
        """The byte at which a unit starts; the end of the text for the one after the last."""
        if unit == self.count:
            return self.size
        k = int(np.searchsorted(self.before, unit, "right")) - 1
        return self.begins[k] + int(self.chunks[k][unit - self.before[k] + self.joined[k]])


def example(doc: int | None, text: bytes, ends: list[int], cut_percent: int, suffix_first_percent: int) -> tuple:
    """Number of units, form, characters of prefix and middle, and the example itself."""
    units = Units(text, ends) if text else None
    n = units.count if units else 0
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    a, b, cut, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or cut % 100 >= cut_percent or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text.decode()
    low, high = sorted((a % (n + 1), b % (n + 1)))
    low, high = units.offset(low), units.offset(high)
    prefix, middle, suffix = text[:low].decode(), text[low:high].decode(), text[high:].decode()
    form = "spm" if order % 100 < suffix_first_percent else "psm"
    out = f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}" if form == "spm" else f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return n, form, len(prefix), len(middle), out


def fill_in_middle(docs: DataFrame, cut_percent: int = 90, suffix_first_percent: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Make one training example of each whole text.

    ``cut_percent`` of the texts are cut at two random places; of these, ``suffix_first_percent``
    have the form ``spm`` (suffix, prefix, middle) and the others ``psm``. The rest stay ``plain``,
    as do empty texts and those that hold one of the marks. Returns one row per input row: the id,
    ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``.
    A null text counts as empty; rows that repeat an id are cut at the same units.
    Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    names = ["n", "form", "prefix_chars", "middle_chars", "output"]

    def start():
        def step(batch):
            for part in slices(batch, "text"):
                data, at = utf8(part.column("text"))
                ends, whole = chunk_ends(data, at), data.tobytes()
                of = np.searchsorted(ends, at, "right")
                out = [example(doc, whole[a:b], (ends[i:j] - a).tolist(), cut_percent, suffix_first_percent)
                       for doc, a, b, i, j in zip(part.column("id").to_pylist(), at[:-1].tolist(), at[1:].tolist(), of[:-1], of[1:], strict=True)]
                yield {"id": part.column("id")} | dict(zip(names, map(list, zip(*out, strict=True)), strict=True))
        return step

    return map_arrow(rows, start, "id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string").withColumnRenamed("id", id_col)


def original_text(output: Column, form: Column) -> Column:
    """The text that an example was made of, from the example and its form."""
    between = lambda a, b: F.substring_index(F.substring_index(output, b, 1), a, -1)
    middle = F.substring_index(output, MIDDLE, -1)
    return F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))) \
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output)
