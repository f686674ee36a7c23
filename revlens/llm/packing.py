"""Packing tokenised documents into training sequences of a fixed capacity by harmonic classes.

Class k holds documents of over ``capacity / (k + 1)`` and up to ``capacity / k`` tokens, and k of
them open a sequence. Its remaining room takes the longest waiting documents that fit, and in the
end a part of one document that is cut up for this purpose, so few documents are cut and nothing
is padded. Of a document longer than a sequence, whole sequences are taken first and the tail goes
into its class. Tasks pack on their own, without a shuffle; what waits in one is bounded, since a
class never holds more than a sequence. At the end of a task the rest is packed together, and the
last tokens are cut into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.bpe import encoder
from revlens.llm.texts import map_arrow, slices

BATCH_BYTES = 4 << 20  # of text that are encoded together
OUT_TOKENS = 1 << 20  # placed tokens that a task holds before it hands them on
SCHEMA = "id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"


class HarmonicPacker:
    """Places pieces (document, start, ids, document tokens) into the sequences of one task."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.held: list = []  # pieces that wait for others of their class, shortest first, and their sizes
        self.sizes: list[int] = []
        self.cut = None  # what is left of the document that rooms are filled with
        self.short: list | None = None  # a sequence that nothing was left to fill
        self.placed: list = []
        self.tokens = 0  # in the placed pieces

    def add(self, doc, ids: np.ndarray) -> None:
        total = len(ids)
        tail = total - total % self.capacity
        for at in range(0, tail, self.capacity):
            self._close([(doc, at, ids[at:at + self.capacity], total)])
        if tail == total:
            return
        piece = (doc, tail, ids[tail:], total)
        if self.short is not None:
            members, self.short, self.cut = self.short, None, piece
            self._fill(members, self.capacity)
            return
        per_sequence = self.capacity // (total - tail)
        at = bisect_right(self.sizes, total - tail)
        self.sizes.insert(at, total - tail)
        self.held.insert(at, piece)
        low, high = (bisect_right(self.sizes, self.capacity // k) for k in (per_sequence + 1, per_sequence))
        if high - low == per_sequence:
            members = self.held[low:high]
            del self.held[low:high], self.sizes[low:high]
            self._fill(members, self.capacity)

    def _fill(self, members: list, size: int) -> None:
        """Fill a sequence with the longest waiting pieces that fit, then with a part of one document."""
        room = size - sum(len(m[2]) for m in members)
        while room:
            fits = bisect_right(self.sizes, room)
            if fits:
                self.sizes.pop(fits - 1)
                piece = self.held.pop(fits - 1)
            else:
                if self.cut is None and self.held:
                    self.sizes.pop()
                    self.cut = self.held.pop()
                if self.cut is None:
                    self.short = members
                    return
                doc, at, ids, total = self.cut
                piece = (doc, at, ids[:room], total)
                self.cut = (doc, at + room, ids[room:], total) if len(ids) > room else None
            members.append(piece)
            room -= len(piece[2])
        self._close(members)

    def _close(self, members: list) -> None:
        offset = 0
        for piece in members:
            self.placed.append((*piece, self.next, offset))
            offset += len(piece[2])
        self.tokens += offset
        self.next += 1

    def finish(self) -> None:
        """Pack what waits; the last rest goes into sequences whose lengths are powers of two."""
        self.held = sorted(self.held + (self.short or []) + ([self.cut] if self.cut else []), key=lambda piece: len(piece[2]))
        self.sizes = [len(piece[2]) for piece in self.held]
        self.short = self.cut = None
        left = sum(self.sizes)
        while left:
            size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            self._fill([], size)
            left -= size

    def take(self) -> dict:
        doc, start, ids, total, sequence, offset = map(list, zip(*self.placed, strict=True)) if self.placed else [[]] * 6
        self.placed, self.tokens = [], 0
        raw = [i.astype("<u4").tobytes() for i in ids]
        return {"id": pa.array(doc, pa.int64()), "start": start, "length": [len(i) for i in ids], "ids_crc32": list(map(zlib.crc32, raw)),
                "doc_tokens": total, "sequence_id": sequence, "offset": offset, "token_ids": raw}


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and pack them into sequences of ``capacity`` ids.

    Returns one row per piece: document id, ``start`` (its document's ids before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence, and ``token_ids`` (binary, little-endian unsigned 32-bit).
    A null or empty text is the end id alone; repeated rows are packed each; a
    null document id stays null; other columns are not read. Sequence ids are
    unique, with gaps between tasks.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        bpe, packer = encoder(spec.value), HarmonicPacker(capacity, TaskContext.get().partitionId() << 40)

        def step(batch):
            for part in slices(batch, "text", BATCH_BYTES):
                ids, at = bpe.encode(part.column("text").fill_null("").to_pylist())
                for doc, a, b in zip(part.column("id").to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                    packer.add(doc, np.append(ids[a:b], np.int32(end_id)))
                    if packer.tokens >= OUT_TOKENS:
                        yield packer.take()

        def rest():
            packer.finish()
            yield packer.take()

        step.rest = rest
        return step

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_arrow(rows, start, SCHEMA).withColumnRenamed("id", id_col)
