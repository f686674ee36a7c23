"""Document fingerprints from chains of content words that follow common words.

A signature starts at an anchor, a very common function word, and takes the next
``CHAIN`` content words (words that are no anchors). Punctuation around a word does
not count. Signatures sit in running prose, so menus and page furniture leave few.
The start of a text is an anchor too, which gives every text with a word a
fingerprint. Where no anchor is among the last ``STRETCH`` words, chains start at one
in ``ONE_IN`` words, chosen by hash, so that lists, code and other languages are
covered over their whole length. The fingerprint is the set of signature hashes.

Pairs of fingerprints are compared by Jaccard similarity. ``similar_documents`` finds the
groups of similar ones in a whole table: sets are partitioned by length, and within a
partition only sets that share one of their rarest signatures are compared.
"""

from __future__ import annotations

import base64
import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.near_dedup import SIGNED, components_by_key, different_sets, set_identity
from revlens.llm.texts import LOWER, WHITE, map_arrow, mix, prefix_hash, slices, span_hash, utf8, words, written

CHAIN = 2
STRETCH = 16
ONE_IN = 4
# common function words of English, French, German and Spanish
ANCHORS = ("a an and are as at be by for from in is it of on or that the this to was with "
           "au avec dans de des du en est et la le les ne pas par pour que qui sur un une "
           "auf das dem den der die ein eine im ist mit nicht sich und von zu "
           "al como con del el los las no para por se su una y").split()


_MARK = np.zeros(256, bool)
_MARK[list(string.punctuation.encode())] = True


def _anchor_hashes() -> np.ndarray:
    column = pa.array(sorted(set(ANCHORS)))
    data, at = utf8(column)
    return np.sort(span_hash(prefix_hash(data), at[:-1], at[1:]))


def _bare(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word without the ASCII punctuation around it; words of nothing else stay."""
    inner = np.flatnonzero(~(_MARK | WHITE)[data])
    if not len(inner):
        return start, end
    low, high = np.searchsorted(inner, start), np.searchsorted(inner, end) - 1
    found = low <= high
    return np.where(found, inner[np.minimum(low, len(inner) - 1)], start), np.where(found, inner[high] + 1, end)


def signature_sets(column) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 32-bit signatures of each text, and the offset of each set."""
    data, at = utf8(column)
    data = LOWER[data]
    start, end, first = words(data, at)
    value = span_hash(prefix_hash(data), *_bare(data, start, end))
    row = np.repeat(np.arange(len(at) - 1), np.diff(first))
    table = _anchor_hashes()
    anchor = table[np.minimum(np.searchsorted(table, value), len(table) - 1)] == value
    content = np.flatnonzero(~anchor)
    begin = np.flatnonzero(np.diff(first) > 0)
    number = np.arange(len(value))
    last = np.maximum.accumulate(np.where(anchor, number, -1))
    starts = anchor | ((last < np.maximum(first[row], number - STRETCH)) & (value % np.uint64(ONE_IN) == 0))
    source = np.concatenate([np.flatnonzero(starts), first[begin]])  # also the start of each text with a word
    owner = np.concatenate([row[starts], begin])
    seed = np.concatenate([value[starts], np.zeros(len(begin), np.uint64)])
    after = np.searchsorted(content, source)
    for _ in range(CHAIN):
        word = content[np.minimum(after, max(len(content) - 1, 0))] if len(content) else after
        inside = (after < len(content)) & (word < first[owner + 1]) if len(content) else np.zeros(len(after), bool)
        seed = mix(seed * np.uint64(3) + (np.where(inside, value[np.where(inside, word, 0)], 1) if len(value) else 1))
        after = after + 1
    key = np.unique(owner.astype(np.uint64) << np.uint64(32) | seed >> np.uint64(32))
    return (key & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.searchsorted(key, np.arange(len(at), dtype=np.uint64) << np.uint64(32))


def encoded(value: np.ndarray, at: np.ndarray) -> list[str]:
    """Fingerprints of sets as text: base64 of their sorted 32-bit hashes."""
    raw, at = value.astype("<u4").tobytes(), (at * 4).tolist()
    return [base64.b64encode(raw[a:b]).decode() for a, b in zip(at, at[1:])]


def jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Similarity of each set of ``a`` to the one at its place in ``b``; two empty sets are alike."""
    size_a, size_b = np.diff(a[1]), np.diff(b[1])
    left, right = (np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at)) << np.uint64(32) | value for value, at in (a, b))
    found = right[np.minimum(np.searchsorted(right, left), len(right) - 1)] == left if len(right) else np.zeros(len(left), bool)
    common = np.bincount((left[found] >> np.uint64(32)).astype(np.int64), minlength=len(size_a))
    union = size_a + size_b - common
    return np.where(union == 0, 1.0, common / np.maximum(union, 1))


def chosen(sets: tuple[np.ndarray, np.ndarray], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sets at the given places."""
    value, at = sets
    size = np.diff(at)[places]
    to = np.concatenate([[0], np.cumsum(size)])
    return value[np.repeat(at[places] - to[:-1], size) + np.arange(to[-1])], to


def fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint", keep_text: bool = False) -> DataFrame:
    """Add ``name``, the fingerprint of each whole text, as base64 of sorted 32-bit hashes.

    The text column goes unless ``keep_text``; other columns stay, but for one
    called ``name``. Equal texts have equal fingerprints; texts without a word, and
    null, have the empty one.
    """
    source = docs.drop(name) if name != text_col else docs
    fields = [f for f in source.schema.fields if keep_text or f.name != text_col]
    schema = type(source.schema)(list(fields)).add(name, "string")

    def start():
        def step(batch):
            for part in slices(batch, text_col):
                yield {f.name: part.column(f.name) for f in fields} | {name: encoded(*signature_sets(part.column(text_col)))}
        return step

    return map_arrow(source, start, schema)


def _decoded(column) -> tuple[np.ndarray, np.ndarray]:
    raw = [base64.b64decode(x or "") for x in column.to_pylist()]
    return np.frombuffer(b"".join(raw), "<u4").astype(np.uint64), np.cumsum([0, *(len(r) // 4 for r in raw)])


def likeness(pairs: DataFrame, compared: dict[str, tuple[str, str]]) -> DataFrame:
    """Add, under each key of ``compared``, the similarity of two fingerprint columns (0 to 1).

    Two empty fingerprints are alike, and null counts as empty. All columns stay,
    but for those replaced by a new one of their name.
    """
    fields = [f for f in pairs.schema.fields if f.name not in compared]
    schema = type(pairs.schema)(list(fields))
    for name in compared:
        schema = schema.add(name, "double")

    def start():
        def step(batch):
            for part in slices(batch, next(iter(compared.values()))[0]):
                yield {f.name: part.column(f.name) for f in fields} | {name: jaccard(_decoded(part.column(a)), _decoded(part.column(b))) for name, (a, b) in compared.items()}
        return step

    return map_arrow(pairs, start, schema)


def similar_documents(docs: DataFrame, least: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group the documents of a whole table whose fingerprints are at least ``least`` percent alike.

    Sets are partitioned by length, so that similar ones are in one partition or in two
    next to each other. A set that is similar to another shares one of its rarest signatures
    with it, so only these are looked up; signatures of a single document need no lookup.
    Returns one row per input row: the id, ``n_signatures``, ``component_id`` (the smallest id
    reachable) and ``kept`` (whether it is the row's own). Texts without a word are
    linked with nothing, and a null id stays null. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))

    def sets(column):
        value, at = signature_sets(column)
        value = mix(value.astype(np.uint64))
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            value[a:b].sort()
        return value, at

    def sign():
        def step(batch):
            for part in slices(batch, "text"):
                value, at = sets(part.column("text"))
                yield {"id": part.column("id"), **set_identity(value, at), "signatures": pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(value.view(np.int64)))}
        return step

    signed = written(map_arrow(rows, sign, f"{SIGNED}, signatures array<bigint>"))
    single = different_sets(signed).select("node", "size", F.explode("signatures").alias("signature"))
    shared = single.groupBy("signature").agg(F.count(F.lit(1)).alias("seen")).where("seen > 1")
    listed = single.join(shared, "signature").groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("seen", "signature"))).alias("rarest"))
    smallest = F.ceil(F.col("size") * least / 100)  # size of the smallest set that can be similar
    looked_up = F.greatest(F.size("rarest") - smallest + 1, F.lit(0)).cast("int")  # signatures that are not shared come first
    part = lambda size: F.floor(F.log(size) / math.log(100 / least) + 1e-9)
    parts = F.array_distinct(F.array(part(F.col("size")), part(smallest)))
    keyed = listed.select("node", "size", parts.alias("parts"), F.explode(F.slice("rarest", 1, looked_up)).alias("rare"))
    keyed = keyed.select("node", "size", F.explode("parts").alias("part"), "rare.signature").select("node", "size", F.xxhash64("part", "signature").alias("key"))
    return components_by_key(rows, signed, keyed, sets, least).select(F.col("id").alias(id_col), F.col("size").alias("n_signatures"), "component_id", "kept")
