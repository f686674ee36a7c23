"""Near-duplicate documents by HyperMinHash signatures and an exact check of word shingles.

Each document's distinct shingles are hashed once. The leading bits of a hash
choose one of ``BUCKETS`` registers; a register keeps the smallest rest of its
bucket as a leading-zero count (6 bits) and the mantissa after it (10 bits).
Documents with the same shingle set count as one from here on.

1. Bands of neighbouring registers are grouping keys. A small set gets as many bands as
   shingles may differ between it and a similar one, and one more, so one band at
   least is the same in both. Sets of all sizes have a few shingles in each band,
   so few documents share a key by chance.
2. All documents under a key are compared with each other. Keys with the same smallest
   document form one group, and a document goes into each of its groups once.
3. Within a group, the registers estimate the similarity of two documents, corrected
   for registers that agree by chance. Pairs that may reach the threshold and are not
   connected yet are confirmed on their full shingle sets. A large group is dealt
   out as blocks, and tasks compare pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import LOWER, filter_place, key_filter, map_arrow, may_hold, mix, prefix_hash, slices, span_hash, utf8, words, written
from revlens.operators.components import connected_components

BUCKET_BITS = 9
BUCKETS = 1 << BUCKET_BITS
MOST_BANDS = 64
SIZE_STEP = 1.5  # sets whose sizes differ by less than this factor have the same bands
EMPTY = 0xFFFF
BLOCK_SHINGLES = 1 << 19
STEP_SHINGLES = 1 << 18
FREQUENT = 2048
SLACK = 6.0  # standard deviations of the estimate below the threshold that are still checked


def shingle_sets(column, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text, and the offset of each set."""
    data, at = utf8(column)
    data = LOWER[data]
    start, end, first = words(data, at)
    prefix = prefix_hash(data)
    word = span_hash(prefix, start, end)
    count = np.diff(first)
    shingles = np.maximum(count - width + 1, (count > 0).astype(np.int64))
    offset = np.concatenate([[0], np.cumsum(shingles)])
    row = np.repeat(np.arange(len(count)), shingles)
    place = first[row] + np.arange(offset[-1]) - offset[row]
    size = np.minimum(count[row], width)
    value = size.astype(np.uint64)
    for k in range(width):
        value = np.where(k < size, mix(value ^ word[np.minimum(place + k, max(len(word) - 1, 0))]), value) if len(word) else value
    keep = np.ones(len(value), bool)
    for a, b in zip(offset[:-1].tolist(), offset[1:].tolist(), strict=True):
        value[a:b].sort()
    keep[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[keep], np.concatenate([[0], np.cumsum(keep)])[offset]


def set_sums(value: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of each set's hashes modulo 2**64: two such sums identify a set."""
    total = np.zeros(len(value) + 1, np.uint64)
    np.cumsum(value, out=total[1:])
    return total[at[1:]] - total[at[:-1]]


def filled_registers(value: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compressed registers of sorted sets of hashes that are not empty: set, bucket and content."""
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    bucket = (value >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    least = np.ones(len(value), bool)  # sets are sorted, so a bucket's first hash is its smallest
    least[1:] = (bucket[1:] != bucket[:-1]) | (row[1:] != row[:-1])
    rest = (value[least] << np.uint64(BUCKET_BITS)) | np.uint64(1 << (BUCKET_BITS - 1))
    top = (rest >> np.uint64(11)).astype(np.float64)
    zeros = np.minimum(53 - np.frexp(top)[1], 62).astype(np.uint64)
    mantissa = (rest << zeros << np.uint64(1)) >> np.uint64(54)
    return row[least], bucket[least], zeros << np.uint64(10) | mantissa


def registers(value: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of compressed registers for each sorted set of hashes."""
    out = np.full((len(at) - 1, BUCKETS), EMPTY, np.uint16)
    row, bucket, content = filled_registers(value, at)
    out[row, bucket] = content
    return out


def size_class(size: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(size, 1)) / np.log(SIZE_STEP) + 1e-9).astype(np.int64)


def band_keys(value: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Grouping keys of each sorted set of hashes, and the offset of each set's keys.

    Keys belong to a class of sizes, which fixes the number of bands. A set has the keys of
    its own class and those of the smallest set that can be ``least`` percent alike.
    Where there are many bands, those with a single filled register have no key.
    """
    row, bucket, content = filled_registers(value, at)
    mixed = mix(content << np.uint64(BUCKET_BITS) | bucket.astype(np.uint64))
    size = np.diff(at)
    own, smaller = size_class(size), size_class(-(-size * least // 100))
    keys, owners = [], []
    for kind, used in ((own, np.ones(len(size), bool)), (smaller, smaller != own)):
        used = used[row]
        place, group = row[used], kind[row[used]]
        if not len(place):
            continue
        differing = (100 - least) / least * SIZE_STEP ** (group + 1)
        bands = np.minimum(differing + 1, MOST_BANDS).astype(np.int64)
        band = bucket[used] * bands // BUCKETS
        opens = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (band[1:] != band[:-1])))
        name = (group[opens] * MOST_BANDS + band[opens]).astype(np.uint64)
        key = mix(np.add.reduceat(mixed[used], opens) ^ mix(name + np.uint64(1)))
        tells = np.diff(opens, append=len(place)) >= np.where(bands[opens] < 8, 1, 2)
        keys.append(key[tells])
        owners.append(place[opens][tells])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(keys)[order], np.searchsorted(owner[order], np.arange(len(at)))


def chance_agreement(size_a: float, size_b: np.ndarray) -> np.ndarray:
    """Share of registers in which unrelated sets of these sizes agree by chance.

    Smallest values of n hashes in a bucket follow an exponential law; two of them
    fall into one cell of width 2**-10 of their own magnitude with this probability.
    """
    a, b = np.maximum(size_a / BUCKETS, 1e-9), np.maximum(size_b / BUCKETS, 1e-9)
    return 2.0 ** -10 * a * b / (a + b) ** 2 * 1.5


def links_within(sets: list[np.ndarray], least: int) -> list[tuple[int, int]]:
    """Links (by position) that connect just the sets whose similarity chain reaches ``least`` percent.

    Sets that are alike share one of their few rarest members, so only sets that do are
    compared. First each is compared with its neighbours under such a member; this
    connects most groups. Then sets of different groups are compared.
    """
    n, low = len(sets), np.int64(0xFFFFFFFF)
    size = np.array([len(s) for s in sets])
    at = np.concatenate([[0], np.cumsum(size)])
    every = np.concatenate(sets)
    every.sort()
    opens = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
    distinct, count = every[opens], np.diff(opens, append=len(every))
    del every, opens
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    count.sort()
    # what is known of all sets; worked out for a few sets at a time, so that no step needs room for all members
    member = np.empty(at[-1], np.int32)  # ranks of each set's members, rarest first
    signature = np.empty((n, BUCKETS), np.uint16)
    bits = np.zeros(n * FREQUENT // 8, np.uint8)  # the most frequent members, which bound what two sets have in common
    others = np.zeros(n, np.int64)
    postings, a = [], 0
    while a < n:
        b = max(a + 1, int(np.searchsorted(at, at[a] + STEP_SHINGLES, "right")) - 1)
        part = np.concatenate(sets[a:b])
        signature[a:b] = registers(part, at[a:b + 1] - at[a])
        row = np.repeat(np.arange(a, b), size[a:b])
        mine = np.sort(row << 32 | rank[np.searchsorted(distinct, part)]) & low
        member[at[a]:at[b]] = mine
        shared = count[mine] > 1
        lead = (np.arange(at[a], at[b]) - at[row] <= (size - (least * size + 99) // 100)[row]) & shared
        postings.append(mine[lead] << 32 | row[lead])
        frequent = mine - max(len(count) - FREQUENT, 0)
        place = (row * FREQUENT + frequent)[frequent >= 0]
        np.add.at(bits, place >> 3, (1 << (place & 7)).astype(np.uint8))
        others[a:b] = np.bincount(row[(frequent < 0) & shared] - a, minlength=b - a)
        a = b
    del distinct, rank
    posting = np.sort(np.concatenate(postings))
    word, owner = posting >> 32, posting & low
    bits = bits.view(np.uint64).reshape(n, FREQUENT // 64)
    parent, marked, found = np.arange(n), np.zeros(len(count), bool), []

    def top(x: np.ndarray) -> np.ndarray:
        up = parent[x]
        while (parent[up] != up).any():
            up = parent[up]
        parent[x] = up
        return up

    def compare(i: int, j: np.ndarray) -> None:
        mine = top(np.array([i]))[0]
        j = j[(top(j) != mine) & (100 * np.minimum(size[j], size[i]) >= least * np.maximum(size[j], size[i]))]
        most = np.bitwise_count(bits[j] & bits[i]).sum(1, dtype=np.int64) + np.minimum(others[i], others[j])
        j = j[100 * most >= least * (size[i] + size[j] - most)]
        if not len(j):
            return
        other, level = signature[j], least / 100
        either = ((signature[i] != EMPTY) | (other != EMPTY)).sum(1)
        agree = ((other == signature[i]) & (other != EMPTY)).sum(1) / either
        chance = chance_agreement(size[i], size[j])
        j = j[(agree - chance) / (1 - chance) >= level - SLACK * np.sqrt(level * (1 - level) / either) - 1 / either]
        if not len(j):
            return
        marked[member[at[i]:at[i + 1]]] = True
        common = np.array([np.count_nonzero(marked[member[at[k]:at[k + 1]]]) for k in j.tolist()])
        marked[member[at[i]:at[i + 1]]] = False
        j = j[100 * common >= least * (size[i] + size[j] - common)]
        group, one = np.unique(top(j), return_index=True)
        parent[group] = mine
        found.extend((i, k) for k in j[one].tolist())

    beside = np.unique((owner[:-1] << 32 | owner[1:])[word[:-1] == word[1:]])
    first, start = np.unique(beside >> 32, return_index=True)
    for i, j in zip(first.tolist(), np.split(beside & low, start[1:]), strict=False):
        compare(i, j)
    # of a member's owners, those after the run of an owner's own group are still to be compared with it
    group = top(owner)
    order = np.lexsort((group, word))
    word, group, owner = word[order], group[order], owner[order]
    ends = np.flatnonzero(np.append((word[1:] != word[:-1]) | (group[1:] != group[:-1]), True)) + 1 if len(word) else word
    last = np.searchsorted(word, word, "right")
    begin = ends[np.searchsorted(ends, np.arange(len(word)), "right")] if len(word) else word
    open_ = np.flatnonzero(begin < last)
    open_ = open_[np.argsort(owner[open_], kind="stable")]
    first, start = np.unique(owner[open_], return_index=True)
    for i, e in zip(first.tolist(), np.split(open_, start[1:]), strict=False):
        shares = np.zeros(n, bool)
        for a, b in zip(begin[e].tolist(), last[e].tolist(), strict=True):
            shares[owner[a:b]] = True
        compare(i, np.flatnonzero(shares))
    return found


def set_identity(value: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """Size and two sums of each set of hashes; equal sets have them in common, others do not."""
    return {"size": np.diff(at), "set_a": set_sums(value, at), "set_b": set_sums(mix(value), at)}


SIGNED = "id bigint, size bigint, set_a bigint, set_b bigint"
_SAME = ["set_a", "set_b"]


def different_sets(signed: DataFrame) -> DataFrame:
    """One row of ``signed`` for each set that is not empty: that with the smallest id, called ``node``."""
    some = signed.where("id is not null and size > 0")
    first = some.groupBy(*_SAME).agg(F.min("id").alias("node"))
    return some.join(first, _SAME).where("id = node").dropDuplicates(["node"]).drop("id")


def near_duplicates(docs: DataFrame, width: int = 5, least: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``least`` percent alike.

    Words are runs without ASCII white space, with A-Z in lower case; a text with
    fewer words is one shingle. Returns one row per input row: the id,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether the row's id is that id). Null and blank texts
    have no shingles and no links. Rows that repeat an id share their component;
    a null id stays null, in a component of its own. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = partial(shingle_sets, width=width)

    def sign():
        def step(batch):
            for part in slices(batch, "text"):
                value, at = sets(part.column("text"))
                key, of = band_keys(value, at, least)
                yield {"id": part.column("id"), **set_identity(value, at), "bands": pa.ListArray.from_arrays(pa.array(of.astype(np.int32)), pa.array(key.view(np.int64)))}
        return step

    signed = written(map_arrow(rows, sign, f"{SIGNED}, bands array<bigint>"))
    keyed = different_sets(signed).select("node", "size", F.explode("bands").alias("key"))
    return components_by_key(rows, signed, keyed, sets, least).select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id", "kept")


def components_by_key(rows: DataFrame, signed: DataFrame, keyed: DataFrame, sets: Callable, least: int) -> DataFrame:
    """Connect the documents ``rows`` (``id``, ``text``) whose ``sets`` are ``least`` percent alike and share a key.

    ``signed`` holds the identity of each row's set; ``keyed`` the keys of different sets
    (``node``, ``size``, ``key``). Returns ``id``, ``size``, ``component_id`` and ``kept``.
    """
    first = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").select("key", "first")
    groups = written(keyed.join(first, "key").select("first", "node", "size").distinct())

    # full sets of the groups' members, dealt out in blocks of bounded size
    blocks = groups.groupBy("first").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    member = groups.join(blocks, "first").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    member = member.select(F.col("node").alias("id"), F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.xxhash64(
        "first", F.least(k, F.col("block")), F.greatest(k, F.col("block"))))).alias("task"))
    tasks = member.groupBy("id").agg(F.collect_set("task").alias("tasks"))

    grouped = rows.sparkSession.sparkContext.broadcast(key_filter(groups.select(F.col("node").alias("id")), "id"))

    def whole():
        def step(batch):
            for part in slices(batch.filter(pa.array(may_hold(grouped.value, batch.column("place").to_numpy()))), "text"):
                value, at = sets(part.column("text"))
                cuts = (at * 8).astype(np.int32)
                yield {"id": part.column("id"), "members": pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(cuts), pa.py_buffer(value)])}
        return step

    full = map_arrow(rows.select("id", "text", filter_place("id").alias("place")), whole, "id bigint, members binary").join(tasks, "id")
    dealt = full.select(F.explode("tasks").alias("task"), "id", "members").repartition("task").sortWithinPartitions("task", "id")

    def confirm():
        held: list = []

        def solve():
            ids, members = zip(*((i, np.frombuffer(s, np.uint64)) for _, i, s in held), strict=True)
            pairs = links_within(list(members), least)
            held.clear()
            return [(ids[a], ids[b]) for a, b in pairs]

        def step(batch):
            out = []
            for part in slices(batch, "members"):
                for row in zip(part.column("task").to_pylist(), part.column("id").to_pylist(), part.column("members").to_pylist(), strict=True):
                    if held and held[-1][0] != row[0]:
                        out += solve()
                    held.append(row)
            yield {"a": [a for a, _ in out], "b": [b for _, b in out]}

        def rest():
            out = solve() if held else []
            yield {"a": [a for a, _ in out], "b": [b for _, b in out]}

        step.rest = rest
        return step

    found = connected_components(map_arrow(dealt, confirm, "a bigint, b bigint"))
    # documents with equal sets are one node: the smallest id
    nodes = signed.where("id is not null and size > 0").groupBy(*_SAME).agg(F.min("id").alias("node"))
    groups = nodes.join(found, "node", "left").select(*_SAME, F.coalesce("component", "node").alias("component"))
    out = signed.select("id", "size", *_SAME).join(groups, _SAME, "left")
    component = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id"))
    return out.select("id", "size", component.alias("component_id"), (F.col("id").isNull() | (F.col("id") == component)).alias("kept"))
