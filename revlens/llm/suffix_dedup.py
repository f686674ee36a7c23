"""Removal of repeated byte strings across documents by merging Burrows-Wheeler transforms.

Every string of ``length`` bytes that occurred before (in an earlier document, or
earlier in the same one) is removed.

1. Each window of ``length`` bytes elects one of its short grams by hash. Equal
   windows elect the same gram, so consecutive windows with one elected gram
   travel as one run, under that gram's hash. A run whose gram occurs once in the
   corpus repeats nothing.
2. Runs with equal content are decided by their hashes: all but the first repeat.
3. The first runs of a gram that has several contents may still share windows. If a
   gram has more than ``MOST_CONTENTS`` runs, as one in a license line that many documents
   hold, each is split by where the gram lies in its windows, and the parts go under longer strings.
   Longer strings reach beyond the shared line, so such a group spreads over many. Parts
   are halved until a group is small, in the end down to single windows.
4. The others are merged: each shard of runs has a Burrows-Wheeler transform of its suffixes,
   and rounds of refinement interleave the shards, one symbol deeper each time,
   without sorting suffixes again. A symbol is a block of ``SYMBOL`` bytes. Places
   where neighbours still share a prefix of ``length`` bytes form the repeated
   intervals; the first suffix of an interval stays.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import map_arrow, mark_among, prefix_hash, release, slices, span_hash, utf8, written
from revlens.operators.ranking import materialize

GRAM = 32
SYMBOL = 20
SHARD = 1 << 16
MERGE_BYTES = 1 << 18
MOST_CONTENTS = 1 << 11  # runs of one gram that are merged at once
COUNT_BITS = 10
RUN_BITS = 2 * COUNT_BITS  # a run is its start, the place of its gram in its first window, and its number of windows
COUNT = (1 << COUNT_BITS) - 1
REMOVED = "id bigint, kept binary, starts array<bigint>, ends array<bigint>, n_bytes bigint, n_removed bigint"
_SEGMENT = 1 << 23
_PLACE = np.uint64((1 << 24) - 1)


def packed(start: np.ndarray, place: np.ndarray, count: np.ndarray) -> np.ndarray:
    return start << RUN_BITS | place << COUNT_BITS | count


def elected_runs(data: np.ndarray, at: np.ndarray, length: int, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of windows with one elected gram: row, packed run, gram hash, content hash."""
    prefix = prefix_hash(data)
    reach = length - gram + 1
    found = []
    for base in range(0, max(len(data) - length + 1, 0), _SEGMENT):
        end = min(len(data), base + _SEGMENT + length - 1)
        place = np.arange(base, end - gram + 1)
        value = span_hash(prefix, place, place + gram)
        least = (value & ~_PLACE) | (place - base).astype(np.uint64)
        size = 1
        while size * 2 <= reach:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < reach:
            least = np.minimum(least[:size - reach], least[reach - size:])
        start = np.arange(base, end - length + 1)
        row = np.searchsorted(at, start, "right") - 1 if len(at) < 64 else np.repeat(np.arange(len(at) - 1), np.diff(at))[start]
        whole = start + length <= at[row + 1]
        chosen = (least & _PLACE).astype(np.int64)
        opens = np.ones(len(start), bool)
        opens[1:] = (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]) | ~whole[:-1]
        opens &= whole
        first = np.flatnonzero(opens)
        closes = whole.copy()
        closes[:-1] &= opens[1:] | ~whole[1:]
        last = np.flatnonzero(closes)
        run = packed(start[first] - at[row[first]], base + chosen[first] - start[first], last - first + 1)
        found.append((row[first], run, value[chosen[first]], span_hash(prefix, start[first], start[last] + length)))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, np.int64),) * 4


def split_sizes(length: int) -> list[int]:
    """Most windows in a part of a run, each time that runs are split."""
    sizes = [max((length - GRAM) // 4, 1)]
    while sizes[-1] > 1:
        sizes.append((sizes[-1] + 1) // 2)
    return sizes


def split_runs(data: np.ndarray, to: np.ndarray, run: np.ndarray, length: int, most: int) -> tuple[np.ndarray, ...]:
    """Parts of at most ``most`` windows of runs whose strings are given.

    Windows with the gram at a similar place form a part; all of them hold one string of ``length - most + 1``
    bytes, which is the part's new gram. Returns for each part its run, the packed part, gram hash, content hash,
    and where its own string begins and ends.
    """
    place, count = run >> COUNT_BITS & COUNT, run & COUNT
    high, low = place // most, (place - count + 1) // most
    parts = high - low + 1
    of = np.repeat(np.arange(len(run)), parts)
    group = (high[of] - np.arange(len(of)) + (np.cumsum(parts) - parts)[of]) * most
    gram = place[of] - group
    first, last = np.maximum(gram - most + 1, 0), np.minimum(gram, count[of] - 1)
    begin, end, prefix = to[of] + first, to[of] + last + length, prefix_hash(data)
    part = packed((run[of] >> RUN_BITS) + first, gram - first, last - first + 1)
    return of, part, span_hash(prefix, to[of] + gram, to[of] + gram + length - most + 1), span_hash(prefix, begin, end), begin, end


def shard_transform(code: np.ndarray, shard: np.ndarray, depth: int, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of one shard by ``depth`` symbols, and the symbol before each suffix."""
    keys, place = [], shard
    alive = np.ones(len(shard), bool)
    for _ in range(depth):
        symbol = np.where(alive, code[np.minimum(place, len(code) - 1)], 0)
        keys.append(symbol)
        alive &= symbol > 0
        place = place + SYMBOL
    order = shard[np.lexsort(keys[::-1])]
    return order, before[order]


def repeated_windows(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes at each place of these strings also start at an earlier place."""
    depth = length // SYMBOL
    if depth * SYMBOL != length:
        raise ValueError(f"length must be a multiple of {SYMBOL}")
    data = np.insert(data, at[1:], 0)  # a place for the empty suffix of each string
    at = at + np.arange(len(at))
    n = len(data)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    place = np.arange(n)
    whole = place + SYMBOL < at[row + 1]
    prefix = prefix_hash(data)
    code = np.zeros(n, np.int64)
    code[whole] = np.unique(span_hash(prefix, place[whole], place[whole] + SYMBOL), return_inverse=True)[1] + 1
    kind = np.uint16 if code.max(initial=0) < 65536 else np.uint32
    before = np.zeros(n, kind)
    inner = place - SYMBOL >= at[row]
    before[inner] = code[place[inner] - SYMBOL]
    cuts = np.unique(np.concatenate([at[np.searchsorted(at, np.arange(0, n, SHARD))], [n]]))
    shards = [shard_transform(code, np.arange(a, b), depth, before) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    order = np.concatenate([s for s, _ in shards])
    transform = np.concatenate([t for _, t in shards])
    sizes = np.diff(cuts)
    ends = np.concatenate([np.repeat(k, int((code[a:b] == 0).sum())) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))])
    interleave = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
    block = np.zeros(n, np.int64)
    for _ in range(depth):
        symbol = np.empty(n, kind)
        symbol[np.argsort(interleave, kind="stable")] = transform
        moved = np.argsort(symbol, kind="stable")
        moved = moved[len(ends):]  # suffixes shorter than a symbol come first and are never equal
        opens = np.ones(n, bool)
        opens[len(ends) + 1:] = (symbol[moved[1:]] != symbol[moved[:-1]]) | (block[moved[1:]] != block[moved[:-1]])
        interleave = np.concatenate([ends.astype(np.uint16), interleave[moved]])
        block = np.cumsum(opens)
    suffix = np.empty(n, np.int64)
    suffix[np.argsort(interleave, kind="stable")] = order
    by_block = np.full(block[-1] + 1 if n else 1, n)
    np.minimum.at(by_block, block, suffix)
    out = np.zeros(n, bool)
    out[suffix] = by_block[block] < suffix
    return np.delete(out & (place + length < at[row + 1]), at[1:] - 1)


def run_strings(part: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """The bytes of all ``runs`` of these texts and their offsets; each one's row and start in its text."""
    data, at = utf8(part.column("text"))
    run = part.column("runs").flatten().to_numpy()
    row = np.repeat(np.arange(part.num_rows), part.column("runs").value_lengths().to_numpy())
    begin = at[row] + (run >> RUN_BITS)
    size = (run & COUNT) + length - 1
    to = np.concatenate([[0], np.cumsum(size)])
    return data[np.repeat(begin - to[:-1], size) + np.arange(to[-1])], to, row, run >> RUN_BITS


def _repeated(runs: DataFrame) -> DataFrame:
    """The runs whose gram occurs in several, and whether these are too many to be merged (``large``)."""
    several = runs.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return written(runs.join(several, "gram").select(*runs.columns, (F.col("n") > MOST_CONTENTS).alias("large")))


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same document;
    strings are judged on the input, never across documents. Returns one row per
    input row: the id, ``kept`` (binary, the remaining bytes), ``starts`` and
    ``ends`` of the removed runs, ``n_bytes`` and ``n_removed``. A null text counts
    as empty, a null id as smaller than all others. Rows that repeat an id follow
    each other in order of their text's hash; of rows repeated as a whole, one is
    the first. With ``whole_characters``, a character goes only if all its bytes do,
    so ``kept`` stays valid UTF-8. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(-2**63)).alias("doc"), text.alias("text"))
    repeated = not rows.groupBy("doc").count().where("count > 1").isEmpty()
    rows = rows.select("doc", (F.xxhash64("text") if repeated else F.lit(0).cast("bigint")).alias("tie"), "text")
    key = ["doc", "tie"]

    def elect():
        def step(batch):
            for part in slices(batch, "text"):
                row, run, gram, content = elected_runs(*utf8(part.column("text")), length)
                yield {"gram": gram, "content": content, "doc": part.column("doc").take(pa.array(row)), "tie": part.column("tie").take(pa.array(row)), "run": run}
        return step

    kind = "gram bigint, content bigint, doc bigint, tie bigint, run bigint"
    runs = map_arrow(rows.where(F.octet_length("text") >= length), elect, kind)
    runs = _repeated(runs)
    release(docs.sparkSession)

    def with_text(open_runs):
        return mark_among(rows, open_runs, "doc", "open").where("open").drop("open").join(open_runs.groupBy(*key).agg(F.collect_list("gram").alias("grams"), F.collect_list("run").alias("runs")), key)

    def split(most):
        def start():
            def step(batch):
                for part in slices(batch, "text", 1 << 19):
                    if "runs" in part.schema.names:  # whole texts with their runs; later on, each run has its own string
                        data, to, row, _ = run_strings(part, length)
                        run = part.column("runs").flatten().to_numpy()
                    else:
                        data, to = utf8(part.column("text"))
                        row, run = np.arange(part.num_rows), part.column("run").to_numpy()
                    of, run, gram, content, begin, end = split_runs(data, to, run, length, most)
                    row, raw = pa.array(row[of]), data.tobytes()
                    yield {"gram": gram, "content": content, "doc": part.column("doc").take(row), "tie": part.column("tie").take(row), "run": run,
                           "text": pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary())}
            return step
        return start

    again, few = [], []
    sizes = split_sizes(length)
    while True:
        own = [c for c in runs.columns if c == "text"]
        place = F.struct(*key, "run")
        first = runs.groupBy("gram", "content", "large").agg(F.min(place).alias("first"), *[F.first(c).alias(c) for c in own])
        again.append(runs.drop("large", *own).join(first.select("gram", "content", "first"), ["gram", "content"]).where(place > F.col("first"))
                     .select(*key, F.shiftright("run", RUN_BITS).alias("start"), (F.shiftright("run", RUN_BITS) + F.col("run").bitwiseAND(COUNT) + length - 1).alias("end")))
        small = first.where("not large")
        mixed = small.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
        few.append(small.join(mixed, "gram").select("gram", "first.*"))
        if not sizes or runs.where("large").isEmpty():  # a gram that is a whole window has one content
            break
        large = first.where("large").select("gram", "first.*", *own)
        runs = _repeated(map_arrow(large if own else with_text(large), split(sizes.pop(0)), f"{kind}, text binary"))
        release(docs.sparkSession)

    def cut_out():
        def step(batch):
            for part in slices(batch, "text", 1 << 19):
                picked, to, row, begin = run_strings(part, length)
                yield {"gram": part.column("grams").flatten(), "doc": part.column("doc").take(pa.array(row)), "tie": part.column("tie").take(pa.array(row)), "start": begin,
                       "content": pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(to.astype(np.int32)), pa.py_buffer(picked)])}
        return step

    strings = map_arrow(with_text(reduce(DataFrame.union, few)), cut_out, "gram bigint, doc bigint, tie bigint, start bigint, content binary") \
        .repartition("gram").sortWithinPartitions("gram", *key, "start")

    def merge():
        held: list[pa.RecordBatch] = []

        def solve(table: pa.Table) -> dict:
            data, at = utf8(table.column("content"))
            flag = repeated_windows(data, at, length)
            opens, closes = flag.copy(), flag.copy()
            opens[1:] &= ~flag[:-1]
            closes[:-1] &= ~flag[1:]
            begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
            row = np.searchsorted(at, begin, "right") - 1
            start = table.column("start").to_numpy()[row] - at[row]
            return {"doc": table.column("doc").take(pa.array(row)), "tie": table.column("tie").take(pa.array(row)), "start": start + begin, "end": start + end + length}

        def step(batch):
            held.append(batch)
            table = pa.Table.from_batches(held)
            gram = table.column("gram").to_numpy()
            opens = np.flatnonzero(gram[1:] != gram[:-1]) + 1  # a gram's strings stay together
            _, at = utf8(table.column("content"))
            a = 0
            while len(opens) and at[opens[-1]] - at[a] >= MERGE_BYTES:
                k = np.searchsorted(at[opens], at[a] + MERGE_BYTES)
                yield solve(table.slice(a, opens[k] - a))
                a = int(opens[k])
                opens = opens[k + 1:]
            held[:] = table.slice(a).combine_chunks().to_batches()

        def rest():
            if held:
                yield solve(pa.Table.from_batches(held))

        step.rest = rest
        return step

    merged = materialize(map_arrow(strings, merge, "doc bigint, tie bigint, start bigint, end bigint"))
    release(docs.sparkSession)
    spans = reduce(DataFrame.union, again).union(merged).groupBy(*key).agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    spans = spans if repeated else written(spans)

    def remove():
        def step(batch):
            for part in slices(batch, "text"):
                data, at = utf8(part.column("text"))
                row = np.repeat(np.arange(part.num_rows), part.column("starts").value_lengths().fill_null(0).to_numpy())
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, at[row] + part.column("starts").flatten().to_numpy(), 1)
                np.add.at(change, at[row] + part.column("ends").flatten().to_numpy(), -1)
                gone = np.cumsum(change)[:-1] > 0
                for k in np.flatnonzero(part.column("again").to_numpy(zero_copy_only=False)):
                    gone[at[k]:at[k + 1]] = at[k + 1] - at[k] >= length
                if whole_characters and len(data):
                    first = np.flatnonzero(data & 0xC0 != 0x80)
                    gone = np.repeat(np.logical_and.reduceat(gone, first), np.diff(first, append=len(data)))
                left = np.concatenate([[0], np.cumsum(~gone)])[at]
                edge = np.ones(len(data) + 1, bool)
                edge[1:-1] = gone[1:] != gone[:-1]
                edge[at] = True
                cuts = np.flatnonzero(edge)
                begin, end = cuts[:-1], cuts[1:]
                begin, end = begin[gone[begin]], end[gone[begin]]
                owner = np.searchsorted(at, begin, "right") - 1
                lists = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
                as_lists = lambda x: pa.ListArray.from_arrays(pa.array(lists), pa.array(x - at[owner], pa.int64()))
                yield {"id": part.column("id"), "kept": pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone])]),
                       "starts": as_lists(begin), "ends": as_lists(end), "n_bytes": np.diff(at), "n_removed": np.diff(at) - np.diff(left)}
        return step

    if not repeated:  # texts without spans need no join
        marked = mark_among(rows, spans, "doc", "cut")
        none = F.lit(None).cast("array<bigint>")
        whole = marked.where("cut").drop("cut").join(spans, key, "left").unionByName(marked.where("not cut").drop("cut").withColumns({"starts": none, "ends": none}))
        out = whole.select(F.nullif("doc", F.lit(-2**63)).alias("id"), "text", "starts", "ends", F.lit(False).alias("again"))
        return map_arrow(out, remove, REMOVED).withColumnRenamed("id", id_col)
    # rows repeated as a whole share a key; all but one of them repeat that one
    counted = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*key, F.lit(True).alias("several"))
    whole = rows.join(spans, key, "left").join(counted, key, "left")
    number = F.when(F.col("several"), F.row_number().over(_same(key))).otherwise(1)
    out = whole.select(F.nullif("doc", F.lit(-2**63)).alias("id"), "text", "starts", "ends", (number > 1).alias("again"))
    return map_arrow(out, remove, REMOVED).withColumnRenamed("id", id_col)


def _same(key: list[str]):
    from pyspark.sql import Window
    return Window.partitionBy(*key).orderBy(*key)
