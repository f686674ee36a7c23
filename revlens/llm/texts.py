"""Vectorised access to text columns inside Arrow-batched tasks.

The operators read a batch's text column as one UTF-8 byte buffer with row
offsets and compute on all rows of a slice at once. Slices hold about a megabyte,
so the memory of a task does not depend on how many rows a batch has; a single
longer text forms a slice of its own.
"""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revlens.operators.ranking import materialize
from revlens.shipping import ship_package

SLICE_BYTES = 1 << 20
FILTER_BITS = 1 << 26
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes."""
    _, at = utf8(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 256)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n + 1], _powers[1][:n + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any substring."""
    power, _ = _power(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings [start, end); equal substrings have equal hashes anywhere."""
    _, inverse = _power(len(prefix) - 1)
    return mix((prefix[end] - prefix[start]) * inverse[start] + (end - start).astype(np.uint64))


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (a run without ASCII white space), and per row the first word's number."""
    inside = np.empty(len(data) + 1, bool)
    inside[:-1] = ~WHITE[data]
    inside[-1] = False
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside[:-1] & ~inside[1:]
    cuts = at[1:][at[1:] > 0] - 1
    last[cuts] = inside[cuts]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, at)


def map_arrow(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], Iterator[dict]]], schema: str | StructType) -> DataFrame:
    """Run a per-task function over Arrow batches; it yields columns by name for the given schema."""
    ship_package(df.sparkSession)
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    kinds = to_arrow_schema(fields)

    def run(batches):
        step = start()
        for batch in batches:
            for out in step(batch):
                yield pa.RecordBatch.from_arrays([_column(out[f.name], f.type) for f in kinds], schema=kinds)
        for out in getattr(step, "rest", tuple)():
            yield pa.RecordBatch.from_arrays([_column(out[f.name], f.type) for f in kinds], schema=kinds)
        del step
        return_memory()

    return df.mapInArrow(run, fields)


def return_memory() -> None:
    """Give freed memory back to the system: Spark keeps Python workers for later tasks, and they would hold it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def _column(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.array(values, kind)


def written(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a compressed table in the shared checkpoint folder and read it from there.

    Takes a fraction of the space of a checkpoint, which holds plain rows. Like
    checkpoints, the table stays until that folder is cleared. Without a named
    folder the result is persisted.
    """
    spark = df.sparkSession
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        return materialize(df)
    path = f"{folder}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of results that nothing refers to any more.

    Spark does so when its driver's JVM collects garbage, which may take longer than a
    job has disk for. Call it after a result was written and its inputs went out of use.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def filter_place(key: str) -> Column:
    """The place of a key in a filter made by ``key_filter``."""
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))


def key_filter(rows: DataFrame, key: str) -> np.ndarray:
    """A bit array of fixed size that tells which keys ``rows`` surely lacks.

    Tasks use it to leave out most texts before these are shuffled to a join with ``rows``.
    """
    place = rows.select((filter_place(key) + 1).alias("place"))
    parts = place.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts:
        out[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def mark_among(rows: DataFrame, keys: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: false only for rows whose key ``keys`` surely lacks. The broadcast filter has a fixed size."""
    place = lambda: filter_place(key) + 1
    parts = keys.select(place().alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits"))
    bit = F.bitmap_bit_position(place()).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.call_function("pmod", F.call_function("div", byte, F.element_at(F.array(*[F.lit(1 << k) for k in range(8)]), bit.bitwiseAND(7) + 1)), F.lit(2)) == 1, F.lit(False))
    return rows.join(F.broadcast(parts), F.bitmap_bucket_number(place()) == F.col("_part"), "left").withColumn(name, held).drop("_part", "_bits")


def may_hold(keys: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether the keys at these places may be among those of a filter."""
    return (keys[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def share_of(rows: DataFrame, by: str | None, most: int, key: str, groups: int = 1000) -> DataFrame:
    """A repeatable sample of about ``most`` rows of each group, chosen by the hash of ``key``.

    Groups are counted first, so the sample's size does not grow with the input. Only the
    ``groups`` largest groups take part; their sizes, one row each, are broadcast.
    """
    part = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / (1 << 30)
    if by is None:
        total = rows.count()
        return rows.where(part < most / max(total, 1))
    sizes = rows.groupBy(by).agg(F.count(F.lit(1)).alias("_size")).orderBy(F.desc("_size"), by).limit(groups)
    return rows.join(F.broadcast(sizes), by).where(part < most / F.col("_size")).drop("_size")
