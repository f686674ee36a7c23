"""Distributed ranking of a totally ordered DataFrame.

A window without ``partitionBy`` moves every row into one task. Instead the
input is range-partitioned on the full sort order and sorted inside each
partition. ``monotonically_increasing_id`` then carries the partition index and
the row's position inside it; a row's rank is that position plus the row count
of all earlier partitions. Rows with their places are computed once (checkpointed
to the shared folder), as a second range partitioning could draw other borders.
Only the per-partition counts (one row per partition) are gathered and broadcast.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id = partition index << 33 | row position


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back from there.

    Without a named shared folder the result is persisted (memory, then disk)
    instead: still computed once, rebuilt from its lineage if an executor is lost.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            return df.persist(StorageLevel.MEMORY_AND_DISK)
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must be a total order).

    ``kind`` is the type of the position; take ``bigint`` where rows may exceed two billion.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("_mono", F.monotonically_increasing_id()))
    placed = placed.withColumn("_pid", F.shiftright(F.col("_mono"), _ROW_BITS))
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    # one row per partition: bounded by the partition count, safe to broadcast
    ranked = placed.join(F.broadcast(offsets), "_pid")
    local = F.col("_mono").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    return ranked.withColumn(name, (F.col("_off") + local).cast(kind)).drop("_pid", "_off", "_mono")


def small_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Rank for a frame already cut to a bounded number of rows (after ``limit``)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """First ``n`` rows in ``order`` with their rank; planned as a map-side top-k, no global sort."""
    return small_rank(df.orderBy(*order).limit(n), order, name)
