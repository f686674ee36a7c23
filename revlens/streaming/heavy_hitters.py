"""The most reviewed products, kept from the review stream in a summary of fixed size.

The summary has at most ``COUNTERS`` product counts. Where more come together, the largest count
that does not fit is taken from all, and counts that reach zero go. No count ever exceeds the true
one, and it falls short by at most one part in ``COUNTERS + 1`` of all rows, however the rows are
split and in whatever order summaries are merged (Agarwal et al., Mergeable Summaries, 2012).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from revlens.operators.approx import HEAVY_SHARE
from revlens.shipping import ship_package
from revlens.streaming.sinks import publish_version, read_published

COUNTERS = 1000  # counts fall short by under 0.1% of all rows
MERGED_AT_ONCE = 64  # tasks that merge the summaries of all others before the last one does
SUMMARY = StructType([StructField("product_id", StringType()), StructField("est_count", LongType())])


def cut(counts: Counter, counters: int = COUNTERS) -> Counter:
    """The counts reduced to at most ``counters`` products."""
    if len(counts) <= counters:
        return counts
    spare = sorted(counts.values(), reverse=True)[counters]
    return Counter({key: n - spare for key, n in counts.items() if n > spare})


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One summary of a task's rows. The row without a product holds the number of all rows counted."""
    counts, total = Counter(), 0
    for batch in batches:
        table = pa.Table.from_batches([batch]).group_by("product_id").aggregate([("est_count", "sum")])
        for key, n in zip(table.column("product_id").to_pylist(), table.column("est_count_sum").to_pylist(), strict=True):
            if key is None:
                total += n
            else:
                counts[key] += n
        counts = cut(counts)
    if total or counts:
        yield pa.RecordBatch.from_arrays([pa.array([None, *counts], pa.string()), pa.array([total, *counts.values()], pa.int64())], ["product_id", "est_count"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def ones():
        for batch in batches:
            ids = batch.column("product_id").drop_null().cast(pa.string())
            seen = pc.value_counts(ids)
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([seen.field("values"), pa.nulls(1, pa.string())]), pa.concat_arrays([seen.field("counts"), pa.array([len(ids)], pa.int64())])],
                                             ["product_id", "est_count"])
    return _merge(ones())


def summarize(rows: DataFrame) -> DataFrame:
    """A summary of the products of these rows, one for each of their partitions."""
    ship_package(rows.sparkSession)
    return rows.select("product_id").mapInArrow(_count, SUMMARY)


def merged(summaries: DataFrame) -> DataFrame:
    """One summary of the rows behind all of these; it is made in two steps, so no task gets too many."""
    ship_package(summaries.sparkSession)
    return summaries.repartition(MERGED_AT_ONCE).mapInArrow(_merge, SUMMARY).repartition(1).mapInArrow(_merge, SUMMARY)


def heavy_products(summary: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products with at least ``share`` of all rows behind a summary."""
    total = summary.where("product_id is null").agg(F.coalesce(F.sum("est_count"), F.lit(0))).scalar()
    return summary.where(F.col("product_id").isNotNull() & (F.col("est_count") >= share * total))


def start_top_products(reviews: DataFrame, summary_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the summary of a review stream; each micro-batch adds to it and publishes it as a new version."""
    spark = reviews.sparkSession

    def each(batch: DataFrame, epoch: int) -> None:
        before = read_published(spark, summary_root, SUMMARY, before=epoch)
        publish_version(merged(before.unionByName(summarize(batch))), summary_root, epoch)

    w = reviews.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def top_products(spark: SparkSession, summary_root: str) -> DataFrame:
    """The most reviewed products as of the latest micro-batch."""
    return heavy_products(read_published(spark, summary_root, SUMMARY))
