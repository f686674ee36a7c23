"""Documents together with the next one by id, without sorting them in one task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.llm.texts import map_arrow, slices

_NULL = -2**63  # stands for a null id, which comes before all others


def map_with_next(docs: DataFrame, compare: Callable[[pa.Array, np.ndarray], dict], schema: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Run ``compare`` on runs of documents that follow each other by id; the last one is followed by the first.

    ``compare`` gets the texts of a run and the places in it whose next document is at the
    next place. It returns the columns of ``schema`` for these places, to which the id is added.
    Every row is at such a place exactly once. Null texts count as empty, rows that repeat an id
    follow each other by text, and a table of one row has that row as its own next.

    Documents are dealt out by ranges of ids. The first document of a range also goes
    to the range before it, so each task finds every next document itself.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NULL)).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    cuts = sorted(set(rows.approxQuantile("id", [k / n for k in range(1, n)], 0.1 / n)))
    place = F.size(F.filter(F.array(*[F.lit(int(c)) for c in cuts]), lambda c: c <= F.col("id"))) if cuts else F.lit(0)
    first = rows.groupBy(place.alias("place")).agg(F.min(F.struct("id", "text")).alias("row")).select("place", "row.id").orderBy("place").collect()  # one row for each range
    before = spark.createDataFrame([(b.id, a.place) for a, b in zip(first, first[1:] + first[:1], strict=True)], "id bigint, before int")
    dealt = rows.join(F.broadcast(before), "id", "left").select("id", "text", F.explode(F.array(
        F.struct(place.alias("at"), F.lit(False).alias("again")), F.struct(F.col("before").alias("at"), F.lit(True).alias("again")))).alias("to")).where("to.at is not null")
    ordered = dealt.select("id", "text", "to.*").repartition(n, "at").sortWithinPartitions("at", "again", "id", "text")
    fields = StructType.fromDDL(f"{id_col} bigint, {schema}")

    def start():
        held: list[pa.RecordBatch] = []

        def step(batch):
            for part in slices(batch, "text", 1 << 20):
                run = pa.Table.from_batches([*held, part]).combine_chunks().to_batches()[0]
                at, again = run.column("at").to_numpy(), run.column("again").to_numpy(zero_copy_only=False)
                places = np.flatnonzero(~again[:-1] & (at[:-1] == at[1:]))
                held[:] = pa.Table.from_batches([run.slice(run.num_rows - 1)]).take([0]).to_batches()  # a copy, so the run can go
                ids = run.column("id").take(pa.array(places)).to_pylist()
                yield {id_col: [None if i == _NULL else i for i in ids]} | compare(run.column("text"), places)
        return step

    return map_arrow(ordered, start, fields)
