"""From queued review messages to refreshed dashboard aggregates, as one job that can be restarted.

The queue is worked off in drops. Each goes through three steps: ``land`` writes accepted bodies as batch
files, ``enrich`` turns every landed file into facts, ``refresh`` adds the new facts to the aggregates.
A step writes into a folder of its own and then records it in the step log. Only recorded folders are
ever read, so what a broken attempt left behind has no effect, and the next run goes on with the
first step that is not recorded. Deliveries that a recorded drop took are not taken again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.timestamps import parse_event_ts
from revlens.operators.aggregates import agg_by_product
from revlens.operators.dedup import first_by
from revlens.operators.merge import absent_rows
from revlens.operators.quality import constraint_violations
from revlens.operators.ranking import materialize
from revlens.operators.validate import rejection_reasons
from revlens.plans.enrich import score_facts, to_facts
from revlens.plans.landing import landed_lines, read_batches, write_batches
from revlens.schemas import FACT_COLUMNS, FACT_SCHEMA
from revlens.sources import error_log
from revlens.sources.archive import write_archive
from revlens.sources.messages import decode
from revlens.sources.storage import read_if_present
from revlens.streaming.aggregates import AggregateRefresher

STEPS = ["land", "enrich", "refresh"]
LOG_SCHEMA = T.StructType([T.StructField("drop", T.IntegerType()), T.StructField("step", T.StringType()),
                           T.StructField("folder", T.StringType()), T.StructField("done_at", T.TimestampType())])
TAKEN_SCHEMA = T.StructType([T.StructField("delivery_tag", T.LongType()), T.StructField("batch_file", T.StringType()), T.StructField("line_no", T.IntegerType())])


class QueueJob:
    """The job's state below ``root``; ``after_step`` is called with the name of every finished step."""

    def __init__(self, spark: SparkSession, root: str, stored: DataFrame, lexicon: DataFrame, after_step: Callable[[str], None] | None = None):
        self.spark, self.root, self.stored, self.lexicon = spark, root, stored, lexicon
        self.after_step = after_step or (lambda step: None)
        self.aggregates = AggregateRefresher(f"{root}/aggregates", base_facts=stored)

    def recorded(self, step: str) -> list:
        """The recorded folders of a step, one for each drop, oldest first."""
        log = read_if_present(self.spark, f"{self.root}/steps", LOG_SCHEMA)
        return [] if log is None else log.where(F.col("step") == step).orderBy("drop").collect()

    def record(self, drop: int, step: str, folder: str) -> None:
        row = self.spark.createDataFrame([(drop, step, folder)], "drop int, step string, folder string").withColumn("done_at", F.current_timestamp())
        row.write.mode("append").parquet(f"{self.root}/steps")
        self.after_step(step)

    def read_all(self, step: str, table: str, schema: T.StructType) -> DataFrame:
        """A table over all recorded drops."""
        folders = [f"{row.folder}/{table}" for row in self.recorded(step)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def run(self, messages: DataFrame) -> DataFrame:
        """Work off the queue and return the product aggregate over all facts."""
        while True:
            landed, enriched, refreshed = (self.recorded(step) for step in STEPS)
            if len(refreshed) < len(enriched):
                self.refresh(len(refreshed), enriched[len(refreshed)].folder)
            elif len(enriched) < len(landed):
                self.enrich(len(enriched), landed[len(enriched)])
            elif not self.land(len(landed), messages):
                return agg_by_product(self.stored) if not refreshed else self.aggregates.product_aggregate(self.spark)

    def land(self, drop: int, messages: DataFrame) -> bool:
        """Write the accepted bodies of new deliveries as batch files and log the others; False if there is none."""
        new = materialize(absent_rows(messages, self.read_all("land", "taken", TAKEN_SCHEMA), "delivery_tag"))
        if new.isEmpty():
            return False
        folder = f"{self.root}/land/{uuid.uuid4()}"
        lines = materialize(landed_lines(new))
        write_batches(lines, f"{folder}/files")
        error_log.append(self.spark, error_log.ingest_errors(new), f"{folder}/errors", f"land-{drop}", F.current_timestamp())
        new.select("delivery_tag").join(lines.select("delivery_tag", "batch_file", "line_no"), "delivery_tag", "left").write.parquet(f"{folder}/taken")
        self.record(drop, "land", folder)
        return True

    def enrich(self, drop: int, landed) -> None:
        """Turn the landed files of a drop into facts: for each new review id its first good delivery."""
        folder = f"{self.root}/enrich/{uuid.uuid4()}"
        run_time = F.lit(landed.done_at)  # the same for every attempt
        taken = self.spark.read.schema(TAKEN_SCHEMA).parquet(f"{landed.folder}/taken")
        lines = read_batches(self.spark, f"{landed.folder}/files").join(taken, ["batch_file", "line_no"])
        rows = materialize(decode(lines).join(taken.select("delivery_tag", "batch_file"), "delivery_tag"))
        valid = rows.where(F.size(rejection_reasons(F.col("review_id"), F.col("rating"))) == 0).withColumn("event_ts", parse_event_ts(F.col("timestamp")))
        facts = to_facts(valid, run_time, extra=["delivery_tag", "batch_file"])
        checked = materialize(facts.withColumn("violations", constraint_violations(facts)))
        errors = error_log.enrich_errors(rows).unionByName(error_log.quarantine_errors(checked))
        error_log.append(self.spark, errors, f"{folder}/errors", f"enrich-{drop}", run_time)

        payload = [c for c in checked.columns if c not in ("review_id", "batch_file", "violations")]
        per_batch = first_by(checked.where(F.size("violations") == 0), ["batch_file", "review_id"], [F.col("delivery_tag")], payload)
        scored = materialize(score_facts(per_batch, self.lexicon))
        write_archive(scored.withColumn("batch_file", F.translate("batch_file", "/", "-")), f"{self.root}/archive")
        first = first_by(scored, ["review_id"], [F.col("delivery_tag")], [c for c in FACT_COLUMNS if c != "review_id"])
        known = self.stored.select("review_id").unionByName(self.read_all("enrich", "facts", FACT_SCHEMA).select("review_id"))
        absent_rows(first, known).select(*FACT_COLUMNS).write.parquet(f"{folder}/facts")
        self.record(drop, "enrich", folder)

    def refresh(self, drop: int, folder: str) -> None:
        """Add the facts of a drop to the product, hourly and country aggregates; a second attempt replaces the first."""
        self.aggregates(self.spark.read.schema(FACT_SCHEMA).parquet(f"{folder}/facts"), drop)
        self.record(drop, "refresh", folder)
