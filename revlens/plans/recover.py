"""Quarantined reviews with a repairable fault, added to the facts after all.

A missing product name comes from the product summary. Names, categories and texts that are too long
are cut; a reviewer id or country that is too long becomes null, as a cut one would mean another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators.dedup import first_by
from revlens.operators.quality import constraint_violations
from revlens.operators.ranking import materialize
from revlens.plans.enrich import batch_candidates, score_facts
from revlens.plans.refresh import run_refresh
from revlens.schemas import FACT_COLUMNS, FACT_LENGTH_LIMITS, FACT_SCHEMA
from revlens.sources import error_log


def quarantined(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """The first landed row of each review id that has no fact, as an unscored fact with its violations."""
    rows = batch_candidates(raw)
    payload = [c for c in rows.columns if c != "review_id"]
    first = first_by(rows, ["review_id"], [F.col("landed_at"), F.col("batch_file")], payload)
    return first.join(facts.select("review_id"), "review_id", "left_anti")


def repair(rows: DataFrame, product_summary: DataFrame) -> DataFrame:
    """Repair the fields that fail, but for the text, whose whole length is still to be scored.

    ``repaired`` holds the violations that a row had, ``violations`` those that are left.
    """
    names = product_summary.groupBy("product_id").agg(F.min("product_name").alias("known_name"))
    fits = lambda c: F.char_length(c) <= FACT_LENGTH_LIMITS[c]
    cut = lambda c: F.substring(c, 1, FACT_LENGTH_LIMITS[c])
    fixed = rows.withColumnRenamed("violations", "repaired").join(names, "product_id", "left") \
        .withColumn("product_name", F.coalesce("product_name", "known_name")).drop("known_name") \
        .withColumns({"product_name": cut("product_name"), "category": cut("category"), "user_id": F.when(fits("user_id"), F.col("user_id")), "country": F.when(fits("country"), F.col("country"))})
    return fixed.withColumn("violations", F.array_remove(constraint_violations(fixed), "review_text_too_long"))


def run_recovery(raw: DataFrame, lexicon: DataFrame, product_summary: DataFrame, country_summary: DataFrame,
                 facts_root: str, store_root: str, log_root: str, run_id: str) -> DataFrame:
    """Append the repaired reviews to the fact table and refresh the aggregates; returns them with what was ``repaired``.

    The fact table lies in partitions ``batch=<name>``. Repaired rows form the partition ``run_id``: a
    stopped run that is repeated replaces its own rows, and a later run finds nothing more to repair.
    Rows that still fail go to the error log with their reasons.
    """
    spark = raw.sparkSession
    table = spark.read.schema(T.StructType([*FACT_SCHEMA.fields, T.StructField("batch", T.StringType())]))
    checked = materialize(repair(quarantined(raw, table.parquet(facts_root).where(F.col("batch") != run_id)), product_summary))
    scored = score_facts(checked.where(F.size("violations") == 0).drop("violations", "batch_file", "landed_at"), lexicon)
    added = materialize(scored.withColumn("review_text", F.substring("review_text", 1, FACT_LENGTH_LIMITS["review_text"])))
    added.select(*FACT_COLUMNS, F.lit(run_id).alias("batch")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(facts_root)
    error_log.append(spark, error_log.quarantine_errors(checked), log_root, run_id, F.current_timestamp())
    run_refresh(table.parquet(facts_root).select(*FACT_COLUMNS), store_root, product_summary, country_summary, log_root, run_id)
    return added
