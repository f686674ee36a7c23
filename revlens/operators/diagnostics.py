"""Data-quality reports over landed batches: listing, manifest, lateness, renames, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.display import archive_key, batch_name, declared_rows, name_time
from revlens.functions.timestamps import hour_bucket, parse_event_ts
from revlens.operators.ranking import global_rank
from revlens.operators.validate import is_valid
from revlens.schemas import RAW_FIELDS


def batch_sizes(raw: DataFrame) -> DataFrame:
    """One row per landed batch with its landing time and row count (repeats included)."""
    return raw.groupBy("batch_file").agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"))


def list_batches(raw: DataFrame) -> DataFrame:
    """Batches oldest first with ``seq`` by landing time, then name."""
    ranked = global_rank(batch_sizes(raw), [F.col("landed_at").asc_nulls_last(), F.col("batch_file").asc()], "seq")
    return ranked.select("seq", "batch_file", "landed_at", "rows")


def batch_manifest(raw: DataFrame) -> DataFrame:
    """Name checks per batch: encoded time and count against the real landing time and rows."""
    b = batch_sizes(raw)
    expected = batch_name(F.date_trunc("second", F.col("landed_at")), F.col("rows"))
    return b.select(
        "batch_file", "landed_at",
        name_time(F.col("batch_file")).alias("name_time"),
        declared_rows(F.col("batch_file")).alias("declared_rows"),
        "rows",
        F.coalesce(F.col("batch_file") == expected, F.lit(False)).alias("name_ok"),
        archive_key(F.col("landed_at"), F.col("batch_file")).alias("archive_key"))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per batch: valid rows from hours before the landing hour, the largest delay, rows from the future."""
    ts = parse_event_ts(F.col("timestamp"))
    rows = raw.where(is_valid(F.col("review_id"), F.col("rating"))).select(
        "batch_file", "landed_at", ts.alias("event_ts")).where(F.col("event_ts").isNotNull())
    delay_us = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("event_ts"))
    return rows.groupBy("batch_file").agg(
        F.count_if(hour_bucket(F.col("event_ts")) < hour_bucket(F.col("landed_at"))).alias("late_rows"),
        F.max(F.floor(delay_us / F.lit(1_000_000)).cast("long")).alias("max_delay_seconds"),
        F.count_if(F.col("event_ts") > F.col("landed_at")).alias("future_rows"))


def product_renames(raw: DataFrame) -> DataFrame:
    """Products seen under more than one (name, category) pair, with sightings of each pair."""
    pairs = raw.where(F.col("product_id").isNotNull()).groupBy("product_id", "product_name", "category").agg(
        F.min("landed_at").alias("first_seen"), F.max("landed_at").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"))
    variants = pairs.groupBy("product_id").agg(F.count(F.lit(1)).cast("int").alias("variants")) \
        .where(F.col("variants") > 1)
    return pairs.join(variants, "product_id").select(
        "product_id", "product_name", "category", "first_seen", "last_seen", "rows", "variants")


def conflicting_duplicates(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Review ids delivered more than once, or already stored; with how their copies differ.

    Per id the raw side is reduced first (one row per id), then joined to the
    stored facts by id; stored_differs compares the stored rating and product_id
    with the extreme values of the raw copies, which detects any differing copy.
    """
    r = raw.where(F.col("review_id").isNotNull())
    per_id = r.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*[F.col(c) for c in RAW_FIELDS])).alias("variants"),
        F.countDistinct("batch_file").alias("batches"),
        F.min("rating").alias("_rmin"), F.max("rating").alias("_rmax"),
        F.count_if(F.col("rating").isNull()).alias("_rnull"),
        F.min("product_id").alias("_pmin"), F.max("product_id").alias("_pmax"),
        F.count_if(F.col("product_id").isNull()).alias("_pnull"))
    st = stored.select("review_id", F.col("rating").alias("_srating"), F.col("product_id").alias("_spid"),
                       F.lit(True).alias("stored"))
    j = per_id.join(st, "review_id", "left")
    stored_flag = F.coalesce(F.col("stored"), F.lit(False))
    rating_differs = (F.col("_rnull") > 0) | (F.col("_rmin") != F.col("_srating")) | (F.col("_rmax") != F.col("_srating"))
    pid_differs = (F.col("_pnull") > 0) | (F.col("_pmin") != F.col("_spid")) | (F.col("_pmax") != F.col("_spid"))
    return j.where((F.col("copies") > 1) | stored_flag).select(
        "review_id", "copies", "variants", "batches", stored_flag.alias("stored"),
        (stored_flag & F.coalesce(rating_differs | pid_differs, F.lit(True))).alias("stored_differs"))
