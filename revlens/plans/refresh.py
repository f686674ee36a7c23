"""The aggregate refresh: all facts to the product, hour x category and country tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.rounding import rounded_mean_decimal
from revlens.operators.aggregates import (
    RATING_DIGITS, agg_by_country, agg_timeseries, product_partials, product_storage_rows)
from revlens.operators.dedup import first_by
from revlens.operators.merge import upsert_all, upsert_columns
from revlens.functions.rounding import rounded_mean
from revlens.sources import error_log, snapshots

PRODUCT_COLUMNS = ["product_id", "product_name", "category", "total_reviews", "avg_rating", "avg_sentiment",
                   "positivos", "neutros", "negativos", "last_updated"]


def fresh_product_rows(facts: DataFrame) -> DataFrame:
    """One product row per product_id in storage types.

    A renamed product has several (name, category) groups; the group with the
    latest last_updated wins, then the smallest name, then category (nulls last).
    """
    p = product_partials(facts)
    rows = p.select(
        "product_id", "product_name", "category",
        F.col("total_reviews").cast("int").alias("total_reviews"),
        rounded_mean_decimal(F.col("_rs"), F.col("_rn"), RATING_DIGITS).alias("avg_rating"),
        rounded_mean(F.col("_ss"), F.col("_sn"), 4).alias("avg_sentiment"),
        F.col("positivos").cast("int").alias("positivos"),
        F.col("neutros").cast("int").alias("neutros"),
        F.col("negativos").cast("int").alias("negativos"),
        "last_updated")
    order = [-F.unix_micros("last_updated"), F.col("product_name"), F.col("category")]
    payload = [c for c in PRODUCT_COLUMNS if c != "product_id"]
    return first_by(rows, ["product_id"], order, payload).select(*PRODUCT_COLUMNS)


def merged_product_summary(facts: DataFrame, product_summary: DataFrame) -> DataFrame:
    """Fresh product rows upserted into the stored summary (all columns of a match overwritten)."""
    target = product_storage_rows(product_summary.select(*PRODUCT_COLUMNS))
    return upsert_all(target, fresh_product_rows(facts), "product_id")


def product_metrics_upsert(facts: DataFrame, product_summary: DataFrame) -> DataFrame:
    """Variant that keeps the stored name and category of matched products."""
    target = product_storage_rows(product_summary.select(*PRODUCT_COLUMNS))
    return upsert_columns(target, fresh_product_rows(facts), "product_id", keep=["product_name", "category"])


def country_source(facts: DataFrame) -> DataFrame:
    """Fresh country aggregate without the null-country group (the stored key cannot be null)."""
    return agg_by_country(facts).where(F.col("country").isNotNull())


def merged_country_summary(facts: DataFrame, country_summary: DataFrame) -> DataFrame:
    target = country_summary.select("country", F.col("total_reviews").cast("long").alias("total_reviews"),
                                    F.col("avg_sentiment").cast("double").alias("avg_sentiment"))
    return upsert_all(target, country_source(facts), "country")


def timeseries_table(facts: DataFrame) -> DataFrame:
    """The stored hourly series: no null hour or category, storage types, a meaningless positive id."""
    ts = agg_timeseries(facts).where(F.col("hour_bucket").isNotNull() & F.col("category").isNotNull())
    return ts.select(
        (F.monotonically_increasing_id() + F.lit(1)).alias("id"),
        "hour_bucket", "category", F.col("num_reviews").cast("int").alias("num_reviews"), "avg_sentiment",
        F.col("avg_rating").cast("decimal(4,2)").alias("avg_rating"))


def timeseries_rejects(facts: DataFrame) -> DataFrame:
    """Hourly groups the stored series cannot hold (null hour or category), for the error log."""
    ts = agg_timeseries(facts).where(F.col("hour_bucket").isNull() | F.col("category").isNull())
    return ts.select(F.concat(F.lit("null_group: hour="), F.coalesce(F.col("hour_bucket").cast("string"),
                                                                       F.lit("null")),
                              F.lit(" category="), F.coalesce(F.col("category"), F.lit("null")),
                              F.lit(" rows="), F.col("num_reviews").cast("string")).alias("error_message"))


def country_rejects(facts: DataFrame) -> DataFrame:
    """The null-country group, which the stored country summary cannot hold, for the error log."""
    return agg_by_country(facts).where(F.col("country").isNull()).select(
        F.concat(F.lit("null_group: country=null rows="), F.col("total_reviews").cast("string")).alias("error_message"))


def log_rejects(rejects: DataFrame, log_root: str, run_id: str) -> None:
    """Append groups that a stored table cannot hold to the error log."""
    error_log.append(rejects.sparkSession, rejects.select(F.lit("refresh").alias("pipeline_name"), "error_message"), log_root, run_id, F.current_timestamp())


# --- the job with its writes ------------------------------------------------------------

def run_refresh(facts: DataFrame, store_root: str, product_summary: DataFrame, country_summary: DataFrame,
                log_root: str, run_id: str = "refresh") -> bool:
    """Recompute the aggregates from all facts and publish them; with no facts change nothing.

    The hourly series is replaced by a complete new version (readers see the old
    or the new one, never a partial one) and groups it cannot hold go to the
    error log; the country and product summaries are upserted into new versions
    starting from their latest published version (or the given tables).
    """
    spark = facts.sparkSession
    if facts.isEmpty():
        return False
    snapshots.publish(timeseries_table(facts), f"{store_root}/agg_timeseries")
    rejects = timeseries_rejects(facts).unionByName(country_rejects(facts))
    log_rejects(rejects, log_root, run_id)
    countries = snapshots.read_latest_or(spark, f"{store_root}/agg_by_country", country_summary)
    snapshots.publish(merged_country_summary(facts, countries), f"{store_root}/agg_by_country")
    products = snapshots.read_latest_or(spark, f"{store_root}/agg_by_product", product_summary)
    snapshots.publish(merged_product_summary(facts, products), f"{store_root}/agg_by_product")
    return True
