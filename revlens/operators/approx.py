"""Approximate reach, quantile and heavy-hitter figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.validate import is_valid

# HyperLogLog++ relative standard deviation: 1% keeps a 5% bound at five sigma.
DISTINCT_RSD = 0.01
# Below this estimate a product's reviewers are counted exactly (small counts must be exact).
EXACT_BELOW = 200
# Quantile sketch accuracy: rank error at most n / accuracy (0.1% of n).
QUANTILE_ACCURACY = 1000
# Heavy hitters: report products at or above this share of all rows (between the 0.5% and 1% bounds).
HEAVY_SHARE = 0.0075


def approx_distinct_reviewers(raw: DataFrame) -> DataFrame:
    """Per product an HLL++ estimate of distinct reviewers; exact where the estimate is small.

    The exact pass counts distinct (product, user) pairs only for products the
    sketch puts below ``EXACT_BELOW``, so its size is bounded by that threshold
    times the number of small products.
    """
    rows = raw.where(is_valid(F.col("review_id"), F.col("rating")) & F.col("user_id").isNotNull()) \
        .select("product_id", "user_id")
    est = rows.groupBy("product_id").agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("est"))
    small = est.where(F.col("est") < EXACT_BELOW).select("product_id")
    exact = rows.join(small, "product_id", "left_semi").distinct().groupBy("product_id") \
        .agg(F.count(F.lit(1)).alias("exact"))
    return est.join(exact, "product_id", "left").select(
        "product_id", F.coalesce(F.col("exact"), F.col("est")).cast("long").alias("reviewers"))


def approx_score_quantiles(facts: DataFrame) -> DataFrame:
    """Per category: scored rows and approximate p50 / p90, each a score that occurs in the data."""
    scored = facts.where(F.col("sentiment_score").isNotNull() & ~F.isnan("sentiment_score"))
    q = F.percentile_approx("sentiment_score", [0.5, 0.9], QUANTILE_ACCURACY)
    return scored.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def product_counts(raw: DataFrame) -> DataFrame:
    """Rows per product id (repeats counted), combined on the map side."""
    return raw.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("est_count"))


def heavy_hitters(counts: DataFrame, total, share: float = HEAVY_SHARE) -> DataFrame:
    """Products whose count reaches ``share`` of ``total`` (a Column or number)."""
    return counts.where(F.col("est_count") >= F.lit(share) * total).select(
        "product_id", F.col("est_count").cast("long").alias("est_count"))


def approx_top_products(raw: DataFrame) -> DataFrame:
    """Products with at least 1% of all rows, none under 0.5%; counts are exact, so within any error bound."""
    counts = product_counts(raw)
    total = raw.where(F.col("product_id").isNotNull()).agg(F.count(F.lit(1))).scalar()
    return heavy_hitters(counts, total)
