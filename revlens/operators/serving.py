"""Dashboard reads: ordered listings, the recent slice and headline figures.

The recent slice and the top-k listings are ``orderBy().limit()``, which Spark
plans as a per-partition top-k merged into one small result: no global sort of
the fact table. Full listings with a rank use the distributed ``global_rank``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import cut
from revlens.operators.aggregates import agg_by_country, agg_by_product, agg_timeseries, label_counts
from revlens.operators.ranking import global_rank, top_n

RECENT_SLICE = 200
PREVIEW_WIDTH = 60


def recency_order() -> list[Column]:
    """Newest processing first, then newest event (nulls last), then review id: a total order."""
    return [F.col("processed_at").desc_nulls_last(), F.col("event_ts").desc_nulls_last(),
            F.col("review_id").asc_nulls_last()]


def product_order() -> list[Column]:
    return [F.col("total_reviews").desc(), F.col("product_id").asc_nulls_last(),
            F.col("product_name").asc_nulls_last(), F.col("category").asc_nulls_last()]


def recent_slice(facts: DataFrame, n: int = RECENT_SLICE) -> DataFrame:
    """The ``n`` most recently processed facts with their rank (processing time, not event time)."""
    return top_n(facts, recency_order(), n)


def recent_reviews(facts: DataFrame, n: int = RECENT_SLICE) -> DataFrame:
    return recent_slice(facts, n).select(
        "rank", "review_id", "product_name", "category", F.col("rating").cast("smallint").alias("rating"),
        "sentiment_score", "sentiment_label", "country", "event_ts")


# Column titles of the dashboard's recent-review list (kept in the dashboard's language).
DISPLAY_TITLES = {"product_name": "Producto", "rating": "Rating", "sentiment_label": "Sentimiento",
                  "sentiment_score": "Score", "country": "País"}


def recent_display(facts: DataFrame, n: int = RECENT_SLICE) -> DataFrame:
    """The recent slice as the dashboard lists it: five columns under their display titles."""
    return recent_slice(facts, n).select("rank", *[F.col(c).alias(t) for c, t in DISPLAY_TITLES.items()])


def products_by_volume(facts: DataFrame) -> DataFrame:
    ranked = global_rank(agg_by_product(facts), product_order())
    return ranked.select("rank", "product_id", "product_name", "category", "total_reviews", "avg_rating",
                         "avg_sentiment", "positivos", "neutros", "negativos", "last_updated")


def top_products(facts: DataFrame, n: int = 8) -> DataFrame:
    top = top_n(agg_by_product(facts), product_order(), n)
    return top.select("rank", "product_name", "total_reviews", "avg_sentiment")


def top_products_labels(facts: DataFrame, n: int = 10) -> DataFrame:
    top = top_n(agg_by_product(facts), product_order(), n)
    return top.select("rank", "product_name", F.col("positivos").alias("positive"),
                      F.col("neutros").alias("neutral"), F.col("negativos").alias("negative"), "total_reviews")


def timeseries_ordered(facts: DataFrame) -> DataFrame:
    ranked = global_rank(agg_timeseries(facts),
                         [F.col("hour_bucket").asc_nulls_last(), F.col("category").asc_nulls_last()], "seq")
    return ranked.select("seq", "hour_bucket", "category", "num_reviews", "avg_sentiment", "avg_rating")


def countries_by_volume(facts: DataFrame, n: int = 15) -> DataFrame:
    """Countries by count descending, then code (nulls last); ``n`` = 0 keeps all."""
    order = [F.col("total_reviews").desc(), F.col("country").asc_nulls_last()]
    agg = agg_by_country(facts)
    ranked = global_rank(agg, order) if n == 0 else top_n(agg, order, n)
    return ranked.select("rank", "country", "total_reviews", "avg_sentiment")


def recent_label_counts(facts: DataFrame, n: int = RECENT_SLICE) -> DataFrame:
    return label_counts(recent_slice(facts, n)).select("sentiment_label", "count", "rank")


def preview_rows(facts: DataFrame, n: int = 5, width: int = PREVIEW_WIDTH) -> DataFrame:
    """The ``n`` facts with the smallest review id, strings cut to ``width`` code points."""
    first = facts.orderBy(F.col("review_id").asc_nulls_last()).limit(n)
    cols = [cut(F.col(f.name), width).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
            for f in facts.schema.fields]
    return first.select(*cols)


# --- headline figures ---------------------------------------------------------------

def kpi_total_reviews(facts: DataFrame) -> DataFrame:
    """Sum of review counts over the product aggregate; 0 with no facts."""
    return agg_by_product(facts).agg(
        F.coalesce(F.sum("total_reviews"), F.lit(0)).cast("long").alias("total_reviews"))


def kpi_product_count(facts: DataFrame) -> DataFrame:
    """Rows of the product aggregate (distinct id, name, category)."""
    return agg_by_product(facts).agg(F.count(F.lit(1)).cast("long").alias("products"))


def kpi_recent_sentiment(facts: DataFrame, n: int = RECENT_SLICE) -> DataFrame:
    """Unrounded mean score of the recent slice; 0.0 when it holds no score."""
    return recent_slice(facts, n).agg(
        F.coalesce(F.avg("sentiment_score"), F.lit(0.0)).cast("double").alias("avg_sentiment"))


def kpi_recent_pct_positive(facts: DataFrame, n: int = RECENT_SLICE) -> DataFrame:
    """100 x positives / rows of the recent slice; 0.0 for an empty slice."""
    pct = F.try_divide(F.count_if(F.col("sentiment_label") == "Positivo") * F.lit(100.0), F.count(F.lit(1)))
    return recent_slice(facts, n).agg(F.coalesce(pct, F.lit(0.0)).cast("double").alias("pct_positive"))


def overview_from(products: DataFrame, recent: DataFrame) -> DataFrame:
    """Headline figures from product groups (with total_reviews) and the recent slice, in one row.

    With no facts every figure is 0; with facts but no score in the slice the mean is null.
    """
    parts = (
        products.select(F.lit("p").alias("_s"), F.col("total_reviews").cast("long").alias("_t"),
                        F.lit(None).cast("double").alias("_score"), F.lit(None).cast("string").alias("_label"))
        .unionByName(recent.select(F.lit("r").alias("_s"), F.lit(None).cast("long").alias("_t"),
                                   F.col("sentiment_score").alias("_score"),
                                   F.col("sentiment_label").alias("_label"))))
    is_p, is_r = F.col("_s") == "p", F.col("_s") == "r"
    recent_rows = F.count_if(is_r)
    return parts.agg(
        F.coalesce(F.sum(F.when(is_p, F.col("_t"))), F.lit(0)).cast("long").alias("total_reviews"),
        F.when(recent_rows == 0, F.lit(0.0)).otherwise(F.avg(F.when(is_r, F.col("_score"))))
        .cast("double").alias("recent_avg_sentiment"),
        F.coalesce(F.try_divide(F.count_if(is_r & (F.col("_label") == "Positivo")) * F.lit(100.0), recent_rows),
                   F.lit(0.0)).cast("double").alias("recent_pct_positive"),
        F.count_if(is_p).cast("long").alias("products"))


def dashboard_overview(facts: DataFrame, n: int = RECENT_SLICE) -> DataFrame:
    """Four headline figures in one row: total reviews, recent mean score, recent % positive, products."""
    return overview_from(agg_by_product(facts), recent_slice(facts, n))
