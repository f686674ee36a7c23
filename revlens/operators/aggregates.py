"""Aggregates of the review fact table (product, hour x category, country, category, labels).

Every aggregate is a plain grouped aggregate planned as partial plus final, so
a hot product or country is combined on the map side. Means are exact: an
integer sum in output units and a count, rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.labels import rating_band
from revlens.functions.rounding import rounded_mean, rounded_mean_decimal, to_units
from revlens.functions.timestamps import hour_bucket
from revlens.operators.ranking import global_rank

RATING_DIGITS = 2
SCORE_DIGITS = 4


def _rating_parts():
    return [F.sum(to_units(F.col("rating"), RATING_DIGITS)).alias("_rs"), F.count("rating").alias("_rn")]


def _score_parts():
    return [F.sum(to_units(F.col("sentiment_score"), SCORE_DIGITS)).alias("_ss"),
            F.count("sentiment_score").alias("_sn")]


def product_partials(facts: DataFrame) -> DataFrame:
    """Additive per-product state: counts, unit sums and latest processing time.

    Used both for the batch aggregate and for keeping it current from a stream.
    """
    return facts.groupBy("product_id", "product_name", "category").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        *_rating_parts(), *_score_parts(),
        F.count_if(F.col("sentiment_label") == "Positivo").alias("positivos"),
        F.count_if(F.col("sentiment_label") == "Neutro").alias("neutros"),
        F.count_if(F.col("sentiment_label") == "Negativo").alias("negativos"),
        F.max("processed_at").alias("last_updated"),
    )


def finish_product(partials: DataFrame) -> DataFrame:
    return partials.select(
        "product_id", "product_name", "category",
        F.col("total_reviews").cast("long").alias("total_reviews"),
        rounded_mean(F.col("_rs"), F.col("_rn"), RATING_DIGITS).alias("avg_rating"),
        rounded_mean(F.col("_ss"), F.col("_sn"), SCORE_DIGITS).alias("avg_sentiment"),
        F.col("positivos").cast("long").alias("positivos"),
        F.col("neutros").cast("long").alias("neutros"),
        F.col("negativos").cast("long").alias("negativos"),
        "last_updated",
    )


def agg_by_product(facts: DataFrame) -> DataFrame:
    """Per (product_id, product_name, category): count, rounded means, label counts, latest processing."""
    return finish_product(product_partials(facts))


def timeseries_partials(facts: DataFrame) -> DataFrame:
    return facts.groupBy(hour_bucket(F.col("event_ts")).alias("hour_bucket"), "category").agg(
        F.count(F.lit(1)).alias("num_reviews"), *_score_parts(), *_rating_parts())


def finish_timeseries(partials: DataFrame) -> DataFrame:
    return partials.select(
        "hour_bucket", "category", F.col("num_reviews").cast("long").alias("num_reviews"),
        rounded_mean(F.col("_ss"), F.col("_sn"), SCORE_DIGITS).alias("avg_sentiment"),
        rounded_mean(F.col("_rs"), F.col("_rn"), RATING_DIGITS).alias("avg_rating"))


def agg_timeseries(facts: DataFrame) -> DataFrame:
    """Per event hour (UTC) and category; hours without facts are absent, late facts count in their hour."""
    return finish_timeseries(timeseries_partials(facts))


def country_partials(facts: DataFrame) -> DataFrame:
    return facts.groupBy("country").agg(F.count(F.lit(1)).alias("total_reviews"), *_score_parts())


def finish_country(partials: DataFrame) -> DataFrame:
    return partials.select(
        "country", F.col("total_reviews").cast("long").alias("total_reviews"),
        rounded_mean(F.col("_ss"), F.col("_sn"), SCORE_DIGITS).alias("avg_sentiment"))


def agg_by_country(facts: DataFrame) -> DataFrame:
    """Per exact country value (null its own group): count and rounded mean score."""
    return finish_country(country_partials(facts))


def agg_by_category(facts: DataFrame) -> DataFrame:
    """Per category: rounded mean score, rounded mean rating, count."""
    return facts.groupBy("category").agg(F.count(F.lit(1)).alias("total"), *_score_parts(), *_rating_parts()).select(
        "category",
        rounded_mean(F.col("_ss"), F.col("_sn"), SCORE_DIGITS).alias("avg_sentiment"),
        rounded_mean(F.col("_rs"), F.col("_rn"), RATING_DIGITS).alias("avg_rating"),
        F.col("total").cast("long").alias("total"))


def label_counts(df: DataFrame) -> DataFrame:
    """Rows per sentiment label with rank by count descending, then label (nulls last)."""
    counts = df.groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("count"))
    return global_rank(counts, [F.col("count").desc(), F.col("sentiment_label").asc_nulls_last()])


def label_distribution(facts: DataFrame) -> DataFrame:
    return label_counts(facts).select("sentiment_label", "count", "rank")


def rating_sentiment_agreement(facts: DataFrame) -> DataFrame:
    """Cross-tab of rating x label with the share of each rating and agreement with the rating band."""
    from pyspark.sql import Window
    pairs = facts.groupBy("rating", "sentiment_label").agg(F.count(F.lit(1)).alias("count"))
    # the window is keyed by rating, a handful of values per key
    per_rating = F.sum("count").over(Window.partitionBy("rating"))
    return pairs.select(
        F.col("rating").cast("smallint").alias("rating"), "sentiment_label", "count",
        (F.col("count") / per_rating).alias("share"),
        F.coalesce(rating_band(F.col("rating")) == F.col("sentiment_label"), F.lit(False)).alias("agrees"))


def reconcile_aggregates(facts: DataFrame) -> DataFrame:
    """Fact count against the totals of the three aggregates, from a single scan of the facts.

    One grouping-sets aggregate computes the product, hour x category and country
    groups and the grand total together (Spark expands each fact once per set and
    combines map-side); the group sizes are then summed per set.
    """
    hour = hour_bucket(F.col("event_ts")).alias("hour_bucket")
    labelled = F.col("sentiment_label").isin("Positivo", "Neutro", "Negativo")
    keys = ["product_id", "product_name", "category", "hour_bucket", "country"]
    groups = facts.select("product_id", "product_name", "category", "country", hour, labelled.alias("_lab")) \
        .groupingSets([["product_id", "product_name", "category"], ["hour_bucket", "category"], ["country"], []],
                      *keys) \
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("_lab").alias("l"), F.grouping_id().alias("g"))
    # grouping id bits follow ``keys``, most significant first: 0 where the set groups by the column
    gid = {"facts": 0b11111, "by_product": 0b00011, "by_hour": 0b11001, "by_country": 0b11110}
    z = F.lit(0).cast("long")
    out = groups.agg(
        *[F.coalesce(F.sum(F.when(F.col("g") == v, F.col("n"))), z).cast("long").alias(k) for k, v in gid.items()],
        F.coalesce(F.sum(F.when(F.col("g") == gid["by_product"], F.col("l"))), z).cast("long").alias("labelled"))
    return out.withColumn("consistent", (F.col("facts") == F.col("by_product"))
                          & (F.col("facts") == F.col("by_hour")) & (F.col("facts") == F.col("by_country")))


def reviewer_activity(facts: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct products and countries, first and last review, mean rating, share positive.

    Bulk or fake reviewers stand out by volume, reach and a one-sided label mix.
    Facts without a reviewer are left out.
    """
    rows = facts.where(F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("product_id").alias("products"),
        F.countDistinct("country").alias("countries"),
        F.min("event_ts").alias("first_review"), F.max("event_ts").alias("last_review"),
        *_rating_parts(),
        F.count_if(F.col("sentiment_label") == "Positivo").alias("_pos")).select(
        "user_id", "reviews", "products", "countries", "first_review", "last_review",
        rounded_mean(F.col("_rs"), F.col("_rn"), RATING_DIGITS).alias("avg_rating"),
        (F.col("_pos") / F.col("reviews")).alias("positive_share"))


def product_sentiment_trend(facts: DataFrame) -> DataFrame:
    """Per product and UTC event day: reviews, rounded mean score, and the change from the previous day with reviews.

    The window runs over the daily aggregate (one row per product and day), so a
    product holding many reviews never sends them to one task.
    """
    from pyspark.sql import Window
    daily = facts.where(F.col("event_ts").isNotNull()).groupBy(
        "product_id", F.to_date("event_ts").alias("day")).agg(F.count(F.lit(1)).alias("reviews"), *_score_parts())
    daily = daily.select("product_id", "day", "reviews",
                         rounded_mean(F.col("_ss"), F.col("_sn"), SCORE_DIGITS).alias("avg_sentiment"))
    prev = F.lag("avg_sentiment").over(Window.partitionBy("product_id").orderBy("day"))
    return daily.withColumn("change", F.round(F.col("avg_sentiment") - prev, SCORE_DIGITS))


def product_storage_rows(fresh: DataFrame) -> DataFrame:
    """Product aggregate rows cast to the stored summary's types."""
    return fresh.select(
        "product_id", "product_name", "category",
        F.col("total_reviews").cast("int").alias("total_reviews"),
        F.col("avg_rating").cast("decimal(4,2)").alias("avg_rating"),
        F.col("avg_sentiment").cast("double").alias("avg_sentiment"),
        F.col("positivos").cast("int").alias("positivos"),
        F.col("neutros").cast("int").alias("neutros"),
        F.col("negativos").cast("int").alias("negativos"),
        "last_updated")


def rounded_rating_decimal(units_sum, n):
    return rounded_mean_decimal(units_sum, n, RATING_DIGITS)
