"""Fixed schemas of the review data at each stage; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a review as the sender emits it.
RAW_FIELDS = [
    "review_id", "product_id", "product_name", "category", "user_id",
    "rating", "review_text", "country", "timestamp",
]

RAW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

# The twelve columns of the review fact table, in storage order.
FACT_COLUMNS = [
    "review_id", "product_id", "product_name", "category", "user_id", "rating",
    "review_text", "country", "event_ts", "sentiment_score", "sentiment_label", "processed_at",
]

FACT_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("sentiment_label", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
])

# Storage limits of the fact table (maximum lengths in Unicode code points).
FACT_LENGTH_LIMITS = {
    "review_id": 36,
    "product_id": 10,
    "product_name": 200,
    "category": 100,
    "user_id": 36,
    "review_text": 2000,
    "country": 2,
}

LABELS = ("Positivo", "Neutro", "Negativo")

PRODUCT_SUMMARY_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("total_reviews", T.IntegerType()),
    T.StructField("avg_rating", T.DecimalType(4, 2)),
    T.StructField("avg_sentiment", T.DoubleType()),
    T.StructField("positivos", T.IntegerType()),
    T.StructField("neutros", T.IntegerType()),
    T.StructField("negativos", T.IntegerType()),
    T.StructField("last_updated", T.TimestampType()),
])

TIMESERIES_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("hour_bucket", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("num_reviews", T.IntegerType()),
    T.StructField("avg_sentiment", T.DoubleType()),
    T.StructField("avg_rating", T.DecimalType(4, 2)),
])

ERROR_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("failed_at", T.TimestampType()),
])
