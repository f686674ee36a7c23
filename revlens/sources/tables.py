"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections downstream reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_reviews")


def stored_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_reviews")


def review_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_messages")


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lexicon")


def product_summary(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_summary")


def country_summary(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_summary")
