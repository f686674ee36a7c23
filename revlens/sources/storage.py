"""Typed storage tables: created empty when missing, never altered when present."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revlens.schemas import ERROR_LOG_SCHEMA, FACT_SCHEMA, PRODUCT_SUMMARY_SCHEMA, TIMESERIES_TABLE_SCHEMA

COUNTRY_SUMMARY_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("total_reviews", T.IntegerType()),
    T.StructField("avg_sentiment", T.DoubleType()),
])

STORAGE_TABLES = {
    "reviews_sentiment": FACT_SCHEMA,
    "agg_by_product": PRODUCT_SUMMARY_SCHEMA,
    "agg_timeseries": TIMESERIES_TABLE_SCHEMA,
    "agg_by_country": COUNTRY_SUMMARY_SCHEMA,
    "pipeline_errors": ERROR_LOG_SCHEMA,
}


def create_tables(spark: SparkSession, root: str) -> list[str]:
    """Create each storage table under ``root`` as an empty typed Parquet table if it is missing."""
    for name, schema in STORAGE_TABLES.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/{name}")
    return sorted(STORAGE_TABLES)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet; any other read error is raised."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # the latter: a folder without rows
            raise
        return None
