"""Versioned tables: every write is a complete new version; readers see only committed versions.

Overwriting a Parquet path that the same plan reads fails and can leave it empty,
so merged tables are written to ``<root>/version=<n>`` and the version is
recorded in ``<root>/_versions`` only after the data write succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.storage import read_if_present


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_present(spark, f"{root}/_versions")


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The newest committed version number (one value read from the version log)."""
    v = _versions(spark, root)
    if v is None:
        return None
    row = v.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def publish(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next complete version and commit it; returns the version number."""
    spark = df.sparkSession
    current = latest_version(spark, root)
    version = 0 if current is None else current + 1
    df.write.mode("overwrite").parquet(f"{root}/version={version}")
    spark.createDataFrame([(version,)], "version bigint") \
        .withColumn("committed_at", F.current_timestamp()) \
        .write.mode("append").parquet(f"{root}/_versions")
    return version


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version, or None when nothing was published."""
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(f"{root}/version={v}")


def read_latest_or(spark: SparkSession, root: str, fallback: DataFrame) -> DataFrame:
    latest = read_latest(spark, root)
    return fallback if latest is None else latest.select(*fallback.columns)
