"""JSON Lines landing format: encoding records, writing batch files, reading them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.schemas import RAW_FIELDS, RAW_SCHEMA


def encode_record(cols: list[str] | None = None) -> Column:
    """One JSON object with exactly the given fields; null fields are written as null, text stays raw UTF-8."""
    fields = cols or RAW_FIELDS
    return F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})


def encode_jsonl(raw: DataFrame) -> DataFrame:
    """batch_file and the JSON record of each raw row (repeats kept)."""
    return raw.select("batch_file", encode_record().alias("record"))


def write_jsonl_batches(records: DataFrame, landing_root: str) -> None:
    """One UTF-8 JSON Lines file per batch under ``<landing_root>/batch_file=<name>/``."""
    (records.repartition("batch_file").select("batch_file", F.col("record").alias("value"))
        .write.mode("append").partitionBy("batch_file").text(landing_root))


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines with the fixed nine-field schema; mistyped fields become null, extra keys are ignored."""
    return spark.read.schema(RAW_SCHEMA).option("mode", "PERMISSIVE").json(path)


def read_named_batch(spark: SparkSession, landing_root: str, name: str | None) -> DataFrame:
    """Exactly one landed batch file, tagged with its name; an empty name is an error."""
    if not name:
        raise ValueError("a batch name is required")
    df = read_jsonl(spark, f"{landing_root.rstrip('/')}/batch_file={name}")
    return df.select(*RAW_FIELDS, F.lit(name).alias("batch_file"))


def read_landed(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every landed batch, each row tagged with the batch it came from (fixed schema, partition-discovered name)."""
    df = spark.read.schema(RAW_SCHEMA.add("batch_file", "string")).json(landing_root)
    return df.select(*RAW_FIELDS, "batch_file")


def list_landed_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landed files with their size and landing (modification) time, oldest first; contents are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.txt").load(landing_root)
             .select("path", "length", "modificationTime"))
    return files.withColumn("batch_file", F.regexp_extract("path", r"batch_file=([^/]+)/", 1)) \
        .orderBy("modificationTime", "path")
