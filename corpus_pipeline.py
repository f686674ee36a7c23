"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents that the
step before it kept, and the folder of the other tables; all but the last return
documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import near_dedup, packing, quality_model, secret_scan, suffix_dedup
from revlens.llm.queries import remainder, word_tokenizer
from revlens.operators.ranking import global_rank, materialize
from revlens.sources.tables import read_table


def unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not have, whatever columns they come with."""
    while name.lower() in (c.lower() for c in docs.columns):
        name = f"_{name}"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; null texts are judged as empty ones."""
    labels = read_table(spark, sf_dir, "labels").where(remainder("doc_id", 3) != 1)
    score = unused(docs, "score")
    return quality_model.score(docs, quality_model.train(docs, labels), name=score).where(F.col(score) >= 0.5).drop(score)


def number_rows(docs: DataFrame, name: str) -> DataFrame:
    """Add a number of each row's own in the order of ``doc_id``: the id itself if all rows have one of their own."""
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(name, F.col("doc_id"))
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    return global_rank(docs, order, name, kind="bigint")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Every row is a document, whatever its id; rows with null or blank texts have no copies and stay.
    """
    row = unused(docs, "row")
    rows = number_rows(docs, row)
    kept = near_dedup.near_duplicates(rows, id_col=row).where("kept").select(row)
    return rows.join(kept, row).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of a document that an earlier one holds; what is left stays, and null texts stay null.

    Rows that repeat an id count as documents one after the other.
    """
    row, left = unused(docs, "row"), unused(docs, "left")
    rows = number_rows(docs, row)
    cut = suffix_dedup.remove_repeats(rows, id_col=row, whole_characters=True).select(row, F.decode("kept", "UTF-8").alias(left))
    missing = rows.withColumn("text", F.col("text").isNull())  # the text itself need not be joined
    joined = missing.join(cut, row).withColumn("text", F.when(~F.col("text"), F.col(left)))
    return joined.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in texts by a mask; null texts stay null."""
    masked = secret_scan.redact(docs, secret_scan.train(docs))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens; null texts count as empty."""
    return packing.pack(docs, word_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written once to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
