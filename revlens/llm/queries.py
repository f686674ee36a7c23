"""Runs of the corpus operators over a folder of tables, with their results in digest form.

Every function takes a session and the folder that holds ``documents``, ``labels``
and so on as ``<name>.parquet``. Tokenizer files come from the folder named by the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import bpe, fill_in_middle, filter_audit, language_id, main_text, near_dedup, packing, quality_model, quality_rules, secret_scan, suffix_dedup
from revlens.llm.texts import written
from revlens.sources.tables import read_table


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def remainder(of: str, by: int) -> Column:
    """A stable split of documents: the remainder of the checksum of the id as text."""
    return F.crc32(F.coalesce(F.col(of).cast("string"), F.lit(""))) % by


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document: counts by known format, a digest of these, and all spans."""
    docs = read_table(spark, root, "documents")
    found = secret_scan.scan(docs, secret_scan.train(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(secret_scan.spans_text(known), 256).alias("base_sha256"), secret_scan.spans_text(F.col("spans")).alias("spans"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for each document; a fifth of the trusted ones sets the threshold."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    trusted = labels.where("quality = 1 and toxic = 0").select("doc_id")
    ratios = quality_rules.train(docs, trusted.where(remainder("doc_id", 5) != 0))
    rated = written(quality_rules.judge(docs, ratios))
    least = quality_rules.least_ratio(rated, trusted.where(remainder("doc_id", 5) == 0))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (F.col("kept") & (F.col("ratio") >= least)).alias("kept"), "ratio")


def repeated_strings_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without byte strings that occurred before."""
    out = suffix_dedup.remove_repeats(read_table(spark, root, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", F.size("starts").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85% alike."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), width=3, least=85)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of each document's ids and of their decoded text."""
    out = bpe.encode_decode(read_table(spark, root, "documents"), word_tokenizer())
    return out.select("doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, root, "documents"), word_tokenizer()).drop("token_ids")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; a fifth of the documents is held out of training."""
    docs = read_table(spark, root, "documents")
    model = language_id.train(docs.where(remainder("doc_id", 5) != 0))
    return language_id.identify(docs, model).select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document; a third of the documents is held out of training."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality_model.train(docs, labels.where(remainder("doc_id", 3) != 1))
    return quality_model.score(docs.select("doc_id", "text"), model).select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes from every source, in all orders in which they could run."""
    return filter_audit.audit(filter_audit.failure_masks(read_table(spark, root, "documents"), read_table(spark, root, "labels")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def fill_in_middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """A fill-in-the-middle example of each document in digest form, and the digest of the text read back from it."""
    out = fill_in_middle.fill_in_middle(read_table(spark, root, "documents"))
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
