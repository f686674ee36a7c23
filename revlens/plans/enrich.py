"""The enrich job: landed raw batches to review facts.

Per batch: validate, deduplicate by review id, parse event time, clean text,
check storage constraints, keep ids not stored yet (first write wins), score,
label and stamp the processing time.

``enrich_all`` applies any number of batches in one set-based pass with the same
result as applying them one by one in landing order: per batch the winning row
of each id is chosen first, then, among rows that pass the constraints, the
earliest batch of each id wins, and ids already stored are dropped. Only rows
that will be inserted are scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.labels import sentiment_label
from revlens.functions.scoring import add_scores
from revlens.functions.text import clean_text
from revlens.operators.dedup import dedup_reviews, dedup_within_batch, first_by, with_event_ts
from revlens.operators.merge import absent_rows
from revlens.operators.quality import constraint_violations
from revlens.operators.validate import rejection_reasons
from revlens.schemas import FACT_COLUMNS, FACT_SCHEMA, RAW_FIELDS


def to_facts(rows: DataFrame, processed_at: Column, extra: list[str] | None = None) -> DataFrame:
    """Deduplicated raw rows (with event_ts) to unscored fact columns; the text is cleaned."""
    keep = extra or []
    return rows.select(
        "review_id", "product_id", "product_name", "category", "user_id",
        F.col("rating").cast("int").alias("rating"),
        clean_text(F.col("review_text")).alias("review_text"),
        "country", "event_ts", processed_at.cast("timestamp").alias("processed_at"), *keep)


def score_facts(facts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add sentiment_score and sentiment_label and put the twelve fact columns in order."""
    extra = [c for c in facts.columns if c not in FACT_COLUMNS]
    scored = add_scores(facts, "review_text", lexicon, "sentiment_score")
    scored = scored.withColumn("sentiment_label", sentiment_label(F.col("sentiment_score")))
    return scored.select(*FACT_COLUMNS, *extra)


def stored_facts(stored: DataFrame) -> DataFrame:
    """The fact table with rating as int, in storage column order."""
    return stored.select(*[F.col(c).cast("int").alias(c) if c == "rating" else F.col(c) for c in FACT_COLUMNS])


def batch_candidates(raw: DataFrame) -> DataFrame:
    """Per (batch_file, review_id): the batch's winning row as an unscored fact with its violations.

    processed_at is the batch's landing time, the run time of an in-order replay.
    """
    per_batch = dedup_within_batch(raw)
    facts = to_facts(per_batch, F.col("landed_at"), extra=["batch_file", "landed_at"])
    return facts.withColumn("violations", constraint_violations(facts))


def first_inserts(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows the in-order replay inserts: earliest passing batch per id, ids not already stored."""
    ok = candidates.where(F.size("violations") == 0).drop("violations")
    payload = [c for c in ok.columns if c != "review_id"]
    first = first_by(ok, ["review_id"], [F.col("landed_at"), F.col("batch_file")], payload)
    return first.join(stored.select("review_id"), "review_id", "left_anti")


def enrich_all(raw: DataFrame, stored: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every landed batch applied in landing order; returns the new facts with their batch_file."""
    inserts = first_inserts(batch_candidates(raw), stored)
    return score_facts(inserts.drop("landed_at"), lexicon)


def enrich_all_batches(raw: DataFrame, stored: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The whole fact table after applying every landed batch: stored rows plus inserted ones."""
    new = enrich_all(raw, stored, lexicon).select(*FACT_COLUMNS)
    return stored_facts(stored).unionByName(new)


def enrich_batch(batch_rows: DataFrame, stored: DataFrame, lexicon: DataFrame, run_time: Column) -> DataFrame:
    """New facts of one batch: the rows an append would insert, processed_at = run_time."""
    per_batch = dedup_within_batch(batch_rows.withColumn("landed_at", F.lit(None).cast("timestamp"))
                                   if "landed_at" not in batch_rows.columns else batch_rows)
    facts = to_facts(per_batch, run_time)
    ok = facts.where(F.size(constraint_violations(facts)) == 0)
    return score_facts(absent_rows(ok, stored), lexicon)


def archive_rows(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every batch's deduplicated, cleaned, scored rows (before the stored-id and constraint checks)."""
    per_batch = dedup_within_batch(raw)
    facts = to_facts(per_batch, F.col("landed_at"), extra=["batch_file"])
    return score_facts(facts, lexicon)


def new_facts(raw: DataFrame, stored: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The globally deduplicated, scored raw rows whose id is not stored."""
    dedup = with_event_ts(dedup_reviews(raw).join(
        raw.select("batch_file", "landed_at").dropDuplicates(["batch_file"]), "batch_file"))
    facts = to_facts(dedup, F.col("landed_at"))
    fresh = facts.join(stored.select("review_id"), "review_id", "left_anti")
    return score_facts(fresh, lexicon).select(*FACT_COLUMNS)


def check_all_constraints(raw: DataFrame) -> DataFrame:
    """Constraint check of the globally deduplicated rows, text cleaned as the enrich job does."""
    rows = dedup_reviews(raw)
    facts = rows.select(
        "review_id", "product_id", "product_name", "category", "user_id",
        F.col("rating").cast("int").alias("rating"), clean_text(F.col("review_text")).alias("review_text"),
        "country")
    v = constraint_violations(facts)
    return facts.select("review_id", (F.size(v) == 0).alias("ok"), v.alias("violations"))


def row_counts(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Per batch: rows read, rows valid, distinct valid ids, rows the in-order replay inserts."""
    valid_flag = F.size(rejection_reasons(F.col("review_id"), F.col("rating"))) == 0
    read = raw.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(valid_flag).alias("rows_valid"),
        F.count_distinct(F.when(valid_flag, F.col("review_id"))).alias("rows_unique"))
    inserted = first_inserts(batch_candidates(raw), stored).groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("rows_inserted"))
    return read.join(inserted, "batch_file", "left").select(
        "batch_file", "rows_read", "rows_valid", "rows_unique",
        F.coalesce(F.col("rows_inserted"), F.lit(0)).cast("long").alias("rows_inserted"))


def quarantine_summary(raw: DataFrame) -> DataFrame:
    """Per batch and reason: rejected raw rows (validation) and quarantined rows (constraints)."""
    rejected = raw.select("batch_file", F.explode(rejection_reasons(F.col("review_id"), F.col("rating")))
                          .alias("reason"))
    quarantined = batch_candidates(raw).select("batch_file", F.explode("violations").alias("reason"))
    return rejected.unionByName(quarantined).groupBy("batch_file", "reason").agg(
        F.count(F.lit(1)).alias("rows"))


def raw_batch(raw: DataFrame, batch: str | Column) -> DataFrame:
    """The rows of one named batch with the nine raw fields plus batch_file (repeats kept)."""
    if batch is None or (isinstance(batch, str) and batch == ""):
        raise ValueError("a batch name is required")
    name = F.lit(batch) if isinstance(batch, str) else batch
    return raw.where(F.col("batch_file") == name).select(*RAW_FIELDS, "batch_file")


def first_batch_name(raw: DataFrame) -> Column:
    """Scalar subquery: the earliest landed batch (landing time, then name)."""
    return raw.agg(F.min_by("batch_file", F.struct("landed_at", "batch_file")).alias("b")).scalar()


# --- the job with its writes ------------------------------------------------------------

def run_batch(spark, landing_root: str, name: str, stored: DataFrame, lexicon: DataFrame, facts_root: str,
              archive_root: str, log_root: str, run_time, strict: bool = False) -> dict[str, int]:
    """Apply one landed batch file and write everything the job owns.

    Reads the named batch with the fixed schema (an empty name is an error);
    logs rejected raw rows and quarantined rows with their reasons; appends the
    new facts as partition ``batch=<name>`` of ``facts_root`` (a rerun replaces
    that partition, and ids already stored or inserted by other batches are
    skipped, so replays change nothing); archives every deduplicated row under
    the UTC run date; returns rows read, valid, deduplicated and inserted.
    """
    from pyspark import StorageLevel

    from revlens.operators.quality import enforce_strict
    from revlens.sources import error_log
    from revlens.sources.archive import write_archive
    from revlens.sources.jsonl import read_named_batch
    from revlens.sources.storage import read_if_present

    when = F.lit(run_time).cast("timestamp")
    rows = read_named_batch(spark, landing_root, name).withColumn("landed_at", when) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    candidates = batch_candidates(rows).persist(StorageLevel.MEMORY_AND_DISK)
    errors = error_log.enrich_errors(rows).unionByName(error_log.quarantine_errors(candidates))
    error_log.append(spark, errors, log_root, f"enrich-{name}", when)
    if strict:
        enforce_strict(candidates)

    facts_schema = T.StructType([*FACT_SCHEMA.fields, T.StructField("batch", T.StringType())])
    earlier = read_if_present(spark, facts_root, facts_schema)
    history = stored.select("review_id")
    if earlier is not None:
        history = history.unionByName(earlier.where(F.col("batch") != name).select("review_id"))
    ok = candidates.where(F.size("violations") == 0).drop("violations", "landed_at")
    facts = score_facts(absent_rows(ok, history), lexicon).select(*FACT_COLUMNS)
    (facts.withColumn("batch", F.lit(name)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch").parquet(facts_root))
    write_archive(score_facts(candidates.drop("violations", "landed_at"), lexicon), archive_root)

    valid = F.size(rejection_reasons(F.col("review_id"), F.col("rating"))) == 0
    counts = rows.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(valid).alias("rows_valid"),
                      F.count_distinct(F.when(valid, F.col("review_id"))).alias("rows_unique")).first().asDict()
    written = read_if_present(spark, facts_root, facts_schema)
    counts["rows_inserted"] = 0 if written is None else written.where(F.col("batch") == name).count()
    rows.unpersist()
    candidates.unpersist()
    return counts
