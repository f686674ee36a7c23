"""Ready-to-run jobs over a data folder holding the review tables as Parquet.

Every function takes ``(spark, root)``, reads the tables it needs from
``root`` (``<root>/<table>.parquet``) and returns the result as a DataFrame.
Nothing is collected to the driver; the caller decides where results go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.display import percent1, signed3, thousands
from revlens.functions.labels import sentiment_label as label_of
from revlens.functions.scoring import add_scores
from revlens.functions.text import clean_text as clean
from revlens.functions.timestamps import hour_bucket as hour_of, parse_event_ts as parse_ts
from revlens.operators import aggregates as agg
from revlens.operators import diagnostics as diag
from revlens.operators import fairness, recommend, rings, serving, turning, wording
from revlens.operators.dedup import dedup_reviews as dedup
from revlens.operators.aggregates import product_storage_rows
from revlens.operators.quality import apply_defaults as defaults
from revlens.operators.ranking import materialize
from revlens.operators.validate import validate_raw_rows as validate
from revlens.plans import enrich, queue, recover, refresh, rescore
from revlens.schemas import ERROR_LOG_SCHEMA, FACT_COLUMNS, FACT_SCHEMA, RAW_FIELDS
from revlens.session import new_work_dir, prepare_session
from revlens.sources import error_log as errors
from revlens.sources import jsonl, snapshots, tables
from revlens.sources.archive import archive_frame, write_archive_frame
from revlens.sources.messages import decode
from revlens.sources.storage import read_if_present


def _facts(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return tables.stored_reviews(spark, root)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return tables.raw_reviews(spark, root)


# --- aggregates of the fact table ---------------------------------------------------

def agg_by_product(spark: SparkSession, root: str) -> DataFrame:
    return agg.agg_by_product(_facts(spark, root))


def agg_timeseries(spark: SparkSession, root: str) -> DataFrame:
    return agg.agg_timeseries(_facts(spark, root))


def agg_by_country(spark: SparkSession, root: str) -> DataFrame:
    return agg.agg_by_country(_facts(spark, root))


def agg_by_category(spark: SparkSession, root: str) -> DataFrame:
    return agg.agg_by_category(_facts(spark, root))


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return agg.label_distribution(_facts(spark, root))


def rating_sentiment_agreement(spark: SparkSession, root: str) -> DataFrame:
    return agg.rating_sentiment_agreement(_facts(spark, root))


def reconcile_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return agg.reconcile_aggregates(_facts(spark, root))


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    return agg.reviewer_activity(_facts(spark, root))


def product_sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    return agg.product_sentiment_trend(_facts(spark, root))


# --- dashboard reads ------------------------------------------------------------------

def products_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return serving.products_by_volume(_facts(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return serving.top_products(_facts(spark, root))


def top_products_labels(spark: SparkSession, root: str) -> DataFrame:
    return serving.top_products_labels(_facts(spark, root))


def timeseries_ordered(spark: SparkSession, root: str) -> DataFrame:
    return serving.timeseries_ordered(_facts(spark, root))


def countries_by_volume(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    return serving.countries_by_volume(_facts(spark, root), n)


def recent_reviews(spark: SparkSession, root: str, n: int = serving.RECENT_SLICE) -> DataFrame:
    return serving.recent_reviews(_facts(spark, root), n)


def recent_display(spark: SparkSession, root: str) -> DataFrame:
    """The recent-review list under the dashboard's column titles."""
    return serving.recent_display(_facts(spark, root))


def recent_label_counts(spark: SparkSession, root: str) -> DataFrame:
    return serving.recent_label_counts(_facts(spark, root))


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return serving.preview_rows(_facts(spark, root), n)


def kpi_total_reviews(spark: SparkSession, root: str) -> DataFrame:
    return serving.kpi_total_reviews(_facts(spark, root))


def kpi_recent_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return serving.kpi_recent_sentiment(_facts(spark, root))


def kpi_recent_pct_positive(spark: SparkSession, root: str) -> DataFrame:
    return serving.kpi_recent_pct_positive(_facts(spark, root))


def kpi_product_count(spark: SparkSession, root: str) -> DataFrame:
    return serving.kpi_product_count(_facts(spark, root))


def dashboard_overview(spark: SparkSession, root: str) -> DataFrame:
    return serving.dashboard_overview(_facts(spark, root))


def format_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The four dashboard figures as display strings."""
    o = serving.dashboard_overview(_facts(spark, root))
    return o.select(thousands(F.col("total_reviews")).alias("total_text"),
                    signed3(F.col("recent_avg_sentiment")).alias("sentiment_text"),
                    percent1(F.col("recent_pct_positive")).alias("positive_text"),
                    thousands(F.col("products")).alias("products_text"))


# --- per-row functions ----------------------------------------------------------------

def clean_text(spark: SparkSession, root: str) -> DataFrame:
    texts = _raw(spark, root).select("review_text").distinct()
    return texts.select("review_text", clean(F.col("review_text")).alias("text_clean"))


def parse_event_ts(spark: SparkSession, root: str) -> DataFrame:
    stamps = _raw(spark, root).select("timestamp").distinct()
    return stamps.select("timestamp", parse_ts(F.col("timestamp")).alias("event_ts"))


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    texts = _raw(spark, root).select("review_text").distinct()
    cleaned = texts.select("review_text", clean(F.col("review_text")).alias("_clean"))
    scored = add_scores(cleaned, "_clean", tables.lexicon(spark, root))
    return scored.select("review_text", "sentiment_score")


def sentiment_label(spark: SparkSession, root: str) -> DataFrame:
    f = _facts(spark, root)
    return f.select("review_id", "sentiment_score", label_of(F.col("sentiment_score")).alias("label"))


def hour_bucket(spark: SparkSession, root: str) -> DataFrame:
    f = _facts(spark, root)
    return f.select("review_id", hour_of(F.col("event_ts")).alias("hour_bucket"))


def rescore_history(spark: SparkSession, root: str) -> DataFrame:
    """Rescore every stored text as stored (no second cleaning) and flag label changes."""
    f = _facts(spark, root).select("review_id", "review_text", F.col("sentiment_label").alias("old_label"))
    scored = add_scores(f, "review_text", tables.lexicon(spark, root), "new_score")
    out = scored.withColumn("new_label", label_of(F.col("new_score")))
    return out.select("review_id", "old_label", "new_score", "new_label",
                      (~F.col("old_label").eqNullSafe(F.col("new_label"))).alias("changed"))


def apply_new_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Publish all facts rescored with the current lexicon, refresh the aggregates, and report each product's change."""
    return rescore.sentiment_moves(rescore.apply_lexicon(_facts(spark, root), tables.lexicon(spark, root), new_work_dir(spark, "rescored")))


def lexicon_coverage(spark: SparkSession, root: str) -> DataFrame:
    return wording.lexicon_coverage(_facts(spark, root), tables.read_table(spark, root, "review_languages"), tables.lexicon(spark, root))


def complaint_words(spark: SparkSession, root: str) -> DataFrame:
    return wording.complaint_words(_facts(spark, root))


def liked_together(spark: SparkSession, root: str) -> DataFrame:
    return recommend.liked_together(_facts(spark, root))


def fair_product_ratings(spark: SparkSession, root: str) -> DataFrame:
    return fairness.fair_ratings(_facts(spark, root))


def product_turning_points(spark: SparkSession, root: str) -> DataFrame:
    return turning.turning_points(_facts(spark, root))


def reviewer_rings(spark: SparkSession, root: str) -> DataFrame:
    return rings.reviewer_rings(_facts(spark, root))


def recover_quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Apply all landed batches, then repair what they left in quarantine; returns the repaired facts."""
    raw, lexicon, work = _raw(spark, root), tables.lexicon(spark, root), new_work_dir(spark, "recovered")
    facts = enrich.enrich_all_batches(raw, _facts(spark, root), lexicon)
    facts.withColumn("batch", F.lit("landed")).write.partitionBy("batch").parquet(f"{work}/facts")
    return recover.run_recovery(raw, lexicon, tables.product_summary(spark, root), tables.country_summary(spark, root),
                                f"{work}/facts", f"{work}/aggregates", f"{work}/errors", "recovered")


def queue_to_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Land, enrich and aggregate all queued messages; returns the product aggregate."""
    prepare_session(spark)
    job = queue.QueueJob(spark, new_work_dir(spark, "queue"), _facts(spark, root), tables.lexicon(spark, root))
    return job.run(tables.review_messages(spark, root)).drop("last_updated")


# --- raw batches ----------------------------------------------------------------------

def validate_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    return validate(_raw(spark, root))


def dedup_reviews(spark: SparkSession, root: str) -> DataFrame:
    return dedup(_raw(spark, root))


def list_batches(spark: SparkSession, root: str) -> DataFrame:
    return diag.list_batches(_raw(spark, root))


def batch_manifest(spark: SparkSession, root: str) -> DataFrame:
    return diag.batch_manifest(_raw(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return diag.late_arrivals(_raw(spark, root))


def product_renames(spark: SparkSession, root: str) -> DataFrame:
    return diag.product_renames(_raw(spark, root))


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return diag.conflicting_duplicates(_raw(spark, root), _facts(spark, root))


def read_named_batch(spark: SparkSession, root: str, batch: str | None = None) -> DataFrame:
    """One named batch; without a name, the earliest landed batch."""
    raw = _raw(spark, root)
    return enrich.raw_batch(raw, batch if batch is not None else enrich.first_batch_name(raw))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return enrich.check_all_constraints(_raw(spark, root))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    return enrich.quarantine_summary(_raw(spark, root))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    return enrich.row_counts(_raw(spark, root), _facts(spark, root))


def enrich_batch(spark: SparkSession, root: str, batch: str | None = None, run_time=None) -> DataFrame:
    """Land one batch, apply it with all its writes, and return the facts that it added.

    Without arguments this is the earliest batch, at its landing time. An empty name is an error.
    """
    if batch == "":
        raise ValueError("a batch name is required")
    raw = _raw(spark, root)
    name = batch if batch is not None else raw.agg(F.min_by("batch_file", F.struct("landed_at", "batch_file"))).first()[0]
    rows = raw.where(F.col("batch_file") == name)
    when = run_time if run_time is not None else rows.agg(F.min("landed_at")).first()[0]
    work = new_work_dir(spark, "enrich-batch")
    jsonl.write_jsonl_batches(jsonl.encode_jsonl(rows), f"{work}/landing")
    enrich.run_batch(spark, f"{work}/landing", name, _facts(spark, root), tables.lexicon(spark, root), f"{work}/facts", f"{work}/archive", f"{work}/errors", when)
    return (read_if_present(spark, f"{work}/facts", FACT_SCHEMA) or spark.createDataFrame([], FACT_SCHEMA)).select(*FACT_COLUMNS)


def enrich_all_batches(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_all_batches(_raw(spark, root), _facts(spark, root), tables.lexicon(spark, root))


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Append the new facts of all raw rows to the fact table; stored rows are not written again."""
    stored, added = _facts(spark, root), f"{new_work_dir(spark, 'facts')}/added"
    enrich.new_facts(_raw(spark, root), stored, tables.lexicon(spark, root)).write.parquet(added)
    return enrich.stored_facts(stored).unionByName(spark.read.schema(FACT_SCHEMA).parquet(added))


def archive_batches(spark: SparkSession, root: str) -> DataFrame:
    """Write the dated archive of all batches and return what it holds."""
    archive = f"{new_work_dir(spark, 'archive')}/batches"
    rows = archive_frame(enrich.archive_rows(_raw(spark, root), tables.lexicon(spark, root)))
    write_archive_frame(rows, archive)
    return spark.read.schema(rows.schema).parquet(archive).drop("year", "month", "day", "batch")


# --- refresh and merges -----------------------------------------------------------------

def refresh_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Publish all three aggregates as new versions and return the merged product summary."""
    work, products = new_work_dir(spark, "refresh"), tables.product_summary(spark, root)
    refresh.run_refresh(_facts(spark, root), work, products, tables.country_summary(spark, root), f"{work}/errors")
    return snapshots.read_latest_or(spark, f"{work}/agg_by_product", product_storage_rows(products))


def upsert_product_metrics(spark: SparkSession, root: str) -> DataFrame:
    return refresh.product_metrics_upsert(_facts(spark, root), tables.product_summary(spark, root))


def upsert_country_summary(spark: SparkSession, root: str) -> DataFrame:
    """Publish the merged country summary as a new version, log the group that it cannot hold, and return it."""
    facts, work = _facts(spark, root), new_work_dir(spark, "countries")
    snapshots.publish(refresh.merged_country_summary(facts, tables.country_summary(spark, root)), f"{work}/agg_by_country")
    refresh.log_rejects(refresh.country_rejects(facts), f"{work}/errors", "countries")
    return snapshots.read_latest(spark, f"{work}/agg_by_country")


def replace_timeseries(spark: SparkSession, root: str) -> DataFrame:
    """Publish the hourly series as a complete new version, log the groups that it cannot hold, and return it."""
    facts, work = _facts(spark, root), new_work_dir(spark, "series")
    snapshots.publish(refresh.timeseries_table(facts), f"{work}/agg_timeseries")
    refresh.log_rejects(refresh.timeseries_rejects(facts), f"{work}/errors", "series")
    return snapshots.read_latest(spark, f"{work}/agg_timeseries")


def apply_defaults(spark: SparkSession, root: str, run_time: str = "2026-05-01 00:00:00") -> DataFrame:
    """Facts sent without processed_at get the storage default (the run time)."""
    rows = _facts(spark, root).drop("processed_at")
    return defaults(rows, F.lit(run_time).cast("timestamp")).select("review_id", "rating", "processed_at")


# --- reference SQL (DuckDB, tables registered as views under their names) ---------------
# Each constant states what the job of the same name returns; tests compare the two.

def _rounded(units_sum: str, n: str, digits: int) -> str:
    return (f"CASE WHEN ({n}) > 0 THEN sign({units_sum}) * ((2 * abs({units_sum}) + ({n})) // (2 * ({n})))"
            f" / {10 ** digits}.0 END")


_RATING = _rounded("sum(rating::BIGINT) * 100", "count(rating)", 2)
_SCORE = _rounded("sum(round(sentiment_score * 10000)::BIGINT)", "count(sentiment_score)", 4)
_UTC = "timezone('UTC', {})"

# event-time parsing: date, optional time with optional zone (offsets up to 18 hours); else null
_TS_RE = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?"
          r"(Z|[+-][0-9]{2}:[0-9]{2})?)?$")


def _parse_ts(col: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({col}, '{_TS_RE}', {i})"
    local = (f"try_strptime({g(1)} || '-' || {g(2)} || '-' || {g(3)} || ' ' || coalesce(nullif({g(4)}, ''), '00')"
             f" || ':' || coalesce(nullif({g(5)}, ''), '00') || ':' || coalesce(nullif({g(6)}, ''), '00')"
             f" || '.' || rpad(coalesce(nullif({g(7)}, ''), '0'), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')")
    zone = g(8)
    off_h, off_m = f"substr({zone}, 2, 2)::INT", f"substr({zone}, 5, 2)::INT"
    offset = (f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE (CASE WHEN left({zone}, 1) = '-' THEN -1 ELSE 1 END)"
              f" * ({off_h} * 3600 + {off_m} * 60) END")
    ok = (f"regexp_full_match(coalesce({col}, ''), '{_TS_RE}') AND {g(1)}::INT >= 1"
          f" AND ({zone} IN ('', 'Z') OR ({off_m} <= 59 AND {off_h} * 60 + {off_m} <= 18 * 60))")
    return f"(CASE WHEN {ok} THEN {local} - to_seconds({offset}) END)"


_EDGE = r"[\t-\r\x1c-\x20\x85\p{Z}]"


def _clean(col: str) -> str:
    trimmed = f"regexp_replace(lower(coalesce({col}, '')), '^{_EDGE}+|{_EDGE}+$', '', 'g')"
    return f"regexp_replace({trimmed}, '[^\\p{{L}}\\p{{N}}_.,!?]+', ' ', 'g')"


AGG_BY_PRODUCT_SQL = f"""
SELECT product_id, product_name, category, count(*)::BIGINT AS total_reviews,
       {_RATING} AS avg_rating, {_SCORE} AS avg_sentiment,
       count(*) FILTER (WHERE sentiment_label = 'Positivo')::BIGINT AS positivos,
       count(*) FILTER (WHERE sentiment_label = 'Neutro')::BIGINT AS neutros,
       count(*) FILTER (WHERE sentiment_label = 'Negativo')::BIGINT AS negativos,
       {_UTC.format('max(processed_at)')} AS last_updated
FROM stored_reviews GROUP BY product_id, product_name, category
"""

AGG_TIMESERIES_SQL = f"""
SELECT date_trunc('hour', {_UTC.format('event_ts')}) AS hour_bucket, category,
       count(*)::BIGINT AS num_reviews, {_SCORE} AS avg_sentiment, {_RATING} AS avg_rating
FROM stored_reviews GROUP BY 1, 2
"""

AGG_BY_COUNTRY_SQL = f"""
SELECT country, count(*)::BIGINT AS total_reviews, {_SCORE} AS avg_sentiment
FROM stored_reviews GROUP BY country
"""

AGG_BY_CATEGORY_SQL = f"""
SELECT category, {_SCORE} AS avg_sentiment, {_RATING} AS avg_rating, count(*)::BIGINT AS total
FROM stored_reviews GROUP BY category
"""

LABEL_DISTRIBUTION_SQL = """
SELECT sentiment_label, count, row_number() OVER (ORDER BY count DESC, sentiment_label ASC NULLS LAST)::INT AS rank
FROM (SELECT sentiment_label, count(*)::BIGINT AS count FROM stored_reviews GROUP BY sentiment_label)
"""

RATING_SENTIMENT_AGREEMENT_SQL = """
SELECT rating::SMALLINT AS rating, sentiment_label, count,
       count / sum(count) OVER (PARTITION BY rating) AS share,
       coalesce(CASE WHEN rating IN (4, 5) THEN 'Positivo' WHEN rating = 3 THEN 'Neutro'
                     WHEN rating IN (1, 2) THEN 'Negativo' END = sentiment_label, false) AS agrees
FROM (SELECT rating, sentiment_label, count(*)::BIGINT AS count FROM stored_reviews GROUP BY 1, 2)
"""

RECONCILE_AGGREGATES_SQL = """
WITH p AS (SELECT count(*) AS t, count(*) FILTER (WHERE sentiment_label IN ('Positivo', 'Neutro', 'Negativo')) AS l
           FROM stored_reviews GROUP BY product_id, product_name, category),
     h AS (SELECT count(*) AS t FROM stored_reviews GROUP BY date_trunc('hour', event_ts), category),
     c AS (SELECT count(*) AS t FROM stored_reviews GROUP BY country)
SELECT f.facts, bp.t AS by_product, bh.t AS by_hour, bc.t AS by_country, bp.l AS labelled,
       (f.facts = bp.t AND f.facts = bh.t AND f.facts = bc.t) AS consistent
FROM (SELECT count(*)::BIGINT AS facts FROM stored_reviews) f,
     (SELECT coalesce(sum(t), 0)::BIGINT AS t, coalesce(sum(l), 0)::BIGINT AS l FROM p) bp,
     (SELECT coalesce(sum(t), 0)::BIGINT AS t FROM h) bh,
     (SELECT coalesce(sum(t), 0)::BIGINT AS t FROM c) bc
"""

_PRODUCT_RANKED = f"""
SELECT row_number() OVER (ORDER BY total_reviews DESC, product_id ASC NULLS LAST, product_name ASC NULLS LAST,
                          category ASC NULLS LAST)::INT AS rank, *
FROM ({AGG_BY_PRODUCT_SQL})
"""

PRODUCTS_BY_VOLUME_SQL = f"""
SELECT rank, product_id, product_name, category, total_reviews, avg_rating, avg_sentiment,
       positivos, neutros, negativos, last_updated FROM ({_PRODUCT_RANKED})
"""

TOP_PRODUCTS_SQL = f"""
SELECT rank, product_name, total_reviews, avg_sentiment FROM ({_PRODUCT_RANKED}) WHERE rank <= 8
"""

TOP_PRODUCTS_LABELS_SQL = f"""
SELECT rank, product_name, positivos AS positive, neutros AS neutral, negativos AS negative, total_reviews
FROM ({_PRODUCT_RANKED}) WHERE rank <= 10
"""

TIMESERIES_ORDERED_SQL = f"""
SELECT row_number() OVER (ORDER BY hour_bucket ASC NULLS LAST, category ASC NULLS LAST)::INT AS seq,
       hour_bucket, category, num_reviews, avg_sentiment, avg_rating
FROM ({AGG_TIMESERIES_SQL})
"""

COUNTRIES_BY_VOLUME_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_reviews DESC, country ASC NULLS LAST)::INT AS rank,
         country, total_reviews, avg_sentiment FROM ({AGG_BY_COUNTRY_SQL})) WHERE rank <= 15
"""

_RECENT = """
SELECT row_number() OVER (ORDER BY processed_at DESC, event_ts DESC NULLS LAST, review_id ASC)::INT AS rank, *
FROM stored_reviews QUALIFY rank <= 200
"""

RECENT_REVIEWS_SQL = f"""
SELECT rank, review_id, product_name, category, rating::SMALLINT AS rating, sentiment_score, sentiment_label,
       country, {_UTC.format('event_ts')} AS event_ts
FROM ({_RECENT})
"""

RECENT_LABEL_COUNTS_SQL = f"""
SELECT sentiment_label, count, row_number() OVER (ORDER BY count DESC, sentiment_label ASC NULLS LAST)::INT AS rank
FROM (SELECT sentiment_label, count(*)::BIGINT AS count FROM ({_RECENT}) GROUP BY sentiment_label)
"""

PREVIEW_ROWS_SQL = f"""
SELECT left(review_id, 60) AS review_id, left(product_id, 60) AS product_id, left(product_name, 60) AS product_name,
       left(category, 60) AS category, left(user_id, 60) AS user_id, rating, left(review_text, 60) AS review_text,
       left(country, 60) AS country, {_UTC.format('event_ts')} AS event_ts, sentiment_score,
       left(sentiment_label, 60) AS sentiment_label, {_UTC.format('processed_at')} AS processed_at
FROM stored_reviews ORDER BY review_id LIMIT 5
"""

KPI_TOTAL_REVIEWS_SQL = "SELECT count(*)::BIGINT AS total_reviews FROM stored_reviews"

KPI_RECENT_SENTIMENT_SQL = f"SELECT coalesce(avg(sentiment_score), 0.0) AS avg_sentiment FROM ({_RECENT})"

KPI_RECENT_PCT_POSITIVE_SQL = f"""
SELECT coalesce(100.0 * count(*) FILTER (WHERE sentiment_label = 'Positivo') / nullif(count(*), 0), 0.0)
       AS pct_positive FROM ({_RECENT})
"""

KPI_PRODUCT_COUNT_SQL = """
SELECT count(*)::BIGINT AS products FROM (SELECT DISTINCT product_id, product_name, category FROM stored_reviews)
"""

DASHBOARD_OVERVIEW_SQL = f"""
SELECT (SELECT count(*) FROM stored_reviews)::BIGINT AS total_reviews,
       (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(sentiment_score) END FROM ({_RECENT})) AS recent_avg_sentiment,
       (SELECT coalesce(100.0 * count(*) FILTER (WHERE sentiment_label = 'Positivo') / nullif(count(*), 0), 0.0)
        FROM ({_RECENT})) AS recent_pct_positive,
       ({KPI_PRODUCT_COUNT_SQL}) AS products
"""

SENTIMENT_LABEL_SQL = """
SELECT review_id, sentiment_score,
       CASE WHEN sentiment_score IS NOT NULL AND NOT isnan(sentiment_score) AND sentiment_score >= 0.05 THEN 'Positivo'
            WHEN sentiment_score IS NOT NULL AND NOT isnan(sentiment_score) AND sentiment_score <= -0.05 THEN 'Negativo'
            ELSE 'Neutro' END AS label
FROM stored_reviews
"""

HOUR_BUCKET_SQL = f"SELECT review_id, date_trunc('hour', {_UTC.format('event_ts')}) AS hour_bucket FROM stored_reviews"

CLEAN_TEXT_SQL = f"SELECT review_text, {_clean('review_text')} AS text_clean FROM (SELECT DISTINCT review_text FROM raw_reviews)"

PARSE_EVENT_TS_SQL = f"SELECT timestamp, {_parse_ts('timestamp')} AS event_ts FROM (SELECT DISTINCT timestamp FROM raw_reviews)"

_REASONS = """list_sort(list_filter([CASE WHEN review_id IS NULL THEN 'null_review_id' END,
                          CASE WHEN rating IS NULL THEN 'null_rating' END,
                          CASE WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range' END], lambda x: x IS NOT NULL))"""

VALIDATE_RAW_ROWS_SQL = f"""
SELECT batch_file, review_id, len({_REASONS}) = 0 AS accepted, {_REASONS} AS reasons FROM raw_reviews
"""

_DEDUP_ORDER = ("event_ts ASC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST, "
                "category ASC NULLS LAST, user_id ASC NULLS LAST, review_text ASC NULLS LAST, "
                "country ASC NULLS LAST, rating ASC NULLS LAST")

_VALID = f"""
SELECT *, {_parse_ts('timestamp')} AS event_ts FROM raw_reviews
WHERE review_id IS NOT NULL AND rating BETWEEN 1 AND 5
"""

DEDUP_REVIEWS_SQL = f"""
SELECT review_id, product_id, product_name, category, user_id, rating, review_text, country, timestamp, batch_file
FROM ({_VALID})
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY landed_at, batch_file, {_DEDUP_ORDER}) = 1
"""

LIST_BATCHES_SQL = """
SELECT row_number() OVER (ORDER BY landed_at, batch_file)::INT AS seq, batch_file, landed_at, rows
FROM (SELECT batch_file, timezone('UTC', min(landed_at)) AS landed_at, count(*)::BIGINT AS rows
      FROM raw_reviews GROUP BY batch_file)
"""

_NAME_RE = r"^batch_([0-9]{8}T[0-9]{6})_([0-9]{4})\.jsonl$"

BATCH_MANIFEST_SQL = f"""
SELECT batch_file, landed_at,
       CASE WHEN regexp_full_match(batch_file, '{_NAME_RE}')
            THEN try_strptime(regexp_extract(batch_file, '{_NAME_RE}', 1), '%Y%m%dT%H%M%S') END AS name_time,
       CASE WHEN regexp_full_match(batch_file, '{_NAME_RE}')
            THEN regexp_extract(batch_file, '{_NAME_RE}', 2)::INT END AS declared_rows,
       rows,
       coalesce(batch_file = 'batch_' || strftime(landed_at, '%Y%m%dT%H%M%S') || '_' || lpad(rows::VARCHAR, 4, '0')
                || '.jsonl', false) AS name_ok,
       strftime(landed_at, '%Y/%m/%d') || '/' || regexp_replace(batch_file, '\\.jsonl$', '') || '.parquet' AS archive_key
FROM (SELECT batch_file, timezone('UTC', min(landed_at)) AS landed_at, count(*)::BIGINT AS rows
      FROM raw_reviews GROUP BY batch_file)
"""

LATE_ARRIVALS_SQL = f"""
SELECT batch_file,
       count(*) FILTER (WHERE date_trunc('hour', event_ts) < date_trunc('hour', landed_at))::BIGINT AS late_rows,
       max(floor((epoch_us(landed_at) - epoch_us(event_ts)) / 1000000.0))::BIGINT AS max_delay_seconds,
       count(*) FILTER (WHERE event_ts > landed_at)::BIGINT AS future_rows
FROM (SELECT batch_file, timezone('UTC', landed_at) AS landed_at, {_parse_ts('timestamp')} AS event_ts
      FROM raw_reviews WHERE review_id IS NOT NULL AND rating BETWEEN 1 AND 5)
WHERE event_ts IS NOT NULL GROUP BY batch_file
"""

PRODUCT_RENAMES_SQL = """
SELECT * FROM (
  SELECT product_id, product_name, category, timezone('UTC', min(landed_at)) AS first_seen,
         timezone('UTC', max(landed_at)) AS last_seen, count(*)::BIGINT AS rows,
         (count(*) OVER (PARTITION BY product_id))::INT AS variants
  FROM raw_reviews WHERE product_id IS NOT NULL GROUP BY product_id, product_name, category)
WHERE variants > 1
"""

CONFLICTING_DUPLICATES_SQL = """
WITH r AS (SELECT * FROM raw_reviews WHERE review_id IS NOT NULL),
per AS (SELECT review_id, count(*)::BIGINT AS copies,
               count(DISTINCT (review_id, product_id, product_name, category, user_id, rating, review_text,
                               country, timestamp))::BIGINT AS variants,
               count(DISTINCT batch_file)::BIGINT AS batches FROM r GROUP BY review_id),
diff AS (SELECT r.review_id, bool_or(s.rating IS DISTINCT FROM r.rating OR s.product_id IS DISTINCT FROM r.product_id) AS d
         FROM r JOIN stored_reviews s ON s.review_id = r.review_id GROUP BY r.review_id)
SELECT per.review_id, copies, variants, batches, diff.review_id IS NOT NULL AS stored, coalesce(diff.d, false) AS stored_differs
FROM per LEFT JOIN diff ON per.review_id = diff.review_id
WHERE copies > 1 OR diff.review_id IS NOT NULL
"""

READ_NAMED_BATCH_SQL = """
SELECT review_id, product_id, product_name, category, user_id, rating, review_text, country, timestamp, batch_file
FROM raw_reviews WHERE batch_file = (SELECT batch_file FROM raw_reviews ORDER BY landed_at, batch_file LIMIT 1)
"""

_VIOLATIONS = """list_sort(list_filter([
  CASE WHEN product_id IS NULL THEN 'product_id_null' END,
  CASE WHEN length(product_id) > 10 THEN 'product_id_too_long' END,
  CASE WHEN product_name IS NULL THEN 'product_name_null' END,
  CASE WHEN length(product_name) > 200 THEN 'product_name_too_long' END,
  CASE WHEN length(category) > 100 THEN 'category_too_long' END,
  CASE WHEN length(user_id) > 36 THEN 'user_id_too_long' END,
  CASE WHEN length(review_text) > 2000 THEN 'review_text_too_long' END,
  CASE WHEN length(country) > 2 THEN 'country_too_long' END,
  CASE WHEN length(review_id) > 36 THEN 'review_id_too_long' END,
  CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range' END], lambda x: x IS NOT NULL))"""

CHECK_CONSTRAINTS_SQL = f"""
SELECT review_id, len(v) = 0 AS ok, v AS violations FROM (
  SELECT review_id, {_VIOLATIONS.replace('length(review_text)', 'length(text_clean)')} AS v
  FROM (SELECT *, {_clean('review_text')} AS text_clean FROM ({DEDUP_REVIEWS_SQL})))
"""

_BATCH_CANDIDATES = f"""
SELECT *, {_VIOLATIONS.replace('length(review_text)', 'length(text_clean)')} AS violations
FROM (SELECT *, {_clean('review_text')} AS text_clean FROM ({_VALID})
      QUALIFY row_number() OVER (PARTITION BY batch_file, review_id ORDER BY {_DEDUP_ORDER}) = 1)
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT batch_file, reason, count(*)::BIGINT AS rows FROM (
  SELECT batch_file, unnest({_REASONS}) AS reason FROM raw_reviews
  UNION ALL
  SELECT batch_file, unnest(violations) AS reason FROM ({_BATCH_CANDIDATES}))
GROUP BY batch_file, reason
"""

ROW_COUNTS_SQL = f"""
WITH ins AS (
  SELECT batch_file, count(*)::BIGINT AS n FROM (
    SELECT * FROM ({_BATCH_CANDIDATES}) WHERE len(violations) = 0
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY landed_at, batch_file) = 1)
  WHERE review_id NOT IN (SELECT review_id FROM stored_reviews) GROUP BY batch_file),
rd AS (SELECT batch_file, count(*)::BIGINT AS rows_read,
              count(*) FILTER (WHERE review_id IS NOT NULL AND rating BETWEEN 1 AND 5)::BIGINT AS rows_valid,
              count(DISTINCT review_id) FILTER (WHERE review_id IS NOT NULL AND rating BETWEEN 1 AND 5)::BIGINT
                AS rows_unique
       FROM raw_reviews GROUP BY batch_file)
SELECT rd.batch_file, rows_read, rows_valid, rows_unique, coalesce(ins.n, 0)::BIGINT AS rows_inserted
FROM rd LEFT JOIN ins ON rd.batch_file = ins.batch_file
"""

_FRESH_PRODUCT = f"""
SELECT product_id, product_name, category, total_reviews::INT AS total_reviews, avg_rating::DECIMAL(4,2) AS avg_rating,
       avg_sentiment, positivos::INT AS positivos, neutros::INT AS neutros, negativos::INT AS negativos, last_updated
FROM ({AGG_BY_PRODUCT_SQL})
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY last_updated DESC, product_name ASC NULLS LAST,
                           category ASC NULLS LAST) = 1
"""

REFRESH_AGGREGATES_SQL = f"""
SELECT * FROM ({_FRESH_PRODUCT})
UNION ALL
SELECT product_id, product_name, category, total_reviews, avg_rating, avg_sentiment, positivos, neutros, negativos,
       timezone('UTC', last_updated) AS last_updated
FROM product_summary WHERE product_id NOT IN (SELECT product_id FROM stored_reviews)
"""

UPSERT_PRODUCT_METRICS_SQL = f"""
SELECT coalesce(f.product_id, t.product_id) AS product_id,
       CASE WHEN t.product_id IS NOT NULL THEN t.product_name ELSE f.product_name END AS product_name,
       CASE WHEN t.product_id IS NOT NULL THEN t.category ELSE f.category END AS category,
       CASE WHEN f.product_id IS NOT NULL THEN f.total_reviews ELSE t.total_reviews END AS total_reviews,
       CASE WHEN f.product_id IS NOT NULL THEN f.avg_rating ELSE t.avg_rating END AS avg_rating,
       CASE WHEN f.product_id IS NOT NULL THEN f.avg_sentiment ELSE t.avg_sentiment END AS avg_sentiment,
       CASE WHEN f.product_id IS NOT NULL THEN f.positivos ELSE t.positivos END AS positivos,
       CASE WHEN f.product_id IS NOT NULL THEN f.neutros ELSE t.neutros END AS neutros,
       CASE WHEN f.product_id IS NOT NULL THEN f.negativos ELSE t.negativos END AS negativos,
       CASE WHEN f.product_id IS NOT NULL THEN f.last_updated ELSE timezone('UTC', t.last_updated) END AS last_updated
FROM ({_FRESH_PRODUCT}) f FULL OUTER JOIN product_summary t ON f.product_id = t.product_id
"""

UPSERT_COUNTRY_SUMMARY_SQL = f"""
SELECT * FROM ({AGG_BY_COUNTRY_SQL}) WHERE country IS NOT NULL
UNION ALL
SELECT country, total_reviews::BIGINT, avg_sentiment FROM country_summary
WHERE country NOT IN (SELECT country FROM stored_reviews WHERE country IS NOT NULL)
"""

APPLY_DEFAULTS_SQL = """
SELECT review_id, rating::SMALLINT AS rating, TIMESTAMP '2026-05-01 00:00:00' AS processed_at FROM stored_reviews
"""

FORMAT_KPIS_SQL = f"""
SELECT format('{{:,}}', total_reviews) AS total_text,
       printf('%+.3f', CASE WHEN round(recent_avg_sentiment, 3) = 0 THEN 0.0 ELSE round(recent_avg_sentiment, 3) END)
         AS sentiment_text,
       printf('%.1f%%', round(recent_pct_positive, 1)) AS positive_text,
       format('{{:,}}', products) AS products_text
FROM ({DASHBOARD_OVERVIEW_SQL})
"""


# --- messages, landing and stores -----------------------------------------------------------

def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the accepted messages; rejected bodies go to the error log with their reasons."""
    prepare_session(spark)
    decoded = materialize(decode(tables.review_messages(spark, root)))
    errors.append(spark, errors.rejected_deliveries(decoded), f"{new_work_dir(spark, 'decode')}/errors", "decode", F.current_timestamp())
    return decoded.where("accepted").select("delivery_tag", *RAW_FIELDS)


def encode_jsonl(spark: SparkSession, root: str) -> DataFrame:
    from revlens.sources.jsonl import encode_jsonl as encode
    return encode(_raw(spark, root))


def micro_batch(spark: SparkSession, root: str) -> DataFrame:
    from revlens.plans.landing import micro_batch as cut
    prepare_session(spark)
    return cut(tables.review_messages(spark, root))


def land_message_batches(spark: SparkSession, root: str) -> DataFrame:
    """Land all accepted messages as batch files, log the others, and return each delivery's batch, line and body."""
    from revlens.plans.landing import landed_lines, write_batches
    prepare_session(spark)
    messages, work = tables.review_messages(spark, root), new_work_dir(spark, "landing")
    lines = materialize(landed_lines(messages))
    write_batches(lines, f"{work}/files")
    errors.append(spark, errors.ingest_errors(messages), f"{work}/errors", "landing", F.current_timestamp())
    return lines.select("delivery_tag", "batch_file", "line_no", "record")


def error_log(spark: SparkSession, root: str, run_id: str = "manual", failed_at: str = "2026-05-01 00:00:00") -> DataFrame:
    """Log what the ingest and enrich pipelines reject, and return the log."""
    prepare_session(spark)
    log = f"{new_work_dir(spark, 'errors')}/log"
    for rejected in (errors.ingest_errors(tables.review_messages(spark, root)), errors.enrich_errors(_raw(spark, root))):
        errors.append(spark, rejected, log, run_id, F.lit(failed_at))
    return spark.read.schema(ERROR_LOG_SCHEMA).parquet(log)


def write_facts_table(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Bulk-write the fact table to a relational store from the workers and read it back.

    Without a URL an in-process in-memory Derby database is used, which only this
    Spark application can see; on a cluster pass the URL of a shared server.
    """
    import uuid
    from revlens.sources.jdbc import read_facts, write_facts
    target = url or f"jdbc:derby:memory:revlens_{uuid.uuid4().hex[:8]};create=true"
    write_facts(_facts(spark, root), target)
    return read_facts(spark, target)


# --- sketches and learning -------------------------------------------------------------------

def approx_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    from revlens.operators.approx import approx_distinct_reviewers as reach
    return reach(_raw(spark, root))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from revlens.operators.approx import approx_score_quantiles as quantiles
    return quantiles(_facts(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    from revlens.operators.approx import approx_top_products as heavy
    return heavy(_raw(spark, root))


def train_sentiment_classifier(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit the rating-supervised text classifier on stored reviews, save it, and label the landed reviews."""
    from revlens.operators import learning
    lexicon = tables.lexicon(spark, root)
    model = learning.fit_classifier(_facts(spark, root), lexicon)
    learning.save_model(model, model_path or f"{new_work_dir(spark, 'models')}/sentiment_classifier")
    return learning.predict_labels(model, dedup(_raw(spark, root)), lexicon)


def learn_lexicon_weights(spark: SparkSession, root: str) -> DataFrame:
    from revlens.operators import learning
    return learning.learn_lexicon_weights(_facts(spark, root), tables.lexicon(spark, root))


def scorer_udf(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed texts scored by a per-row model through an Arrow-batched user function."""
    from revlens.functions.udf_scorer import rule_scorer_factory, scorer_udf as udf_of
    from revlens.shipping import ship_package
    ship_package(spark)
    model = udf_of(rule_scorer_factory(tables.lexicon(spark, root)))
    texts = _raw(spark, root).select("review_text").distinct()
    return texts.select("review_text", model(clean(F.col("review_text"))).alias("sentiment_score"))

REVIEWER_ACTIVITY_SQL = f"""
SELECT user_id, count(*)::BIGINT AS reviews, count(DISTINCT product_id)::BIGINT AS products,
       count(DISTINCT country)::BIGINT AS countries, {_UTC.format('min(event_ts)')} AS first_review,
       {_UTC.format('max(event_ts)')} AS last_review, {_RATING} AS avg_rating,
       count(*) FILTER (WHERE sentiment_label = 'Positivo') / count(*) AS positive_share
FROM stored_reviews WHERE user_id IS NOT NULL GROUP BY user_id
"""

PRODUCT_SENTIMENT_TREND_SQL = f"""
SELECT product_id, day, reviews, avg_sentiment,
       round(avg_sentiment - lag(avg_sentiment) OVER (PARTITION BY product_id ORDER BY day), 4) AS change
FROM (SELECT product_id, CAST({_UTC.format('event_ts')} AS DATE) AS day, count(*)::BIGINT AS reviews,
             {_SCORE} AS avg_sentiment
      FROM stored_reviews WHERE event_ts IS NOT NULL GROUP BY 1, 2)
"""

RECENT_DISPLAY_SQL = f"""
SELECT rank, product_name AS "Producto", rating AS "Rating", sentiment_label AS "Sentimiento",
       sentiment_score AS "Score", country AS "País"
FROM ({_RECENT})
"""
