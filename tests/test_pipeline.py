"""Two landed batches end to end: enrich, replay, aggregates and dashboard figures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revlens.operators import aggregates as agg
from revlens.operators import serving
from revlens.plans import enrich, refresh
from revlens.schemas import FACT_SCHEMA

# a small lexicon of our own
LEXICON = [("good", 2.0, "word"), ("great", 3.0, "word"), ("bad", -2.5, "word"), ("awful", -3.0, "word"),
           ("ok", 0.2, "word"), ("meh", -0.1, "word"), ("very", 0.293, "booster"), ("not", None, "negator"),
           ("but", None, "contrast")]

B1, B2 = "batch_20260501T130000_0007.jsonl", "batch_20260501T140000_0002.jsonl"
T1, T2 = dt.datetime(2026, 5, 1, 13), dt.datetime(2026, 5, 1, 14)
K, R = ("P001", "Kettle", "Home"), ("P002", "Racket", "Sport")
ROWS = [
    ("r1", *K, "u1", 5, "GOOD", "ES", "2026-05-01T12:05:00+00:00", B1, T1),
    ("r2", *K, "u2", 2, "not good", "ES", "2026-05-01T12:59:59.999999+00:00", B1, T1),
    ("r3", *K, "u3", 4, None, "FR", "2026-05-01T14:30:00+02:00", B1, T1),
    ("r4", *R, "u4", 5, "very good", "FR", "2026-05-01T11:00:00+00:00", B1, T1),
    ("r4", *R, "u4", 5, "very good", "FR", "2026-05-01T11:00:00+00:00", B1, T1),
    (None, *R, "u5", 5, "good", "FR", "2026-05-01T11:10:00+00:00", B1, T1),
    ("r5", *R, "u6", 6, "good", "FR", "2026-05-01T11:20:00+00:00", B1, T1),
    ("r1", *K, "u1", 1, "awful", "ES", "2026-05-01T13:30:00+00:00", B2, T2),
    ("r6", *R, "u7", 3, "meh", "ES", "2026-05-01T11:30:00+00:00", B2, T2),
]
RAW_DDL = ("review_id string, product_id string, product_name string, category string, user_id string, "
           "rating int, review_text string, country string, timestamp string, batch_file string, landed_at timestamp")


@pytest.fixture(scope="module")
def frames(spark):
    raw = spark.createDataFrame(ROWS, RAW_DDL)
    stored = spark.createDataFrame([], FACT_SCHEMA)
    lex = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    facts = enrich.enrich_all_batches(raw, stored, lex)
    return raw, stored, lex, facts


def test_facts_after_both_batches(frames):
    _, _, _, facts = frames
    got = {r.review_id: (r.sentiment_score, r.processed_at, r.rating) for r in facts.collect()}
    assert got == {"r1": (0.4588, T1, 5), "r2": (-0.3570, T1, 2), "r3": (0.0, T1, 4), "r4": (0.5095, T1, 5),
                   "r6": (-0.0258, T2, 3)}


def test_product_aggregate(frames):
    facts = frames[3]
    got = sorted(tuple(r) for r in agg.agg_by_product(facts).collect())
    assert got == [("P001", "Kettle", "Home", 3, 3.67, 0.0339, 1, 1, 1, T1),
                   ("P002", "Racket", "Sport", 2, 4.0, 0.2419, 1, 1, 0, T2)]


def test_timeseries_and_country(frames):
    facts = frames[3]
    ts = sorted(tuple(r) for r in agg.agg_timeseries(facts).collect())
    assert ts == [(dt.datetime(2026, 5, 1, 11), "Sport", 2, 0.2419, 4.0),
                  (dt.datetime(2026, 5, 1, 12), "Home", 3, 0.0339, 3.67)]
    assert sorted(tuple(r) for r in agg.agg_by_country(facts).collect()) == [("ES", 3, 0.0253), ("FR", 2, 0.2548)]


def test_dashboard_figures(frames):
    o = serving.dashboard_overview(frames[3]).first()
    assert (o.total_reviews, round(o.recent_avg_sentiment, 4), o.recent_pct_positive, o.products) == (5, 0.1171, 40.0, 2)


def test_empty_facts_give_zero_figures(spark):
    empty = spark.createDataFrame([], FACT_SCHEMA)
    o = serving.dashboard_overview(empty).first()
    assert tuple(o) == (0, 0.0, 0.0, 0)
    assert serving.kpi_total_reviews(empty).first()[0] == 0


def test_per_batch_equals_all_at_once(frames):
    raw, stored, lex, facts = frames
    first = enrich.enrich_batch(raw.where(F.col("batch_file") == B1), stored, lex, F.lit(T1).cast("timestamp"))
    after1 = enrich.stored_facts(stored).unionByName(first.select(*stored.columns))
    second = enrich.enrich_batch(raw.where(F.col("batch_file") == B2), after1, lex, F.lit(T2).cast("timestamp"))
    stepwise = after1.unionByName(second.select(*stored.columns))
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, facts.collect()))


def test_replay_changes_nothing(frames):
    raw, _, lex, facts = frames
    assert enrich.enrich_all(raw, facts, lex).count() == 0
    again = enrich.enrich_all_batches(raw, facts, lex)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, facts.collect()))


def test_result_does_not_depend_on_partitioning(frames, spark):
    raw, stored, lex, facts = frames
    shuffled = raw.repartition(7)
    again = enrich.enrich_all_batches(shuffled, stored, lex)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, facts.collect()))


def test_quarantine_keeps_batch_going(spark, frames):
    _, stored, lex, _ = frames
    bad = [("q1", "P003", None, "Home", "u", 4, "good", "ES", "2026-05-01", B1, T1),
           ("q2", "P003", "Lamp", "Home", "u", 4, "x" * 2001, "ES", "2026-05-01", B1, T1),
           ("q3", "P003", "Lamp", None, None, 4, "good", None, None, B1, T1)]
    raw = spark.createDataFrame(bad, RAW_DDL)
    out = enrich.enrich_all_batches(raw, stored, lex)
    assert [r.review_id for r in out.collect()] == ["q3"]
    reasons = {(r.reason, r.rows) for r in enrich.quarantine_summary(raw).collect()}
    assert reasons == {("product_name_null", 1), ("review_text_too_long", 1)}


def test_renamed_product_keeps_latest_group(spark, frames):
    facts = frames[3]
    renamed = facts.union(facts.where(F.col("review_id") == "r6").select(
        F.lit("r7").alias("review_id"), "product_id", F.lit("Racket Pro").alias("product_name"),
        *[c for c in facts.columns if c not in ("review_id", "product_id", "product_name")]))
    empty = spark.createDataFrame([], refresh.fresh_product_rows(facts).schema)
    merged = {r.product_id: r.product_name for r in refresh.merged_product_summary(renamed, empty).collect()}
    assert merged == {"P001": "Kettle", "P002": "Racket"}
