"""Keyed merges and the error bounds of the sketches."""

from pyspark.sql import functions as F

from revlens.operators.approx import approx_distinct_reviewers, approx_score_quantiles, approx_top_products
from revlens.operators.validate import is_valid


def test_distinct_reviewers_within_bounds(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_reviews.parquet")
    est = {r.product_id: r.reviewers for r in approx_distinct_reviewers(raw).collect()}
    rows = raw.where(is_valid(F.col("review_id"), F.col("rating")) & F.col("user_id").isNotNull())
    exact = {r.product_id: r.n for r in rows.groupBy("product_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for p, n in exact.items():
        assert est[p] == n if n < 100 else abs(est[p] - n) <= 0.05 * n


def test_quantiles_are_data_values_within_rank_bounds(spark, sf001):
    facts = spark.read.parquet(f"{sf001}/stored_reviews.parquet").where(F.col("sentiment_score").isNotNull())
    scores = {}
    for r in facts.select("category", "sentiment_score").collect():
        scores.setdefault(r.category, []).append(r.sentiment_score)
    for r in approx_score_quantiles(facts).collect():
        vals = sorted(scores[r.category])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def test_heavy_hitters_bounds(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_reviews.parquet").where(F.col("product_id").isNotNull())
    n = raw.count()
    exact = {r.product_id: r["count"] for r in raw.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_count for r in approx_top_products(raw).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    assert all(abs(got[p] - exact[p]) <= 0.005 * n for p in got)
