"""Reviewer rings against a plain version of the same."""

import random

import duckdb
from pyspark.sql import functions as F

from revlens.operators import rings
from tests import compare
from tests.test_insights import same

COLUMNS = "review_id string, user_id string, product_id string, rating smallint, event_ts timestamp"


def test_rings_equal_sql(spark, monkeypatch):
    monkeypatch.setattr(rings, "BLOCK", 5)  # so that products are split
    pick = random.Random(5)
    # made up: few reviewers, products and hours, so ratings lie just within and just beyond a week; null users and times, repeated rows
    rows = [(pick.choice([None, "", *(f"u{k}" for k in range(60))]), f"p{min(pick.randrange(40), pick.randrange(40))}", pick.choice([1, 5, 5]), pick.choice([None, *range(0, 24 * 40, 12)])) for _ in range(500)]
    rows += [(f"chain{k + d}", f"c{k}-{n}", 1, 168 * d) for k in range(9) for d in (0, 1) for n in range(3)]  # a ring in which only neighbours agree
    rows += [("late1", f"l{n}", 1, 0) for n in range(3)] + [("late2", f"l{n}", 1, 169) for n in range(3)]  # an hour too late
    hours = spark.createDataFrame([(f"r{k}", *row) for k, row in enumerate(rows + rows[:50])], "review_id string, user_id string, product_id string, rating smallint, hours int")
    reviews = hours.select("review_id", "user_id", "product_id", "rating", F.expr("timestamp'2026-02-01' + make_interval(0, 0, 0, 0, hours)").alias("event_ts")).repartition(3).cache()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("stored_reviews", reviews.toPandas())
    same(rings.reviewer_rings(reviews), con, rings.REVIEWER_RINGS_SQL)
    found = {r["user_id"]: tuple(r)[1:] for r in rings.reviewer_rings(reviews).collect()}
    assert found["chain5"] == ("chain0", 10, 2) and "late1" not in found


def test_rings_equal_sql_on_tables(spark, sf001):
    same(rings.reviewer_rings(spark.read.parquet(f"{sf001}/stored_reviews.parquet")), compare.duck(sf001), rings.REVIEWER_RINGS_SQL)


def test_no_reviews_no_rings(spark):
    assert rings.reviewer_rings(spark.createDataFrame([], COLUMNS)).collect() == []


def test_a_product_of_all_reviewers_forms_no_pairs(spark):
    # made up: 50,000 reviewers of the same two products, of whom two share a third one
    crowd = spark.range(50_000).select(F.concat(F.lit("u"), "id").alias("user_id"), F.explode(F.array(F.lit("p1"), F.lit("p2"))).alias("product_id"))
    crowd = crowd.union(spark.createDataFrame([("u7", "p3"), ("u8", "p3")], crowd.schema))
    reviews = crowd.select("user_id", "product_id", F.lit(1).alias("rating"), F.lit("2026-02-01").cast("timestamp").alias("event_ts"))
    assert sorted(map(tuple, rings.reviewer_rings(reviews).collect())) == [("u7", "u7", 2, 1), ("u8", "u7", 2, 1)]


def test_one_product_in_common_forms_no_pairs(spark):
    # made up: 50,000 reviewers of the same three products, who rate two of them at different times
    days = F.when(F.col("product_id") == "p3", 0).otherwise(15 * F.col("id"))
    crowd = spark.range(50_000).select("id", F.explode(F.array(*map(F.lit, ("p1", "p2", "p3")))).alias("product_id"))
    crowd = crowd.select(F.concat(F.lit("u"), "id").alias("user_id"), "product_id", F.lit(1).alias("rating"), F.timestamp_seconds(days * 86400).alias("event_ts"))
    assert rings.reviewer_rings(crowd).collect() == []
