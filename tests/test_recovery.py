"""Repaired reviews and turning points against plain versions of the same, on rows made up for these tests."""

import collections
import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from revlens.operators.turning import turning_points
from revlens.plans.recover import run_recovery
from revlens.schemas import FACT_SCHEMA, PRODUCT_SUMMARY_SCHEMA, RAW_SCHEMA
from revlens.sources.snapshots import read_latest
from revlens.sources.storage import COUNTRY_SUMMARY_SCHEMA


def test_repairable_reviews_join_the_facts_once(spark, tmp_path):
    base = {"product_id": "p1", "product_name": "Lamp", "category": "Home", "user_id": "u", "rating": 4, "review_text": "Good lamp", "country": "ES", "timestamp": "2026-04-01T10:00:00+00:00"}
    cases = {
        "no_name": {"product_name": None}, "unknown": {"product_name": None, "product_id": "p9"}, "long_name": {"product_name": "é" * 205},
        "long_text": {"review_text": "word " * 500 + "good"}, "long_ids": {"user_id": "u" * 40, "country": "ESP", "category": "c" * 101},
        "bad_product": {"product_id": "p" * 11, "country": "ESP"}, "late_fact": {"product_name": None}, "r" * 37: {"country": "ESP"},
    }
    rows = [tuple(({"review_id": k} | base | v)[f] for f in RAW_SCHEMA.names) for k, v in cases.items()]
    raw = spark.createDataFrame(rows * 2, RAW_SCHEMA).withColumns({"batch_file": F.lit("b1"), "landed_at": F.lit("2026-04-02").cast("timestamp")})
    stored = spark.createDataFrame([("late_fact", "p1", "Lamp", "Home", "u", 4, "good", "ES", None, 0.5, "Positivo", dt.datetime(2026, 4, 1))], FACT_SCHEMA)
    products = spark.createDataFrame([("p1", "Desk lamp", "Home", 1, None, 0.1, 1, 0, 0, None)], PRODUCT_SUMMARY_SCHEMA)
    lexicon = spark.createDataFrame([("good", 2.0, "word")], "token string, valence double, kind string")
    stored.withColumn("batch", F.lit("old")).write.partitionBy("batch").parquet(f"{tmp_path}/facts")
    run = lambda name: run_recovery(raw, lexicon, products, spark.createDataFrame([], COUNTRY_SUMMARY_SCHEMA), f"{tmp_path}/facts", f"{tmp_path}/store", f"{tmp_path}/errors", name)

    for _ in range(2):  # a repeated run of one name replaces its own rows
        got = {r.review_id: r for r in run("first").collect()}
        assert {k: r.repaired for k, r in got.items()} == {
            "no_name": ["product_name_null"], "long_name": ["product_name_too_long"], "long_text": ["review_text_too_long"],
            "long_ids": ["category_too_long", "country_too_long", "user_id_too_long"]}
        assert spark.read.parquet(f"{tmp_path}/facts").count() == 5
    assert got["no_name"].product_name == "Desk lamp" and got["long_name"].product_name == "é" * 200
    assert len(got["long_text"].review_text) == 2000 and got["long_text"].sentiment_score > 0  # the last word counts
    assert (got["long_ids"].user_id, got["long_ids"].country, got["long_ids"].category) == (None, None, "c" * 100)
    assert got["no_name"].processed_at == dt.datetime(2026, 4, 2) and got["no_name"].user_id == "u"
    messages = [r.error_message for r in spark.read.parquet(f"{tmp_path}/errors").where("pipeline_name = 'enrich'").collect()]
    assert {m.split(":")[0] for m in messages} == {"product_name_null", "product_id_too_long", "review_id_too_long"}
    assert run("second").count() == 0 and spark.read.parquet(f"{tmp_path}/facts").count() == 5
    assert read_latest(spark, f"{tmp_path}/store/agg_by_product").where("product_id = 'p1'").first().total_reviews > 0


def test_turning_points_equal_brute_force(spark):
    pick = random.Random(9)
    rows = [(f"p{pick.randrange(30)}", pick.choice([None, *(dt.datetime(2026, 3, d, 23, 30) for d in range(1, 12))]), pick.randint(1, 5)) for _ in range(400)]
    rows += [("flat", dt.datetime(2026, 3, d), 3) for d in (1, 2, 3)] + [("one day", dt.datetime(2026, 3, 1, h), h % 5 + 1) for h in range(9)]
    rows += [("tie", dt.datetime(2026, 3, d), r) for d, r in ((1, 1), (2, 3), (3, 1))]
    by_product = collections.defaultdict(list)
    for product, when, rating in rows:
        if when:
            by_product[product].append((when.date(), rating))
    error = lambda side: sum((r - Fraction(sum(side), len(side))) ** 2 for r in side)
    want = {}
    for product, seen in by_product.items():
        whole, options = error([r for _, r in seen]), []
        for day in sorted({d for d, _ in seen})[1:]:
            before, after = [r for d, r in seen if d < day], [r for d, r in seen if d >= day]
            options.append((error(before) + error(after), day, len(before), sum(before) / len(before), len(after), sum(after) / len(after)))
        if options and min(options)[0] < whole:
            best = min(options)
            want[product] = (*best[1:], round(float(1 - best[0] / whole), 9))
    got = turning_points(spark.createDataFrame(rows, "product_id string, event_ts timestamp, rating smallint").repartition(3)).collect()
    assert {r[0]: (*r[1:6], round(r.explained, 9)) for r in got} == want and {"flat", "one day"}.isdisjoint(want) and want["tie"][0].day == 2
