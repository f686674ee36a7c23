"""Recommendations, complaint words, lexicon coverage and fair ratings against plain versions of the same."""

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import recommend, wording
from revlens.operators.fairness import PENALTY, fair_ratings
from tests import compare


@pytest.fixture(scope="module")
def reviews(spark):
    """Reviews made up for these tests: null users, categories and texts, repeated reviews, ties, and one reviewer of every product."""
    pick = random.Random(3)
    words = ["bad", "good,", "slow!!", "ok", "a.", "...", "", "né", "broken?", "fine"]
    rows = [(f"p{pick.randrange(60)}", pick.choice([None, *(f"u{k}" for k in range(40))]), pick.randint(1, 5), pick.choice(["Home", "Sport", None]),
             pick.choice([None, "", " ".join(pick.choices(words, k=8))])) for _ in range(900)]
    rows += [(f"p{k}", "everyone", 5, "Home", "good") for k in range(60)] + [("only", "u1", 4, "Other", "bad"), ("three", "u2", 3, "Three", "bad")]
    rows = [(f"r{k}", *row) for k, row in enumerate(rows)]
    return spark.createDataFrame(rows, "review_id string, product_id string, user_id string, rating smallint, category string, review_text string").repartition(3).cache()


def same(spark_rows, con, sql):
    columns, want = compare.rows_of_duck(con, sql)
    assert spark_rows.columns == columns
    assert compare.diff(compare.rows_of_spark(spark_rows), want) == ([], []) and want


def test_insights_equal_sql(spark, reviews, monkeypatch):
    monkeypatch.setattr(recommend, "BLOCK", 7)  # so that reviewers are split
    con = duckdb.connect()
    con.register("stored_reviews", reviews.toPandas())
    languages = spark.createDataFrame([(f"r{k}", [None, "en", "es"][k % 3]) for k in range(0, 1200, 2)], "review_id string, language string")
    lexicon = spark.createDataFrame([("bad", -2.0, "word"), ("né", 1.0, "word"), ("ok", 0.0, "word"), ("fine", None, "word"), ("good", 2.0, "booster")], "token string, valence double, kind string")
    con.register("review_languages", languages.toPandas())
    con.register("lexicon", lexicon.toPandas())
    same(recommend.liked_together(reviews), con, recommend.LIKED_TOGETHER_SQL)
    same(wording.complaint_words(reviews), con, wording.COMPLAINT_WORDS_SQL)
    same(wording.lexicon_coverage(reviews, languages, lexicon), con, wording.LEXICON_COVERAGE_SQL)


def test_insights_equal_sql_on_tables(spark, sf001):
    con = compare.duck(sf001)
    stored, languages, lexicon = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("stored_reviews", "review_languages", "lexicon"))
    same(recommend.liked_together(stored), con, recommend.LIKED_TOGETHER_SQL)
    same(wording.complaint_words(stored), con, wording.COMPLAINT_WORDS_SQL)
    same(wording.lexicon_coverage(stored, languages, lexicon), con, wording.LEXICON_COVERAGE_SQL)


def test_one_reviewer_of_many_products_forms_no_pairs(spark):
    # made up: a reviewer who likes 100,000 products, two of which others like as well
    busy = spark.range(100_000).select(F.lit("busy").alias("user_id"), F.concat(F.lit("p"), "id").alias("product_id"), F.lit(5).alias("rating"))
    others = spark.createDataFrame([("a", "p1", 4), ("a", "p2", 5)], busy.schema)
    got = [tuple(r) for r in recommend.liked_together(busy.union(others)).collect()]
    assert sorted(got) == [("p1", 1, "p2", 2, 1.0), ("p2", 1, "p1", 2, 1.0)]


def test_fair_ratings_equal_dense_solution(reviews):
    rows = reviews.collect()
    products, users = sorted({r.product_id for r in rows}), sorted({r.user_id for r in rows if r.user_id})
    x = np.zeros((len(rows), len(products) + len(users)))
    for k, r in enumerate(rows):
        x[k, products.index(r.product_id)] = 1
        if r.user_id:
            x[k, len(products) + users.index(r.user_id)] = 1
    y = np.array([r.rating for r in rows], float)
    effects = np.linalg.solve(x.T @ x + PENALTY * np.eye(x.shape[1]), x.T @ (y - y.mean()))
    got = {r.product_id: r for r in fair_ratings(reviews).collect()}
    assert set(got) == set(products)
    for k, product in enumerate(products):
        own = [r.rating for r in rows if r.product_id == product]
        assert abs(got[product].fair_rating - (y.mean() + effects[k])) < 1e-4
        assert got[product].reviews == len(own) and abs(got[product].avg_rating - np.mean(own)) < 1e-9
    assert fair_ratings(reviews.where("rating > 5")).count() == 0
