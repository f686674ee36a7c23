"""The native scorer against hand-derived values and against an independent per-row scorer."""

import pytest
from pyspark.sql import functions as F

from revlens.functions.scoring import add_scores
from revlens.functions.text import clean_text
from revlens.functions.udf_scorer import RuleScorer

# a small lexicon of our own for the golden cases
LEXICON = [("good", 2.0, "word"), ("great", 3.0, "word"), ("bad", -2.5, "word"), ("awful", -3.0, "word"),
           ("ok", 0.2, "word"), ("meh", -0.1, "word"), ("very", 0.293, "booster"), ("not", None, "negator"),
           ("but", None, "contrast")]

GOLDEN = [("good", 0.4588), ("very good", 0.5095), ("not good", -0.3570), ("not very good", -0.4013),
          ("good!!", 0.5550), ("good!!!!!!", 0.6331), ("good??", 0.5204), ("good but bad", -0.5789),
          ("ok", 0.0516), ("meh", -0.0258), ("don t buy great", 0.6124), ("great, awful", 0.0), ("!!!", 0.0),
          ("", 0.0)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "token string, valence double, kind string")


def test_golden_scores(spark, lexicon):
    df = spark.createDataFrame(GOLDEN, "t string, want double")
    got = add_scores(df, "t", lexicon).collect()
    assert {r.t: r.sentiment_score for r in got} == {t: w for t, w in GOLDEN}


def test_large_lexicon_scores_alike_and_null_text_is_neutral(spark, lexicon):
    more = spark.range(200_000).selectExpr("concat('w', id) AS token", "1.0D AS valence", "'word' AS kind")
    df = spark.createDataFrame([*GOLDEN, (None, 0.0), ("w199999", 0.25)], "t string, want double")
    got = add_scores(df, "t", lexicon.unionByName(more)).collect()
    assert {r.t: r.sentiment_score for r in got} == {r.t: r.want for r in got}


def test_native_equals_per_row_scorer_on_all_texts(spark, sf001):
    lex = spark.read.parquet(f"{sf001}/lexicon.parquet")
    texts = spark.read.parquet(f"{sf001}/raw_reviews.parquet").select(
        clean_text(F.col("review_text")).alias("t")).distinct()
    native = add_scores(texts, "t", lex).collect()
    model = RuleScorer({r.token: (r.valence, r.kind) for r in lex.collect()})
    mismatches = [(r.t, r.sentiment_score, model(r.t)) for r in native if model(r.t) != r.sentiment_score]
    assert len(native) > 1000
    assert not mismatches, mismatches[:5]


def test_scores_in_range(spark, sf001):
    lex = spark.read.parquet(f"{sf001}/lexicon.parquet")
    stored = spark.read.parquet(f"{sf001}/stored_reviews.parquet")
    out = add_scores(stored, "review_text", lex, "s").agg(F.min("s"), F.max("s"), F.count_if(F.col("s").isNull()))
    lo, hi, nulls = out.first()
    assert -1 <= lo <= hi <= 1 and nulls == 0
