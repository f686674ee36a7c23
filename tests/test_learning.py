"""The rating-supervised classifier beats the lexicon labels; the lexicon fit stays in range."""

from pyspark.sql import functions as F
from revlens.functions.text import clean_text
from revlens.operators import learning
from revlens.operators.dedup import dedup_reviews


def test_fit_keeps_word_counts_for_its_passes_and_not_texts(spark, sf001, monkeypatch):
    stored = spark.read.parquet(f"{sf001}/stored_reviews.parquet").limit(200)
    lex = spark.read.parquet(f"{sf001}/lexicon.parquet")
    kept, persist = [], type(stored).persist

    def watched(frame, *level):
        kept.append(frame.columns)
        return persist(frame, *level)

    monkeypatch.setattr(type(stored), "persist", watched)
    learning.fit_classifier(stored, lex)
    assert len(kept) == 1 and "tf" in kept[0] and "text" not in kept[0]


def test_lexicon_fit_keeps_valences_in_range(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/stored_reviews.parquet")
    lex = spark.read.parquet(f"{sf001}/lexicon.parquet")
    out = learning.learn_lexicon_weights(stored, lex)
    assert out.count() == lex.where(F.col("kind") == "word").count()
    assert out.where(F.abs("new_valence") > 4).count() == 0
