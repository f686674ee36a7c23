"""What words tell about reviews: complaints by category, and how well the lexicon covers each language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.scoring import bucket_count, lexicon_buckets, lexicon_size, lookup, normalise_token

_TOKENS = """list_transform(list_filter(string_split(coalesce(review_text, ''), ' '), lambda t: t <> ''),
             lambda t: CASE WHEN length(regexp_replace(t, '^[.,!?]+|[.,!?]+$', '', 'g')) <= 2 THEN t ELSE regexp_replace(t, '^[.,!?]+|[.,!?]+$', '', 'g') END)"""

# What ``complaint_words`` returns, over the table ``stored_reviews``.
COMPLAINT_WORDS_SQL = f"""
WITH reviews AS (SELECT category, rating <= 2 AS low, list_distinct({_TOKENS}) AS words FROM stored_reviews WHERE rating <> 3),
sizes AS (SELECT category, count(*) FILTER (low) AS lows, count(*) FILTER (NOT low) AS highs FROM reviews GROUP BY ALL),
counts AS (SELECT category, word, count(*) FILTER (low) AS low_reviews, count(*) FILTER (NOT low) AS high_reviews
           FROM (SELECT category, low, unnest(words) AS word FROM reviews) GROUP BY ALL),
parts AS (SELECT c.*, low_reviews::HUGEINT * greatest(highs, 1) - high_reviews::HUGEINT * greatest(lows, 1) AS above, greatest(lows, 1)::HUGEINT * greatest(highs, 1) AS below
          FROM counts c JOIN sizes s ON s.category IS NOT DISTINCT FROM c.category),
rated AS (SELECT *, ((2000000 * above + below) // (2 * below))::DOUBLE / 1000000 AS excess FROM parts WHERE above > 0)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY excess DESC, word)::INTEGER AS rank, word, low_reviews::BIGINT AS low_reviews, high_reviews::BIGINT AS high_reviews, excess
FROM rated WHERE excess > 0 QUALIFY rank <= 20
"""

# What ``lexicon_coverage`` returns, over the tables ``stored_reviews``, ``review_languages`` and ``lexicon``.
LEXICON_COVERAGE_SQL = f"""
WITH known AS (SELECT list(token) AS hits FROM lexicon WHERE kind = 'word' AND valence <> 0),
reviews AS (SELECT language, {_TOKENS} AS tokens FROM stored_reviews LEFT JOIN review_languages USING (review_id)),
counted AS (SELECT language, len(tokens) AS n, len(list_filter(tokens, lambda t: list_contains(hits, t))) AS hit FROM reviews, known)
SELECT language, count(*)::BIGINT AS reviews, count(*) FILTER (hit > 0)::BIGINT AS reviews_hit, count(*) FILTER (hit > 0) / count(*) AS review_share,
       sum(n)::BIGINT AS tokens, sum(hit)::BIGINT AS tokens_hit, CASE WHEN sum(n) > 0 THEN sum(hit) / sum(n) END AS token_share
FROM counted GROUP BY language
"""


def review_tokens(text: Column) -> Column:
    """Tokens of a stored review text, in order and with repeats; a null text has none."""
    return F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), " "), lambda t: t != ""), normalise_token)


def complaint_words(facts: DataFrame, most: int = 20) -> DataFrame:
    """Per category the words that low-rated reviews hold more often than high-rated ones.

    Counts are combined before they are shuffled, and each task keeps only its own first words
    of a category before ranks are given. ``excess`` is the difference of the two shares, worked out in whole numbers.
    """
    reviews = facts.where("rating <> 3").select("category", (F.col("rating") <= 2).alias("low"), F.array_distinct(review_tokens(F.col("review_text"))).alias("words"))
    low, high = F.count_if("low"), F.count_if(~F.col("low"))
    sizes = reviews.groupBy(F.col("category").alias("of")).agg(low.alias("lows"), high.alias("highs"))
    counts = reviews.select("category", "low", F.explode("words").alias("word")).groupBy("category", "word").agg(low.alias("low_reviews"), high.alias("high_reviews"))
    # a word that is not more frequent among low reviews can be no result
    joined = counts.where("low_reviews > 0").join(sizes, F.col("category").eqNullSafe(F.col("of")))
    whole = lambda c: F.greatest(F.col(c), F.lit(1)).cast("decimal(15,0)")
    above = F.col("low_reviews") * whole("highs") - F.col("high_reviews") * whole("lows")
    rated = joined.select("category", "word", "low_reviews", "high_reviews", above.cast("decimal(30,0)").alias("above"), (whole("lows") * whole("highs")).cast("decimal(30,0)").alias("below"))
    rounded = F.expr("(2000000 * above + below) div (2 * below)") / F.lit(1_000_000.0)
    rated = rated.where("above > 0").withColumn("excess", rounded).where("excess > 0")
    order = Window.partitionBy("category").orderBy(F.desc("excess"), "word")
    return rated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("category", "rank", "word", "low_reviews", "high_reviews", "excess")


def lexicon_coverage(facts: DataFrame, languages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per language the share of reviews and of tokens that hit a word of the lexicon with a valence."""
    words = lexicon.where("kind = 'word' and valence <> 0")
    buckets = bucket_count(lexicon_size(words))
    read = facts.select("review_id", review_tokens(F.col("review_text")).alias("words")).withColumn("lexicon", lexicon_buckets(words, buckets))
    hits = F.size(F.filter("words", lambda t: lookup(F.col("lexicon"), buckets, t).isNotNull()))
    counted = read.select("review_id", F.size("words").alias("n"), hits.alias("hits")).join(languages.select("review_id", "language"), "review_id", "left")
    sums = counted.groupBy("language").agg(F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("hits") > 0).alias("reviews_hit"), F.sum("n").alias("tokens"), F.sum("hits").alias("tokens_hit"))
    return sums.select("language", "reviews", "reviews_hit", (F.col("reviews_hit") / F.col("reviews")).alias("review_share"), "tokens", "tokens_hit",
                       F.when(F.col("tokens") > 0, F.col("tokens_hit") / F.col("tokens")).alias("token_share"))
