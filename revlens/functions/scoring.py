"""Lexicon sentiment scoring of cleaned text as a native Spark expression.

The score follows the rule-based compound method of Hutto and Gilbert (ICWSM 2014),
reduced to what survives text cleaning: word valences, degree words (boosters),
negators, a contrast word and punctuation emphasis. The lexicon is a table
(token, valence, kind) with kind in word / booster / negator / contrast.

All per-token work happens inside one row with higher-order array functions, so
scoring is a projection: no explode, no shuffle, no Python. The lexicon reaches
the expression as a hashed table of small maps built on the cluster by a scalar
subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Constants of the compound method (published with the method, kept as parameters).
BOOSTER_SCALES = (1.0, 0.95, 0.9)   # degree-word effect at distance 1, 2, 3
NEGATION_FACTOR = -0.74             # a negator among the 3 preceding tokens
CONTRAST_BEFORE = 0.5               # valences before the first contrast word
CONTRAST_AFTER = 1.5                # valences after it
EXCLAMATION_STEP = 0.292            # per '!', at most EXCLAMATION_MAX of them
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18                # per '?' when there are 2 or 3
QUESTION_MANY = 0.96                # when there are more than 3
NORMALIZATION_ALPHA = 15.0          # compound = s / sqrt(s*s + alpha)
EDGE_PUNCT = ".,!?"                 # stripped from token edges unless <= 2 chars remain

# Exact integer arithmetic: values are held in units of 1e-13. Valences are taken to 4 decimals,
# degree scales and the negation factor to 2 and contrast factors to 1, so three negations and
# a contrast factor stay whole numbers of units; sums never depend on their order.
UNIT_EXP = 13
VALENCE_DIGITS = 4


def lexicon_buckets(lexicon: DataFrame, buckets: int) -> Column:
    """Scalar subquery: the lexicon as ``buckets`` small maps token -> struct(valence, kind).

    Spark looks up a map key by scanning the map, so one 400-entry map costs 400
    comparisons per token. Hashing the token to a bucket first makes a lookup one
    array access plus a scan of about one entry. Tokens are grouped by bucket on
    the cluster; the table is put together once from the groups.
    """
    bucket = F.pmod(F.hash(F.col("token")), F.lit(buckets)).alias("b")
    entry = F.struct(F.col("token").alias("k"), F.struct(F.col("valence").cast("double").alias("valence"), F.col("kind").alias("kind")).alias("v"))
    entries = lexicon.where(F.col("token").isNotNull()).select(bucket, entry.alias("e"))
    every = lexicon.sparkSession.range(buckets).select(F.col("id").cast("int").alias("b"))
    groups = every.join(entries, "b", "left").groupBy("b").agg(F.collect_list("e").alias("e"))
    table = F.transform(F.array_sort(F.collect_list(F.struct("b", "e"))), lambda g: F.map_from_entries(g["e"]))
    return groups.agg(table.alias("lex")).scalar()


def bucket_count(size: int) -> int:
    """A power of two at least twice the lexicon size."""
    n = 1
    while n < 2 * max(size, 1):
        n *= 2
    return n


def lookup(table: Column, buckets: int, tok: Column) -> Column:
    return F.try_element_at(F.get(table, F.pmod(F.hash(tok), F.lit(buckets))), tok)


def normalise_token(tok: Column) -> Column:
    """Strip edge . , ! ? from a token unless 2 characters or fewer would remain."""
    stripped = F.btrim(tok, F.lit(EDGE_PUNCT))
    return F.when(F.char_length(stripped) <= 2, tok).otherwise(stripped)


def _units(value: float, digits: int) -> int:
    """A parameter as a whole number of 10^-digits."""
    return int(round(value * 10 ** digits))


def _sign(value: Column) -> Column:
    return F.when(value > 0, F.lit(1)).when(value < 0, F.lit(-1)).otherwise(F.lit(0))


def valence_units(valence: Column) -> Column:
    """A valence (4 decimals) in value units."""
    return (F.round(valence.cast("double") * F.lit(10 ** VALENCE_DIGITS)).cast("long")
            * F.lit(10 ** (UNIT_EXP - VALENCE_DIGITS)))


def token_values(kinds: Column, valences: Column, contrast_at: Column) -> Column:
    """Per-token contributions (long units) after degree words, negation and contrast.

    ``kinds`` and ``valences`` are aligned array columns, valences already in units
    (null for unknown tokens); ``contrast_at`` is the 1-based position of the first
    contrast word, 0 if none. The three preceding positions are applied nearest
    first; preceding lexicon words have no effect.
    """
    neg = _units(NEGATION_FACTOR, 2)
    before, after = _units(CONTRAST_BEFORE, 1), _units(CONTRAST_AFTER, 1)
    # degree-word term: valence units (1e-13) x scale (1e-2) -> divide by 100 (exact: valences have 4 decimals)

    scales = F.array(*[F.lit(_units(x, 2)) for x in BOOSTER_SCALES])

    def one(kind: Column, i: Column) -> Column:
        base = F.coalesce(F.get(valences, i), F.lit(0)).cast("long")

        def step(acc: Column, d: Column) -> Column:
            j = i - d
            kj = F.when(j >= 0, F.get(kinds, j))
            bj = F.coalesce(F.get(valences, j), F.lit(0))
            boosted = acc + F.call_function("div", bj * _sign(acc) * F.get(scales, d - 1), F.lit(100))
            negated = F.call_function("div", acc * F.lit(neg), F.lit(100))
            return F.when(kj == "booster", boosted).when(kj == "negator", negated).otherwise(acc).cast("long")

        modified = F.when(base != 0, F.aggregate(F.array(F.lit(1), F.lit(2), F.lit(3)), base, step)) \
            .otherwise(F.lit(0).cast("long"))
        pos = i + 1
        value = (F.when(contrast_at == 0, modified)
                 .when(pos < contrast_at, F.call_function("div", modified * F.lit(before), F.lit(10)))
                 .when(pos > contrast_at, F.call_function("div", modified * F.lit(after), F.lit(10)))
                 .otherwise(modified)).cast("long")
        return F.when(kind == "word", value).otherwise(F.lit(0).cast("long"))  # most tokens are in no lexicon

    return F.transform(kinds, one)


def punctuation_emphasis(text: Column) -> Column:
    """Emphasis in units, added in the direction of the sum: '!' up to four, '?' in twos-threes or more."""
    bangs = F.char_length(text) - F.char_length(F.replace(text, F.lit("!"), F.lit("")))
    quest = F.char_length(text) - F.char_length(F.replace(text, F.lit("?"), F.lit("")))
    unit = 10 ** UNIT_EXP
    ep = F.least(bangs, F.lit(EXCLAMATION_MAX)).cast("long") * F.lit(_units(EXCLAMATION_STEP, 3) * unit // 1000)
    qp = (F.when(quest > 3, F.lit(_units(QUESTION_MANY, 2) * unit // 100))
          .when(quest >= 2, quest.cast("long") * F.lit(_units(QUESTION_STEP, 2) * unit // 100))
          .otherwise(F.lit(0)))
    return ep + qp


def compound(total: Column, text: Column) -> Column:
    """Normalised compound score rounded half away from zero to 4 places."""
    emphasis = punctuation_emphasis(text)
    s = F.when(total > 0, total + emphasis).when(total < 0, total - emphasis).otherwise(total)
    s = s.cast("double") / F.lit(float(10 ** UNIT_EXP))
    return F.round(s / F.sqrt(s * s + F.lit(NORMALIZATION_ALPHA)), 4)


def _sum_units(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def score_steps(df: DataFrame, text_col: str, lex: Column, buckets: int, out_col: str) -> DataFrame:
    """Score ``text_col`` in separate projections so each per-row array is computed once.

    The token arrays are referenced many times by the per-token expression; as
    columns of an earlier projection they are evaluated once per row instead of
    once per reference.
    """
    t = F.coalesce(F.col(text_col), F.lit(""))
    steps = df.withColumn("_lex", lex) \
        .withColumn("_txt", t) \
        .withColumn("_tok", F.transform(F.split(F.col("_txt"), " "), normalise_token))
    steps = steps.withColumn("_ent", F.transform(F.col("_tok"), lambda tok: lookup(F.col("_lex"), buckets, tok)))
    steps = steps.withColumn("_kind", F.transform(F.col("_ent"), lambda e: e.getField("kind"))) \
        .withColumn("_val", F.transform(F.col("_ent"), lambda e: F.when(e.isNotNull(), valence_units(e.getField("valence")))))
    steps = steps.withColumn("_contrast", F.array_position(F.col("_kind"), "contrast"))
    steps = steps.withColumn("_vals", token_values(F.col("_kind"), F.col("_val"), F.col("_contrast")))
    steps = steps.withColumn("_sum", _sum_units(F.col("_vals")))
    steps = steps.withColumn(out_col, compound(F.col("_sum"), F.col("_txt")))
    return steps.drop("_lex", "_txt", "_tok", "_ent", "_kind", "_val", "_contrast", "_vals", "_sum")


def lexicon_size(lexicon: DataFrame) -> int:
    return lexicon.where(F.col("token").isNotNull()).count()


def add_scores(df: DataFrame, text_col: str, lexicon: DataFrame, out_col: str = "sentiment_score") -> DataFrame:
    """Append the compound score of ``text_col`` (already cleaned); a null text scores 0.0.

    The lexicon is a vocabulary: its size follows the languages covered, not the
    number of reviews, so it travels with the expression.
    """
    buckets = bucket_count(lexicon_size(lexicon))
    return score_steps(df, text_col, lexicon_buckets(lexicon, buckets), buckets, out_col)
