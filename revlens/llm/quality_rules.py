"""Quality rules for documents: text statistics, and a test of how much a text resembles trusted ones.

The test compares two hashed n-gram models (single words and word pairs). One
counts the trusted documents, the other the whole corpus. A document's mean
log-likelihood ratio per n-gram says whether it reads more like the trusted
target. The least ratio is taken from trusted documents held out of the target model,
so that all but a share of ``LOST`` of them pass. Everything is Spark SQL: texts never leave
the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import mark_among
from revlens.operators.ranking import materialize

BUCKETS = 1 << 14
LOST = 0.002
PRIOR = 5.0  # n-grams added to both models in proportion, so rare ones say little
WINDOW = 8
_SPACE = " \t\n\x0b\f\r"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """Use a computed value several times while computing it once."""
    return F.transform(F.array(value), then)[0]


def word_list(text: Column) -> Column:
    """Words, the runs without ASCII white space; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), "")


def with_next(values: Column) -> Column:
    """Each value with the one after it; the last has null."""
    return F.arrays_zip(values.alias("own"), F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0))).alias("next"))


def gram_buckets(own: Column, after: Column) -> Column:
    """Buckets of a word and of the pair that it forms with the next word, from their hashes."""
    return F.array(F.pmod(own, F.lit(BUCKETS)).cast("int"), F.pmod(F.xxhash64(own, after), F.lit(BUCKETS)).cast("int"))


def _joined(hashes: Column, by: int) -> Column:
    """Hashes of twice as long windows: each with the one ``by`` places on."""
    def join(h: Column) -> Column:
        count = F.greatest(F.size(h) - by, F.lit(0))
        return F.zip_with(F.slice(h, 1, count), F.slice(h, by + 1, count), lambda a, b: F.xxhash64(a, b))

    return _let(hashes, join)


def repeated_window_words(hashes: Column) -> Column:
    """Number of words inside windows of ``WINDOW`` words that occur twice or more in the text."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.named_struct(F.lit("h"), h, F.lit("i"), i)))
        twice = _let(placed, lambda p: F.transform(
            F.filter(F.transform(p, lambda w, k: F.named_struct(F.lit("i"), w["i"], F.lit("again"), (F.coalesce(w["h"] == F.get(p, k - 1)["h"], F.lit(False)) | F.coalesce(w["h"] == F.get(p, k + 1)["h"], F.lit(False))))), lambda w: w["again"]),
            lambda w: w["i"]))
        # each repeated window adds its words up to the next repeated window
        return _let(F.sort_array(twice), lambda at: F.aggregate(F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0), lambda a, b: a + b))

    # most texts repeat no window of half the length and need no more
    half = hashes
    for k in range(2):
        half = _joined(half, 1 << k)
    return _let(half, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_let(_joined(w, 4), covered)))


def _exploded(rows: DataFrame, words: str, *keep: str) -> DataFrame:
    """One row for each n-gram of each text, with its ``bucket``; a text without words has one without a bucket."""
    split = rows.select(*keep, F.explode_outer(with_next(F.col(words))).alias("word"))
    return split.select(*keep, F.explode(F.when(F.col("word.own").isNull(), F.array(F.lit(None).cast("int"))).otherwise(gram_buckets(F.col("word.own"), F.col("word.next")))).alias("bucket"))


def train(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log-likelihood ratio, trusted target against raw corpus, of each n-gram bucket: ``bucket``, ``value``.

    ``trusted`` holds the ids of trusted documents; all of them form the target, and all documents
    the raw corpus. The result has at most ``BUCKETS`` rows. Only the buckets of documents that may be trusted are shuffled.
    """
    ids = trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct()
    hashed = docs.select(F.col(id_col).alias("id"), F.transform(word_list(F.col(text_col)), lambda w: F.xxhash64(w)).alias("hashes"))
    raw = _exploded(hashed, "hashes").where("bucket is not null").groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"))
    narrow = F.flatten(F.transform(with_next(F.col("hashes")), lambda w: gram_buckets(w["own"], w["next"]).cast("array<smallint>")))
    likely = mark_among(hashed, ids, "id", "likely").where("likely").select("id", narrow.alias("buckets"))
    target = likely.join(ids, "id", "left_semi").select(F.explode("buckets").alias("bucket")).groupBy(F.col("bucket").cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("target"))
    counts = materialize(raw.join(target, "bucket", "left").select("bucket", "raw", F.coalesce("target", F.lit(0)).alias("target")))
    total = counts.agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).first()
    share = (total.target or 0) / (total.raw or 1)
    return counts.select("bucket", F.log((F.col("target") + PRIOR) / (F.col("raw") * share + PRIOR)).alias("value"))


def least_ratio(rated: DataFrame, held_out: DataFrame, id_col: str = "doc_id") -> float:
    """The ratio that all but a share of ``LOST`` of the trusted documents ``held_out`` (their ids) reach.

    ``rated`` is what ``judge`` returned. The documents must not be among those that the model
    counts as trusted, which score higher than others like them. Without documents, every ratio will do.
    """
    known = rated.where("not base_failed").select(id_col, "ratio").join(held_out.select(id_col), id_col, "left_semi")
    least = known.agg(F.percentile_approx("ratio", LOST, 100_000)).first()[0]
    return float("-inf") if least is None else least


def judge(docs: DataFrame, ratios: DataFrame, least: float = float("-inf"), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict for each whole text.

    Returns one row per input row: the id, ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words in repeated windows of eight),
    ``base_failed`` (under 20 words, or over 30% of them in repeated windows),
    ``ratio`` (mean log-likelihood ratio per n-gram, 0 without words) and ``kept``
(passes the base rules with a ratio of ``least`` or more).
    A null text has no words; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(_SPACE))) > 0)
    split = docs.select(F.col(id_col), word_list(F.col(text_col)).alias("words"), F.when(text.rlike(r"[#*$%&|<>]"), F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))).otherwise(0).cast("bigint").alias("n_symbols"),
                        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"))
    hashed = split.select(id_col, "n_symbols", "n_dup_lines", F.size("words").cast("bigint").alias("n_words"), F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
                          F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = hashed.select(F.monotonically_increasing_id().alias("row"), "hashes", id_col, *columns[:-1], repeated_window_words(F.col("hashes")).cast("bigint").alias("n_repeat_words"))
    # a text's n-grams are summed where they are, so one row for each text is shuffled; the ratios are BUCKETS rows at most
    valued = _exploded(counted, "hashes", "row", id_col, *columns).join(F.broadcast(ratios), "bucket", "left")
    rated = valued.groupBy("row", id_col, *columns).agg((F.coalesce(F.sum("value"), F.lit(0.0)) / F.greatest(2 * F.col("n_words"), F.lit(1))).alias("ratio")).drop("row")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = rated.withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least))
