"""Groups of reviewers who keep giving the same products the same rating at about the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.components import connected_components
from revlens.operators.ranking import materialize

LEAST_PRODUCTS = 3                   # agreeing on fewer may be chance
WEEK = 7 * 24 * 3600 * 1_000_000     # microseconds between two ratings that still count as given together
BLOCK = 500                          # reviewers that a task pairs with as many others

# What ``reviewer_rings`` returns, over the table ``stored_reviews``.
REVIEWER_RINGS_SQL = """
WITH RECURSIVE rated AS (SELECT * FROM stored_reviews WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
links AS (SELECT a.user_id AS a, b.user_id AS b
          FROM rated a JOIN rated b ON a.product_id = b.product_id AND a.rating = b.rating AND a.user_id <> b.user_id
               AND abs(epoch_us(a.event_ts) - epoch_us(b.event_ts)) <= 604800000000
          GROUP BY ALL HAVING count(DISTINCT a.product_id) >= 3),
reach AS (SELECT a AS user_id, b AS other FROM links UNION SELECT user_id, b FROM reach JOIN links ON other = a)
SELECT user_id, min(other) AS ring, count(*) AS members, (SELECT count(*) FROM links WHERE a = user_id) AS links
FROM reach GROUP BY user_id
"""


def weekly_ratings(facts: DataFrame) -> DataFrame:
    """One row per reviewer, product, rating and week, with the ``first`` and ``last`` time in it.

    These two tell whether any two ratings of neighbouring weeks lie close enough, however many there are.
    """
    at = F.unix_micros("event_ts")
    rated = facts.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    return rated.groupBy("user_id", "product_id", "rating", (at - F.pmod(at, F.lit(WEEK))).alias("week")).agg(F.min(at).alias("first"), F.max(at).alias("last"))


def together(a: str, b: str) -> Column:
    """Whether two weekly rows hold ratings at most a week apart."""
    return F.greatest(F.col(f"{a}.first") - F.col(f"{b}.last"), F.col(f"{b}.first") - F.col(f"{a}.last")) <= WEEK


def meeting_pairs(keys: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of reviewers who have a ``key`` in common.

    The reviewers of a key are dealt out in blocks; each pair of blocks is a task of its own.
    """
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("reviewers")).where("reviewers > 1")
    dealt = keys.join(shared, "key").withColumn("blocks", F.ceil(F.col("reviewers") / BLOCK).cast("int")) \
        .withColumn("own", F.pmod(F.xxhash64("reviewer"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = lambda name, i, j: dealt.select("key", F.col("reviewer").alias(name), F.col(i).alias("i"), F.col(j).alias("j"))
    return side("a", "own", "other").join(side("b", "other", "own"), ["key", "i", "j"]).where("a < b").select("a", "b").distinct()


def likely_pairs(ratings: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of reviewers among whom are all that agree on at least ``LEAST_PRODUCTS`` products.

    Of the products on which two reviewers agree, take the two with the fewest reviewers. Each
    reviewer then has ``LEAST_PRODUCTS - 2`` products or more that are reviewed more often than
    both. So reviewers meet by two products at once, and a product that everyone reviews brings nobody together.
    """
    products = ratings.select("reviewer", "product_id").distinct()
    popular = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("reviewers"))
    order = Window.partitionBy("reviewer").orderBy(F.desc("reviewers"), "product_id")
    placed = products.join(popular, "product_id").select("reviewer", "product_id", F.row_number().over(order).alias("place"))
    # ratings at most a week apart fall into the same span, or the later one into that of a week after the earlier one
    spans = F.array_distinct(F.array(*[F.floor((F.col(at) + later) / (2 * WEEK)) for at in ("first", "last") for later in (0, WEEK)]))
    rated = ratings.withColumn("span", F.explode(spans)).join(placed.where(F.col("place") > LEAST_PRODUCTS - 2), ["reviewer", "product_id"]) \
        .select("reviewer", "place", F.xxhash64("product_id", "rating", "span").alias("rated")).distinct()
    more = rated.select("reviewer", F.col("place").alias("next"), F.col("rated").alias("also"))
    return meeting_pairs(rated.join(more, "reviewer").where("place < next").select("reviewer", F.xxhash64("rated", "also").alias("key")))


def reviewer_links(facts: DataFrame) -> DataFrame:
    """Pairs of reviewers, ``a`` and ``b``, who agree on at least ``LEAST_PRODUCTS`` products; each pair once."""
    weekly = weekly_ratings(facts)
    reviewers = materialize(weekly.select("user_id").distinct().withColumn("reviewer", F.monotonically_increasing_id()))  # numbers take less room than ids
    ratings = materialize(weekly.join(reviewers, "user_id").drop("user_id", "week"))

    # look up the products of the one who has fewer
    sizes = ratings.groupBy("reviewer").agg(F.count(F.lit(1)).alias("size"))
    of = lambda name: sizes.select(F.col("reviewer").alias(name), F.struct("size", F.col("reviewer").alias("id")).alias(f"of_{name}"))
    asked = likely_pairs(ratings).join(of("a"), "a").join(of("b"), "b").select(F.least("of_a", "of_b")["id"].alias("a"), F.greatest("of_a", "of_b")["id"].alias("b"))
    agreed = asked.join(ratings.alias("x"), F.col("a") == F.col("x.reviewer")) \
        .join(ratings.alias("y"), [F.col("b") == F.col("y.reviewer"), *[F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("product_id", "rating")], together("x", "y")])
    # one row per pair and product first, so that a pair's products are counted without keeping them
    links = agreed.select("a", "b", "x.product_id").distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= LEAST_PRODUCTS)
    named = lambda name: reviewers.select(F.col("reviewer").alias(name), F.col("user_id").alias(f"{name}_id"))
    return links.join(named("a"), "a").join(named("b"), "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))


def reviewer_rings(facts: DataFrame) -> DataFrame:
    """Every reviewer with a link, the ``ring`` of all whom links connect (its smallest id), its members and the reviewer's own links."""
    links = materialize(reviewer_links(facts))
    rings = connected_components(links)
    members = rings.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    return rings.join(members, "component").join(degree, "node").select(F.col("node").alias("user_id"), F.col("component").alias("ring"), "members", "links")
