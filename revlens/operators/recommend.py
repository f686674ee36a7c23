"""Products that the same reviewers like."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIKED_FROM = 4      # stars
LEAST_TOGETHER = 2  # one reviewer in common is chance
BLOCK = 500         # products of one reviewer that a task pairs with as many others

# What ``liked_together`` returns, over the table ``stored_reviews``.
LIKED_TOGETHER_SQL = """
WITH liked AS (SELECT DISTINCT user_id, product_id FROM stored_reviews WHERE user_id IS NOT NULL AND rating >= 4),
sizes AS (SELECT product_id, count(*) AS n FROM liked GROUP BY ALL),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS together
          FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL HAVING count(*) >= 2),
rated AS (SELECT p.product_id, other_product_id, together, together / (s.n + o.n - together) AS similarity
          FROM pairs p JOIN sizes s ON s.product_id = p.product_id JOIN sizes o ON o.product_id = other_product_id)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id)::INTEGER AS rank,
       other_product_id, together::BIGINT AS together, similarity
FROM rated QUALIFY rank <= 10
"""


def candidate_pairs(seeds: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of products with a reviewer in common, and how many they have.

    A reviewer's products are dealt out in blocks; each pair of blocks is a task of
    its own, so one very active reviewer never keeps a single task busy.
    """
    blocks = seeds.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("product_id"), F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = seeds.join(blocks, "user_id", "left").withColumn("own", own)
    dealt = dealt.select("user_id", "product_id", "own", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("other"))
    left = dealt.select("user_id", F.col("own").alias("i"), F.col("other").alias("j"), F.col("product_id").alias("a"))
    right = dealt.select("user_id", F.col("other").alias("i"), F.col("own").alias("j"), F.col("product_id").alias("b"))
    return left.join(right, ["user_id", "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def liked_together(facts: DataFrame, most: int = 10) -> DataFrame:
    """For each product the ``most`` others with the largest share of reviewers who like both.

    Two products with two reviewers in common share at least one who is not the most active
    reviewer of either. So each product leaves its most active one out while pairs are
    formed; those left out are looked up for the pairs found. A reviewer with far more products
    than all others forms no pair.
    """
    liked = facts.where(F.col("user_id").isNotNull() & (F.col("rating") >= LIKED_FROM)).select("user_id", "product_id").distinct()
    activity = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("products"))
    sizes = liked.join(activity, "user_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("reviewers"), F.max(F.struct("products", "user_id"))["user_id"].alias("busiest"))
    seeds = liked.join(sizes.select("product_id", F.col("busiest").alias("user_id")), ["product_id", "user_id"], "left_anti")
    side = lambda name: sizes.select(F.col("product_id").alias(name), F.col("reviewers").alias(f"{name}_size"), F.col("busiest").alias(f"{name}_busiest"))
    pairs = candidate_pairs(seeds).join(side("a"), "a").join(side("b"), "b")
    likes = lambda user, product, name: liked.select(F.col("user_id").alias(user), F.col("product_id").alias(product), F.lit(1).alias(name))
    pairs = pairs.join(likes("a_busiest", "b", "first"), ["a_busiest", "b"], "left").join(likes("b_busiest", "a", "second"), ["b_busiest", "a"], "left")
    both = F.when(F.col("a_busiest") == F.col("b_busiest"), 1).otherwise(F.coalesce("first", F.lit(0)) + F.coalesce("second", F.lit(0)))
    rated = pairs.withColumn("together", F.col("shared") + both).where(F.col("together") >= LEAST_TOGETHER)
    rated = rated.withColumn("similarity", F.col("together") / (F.col("a_size") + F.col("b_size") - F.col("together")))
    ways = rated.select("together", "similarity", F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                                                                    F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))).alias("of"))
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_product_id")
    ranked = ways.select("of.*", "together", "similarity").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("product_id", "rank", "other_product_id", "together", "similarity")
