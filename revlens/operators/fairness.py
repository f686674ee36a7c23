"""Product ratings corrected for lenient and harsh reviewers.

A rating is the overall mean plus an effect of the product and one of the reviewer. The effects
with the smallest sum of squared errors, with ``PENALTY`` times their own squares added, solve a
linear system. Reviewers' effects follow from the products', so only products remain as
unknowns; conjugate gradients find them in a few rounds of joins and sums. Every eigenvalue
of the system is at least ``PENALTY``, so the length of the residual bounds the error that is left, and
the rounds end when that bound is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.ranking import materialize

PENALTY = 5.0
MOST_ERROR = 1e-5  # stars


def fair_ratings(facts: DataFrame, most_error: float = MOST_ERROR) -> DataFrame:
    """Per product its number of reviews, plain mean and corrected mean rating (``fair_rating``).

    Reviews without a reviewer count for the product alone.
    """
    cells = materialize(facts.groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").cast("double").alias("s")))
    every = cells.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    mean = every.s / every.n if every.n else 0.0
    over = F.col("s") - mean * F.col("n")  # stars above the mean
    products = cells.groupBy("product_id").agg(F.sum("n").alias("reviews"), F.sum("s").alias("stars"), F.sum(over).alias("above"))
    links = cells.where("user_id is not null")
    reviewers = links.groupBy("user_id").agg((F.sum("n") + PENALTY).alias("weight"), F.sum(over).alias("above"))
    links = materialize(links.join(reviewers, "user_id").select("product_id", "user_id", "n", "weight", "above"))

    def through_reviewers(vector: DataFrame, name: str) -> DataFrame:
        """What reviewers pass on to a product of the values of all products that they reviewed."""
        seen = links.join(vector.select("product_id", F.col(name).alias("v")), "product_id")
        effects = seen.groupBy("user_id").agg((F.sum(F.col("n") * F.col("v")) / F.first("weight")).alias("effect"))
        return links.select("product_id", "user_id", "n").join(effects, "user_id").groupBy("product_id").agg(F.sum(F.col("n") * F.col("effect")).alias("passed"))

    passed = links.groupBy("product_id").agg(F.sum(F.col("n") * F.col("above") / F.col("weight")).alias("passed"))
    own = products.join(passed, "product_id", "left").select("product_id", "reviews", "stars", (F.col("reviews") + PENALTY).alias("scale"), (F.col("above") - F.coalesce("passed", F.lit(0.0))).alias("rest"))
    state = materialize(own.withColumn("effect", F.lit(0.0)).withColumn("step", F.col("rest") / F.col("scale")))
    sums = lambda table: table.agg(F.sum(F.col("rest") ** 2 / F.col("scale")).alias("scaled"), F.sum(F.col("rest") ** 2).alias("plain")).first()
    left = sums(state)
    while left.plain and left.plain ** 0.5 / PENALTY > most_error:
        image = F.col("scale") * F.col("step") - F.coalesce("passed", F.lit(0.0))
        moved = materialize(state.join(through_reviewers(state, "step"), "product_id", "left").withColumn("image", image).drop("passed"))
        length = left.scaled / moved.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        moved = moved.withColumn("effect", F.col("effect") + length * F.col("step")).withColumn("rest", F.col("rest") - length * F.col("image")).drop("image")
        before, left = left, sums(moved)
        state = moved.withColumn("step", F.col("rest") / F.col("scale") + (left.scaled / before.scaled) * F.col("step"))
    return state.select("product_id", "reviews", (F.col("stars") / F.col("reviews")).alias("avg_rating"), (mean + F.col("effect")).alias("fair_rating"))
