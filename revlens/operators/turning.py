"""The day on which the ratings of a product changed level most."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.shipping import ship_package


def best_cut(counts, sums) -> tuple[int, int, int]:
    """The number of days before the cut whose two sides have the smallest squared error; ties go to the earliest.

    A cut lowers the error by ``gain / whole``, up to a factor that all cuts share. Whole numbers of any
    size keep the comparison exact. Without any gain, the number of days is 0.
    """
    n, s = int(sum(counts)), int(sum(sums))
    best, gain, whole = 0, 0, 1
    before = stars = 0
    for day in range(len(counts) - 1):
        before += int(counts[day])
        stars += int(sums[day])
        gap = stars * (n - before) - (s - stars) * before
        if gap * gap * whole > gain * before * (n - before):
            best, gain, whole = day + 1, gap * gap, before * (n - before)
    return best, gain, whole


def _cuts(counts: pd.Series, sums: pd.Series, squares: pd.Series) -> pd.DataFrame:
    out = []
    for n, s, q in zip(counts, sums, squares, strict=True):
        best, gain, whole = best_cut(n, s)
        spread = int(sum(n)) * int(q) - int(sum(s)) ** 2
        out.append((best, int(sum(n[:best])), int(sum(s[:best])), gain / (whole * spread) if best else 0.0))
    return pd.DataFrame(out, columns=["days", "reviews", "stars", "explained"])


def turning_points(facts: DataFrame) -> DataFrame:
    """Per product the first day of its new rating level, and the reviews and mean ratings on both sides.

    ``explained`` is the share of the ratings' squared deviation that the two levels account for. Reviews without an
    event time or rating do not count; products whose level never changes have no row. Reviews are
    added up by day before they are gathered, so a product takes one small entry per day of its history.
    """
    ship_package(facts.sparkSession)
    days = facts.where("event_ts is not null and rating is not null").groupBy("product_id", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.sum(F.col("rating").cast("bigint") * F.col("rating")).alias("q"))
    series = days.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("day", "n", "s"))).alias("days"),
                                            F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"))
    cuts = F.pandas_udf(_cuts, "days int, reviews bigint, stars bigint, explained double")
    found = series.withColumn("cut", cuts("days.n", "days.s", "q")).where("cut.days > 0")
    after = F.col("n") - F.col("cut.reviews")
    return found.select(
        "product_id", F.get("days.day", F.col("cut.days")).alias("turning_day"),
        F.col("cut.reviews").alias("before_reviews"), (F.col("cut.stars") / F.col("cut.reviews")).alias("before_rating"),
        after.alias("after_reviews"), ((F.col("s") - F.col("cut.stars")) / after).alias("after_rating"), F.col("cut.explained").alias("explained"))
