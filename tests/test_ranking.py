"""Ranks over many partitions are exactly 1 to n, in order."""

from pyspark.sql import functions as F

from revlens.operators.ranking import global_rank


def test_every_row_gets_its_own_rank(spark):
    n = 200_000
    rows = spark.range(n).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 40).alias("extra"), "id")
    ranked = global_rank(rows, [F.col("key").asc()], "place", partitions=7, kind="bigint").toPandas()
    assert sorted(ranked["place"]) == list(range(1, n + 1))
    assert ranked.sort_values("place")["key"].is_monotonic_increasing
    assert set(ranked["id"]) == set(range(n))


def test_an_empty_frame_has_no_ranks(spark):
    assert global_rank(spark.range(0), [F.col("id").asc()]).count() == 0
