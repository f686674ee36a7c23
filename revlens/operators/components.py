"""Connected components of a link table by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.ranking import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (``a``, ``b``, of any one type with an order) the smallest node it can reach.

    Returns ``node`` and ``component``; nodes without a link are absent. Each
    round takes the smallest label among a node's neighbours and then the label
    of that label, which shortens long chains by half. Labels are written to the
    shared checkpoint folder every round, so lineage stays short; only whether
    labels changed reaches the driver.
    """
    both = materialize(links.where("a <> b").select("a", "b").union(links.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        known = labels.select(F.col("node").alias("b"), F.col("component").alias("near"))
        near = both.join(known, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        step = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("up"))
        jump = labels.select(F.col("node").alias("up"), F.col("component").alias("top"))
        moved = materialize(step.join(jump, "up", "left").select("node", "old", F.least("up", "top").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
