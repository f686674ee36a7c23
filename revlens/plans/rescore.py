"""A new lexicon applied to the whole history of facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.rounding import rounded_mean, to_units
from revlens.operators.aggregates import SCORE_DIGITS
from revlens.plans.enrich import score_facts
from revlens.schemas import FACT_COLUMNS
from revlens.sources import snapshots
from revlens.streaming.aggregates import AggregateRefresher


def apply_lexicon(facts: DataFrame, lexicon: DataFrame, root: str) -> DataFrame:
    """Rescore all facts, publish them as a new version with fresh aggregates, and return that version.

    Texts are scored as stored. The published table holds the facts and, for each, the
    score and label that it had before (``previous_score``, ``previous_label``). Aggregates of a version lie in a
    folder with its number.
    """
    kept = [c for c in FACT_COLUMNS if c not in ("sentiment_score", "sentiment_label")]
    before = facts.select(*kept, F.col("sentiment_score").alias("previous_score"), F.col("sentiment_label").alias("previous_label"))
    version = snapshots.publish(score_facts(before, lexicon), f"{root}/facts")
    published = snapshots.read_latest(facts.sparkSession, f"{root}/facts")
    AggregateRefresher(f"{root}/aggregates/facts={version}")(published.select(*FACT_COLUMNS), version)
    return published


def sentiment_moves(published: DataFrame) -> DataFrame:
    """Per product how its mean score, its positive reviews and its labels changed with the last lexicon."""
    mean = lambda c: rounded_mean(F.sum(to_units(F.col(c), SCORE_DIGITS)), F.count(c), SCORE_DIGITS)
    return published.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), mean("previous_score").alias("old_avg"), mean("sentiment_score").alias("new_avg"),
        F.count_if(F.col("previous_label") == "Positivo").alias("old_positive"), F.count_if(F.col("sentiment_label") == "Positivo").alias("new_positive"),
        F.count_if(~F.col("previous_label").eqNullSafe(F.col("sentiment_label"))).alias("relabelled"))
