"""Row validation of landed raw reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON_NULL_ID = "null_review_id"
REASON_NULL_RATING = "null_rating"
REASON_RATING_RANGE = "rating_out_of_range"


def rejection_reasons(review_id: Column, rating: Column) -> Column:
    """Sorted reasons a raw row is rejected; empty when it is accepted.

    An empty review id and an unparsable timestamp are not reasons.
    """
    return F.array_sort(F.array_compact(F.array(
        F.when(review_id.isNull(), F.lit(REASON_NULL_ID)),
        F.when(rating.isNull(), F.lit(REASON_NULL_RATING)),
        F.when(~rating.between(1, 5), F.lit(REASON_RATING_RANGE)),
    )))


def is_valid(review_id: Column, rating: Column) -> Column:
    """Non-null review id (empty passes) and rating in 1..5."""
    return review_id.isNotNull() & rating.isNotNull() & rating.between(1, 5)


def valid_rows(raw: DataFrame) -> DataFrame:
    return raw.where(is_valid(F.col("review_id"), F.col("rating")))


def validate_raw_rows(raw: DataFrame) -> DataFrame:
    """One row per raw row: batch_file, review_id, accepted, reasons (map-only)."""
    reasons = rejection_reasons(F.col("review_id"), F.col("rating"))
    return raw.select("batch_file", "review_id", (F.size(reasons) == 0).alias("accepted"),
                      reasons.alias("reasons"))
