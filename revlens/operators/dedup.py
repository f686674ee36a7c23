"""Deterministic choice of one row per key.

Picking is a grouped ``min`` over a struct of sort keys, so Spark aggregates
partially on the map side: a key repeated many times (or one hot key) is
collapsed before the shuffle and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.timestamps import parse_event_ts
from revlens.schemas import RAW_FIELDS
from revlens.operators.validate import valid_rows

# Tie-break columns after event time, smallest first, nulls last.
TIE_BREAK = ["product_id", "product_name", "category", "user_id", "review_text", "country", "rating"]


def _sort_key(cols: list[Column | str], nulls_last: bool = True) -> list[Column]:
    """Struct fields that order ascending with nulls last under struct comparison."""
    out = []
    for i, c in enumerate(cols):
        col = F.col(c) if isinstance(c, str) else c
        if nulls_last:
            out.append(col.isNull().alias(f"_n{i}"))
        out.append(col.alias(f"_k{i}"))
    return out


def first_by(df: DataFrame, keys: list[str], order: list[Column | str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the payload of the row smallest by ``order`` (ascending, nulls last).

    Payload columns are carried inside the struct, so ties on ``order`` are
    broken by the payload values themselves and the choice is deterministic.
    """
    struct = F.struct(*_sort_key(order), F.struct(*[F.col(c) for c in payload]).alias("_p"))
    picked = df.groupBy(*keys).agg(F.min(struct).alias("_m"))
    return picked.select(*keys, *[F.col("_m._p").getField(c).alias(c) for c in payload])


def with_event_ts(raw: DataFrame) -> DataFrame:
    return raw.withColumn("event_ts", parse_event_ts(F.col("timestamp")))


def dedup_within_batch(raw: DataFrame) -> DataFrame:
    """One valid row per (batch_file, review_id): earliest event time, then the tie-break columns."""
    valid = with_event_ts(valid_rows(raw))
    payload = [c for c in RAW_FIELDS if c != "review_id"] + ["event_ts", "landed_at"]
    order = [F.col("event_ts")] + [F.col(c) for c in TIE_BREAK]
    return first_by(valid, ["batch_file", "review_id"], order, payload)


def dedup_reviews(raw: DataFrame) -> DataFrame:
    """One valid raw row per review id over all batches: earliest landed batch, then as within a batch."""
    valid = with_event_ts(valid_rows(raw))
    payload = [c for c in RAW_FIELDS if c != "review_id"] + ["batch_file"]
    order = [F.col("landed_at"), F.col("batch_file"), F.col("event_ts")] + [F.col(c) for c in TIE_BREAK]
    out = first_by(valid, ["review_id"], order, payload)
    return out.select(*RAW_FIELDS, "batch_file")
