"""Exact rounded means from integer sums.

Doubles summed in different orders can round a mean differently, so means are
kept as an integer sum in output units plus a count and rounded half away
from zero with integer division. The result does not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_units(value: Column, digits: int) -> Column:
    """A value in integer units of 10^-digits (scores are stored with 4 decimals)."""
    return F.round(value * F.lit(10 ** digits)).cast("long")


def rounded_mean(units_sum: Column, n: Column, digits: int) -> Column:
    """Mean rounded half away from zero to ``digits`` places, as double; null when n is 0.

    With S the sum in units and n the count: sign(S) * ((2|S| + n) div 2n) / 10^digits.
    """
    s = units_sum.cast("long")
    n = n.cast("long")
    q = F.call_function("div", F.abs(s) * 2 + n, n * 2)
    signed = F.when(s < 0, -q).otherwise(q)
    return F.when(n > 0, signed / F.lit(float(10 ** digits)))


def rounded_mean_decimal(units_sum: Column, n: Column, digits: int, precision: int = 4) -> Column:
    """As ``rounded_mean`` but as a decimal(precision, digits), for storage columns."""
    s = units_sum.cast("long")
    n = n.cast("long")
    q = F.call_function("div", F.abs(s) * 2 + n, n * 2)
    signed = F.when(s < 0, -q).otherwise(q)
    return F.when(n > 0, (signed.cast(f"decimal(20,0)") / F.lit(10 ** digits))
                  .cast(f"decimal({precision},{digits})"))


def mean_parts(value: Column, digits: int, prefix: str) -> list[Column]:
    """Aggregate columns ``<prefix>_s`` (unit sum) and ``<prefix>_n`` (non-null count)."""
    return [F.sum(to_units(value, digits)).alias(f"{prefix}_s"), F.count(value).alias(f"{prefix}_n")]
