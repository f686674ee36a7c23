"""Scoring with a per-row Python model applied as an Arrow-batched user function.

This is the route for an external text-to-score model (for instance the
original rule-based scorer package, where installed). The model is built once
per task by a factory and applied to whole Arrow batches. The default factory is
``RuleScorer``: the same compound rules as the native Spark expression, written
per row, which also serves as an independent check of that expression.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import scoring as S

_EDGE = re.compile(r"^[.,!?]+|[.,!?]+$")


class RuleScorer:
    """Compound score of a cleaned text from a lexicon {token: (valence, kind)}, exact decimal sums."""

    def __init__(self, lexicon: dict[str, tuple[float | None, str]]):
        self.lex = {t: (None if v is None else Decimal(repr(float(v))), k) for t, (v, k) in lexicon.items()}

    def tokens(self, text: str) -> list[str]:
        out = []
        for tok in text.split(" "):
            stripped = _EDGE.sub("", tok)
            out.append(tok if len(stripped) <= 2 else stripped)
        return out

    def __call__(self, text: str | None) -> float:
        text = text or ""
        toks = self.tokens(text)
        entries = [self.lex.get(t, (None, None)) for t in toks]
        kinds = [k for _, k in entries]
        contrast = kinds.index("contrast") if "contrast" in kinds else -1
        total = Decimal(0)
        for i, (val, kind) in enumerate(entries):
            v = (val or Decimal(0)) if kind == "word" else Decimal(0)
            if v != 0:
                for d in (1, 2, 3):
                    j = i - d
                    if j < 0:
                        continue
                    bval, bkind = entries[j]
                    if bkind == "booster":
                        sign = (v > 0) - (v < 0)
                        v = v + (bval or Decimal(0)) * sign * Decimal(repr(S.BOOSTER_SCALES[d - 1]))
                    elif bkind == "negator":
                        v = v * Decimal(repr(S.NEGATION_FACTOR))
            if contrast >= 0:
                if i < contrast:
                    v = v * Decimal(repr(S.CONTRAST_BEFORE))
                elif i > contrast:
                    v = v * Decimal(repr(S.CONTRAST_AFTER))
            total += v
        if total != 0:
            bangs, quest = text.count("!"), text.count("?")
            emph = Decimal(repr(S.EXCLAMATION_STEP)) * min(bangs, S.EXCLAMATION_MAX)
            if quest > 3:
                emph += Decimal(repr(S.QUESTION_MANY))
            elif quest >= 2:
                emph += Decimal(repr(S.QUESTION_STEP)) * quest
            total = total + emph if total > 0 else total - emph
        s = float(total)
        c = s / math.sqrt(s * s + S.NORMALIZATION_ALPHA)
        return float(Decimal(repr(c)).quantize(Decimal("0.0001"), rounding="ROUND_HALF_UP"))


def scorer_udf(factory: Callable[[], Callable[[str | None], float]]) -> Callable[[Column], Column]:
    """An Arrow-batched UDF applying ``factory()``'s model; the model is built once per task."""

    @F.pandas_udf("double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for texts in batches:
            yield texts.map(lambda t: model(None if t is None or (isinstance(t, float) and math.isnan(t)) else t))

    return apply


def rule_scorer_factory(lexicon: DataFrame) -> Callable[[], RuleScorer]:
    """A factory closing over the lexicon (a vocabulary, which does not grow with the reviews) as a dict."""
    entries = {r["token"]: (r["valence"], r["kind"])
               for r in lexicon.where(F.col("token").isNotNull()).select("token", "valence", "kind").collect()}
    return lambda: RuleScorer(entries)
