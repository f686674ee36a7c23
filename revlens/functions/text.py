"""Text normalisation applied before scoring, as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends: tab to carriage return, U+001C to space,
# U+0085 and every Unicode space separator. Spark's trim removes only spaces.
EDGE_SPACE = ("\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
              "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
# Everything except letters, digits (Unicode L and N) and _ . , ! ? is a symbol.
SYMBOL_RUN = r"[^\p{L}\p{N}_.,!?]+"


def clean_text(text: Column) -> Column:
    """Null to empty, full Unicode lower case, edge trim, symbol runs to one space.

    The trim runs before symbols are replaced, so the result may begin or end
    with one space (``"ok :)"`` becomes ``"ok "``); that space is kept.
    """
    lowered = F.lower(F.coalesce(text, F.lit("")))
    trimmed = F.btrim(lowered, F.lit(EDGE_SPACE))
    return F.regexp_replace(trimmed, SYMBOL_RUN, " ")


def cut(text: Column, n: int) -> Column:
    """First ``n`` code points of a string, null stays null (display previews)."""
    return F.substring(text, 1, n)
