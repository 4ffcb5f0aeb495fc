"""Word rules shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space is the six ASCII blanks; everything else belongs to a word.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def squeezed(text: str | Column) -> Column:
    """The text with each run of blanks turned into one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), BLANKS, " ")


def word_count(text: str | Column) -> Column:
    """Number of words of a text; null has none."""
    return F.regexp_count(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
                          F.lit(WORD)).cast("long")
