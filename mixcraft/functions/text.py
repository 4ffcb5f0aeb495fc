"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space, and any inner run of white space (Java regex \s).
_EDGE_WS = r"^\s+|\s+$"
_RUN_WS = r"\s+"


def strip_ws(c: Column) -> Column:
    """Remove white space at both ends (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def squish(c: Column) -> Column:
    """Trim both ends, collapse inner white-space runs to one space, and map '' to null.

    Case and every other character are kept.
    """
    return F.nullif(F.regexp_replace(strip_ws(c), _RUN_WS, " "), F.lit(""))
