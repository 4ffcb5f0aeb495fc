"""Date parsing and period labels."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LEDGER_DATE_FORMAT = "dd/MM/yyyy"


def parse_date_strict(c: Column, fmt: str = LEDGER_DATE_FORMAT) -> Column:
    """Parse text as a date with ``fmt``; anything else (other layouts, signs, impossible dates) is null."""
    digits = "".join("[0-9]" if x.isalpha() else re.escape(x) for x in fmt)
    return F.when(c.rlike(f"^{digits}$"), F.try_to_date(c, fmt))


def parse_date_lenient(c: Column, formats: tuple[str, ...] = (LEDGER_DATE_FORMAT, "yyyy-MM-dd")) -> Column:
    """First format that parses wins; null when none does."""
    return F.coalesce(*[parse_date_strict(c, f) for f in formats])


def week_start_sunday(d: Column) -> Column:
    """The Sunday on or before the date (``dayofweek`` is 1 on Sunday)."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def year_label(d: Column) -> Column:
    """'2020'."""
    return F.year(d).cast("string")


def quarter_label(d: Column) -> Column:
    """'2020-Q1'."""
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def month_label(d: Column) -> Column:
    """'2020-1': year, then the unpadded month number."""
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.month(d).cast("string"))


def week_label(d: Column) -> Column:
    """'2020-01-05'."""
    return F.date_format(d, "yyyy-MM-dd")
