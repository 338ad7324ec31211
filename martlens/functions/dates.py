"""Reading the raw sale-day text of the fact tables, and date ranges.

Sale days arrive as text in several forms and with junk (empty, ``N/A``,
``TBD``, impossible days).  Reports read them leniently: an unreadable value
becomes NULL, never an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms of a sale day, tried in this order after trimming.
SALE_TIME_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy")
WHITE_SPACE = " \t\n\r\x0b\x0c\xa0"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_time(c: str | Column = "DateKey") -> Column:
    """Lenient read: trimmed text in any accepted form, else NULL (impossible days too)."""
    text = F.trim(_col(c), F.lit(WHITE_SPACE))
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in SALE_TIME_FORMATS])


def strict_day(c: str | Column = "DateKey") -> Column:
    """Strict read: only exact ``yyyy-MM-dd`` text of a real day, at 00:00; else NULL."""
    return F.try_to_timestamp(_col(c), F.lit("yyyy-MM-dd"))


def required_day(c: str | Column = "DateKey") -> Column:
    """Strict read that fails the job on text that is not a real ``yyyy-MM-dd`` day; NULL stays NULL."""
    bad = _col(c).isNotNull() & strict_day(c).isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("not a day: "), _col(c))).cast("timestamp")).otherwise(strict_day(c))


def sale_day(c: str | Column = "DateKey") -> Column:
    """Calendar day of the lenient sale time."""
    return F.to_date(sale_time(c))


def to_bound(value) -> dt.datetime | None:
    """A range bound at 00:00 of its day; ``None`` and empty text mean no bound."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if not text:
        return None
    return dt.datetime.fromisoformat(text[:10])


def in_range(time_col: Column, start=None, end=None) -> Column | None:
    """Inclusive ``start <= time <= end`` with bounds at 00:00.

    Returns ``None`` when neither bound is given (no filter at all, so rows
    without a time stay); with any bound, a NULL time is out.
    """
    lo, hi = to_bound(start), to_bound(end)
    cond = None
    if lo is not None:
        cond = time_col >= F.lit(lo)
    if hi is not None:
        upper = time_col <= F.lit(hi)
        cond = upper if cond is None else cond & upper
    return cond


def year_range(year) -> tuple[str | None, str | None]:
    """A year filter as a date range; ``"all"``/``None`` is no range."""
    if year is None or str(year).strip().lower() in ("all", ""):
        return None, None
    y = int(year)
    return f"{y:04d}-01-01", f"{y:04d}-12-31"


def quarter_label(time_col: Column) -> Column:
    """Quarter label such as ``2008Q3``; NULL for a NULL time."""
    return F.concat(F.year(time_col).cast("string"), F.lit("Q"), F.quarter(time_col).cast("string"))
