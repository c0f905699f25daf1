"""Reusable column expressions.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation.  Money stays in decimals; rounding is
half away from zero (``round`` on decimals), never banker's rounding.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

__all__ = [
    "AMOUNT",
    "RATE",
    "as_date",
    "col_or_lit",
    "date_key",
    "year_month",
    "epoch_seconds",
    "minutes_between",
    "ratio",
    "rounded_quotient",
    "percent",
    "mean",
    "pad_digits",
    "row_key",
    "norm_code",
    "count_when",
    "week_of_year_from_jan1",
]

AMOUNT = DecimalType(20, 2)
RATE = DecimalType(20, 2)
_EPOCH = _dt.datetime(1970, 1, 1)


def as_date(value: str | _dt.date) -> _dt.date:
    """Parse ``YYYY-MM-DD`` text (or pass a date through)."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def col_or_lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` of a date as an int."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month(d: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(d, "yyyy-MM")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970 of a zoneless timestamp, truncated to the second.

    Built from the calendar fields of the value itself, so the session time
    zone and daylight saving never shift it.
    """
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH.date())).cast(LongType())
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts)).cast(LongType())


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end``: both truncated to the second, the
    seconds divided by 60 and rounded half away from zero.  May be negative;
    NULL when either side is NULL."""
    secs = epoch_seconds(end) - epoch_seconds(start)
    magnitude = F.floor((F.abs(secs) + F.lit(30)) / F.lit(60))
    return (F.signum(secs) * magnitude).cast(LongType())


def _dec(c: Column) -> Column:
    return c.cast(DecimalType(18, 2))


def rounded_quotient(num: Column, den: Column, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to 2 places, no guard.

    Both sides become ``decimal(18,2)`` so Spark keeps 16 fractional digits in
    the quotient: rounding to cents is then exact, never a double rounding.
    """
    return F.round((_dec(num) * F.lit(factor).cast(DecimalType(3, 0))) / _dec(den), 2)


def ratio(num: Column, den: Column, factor: int = 1, zero_when_empty: bool = True) -> Column:
    """``factor * num / den`` rounded half away from zero to 2 places.

    A denominator that is not positive gives 0 (or NULL when
    ``zero_when_empty`` is false).
    """
    q = rounded_quotient(num, den, factor)
    guarded = F.when(den > 0, q)
    if zero_when_empty:
        guarded = guarded.otherwise(F.lit(0))
    return guarded.cast(RATE)


def percent(num: Column, den: Column) -> Column:
    """``100 * num / den`` rounded to 2 places, 0 when ``den`` is not positive."""
    return ratio(num, den, factor=100)


def mean(total: Column, count: Column) -> Column:
    """Exact mean from a sum and a count, rounded to 2 places; NULL for no rows."""
    q = F.round(_dec(total) / count.cast(DecimalType(18, 0)), 2)
    return F.when(count > 0, q).cast(RATE)


def pad_digits(value: Column, width: int) -> Column:
    """Left-pad with zeros to at least ``width`` characters, never truncating."""
    s = value.cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def _key_part(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def row_key(*cols: Column) -> Column:
    """Row identity as text: parts joined by ``|``, a NULL part printed empty,
    dates as ``yyyy-MM-dd``."""
    if len(cols) == 1:
        return _key_part(cols[0])
    return F.concat_ws("|", *[_key_part(c) for c in cols])


def norm_code(c: Column) -> Column:
    """Code text trimmed and upper-cased."""
    return F.upper(F.trim(c))


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def week_of_year_from_jan1(d: Column) -> Column:
    """Week number counting 7-day blocks from 1 January: ``(doy - 1) div 7 + 1``."""
    return (F.floor((F.dayofyear(d) - 1) / 7) + 1).cast("int")
