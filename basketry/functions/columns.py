"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(price: str | Column = "price", quantity: str | Column = "quantity") -> Column:
    """Unit price times quantity, no discount; null when either side is null.

    ``decimal(18,2) * bigint`` gives ``decimal(38,2)``, so sums of it never
    lose cents.
    """
    return col(price) * col(quantity)


def _floor_micros(ts: str | Column, unit: int) -> Column:
    micros = F.unix_micros(col(ts))
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = _floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of an instant, as a date."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the whole UTC hour holding an instant, as a timestamp."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def compared_email(email: str | Column) -> Column:
    """An e-mail address in the form used to compare addresses.

    White space is trimmed from both ends and the text lower-cased;
    nothing else changes.
    """
    return F.lower(F.regexp_replace(col(email), r"^\s+|\s+$", ""))


def months_between_dates(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both dates)."""
    return ((F.year(col(later)) - F.year(col(earlier))) * 12
            + F.month(col(later)) - F.month(col(earlier))).cast("int")
