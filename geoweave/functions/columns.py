"""Small column expressions shared by the weather and hotel jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_part(wthr_date: Column | str) -> Column:
    """The reported day: the date text before its first space (time part dropped)."""
    return F.substring_index(_col(wthr_date), " ", 1)


def has_day(wthr_date: Column | str) -> Column:
    """True where the date text is non-empty before its first space."""
    c = _col(wthr_date)
    return c.isNotNull() & (date_part(c) != "")


def plus32_fahrenheit(celsius: Column | str) -> Column:
    """The job's published Fahrenheit: Celsius plus 32 (kept for compatibility)."""
    return _col(celsius) + F.lit(32.0)


def true_fahrenheit(celsius: Column | str) -> Column:
    """Physically correct Fahrenheit: Celsius * 9 / 5 + 32."""
    return _col(celsius) * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def empty_if_null(c: Column | str) -> Column:
    """Null text becomes empty text, as published records carry no nulls."""
    return F.coalesce(_col(c), F.lit(""))


def is_finite(c: Column | str) -> Column:
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def number_text(c: Column | str) -> Column:
    """A double printed the way the published changelog carries temperatures."""
    return _col(c).cast("string")


def parse_day(day_text: Column | str) -> Column:
    """yyyy-MM-dd text as a date; null when it does not parse."""
    return F.try_to_date(_col(day_text), "yyyy-MM-dd")


def calendar_day(wthr_date: Column | str) -> Column:
    """The reported day as a date if it is a real one written yyyy-MM-dd, else null."""
    day = date_part(wthr_date)
    return F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), parse_day(day))
