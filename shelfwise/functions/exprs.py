"""Small numeric and date expressions used across the operators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        return F.lit(as_of.isoformat()[:10]).cast("date")
    return F.lit(str(as_of)).cast("date")


def days_until(expiry: Column, as_of) -> Column:
    """Calendar days from as_of to expiry (negative once expired)."""
    return F.datediff(expiry, as_of_date(as_of))


def as_of_date(as_of) -> Column:
    return as_date(as_of)


def clamp(x: Column, lo: float, hi: float) -> Column:
    """least(greatest(x, lo), hi); when lo > hi, hi wins."""
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def trunc_int(x: Column) -> Column:
    """Truncation toward zero to an int."""
    return x.cast("double").cast("int")


def round_half_even(x: Column, step: float = 1.0) -> Column:
    """Nearest multiple of ``step``, halves to the even multiple."""
    return F.rint(x / F.lit(float(step))) * F.lit(float(step))


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def div_or_zero(num: Column, den: Column) -> Column:
    return F.coalesce(safe_div(num, den), F.lit(0.0))
