"""Normalising raw text: diets, genders and list columns.

Raw list columns arrive as JSON text, bracketed quoted lists or plain
comma-separated text.  They are parsed with string functions only; data is
never evaluated as code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.config import DIET_RANK


def canonical_diet(col: Column) -> Column:
    """Trim and lower-case a diet; 'eggs' reads as 'eggitarian', null as 'unknown'."""
    d = F.lower(F.trim(col))
    return F.when(d.isNull(), F.lit("unknown")).when(d == "eggs", F.lit("eggitarian")).otherwise(d)


def canonical_text(col: Column) -> Column:
    """Trim and lower-case, keeping null."""
    return F.lower(F.trim(col))


def clean_list(col: Column, lower: bool = True) -> Column:
    """Trim (and lower-case) each item, drop empties, keep each once, sort; null gives []."""
    items = F.transform(F.coalesce(col, F.array().cast("array<string>")),
                        lambda x: F.lower(F.trim(x)) if lower else F.trim(x))
    items = F.filter(items, lambda x: x.isNotNull() & (x != ""))
    return F.sort_array(F.array_distinct(items))


def parse_list_text(col: Column, lower: bool = True) -> Column:
    """Parse a list held as text into a clean, sorted array of items.

    Accepts ``["a", "b"]``, ``['a', 'b']`` and ``a, b``; null, blank and
    ``[]`` give an empty array.  Surrounding brackets are removed, the rest is
    split on commas and each item loses its quotes and padding.
    """
    body = F.regexp_replace(F.trim(F.coalesce(col, F.lit(""))), r"^\[|\]$", "")
    parts = F.split(body, ",")
    unquoted = F.transform(parts, lambda x: F.regexp_replace(F.trim(x), r"""^["']|["']$""", ""))
    return clean_list(unquoted, lower=lower)


def diet_rank(diet: Column) -> Column:
    """Rank of a canonical diet: vegan 0, vegetarian 1, eggitarian and dairy 2, else 3."""
    expr = F.lit(3)
    for name, rank in sorted(DIET_RANK.items(), key=lambda kv: -kv[1]):
        expr = F.when(diet == name, F.lit(rank)).otherwise(expr)
    return expr
