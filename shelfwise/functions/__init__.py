"""Column expressions shared by the operators."""

from shelfwise.functions.normalize import (
    canonical_diet,
    clean_list,
    diet_rank,
    parse_list_text,
)
from shelfwise.functions.exprs import clamp, days_until, round_half_even, trunc_int

__all__ = [
    "canonical_diet",
    "clamp",
    "clean_list",
    "days_until",
    "diet_rank",
    "parse_list_text",
    "round_half_even",
    "trunc_int",
]
