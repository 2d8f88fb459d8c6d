"""Removal of shoppers together with everything stored about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exprs import as_date


def shoppers_to_erase(shoppers: DataFrame, purchases: DataFrame, as_of, days: int = 90,
                      user_ids: list[str] | None = None) -> DataFrame:
    """Ids of the shoppers named in ``user_ids``, or of all who bought nothing in the last ``days`` days."""
    ids = shoppers.select("user_id").distinct()
    if user_ids is not None:
        return ids.where(F.col("user_id").isin(list(user_ids)))
    active = purchases.where((F.col("quantity") >= 1) & (F.col("purchase_date") > F.date_sub(as_date(as_of), days)))
    return ids.join(active.select("user_id").distinct(), "user_id", "left_anti")


def without_shoppers(table: DataFrame, erased: DataFrame) -> DataFrame:
    """The rows of ``table`` that belong to nobody in ``erased``; rows without a shopper stay."""
    return table.join(erased.select("user_id"), "user_id", "left_anti").select(table.columns)


def erased_rows(erased: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per erased shopper, how many rows each table holds about them."""
    out = erased.select("user_id")
    for name, table in tables.items():
        out = out.join(table.groupBy("user_id").agg(F.count(F.lit(1)).alias(name)), "user_id", "left")
    return out.na.fill(0, list(tables))
