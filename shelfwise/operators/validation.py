"""Schema constraint checks over shoppers, products and purchases.

Every violated constraint becomes one row (table, row key, rule, column).
Row rules are evaluated as an array of optional structs per row and
exploded; duplicate keys are a count per key; foreign keys are anti joins
against the distinct keys of the referenced table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import CATEGORIES, DIETS, GENDERS
from shelfwise.functions.normalize import canonical_text
from shelfwise.operators.ingest import dealt

REQUIRED = {
    "shoppers": ["user_id", "age", "gender", "diet_type", "location_lat", "location_lon"],
    "products": ["product_id", "name", "category", "brand", "diet_type", "shelf_life_days", "packaging_date",
                 "expiry_date", "weight_grams", "price_mrp", "cost_price", "initial_inventory_quantity",
                 "total_cost", "store_location_lat", "store_location_lon"],
    "purchases": ["transaction_id", "user_id", "product_id", "purchase_date", "quantity", "price_paid_per_unit",
                  "total_price_paid", "product_diet_type", "user_diet_type", "days_to_expiry_at_purchase"],
}
KEYS = {"shoppers": "user_id", "products": "product_id", "purchases": "transaction_id"}


def _diet(col: str) -> F.Column:
    d = canonical_text(F.col(col))
    return F.when(d == "eggs", F.lit("eggitarian")).otherwise(d)


def _rule(cond: F.Column, rule: str, detail: str) -> F.Column:
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(detail).alias("detail")))


def _row_rules(table: str) -> list[F.Column]:
    rules = [_rule(F.col(c).isNull(), "not_null", c) for c in REQUIRED[table]]
    if table == "shoppers":
        rules += [
            _rule(~canonical_text(F.col("gender")).isin(*GENDERS), "enum", "gender"),
            _rule(~_diet("diet_type").isin(*DIETS), "enum", "diet_type"),
            _rule((F.col("age") < 18) | (F.col("age") > 100), "age_range", "age"),
        ]
    elif table == "products":
        rules += [
            _rule(~_diet("diet_type").isin(*DIETS), "enum", "diet_type"),
            _rule(~F.col("category").isin(*CATEGORIES), "enum", "category"),
            _rule(~((F.col("cost_price") > 0) & (F.col("cost_price") < F.col("price_mrp"))), "cost_range", "cost_price"),
            _rule((F.col("current_discount_percent") < 0) | (F.col("current_discount_percent") >= 100),
                  "discount_range", "current_discount_percent"),
            _rule(F.col("inventory_quantity") < 0, "stock_negative", "inventory_quantity"),
            _rule(F.col("expiry_date") <= F.col("packaging_date"), "expiry_order", "expiry_date"),
        ]
    else:
        rules += [
            _rule(F.col("quantity") < 1, "quantity_positive", "quantity"),
            _rule(F.col("price_paid_per_unit") <= 0, "price_positive", "price_paid_per_unit"),
            _rule(F.col("total_price_paid") <= 0, "price_positive", "total_price_paid"),
            _rule((F.col("discount_percent") < 0) | (F.col("discount_percent") >= 100),
                  "discount_range", "discount_percent"),
        ]
    return rules


def _violations(df: DataFrame, table: str) -> DataFrame:
    key = KEYS[table]
    rows = df.select(F.col(key).cast("string").alias("row_key"),
                     F.explode(F.filter(F.array(*_row_rules(table)), lambda x: x.isNotNull())).alias("v"))
    rows = rows.select(F.lit(table).alias("table_name"), "row_key", "v.rule", "v.detail")
    dupes = dealt(df.where(F.col(key).isNotNull()).select(key), key).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
        F.lit("duplicate_key").alias("rule"), F.lit(key).alias("detail"))
    return rows.unionByName(dupes)


def validate_tables(shoppers: DataFrame, products: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per (table_name, row_key, rule, detail) violated."""
    out = _violations(shoppers, "shoppers").unionByName(_violations(products, "products")).unionByName(
        _violations(purchases, "purchases"))
    known_products = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    known_users = shoppers.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    sale_keys = purchases.select("transaction_id", "product_id", "user_id")
    unknown_product = sale_keys.where(F.col("product_id").isNotNull()).join(
        known_products, "product_id", "left_anti").select(
        F.lit("purchases").alias("table_name"), F.col("transaction_id").cast("string").alias("row_key"),
        F.lit("unknown_product").alias("rule"), F.lit("product_id").alias("detail"))
    unknown_user = sale_keys.where(F.col("user_id").isNotNull()).join(known_users, "user_id", "left_anti").select(
        F.lit("purchases").alias("table_name"), F.col("transaction_id").cast("string").alias("row_key"),
        F.lit("unknown_user").alias("rule"), F.lit("user_id").alias("detail"))
    return out.unionByName(unknown_product).unionByName(unknown_user).distinct()


def violation_counts(violations: DataFrame) -> DataFrame:
    """Number of violations per table and rule."""
    return violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
