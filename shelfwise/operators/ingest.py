"""Ingest: typed shopper and product tables, clean sales, validation.

Raw rows arrive as the loaders received them: mixed-case diets, lists held
as text, nulls where defaults apply, re-sent copies of sales.  These
operators turn them into the typed tables every other operator reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT_COST_SHARE, DEFAULT_STOCK
from shelfwise.functions.normalize import canonical_diet, canonical_text, clean_list, parse_list_text
from shelfwise.session import stored

#: Rows that :func:`dealt` gives to one task.
TASK_ROWS = 100_000


def normalize_shoppers(shoppers: DataFrame) -> DataFrame:
    """Typed shopper profiles: parsed allergy lists, canonical diet and gender.

    The result does not depend on how the allergy list was encoded, nor on
    the case or padding of its items.
    """
    return shoppers.select(
        "user_id",
        "age",
        canonical_text(F.col("gender")).alias("gender"),
        canonical_diet(F.col("diet_type")).alias("diet_type"),
        parse_list_text(F.col("allergies")).alias("allergies"),
        F.coalesce(F.col("prefers_discount"), F.lit(False)).alias("prefers_discount"),
        clean_list(F.col("preferred_categories")).alias("preferred_categories"),
        "last_purchase_date",
    )


def normalize_products(products: DataFrame, with_total_cost: bool = False) -> DataFrame:
    """Typed products with canonical diet and allergens and defaults filled.

    Defaults: stock 200, discount 0, stored revenue 0, unit cost 45% of the
    list price rounded half up to the cent.  Lots without an expiry date are
    dropped.  ``with_total_cost`` keeps the stored investment column too.
    """
    extra = [F.col("total_cost")] if with_total_cost else []
    cost_default = F.round(F.col("price_mrp") * F.lit(DEFAULT_COST_SHARE).cast("decimal(3,2)"), 2)
    return products.where(F.col("expiry_date").isNotNull()).select(
        "product_id",
        "name",
        "brand",
        "category",
        canonical_diet(F.col("diet_type")).alias("diet_type"),
        clean_list(F.col("allergens")).alias("allergens"),
        "shelf_life_days",
        "weight_grams",
        "packaging_date",
        "expiry_date",
        F.datediff("expiry_date", "packaging_date").alias("total_shelf_life"),
        "price_mrp",
        F.coalesce(F.col("cost_price"), cost_default).cast("decimal(10,2)").alias("cost_price"),
        F.coalesce(F.col("current_discount_percent"), F.lit(0).cast("decimal(5,2)"))
        .cast("decimal(5,2)").alias("current_discount_percent"),
        F.coalesce(F.col("inventory_quantity"), F.lit(DEFAULT_STOCK)).alias("inventory_quantity"),
        "initial_inventory_quantity",
        F.coalesce(F.col("revenue_generated"), F.lit(0).cast("decimal(12,2)"))
        .cast("decimal(12,2)").alias("revenue_generated"),
        *extra,
    )


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` into more tasks the more there are, so that grouping them takes no more memory in a task."""
    return rows.repartition(rows.count() // TASK_ROWS + 1, *keys)


def sales(purchases: DataFrame, *columns: str) -> DataFrame:
    """Valid sale lines: quantity of at least 1, each transaction once.

    Re-sent copies of a sale are exact, so de-duplicating the projected
    columns together with ``transaction_id`` keeps exactly one row per
    transaction.  Only ``transaction_id`` and the requested ``columns`` are
    kept, so the de-duplication shuffles just those; it is a hash aggregate
    with a map-side combine, keyed by a column with no hot values, and stays
    balanced even when one lot or account holds a large share of all sales.
    With no columns given, all columns are kept.
    """
    valid = purchases.where(F.col("quantity") >= 1)
    if columns:
        keep = ["transaction_id"] + [c for c in columns if c != "transaction_id"]
        valid = valid.select(*keep)
    return valid.distinct()


_CLEAN_COLUMNS = [
    "transaction_id", "user_id", "product_id", "purchase_date", "quantity",
    "price_paid_per_unit", "total_price_paid", "discount_percent",
    "product_diet_type", "user_diet_type", "days_to_expiry_at_purchase",
    "user_engaged_with_deal",
]


def unknown_ids(table: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` in ``table`` that ``known`` lacks: few, and written once, so wide rows need not be shuffled to find them."""
    missing = table.select(key).where(F.col(key).isNotNull()).distinct().join(known.select(key), key, "left_anti")
    return stored(missing.withColumn(f"_unknown_{key}", F.lit(True)), f"unknown-{key}")


def classify_purchases(purchases: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every sale line, copies included, with the first rule it breaks (null when valid).

    Rules in order: quantity_positive, unknown_product, unknown_user,
    price_positive.
    """
    joined = purchases.join(unknown_ids(purchases, products, "product_id"), "product_id", "left").join(
        unknown_ids(purchases, shoppers, "user_id"), "user_id", "left")
    rule = (
        F.when(F.col("quantity").isNull() | (F.col("quantity") < 1), F.lit("quantity_positive"))
        .when(F.col("product_id").isNull() | F.col("_unknown_product_id"), F.lit("unknown_product"))
        .when(F.col("user_id").isNull() | F.col("_unknown_user_id"), F.lit("unknown_user"))
        .when((F.col("total_price_paid") <= 0) | (F.col("price_paid_per_unit") <= 0), F.lit("price_positive"))
    )
    return joined.select(*purchases.columns, rule.alias("failed_rule"))


def valid_purchases(classified: DataFrame) -> DataFrame:
    """The clean sales table: valid distinct sales with normalised values."""
    return classified.where(F.col("failed_rule").isNull()).distinct().select(
        "transaction_id", "user_id", "product_id", "purchase_date", "quantity",
        "price_paid_per_unit", "total_price_paid",
        F.coalesce(F.col("discount_percent"), F.lit(0).cast("decimal(5,2)"))
        .cast("decimal(5,2)").alias("discount_percent"),
        canonical_diet(F.col("product_diet_type")).alias("product_diet_type"),
        canonical_diet(F.col("user_diet_type")).alias("user_diet_type"),
        "days_to_expiry_at_purchase",
        F.coalesce(F.col("user_engaged_with_deal"), F.lit(0)).alias("user_engaged_with_deal"),
    )


def quarantined_purchases(classified: DataFrame) -> DataFrame:
    """Distinct sales that break a rule, with the rule they break."""
    return classified.where(F.col("failed_rule").isNotNull()).distinct().select(
        *_CLEAN_COLUMNS, "created_at", "failed_rule")


def write_clean_purchases(purchases: DataFrame, products: DataFrame, shoppers: DataFrame,
                          out_dir: str) -> dict[str, str]:
    """Write the clean sales table and the quarantine; re-running overwrites both."""
    clean_path = f"{out_dir.rstrip('/')}/purchases_clean"
    quarantine_path = f"{out_dir.rstrip('/')}/purchases_quarantine"
    classified = classify_purchases(purchases, products, shoppers)
    valid_purchases(classified).write.mode("overwrite").parquet(clean_path)
    quarantined_purchases(classified).write.mode("overwrite").parquet(quarantine_path)
    return {"clean": clean_path, "quarantine": quarantine_path}


def prune_expired(products: DataFrame, purchases: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Drop lots with expiry before as_of and cascade to their sales.

    Returns the kept products and the purchases rows (repeats kept) whose lot
    was kept.  Sales of unknown lots go too.
    """
    from shelfwise.functions.exprs import days_until

    kept = products.where(days_until(F.col("expiry_date"), as_of) >= 0)
    kept_sales = purchases.join(kept.select("product_id"), "product_id", "left_semi")
    return kept, kept_sales


def backfill_revenue(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Stored revenue and stock recomputed from all sales.

    Stock is initial stock less units sold, so running the job again gives
    the same snapshot.  Sales are aggregated per lot before the join.
    """
    per_product = sales(purchases, "product_id", "total_price_paid", "quantity").groupBy("product_id").agg(
        F.sum("total_price_paid").alias("_revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("_units"),
    )
    joined = products.join(per_product, "product_id", "left")
    return joined.select(
        "product_id",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(12,2)").alias("revenue_generated"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("units_sold"),
        (F.col("initial_inventory_quantity").cast("bigint") - F.coalesce(F.col("_units"), F.lit(0)))
        .cast("bigint").alias("inventory_quantity"),
    )


def backfilled_snapshot(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """The product table with revenue and stock replaced by the backfilled values."""
    figures = backfill_revenue(products, purchases)
    return (
        products.drop("revenue_generated", "inventory_quantity")
        .join(figures.drop("units_sold"), "product_id", "left")
        .withColumn("inventory_quantity", F.col("inventory_quantity").cast("int"))
        .select(products.columns)
    )


def merge_seen_offers(seen: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Latest sighting per (shopper, product), merged into an existing history.

    ``history`` rows have the output shape (with sightings); batch rows are
    raw sightings.  The merge is an associative aggregate, so any split into
    batches in any order gives the same table.  Among rows at the latest time
    the largest non-null discount wins.
    """
    batch = seen.select(
        "user_id", "product_id", "last_seen", F.lit(1).cast("bigint").alias("sightings"), "discount_shown"
    )
    rows = batch if history is None else batch.unionByName(
        history.select("user_id", "product_id", "last_seen", "sightings", "discount_shown")
    )
    return rows.groupBy("user_id", "product_id").agg(
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        F.max_by("discount_shown", F.struct(F.col("last_seen"), F.coalesce(F.col("discount_shown"), F.lit(-2**31))))
        .alias("discount_shown"),
    )


FEEDBACK_TYPES = ["purchase", "click", "view"]


def feedback_to_purchases(feedback: DataFrame) -> DataFrame:
    """Feedback events as interaction-history rows.

    A purchase counts as one unit; a click or view as no unit but an
    engagement with the deal.  Other or missing types are dropped.
    """
    ftype = F.lower(F.trim(F.col("feedback_type")))
    return (
        feedback.distinct()
        .withColumn("feedback_type", ftype)
        .where(F.col("feedback_type").isin(*FEEDBACK_TYPES))
        .select(
            "event_id", "user_id", "product_id",
            F.to_date("ts").alias("purchase_date"),
            "feedback_type",
            F.when(F.col("feedback_type") == "purchase", 1).otherwise(0).alias("quantity"),
            F.when(F.col("feedback_type") == "purchase", 0).otherwise(1).alias("user_engaged_with_deal"),
            "rating",
        )
    )
