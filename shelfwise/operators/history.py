"""What dated records tell: stock on a past day, unexplained stock, the effect of markdowns and offers, how past flags did.

Sales are summed per lot and day before they meet a lot's snapshots, so a
best-selling lot brings one row per day, not one per sale.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.exprs import as_date, safe_div
from shelfwise.operators.features import merged_sums, metrics_from, sales_sums, scored_lots
from shelfwise.operators.ingest import normalize_products, sales
from shelfwise.session import stored


def _units_per_day(purchases: DataFrame, day: str) -> DataFrame:
    return sales(purchases, "product_id", day, "quantity").groupBy("product_id", F.to_date(day).alias("day")).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"))


def stock_discrepancies(history: DataFrame, products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Snapshots whose stock differs from deliveries less sales, with the value of the difference.

    A sale counts from the day after it was loaded, because a snapshot is
    taken when its day begins.  Negative values are missing stock.
    """
    counted = history.where(F.col("inventory_quantity").isNotNull()).select(
        "product_id", "snapshot_date", "inventory_quantity").distinct()
    sold = _units_per_day(purchases, "created_at")
    rows = counted.select("product_id", F.col("snapshot_date").alias("day"), "inventory_quantity",
                          F.lit(0).cast("bigint").alias("units")).unionByName(sold, allowMissingColumns=True)
    earlier = Window.partitionBy("product_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    lots = normalize_products(products).select("product_id", "initial_inventory_quantity", "cost_price")
    compared = rows.withColumn("sold", F.coalesce(F.sum("units").over(earlier), F.lit(0))).where(
        F.col("inventory_quantity").isNotNull()).join(lots, "product_id")
    expected = F.col("initial_inventory_quantity").cast("bigint") - F.col("sold")
    return compared.withColumn("expected_quantity", expected).withColumn(
        "difference", F.col("inventory_quantity") - F.col("expected_quantity")
    ).where("difference <> 0").select(
        "product_id", F.col("day").alias("snapshot_date"), "inventory_quantity", "expected_quantity", "difference",
        (F.col("difference") * F.col("cost_price")).cast("decimal(38,2)").alias("value"))


def restore_products(history: DataFrame, products: DataFrame, purchases: DataFrame, as_of) -> DataFrame:
    """Stock, discount and revenue of each lot packaged by ``as_of``, as they stood when that day began.

    Stock is that of the latest count, less the sales loaded since; a lot
    never counted starts from its delivery.  Nothing recorded later has
    any influence.
    """
    day = as_date(as_of)
    known = history.where(F.col("snapshot_date") <= day).groupBy("product_id").agg(
        F.max(F.when(F.col("inventory_quantity").isNotNull(), F.struct("snapshot_date", "inventory_quantity"))).alias("counted"),
        F.max(F.when(F.col("current_discount_percent").isNotNull(),
                     F.struct("snapshot_date", "current_discount_percent"))).alias("shown"))
    loaded = sales(purchases, "product_id", "created_at", "quantity", "total_price_paid").groupBy(
        "product_id", F.to_date("created_at").alias("day")).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"), F.sum("total_price_paid").alias("revenue")
    ).where(F.col("day") < day)
    since = F.col("counted").isNull() | (F.col("day") >= F.col("counted.snapshot_date"))
    sold = loaded.join(known, "product_id", "left").groupBy("product_id").agg(
        F.sum(F.when(since, F.col("units"))).alias("units"), F.sum("revenue").alias("revenue"))
    start = F.coalesce("counted.inventory_quantity", "initial_inventory_quantity").cast("bigint")
    return products.where(F.col("packaging_date") <= day).select("product_id", "initial_inventory_quantity").join(
        known, "product_id", "left").join(sold, "product_id", "left").select(
        "product_id", F.greatest(start - F.coalesce("units", F.lit(0)), F.lit(0)).cast("bigint").alias("inventory_quantity"),
        F.coalesce("shown.current_discount_percent", F.lit(0)).cast("decimal(5,2)").alias("current_discount_percent"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue_generated"))


def offer_conversion(seen: DataFrame, purchases: DataFrame) -> DataFrame:
    """How many offers of each discount were followed by sales, and what these brought.

    A sale belongs to the last offer of its lot that the shopper saw by that
    day.  Both sides shrink to one row per shopper, lot and day before they
    meet, so the shared walk-in account brings few rows.
    """
    offers = seen.select("user_id", "product_id", "last_seen", "discount_shown").distinct()
    pair = ["user_id", "product_id", "day"]
    last = offers.where(F.col("last_seen").isNotNull()).withColumn("day", F.to_date("last_seen")).groupBy(*pair).agg(
        F.max(F.struct("last_seen", "discount_shown")).alias("offer"))
    sold = sales(purchases, "user_id", "product_id", "purchase_date", "quantity", "total_price_paid").where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).groupBy(
        "user_id", "product_id", F.col("purchase_date").alias("day")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("total_price_paid").alias("revenue"))
    so_far = Window.partitionBy("user_id", "product_id").orderBy("day")
    followed = last.unionByName(sold, allowMissingColumns=True).withColumn(
        "offer", F.last("offer", ignorenulls=True).over(so_far)).where("sales is not null and offer is not null")
    converted = followed.groupBy("user_id", "product_id", "offer").agg(
        *[F.sum(name).alias(name) for name in ("sales", "units", "revenue")]).select(
        F.col("offer.discount_shown").alias("discount_shown"), F.lit(1).alias("converted"), "sales", "units", "revenue")
    rows = offers.select("discount_shown", F.lit(1).alias("sightings")).unionByName(converted, allowMissingColumns=True)

    def total(name: str) -> F.Column:
        return F.coalesce(F.sum(name), F.lit(0))

    return rows.groupBy("discount_shown").agg(
        total("sightings").alias("sightings"), total("converted").alias("converted"),
        (F.lit(100.0) * total("converted") / total("sightings")).alias("conversion_pct"),
        total("sales").alias("sales"), total("units").alias("units"),
        total("revenue").cast("decimal(38,2)").alias("revenue"))


def markdown_effect(history: DataFrame, products: DataFrame, purchases: DataFrame, as_of) -> DataFrame:
    """Units sold per day before and after each lot's last discount change.

    The time before starts at the change before that one, or at the lot's
    first snapshot; the time after ends at expiry or ``as_of``.  Lots whose
    discount never changed have no row.
    """
    lots = products.select("product_id", F.least("expiry_date", as_date(as_of)).alias("end"))
    shown = history.where(F.col("current_discount_percent").isNotNull()).select(
        "product_id", "snapshot_date", F.col("current_discount_percent").alias("discount")
    ).distinct().join(lots, "product_id").where(F.col("snapshot_date") <= F.col("end"))
    by_day = Window.partitionBy("product_id").orderBy("snapshot_date")
    steps = shown.withColumn("old_discount", F.lag("discount").over(by_day)).where(
        F.col("old_discount").isNull() | (F.col("old_discount") != F.col("discount")))
    # The first snapshot is kept as a step, so every change has one before it.
    steps = steps.withColumn("start", F.lag("snapshot_date").over(by_day)).where(F.col("old_discount").isNotNull())
    last = steps.groupBy("product_id").agg(F.max_by(
        F.struct("snapshot_date", "old_discount", "discount", "start", "end"), "snapshot_date").alias("c")).select(
        "product_id", "c.*")
    sold = last.join(_units_per_day(purchases, "purchase_date"), "product_id", "left").groupBy(*last.columns).agg(
        F.sum(F.when((F.col("day") >= F.col("start")) & (F.col("day") < F.col("snapshot_date")), F.col("units"))
              .otherwise(0)).alias("units_before"),
        F.sum(F.when((F.col("day") >= F.col("snapshot_date")) & (F.col("day") <= F.col("end")), F.col("units"))
              .otherwise(0)).alias("units_after"))
    return sold.select(
        "product_id", F.col("snapshot_date").alias("change_date"), "old_discount", F.col("discount").alias("new_discount"),
        F.datediff("snapshot_date", "start").alias("days_before"),
        (F.datediff("end", "snapshot_date") + 1).alias("days_after"), "units_before", "units_after",
    ).withColumns({
        "daily_before": F.col("units_before") / F.col("days_before"),
        "daily_after": F.col("units_after") / F.col("days_after"),
    }).withColumn("change_pct", 100.0 * safe_div(F.col("daily_after") - F.col("daily_before"), F.col("daily_before")))


def products_at(products: DataFrame, history: DataFrame, day) -> DataFrame:
    """The product table as it stood on ``day``, with the date of the snapshot that gives each lot's stock.

    Holds the lots packaged by then; stock and discount are the latest known
    ones up to then (null and 0 when there is none).
    """
    before = history.where(F.col("snapshot_date") <= as_date(day))
    date = F.col("snapshot_date")
    known = before.groupBy("product_id").agg(
        F.max_by("inventory_quantity", F.when(F.col("inventory_quantity").isNotNull(), date)).alias("stock_then"),
        F.max(F.when(F.col("inventory_quantity").isNotNull(), date)).alias("stock_date"),
        F.max_by("current_discount_percent", F.when(F.col("current_discount_percent").isNotNull(), date))
        .alias("discount_then"))
    return products.where(F.col("packaging_date") <= as_date(day)).join(known, "product_id", "left").withColumns({
        "inventory_quantity": F.col("stock_then"),
        "current_discount_percent": F.coalesce(F.col("discount_then"), F.lit(0).cast("decimal(5,2)")),
    }).select(*products.columns, "stock_date")


def risk_flag_backtest(products: DataFrame, purchases: DataFrame, history: DataFrame, as_of, cutoffs: list) -> DataFrame:
    """How much stock of flagged and of unflagged lots was left at expiry, per past cutoff date.

    Each flag is worked out from what was known on its cutoff date alone.
    Lots that have expired by ``as_of`` and had a stock snapshot count.  Sales
    are summed once, per lot and the first cutoff that knows them, so more
    cutoffs do not mean more passes over the sales.
    """
    daily = stored(_units_per_day(purchases, "purchase_date"), "units-per-day")
    known_by = F.array_min(F.array(*[F.when(F.col("purchase_date") <= as_date(c), as_date(c)) for c in cutoffs]))
    sums = stored(sales_sums(purchases.where(F.col("purchase_date") <= as_date(max(cutoffs))), known_by.alias("known_by")),
                  "sales-by-cutoff")

    def flags(cutoff) -> DataFrame:
        then = products_at(products, history, cutoff)
        metrics = metrics_from(merged_sums(sums.where(F.col("known_by") <= as_date(cutoff))), cutoff)
        flagged = scored_lots(then.drop("stock_date"), metrics, cutoff).select(
            "product_id", F.col("is_dead_stock_risk").cast("int").alias("flag"))
        lots = then.where((F.col("expiry_date") > as_date(cutoff)) & (F.col("expiry_date") < as_date(as_of))
                          & F.col("stock_date").isNotNull())
        return lots.join(flagged, "product_id").select(
            as_date(cutoff).alias("cutoff"), "product_id", "flag", "stock_date", "expiry_date",
            F.col("inventory_quantity").cast("bigint").alias("stock"))

    judged = reduce(DataFrame.unionByName, [flags(c) for c in cutoffs])
    later = F.when((F.col("day") >= F.col("stock_date")) & (F.col("day") <= F.col("expiry_date")), F.col("units"))
    left = judged.join(daily, "product_id", "left").groupBy(*judged.columns).agg(
        F.coalesce(F.sum(later), F.lit(0)).alias("sold")
    ).withColumn("left", F.greatest(F.col("stock") - F.col("sold"), F.lit(0)))
    return left.groupBy("cutoff", "flag").agg(
        F.count(F.lit(1)).alias("lots"), F.sum("stock").alias("stock_units"), F.sum("left").alias("left_units"),
    ).withColumn("left_pct", F.coalesce(100.0 * safe_div(F.col("left_units"), F.col("stock_units")), F.lit(0.0)))
