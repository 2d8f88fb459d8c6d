"""Per-lot features: shelf life, sales metrics, thresholds, flags, urgency.

The central object is the *product frame*: one row per stock lot, with the
normalised product columns, its sales metrics and every derived score added
as named columns in successive projections.  Each query selects what it
needs from it, and Catalyst prunes the rest.  Sales are aggregated to one
row per lot before any join, so a lot with millions of sales costs one
partial aggregate per partition, not a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT_BASE_THRESHOLD, NEVER_SOLD_DAYS
from shelfwise.functions.exprs import as_date, clamp, days_until, safe_div, trunc_int
from shelfwise.operators.ingest import normalize_products, sales


def product_shelf_life(products: DataFrame, as_of) -> DataFrame:
    """Days until expiry, days past it, total shelf life and the share remaining."""
    d = days_until(F.col("expiry_date"), as_of)
    total = F.datediff("expiry_date", "packaging_date")
    return products.select(
        "product_id",
        d.alias("days_until_expiry"),
        (-d).alias("days_past_expiry"),
        total.alias("total_shelf_life"),
        (F.lit(100.0) * safe_div(d, total)).alias("shelf_life_remaining_pct"),
    )


def sales_sums(purchases: DataFrame, *keys: F.Column) -> DataFrame:
    """What the sales metrics are worked out from, per lot and ``keys``; sums of several groups may be merged.

    One aggregate over the de-duplicated sales; the partial aggregate runs
    before the shuffle on product_id, so a best-selling lot adds one row per
    partition to the exchange.
    """
    s = sales(purchases, "product_id", "quantity", "total_price_paid", "purchase_date",
              "discount_percent", "user_engaged_with_deal")
    return s.groupBy("product_id", *keys).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("total_price_paid").alias("revenue"),
        F.min("purchase_date").alias("first_sale"),
        F.max("purchase_date").alias("last_sale"),
        F.sum(F.coalesce(F.col("discount_percent").cast("double"), F.lit(0.0))).alias("discounts"),
        F.sum(F.when(F.col("user_engaged_with_deal") == 1, 1.0).otherwise(0.0)).alias("engaged"),
    )


def merged_sums(sums: DataFrame) -> DataFrame:
    """One row per lot from several rows of ``sales_sums``."""
    added = ["units_sold", "transaction_count", "revenue", "discounts", "engaged"]
    return sums.groupBy("product_id").agg(
        *[F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in added],
        F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale"))


def metrics_from(sums: DataFrame, as_of) -> DataFrame:
    """Sales statistics from one row of ``sales_sums`` per lot."""
    dom = F.datediff("last_sale", "first_sale") + 1
    return sums.select(
        "product_id", "units_sold", (F.col("units_sold") / F.col("transaction_count")).alias("avg_quantity"),
        "transaction_count", "revenue", "first_sale", "last_sale",
        (F.col("discounts") / F.col("transaction_count")).alias("avg_discount"),
        (F.col("engaged") / F.col("transaction_count")).alias("engagement_rate"),
        dom.alias("days_on_market"),
        safe_div(F.col("units_sold"), dom).alias("velocity"),
        F.datediff(as_date(as_of), F.col("last_sale")).alias("days_since_last_sale"),
    )


def product_sales_metrics(purchases: DataFrame, as_of) -> DataFrame:
    """Sales statistics per lot that sold at least once."""
    return metrics_from(sales_sums(purchases), as_of)


def product_frame(products: DataFrame, metrics: DataFrame, as_of) -> DataFrame:
    """Normalised lots joined to their sales metrics, with the basic columns.

    Adds: ``d`` days until expiry, ``disc`` current discount as a double,
    ``inv`` stock on hand, ``sold`` whether the lot ever sold, and metrics
    with never-sold defaults (units, revenue, discount, engagement and
    velocity 0; transaction_count stays null).
    """
    p = normalize_products(products, with_total_cost=True)
    m = metrics.withColumnRenamed("product_id", "_pid")
    joined = p.join(m, p["product_id"] == m["_pid"], "left")
    sold = F.col("_pid").isNotNull()
    return joined.select(
        *[F.col(c) for c in p.columns],
        days_until(F.col("expiry_date"), as_of).alias("d"),
        F.col("current_discount_percent").cast("double").alias("disc"),
        F.col("inventory_quantity").alias("inv"),
        sold.alias("sold"),
        F.coalesce(F.col("units_sold"), F.lit(0).cast("bigint")).alias("units_sold"),
        "avg_quantity",
        "transaction_count",
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(20,2)")).alias("revenue"),
        "first_sale",
        "last_sale",
        F.coalesce(F.col("avg_discount"), F.lit(0.0)).alias("avg_discount"),
        F.coalesce(F.col("engagement_rate"), F.lit(0.0)).alias("engagement_rate"),
        "days_on_market",
        F.coalesce(F.col("velocity"), F.lit(0.0)).alias("velocity"),
        "days_since_last_sale",
    )


def category_thresholds_from(frame: DataFrame) -> DataFrame:
    """Baseline alert threshold per category from a product frame.

    Category pace is units sold per day between its first and last sale;
    fast categories get a shorter threshold.  Expired lots count too.
    """
    agg = frame.groupBy("category").agg(
        F.avg(F.col("shelf_life_days").cast("double")).alias("avg_shelf_life"),
        F.sum(F.when(F.col("sold"), F.col("units_sold"))).alias("_units"),
        F.min("first_sale").alias("_first"),
        F.max("last_sale").alias("_last"),
    )
    rate = safe_div(F.col("_units"), F.datediff("_last", "_first") + 1)
    with_rate = agg.withColumn("avg_daily_sales", rate)
    factor = (
        F.when(F.col("avg_daily_sales") > 10, 0.7)
        .when(F.col("avg_daily_sales") > 5, 1.0)
        .otherwise(1.3)
    )
    return with_rate.select(
        "category", "avg_shelf_life", "avg_daily_sales",
        factor.alias("velocity_factor"),
        trunc_int((F.col("avg_shelf_life") * F.lit(0.2)) * factor).alias("base_threshold"),
    )


def category_thresholds(products: DataFrame, purchases: DataFrame, as_of) -> DataFrame:
    return category_thresholds_from(product_frame(products, product_sales_metrics(purchases, as_of), as_of))


def with_thresholds(frame: DataFrame, as_of) -> DataFrame:
    """Add the dynamic threshold ``threshold`` (T) and its four factors.

    T = category base x pace x price x discount x season, clipped to
    [max(3, 5% of shelf life), min(60, 40% of shelf life)] with the upper
    bound winning when they cross, then truncated.  It may be 0.
    """
    cats = category_thresholds_from(frame).select("category", "base_threshold")
    f = frame.join(cats, "category", "left").withColumn(
        "base_threshold", F.coalesce(F.col("base_threshold"), F.lit(DEFAULT_BASE_THRESHOLD))
    )
    pace = safe_div(F.col("transaction_count"), F.col("days_on_market"))
    velocity_mult = (
        F.when(~F.col("sold"), 2.0)
        .when(pace > 2, 0.5)
        .when(pace > 1, 0.7)
        .when(pace > 0.5, 1.0)
        .otherwise(1.5)
    )
    price_mult = F.when(F.col("price_mrp") > 300, 1.2).when(F.col("price_mrp") < 100, 0.8).otherwise(1.0)
    discount_mult = F.when(F.col("disc") > 30, 0.7).when(F.col("disc") > 0, 0.9).otherwise(1.0)
    month = F.month(as_date(as_of))
    seasonal_mult = (
        F.when((F.col("category") == "Beverages") & month.between(6, 8), 0.8)
        .when((F.col("category") == "Snacks") & month.isin(12, 1), 0.9)
        .otherwise(1.0)
    )
    f = f.withColumns({
        "velocity_multiplier": velocity_mult,
        "price_multiplier": price_mult,
        "discount_multiplier": discount_mult,
        "seasonal_multiplier": seasonal_mult,
    })
    x = (
        F.col("base_threshold").cast("double") * F.col("velocity_multiplier") * F.col("price_multiplier")
        * F.col("discount_multiplier") * F.col("seasonal_multiplier")
    )
    shelf = F.col("shelf_life_days").cast("double")
    lo = F.greatest(F.lit(3.0), F.lit(0.05) * shelf)
    hi = F.least(F.lit(60.0), F.lit(0.4) * shelf)
    return f.withColumn("threshold", trunc_int(F.least(F.greatest(x, lo), hi)))


def with_flags(frame: DataFrame, min_units: float = 80.0, stock_share: float = 0.5,
               horizon: int = 30) -> DataFrame:
    """Add the dead-stock flags and the tiered score.

    ``is_dead_stock_risk``: expired, or within its threshold and not expected
    to sell through (no sales, or projected sales below half the stock or
    below ``min_units``).  ``static_flag``: expired, or within ``horizon``
    days and projected sales below ``min_units``.
    ``calculated_dead_stock_risk`` and ``rule_reason``: the three fixed
    business rules.  ``tiered_risk``: stepwise 0-1 score by days and pace.
    """
    d, v, t, inv = F.col("d"), F.col("velocity"), F.col("threshold"), F.col("inv")
    projected = v * d
    dynamic = F.when(d <= 0, 1).when(
        (d <= t) & ((v == 0) | (projected < F.lit(stock_share) * inv) | (projected < F.lit(min_units))), 1
    ).otherwise(0)
    static = F.when(d <= 0, 1).when((d < horizon) & (projected < F.lit(min_units)), 1).otherwise(0)
    reason = (
        F.when((d <= 7) & (F.col("disc") < 30), F.lit("expiry_low_discount"))
        .when((d <= 14) & (v < 0.5), F.lit("slow_near_expiry"))
        .when((inv > 100) & ~F.col("sold"), F.lit("unsold_stock"))
    )
    tiered = (
        F.when(d < 0, 1.0)
        .when(d <= 3, 0.9)
        .when(d <= 7, 0.7)
        .when(d <= 14, 0.5)
        .when((v < 0.1) & (d <= 30), 0.4)
        .otherwise(clamp((F.lit(30.0) - d) / F.lit(30.0), 0.0, 1.0))
    )
    return frame.withColumns({
        "projected_sales": projected.cast("double"),
        "is_dead_stock_risk": dynamic,
        "static_flag": static,
        "rule_reason": reason,
    }).withColumns({
        "calculated_dead_stock_risk": F.when(F.col("rule_reason").isNotNull(), 1).otherwise(0),
        "tiered_risk": tiered,
    })


def with_weighted_risk(frame: DataFrame) -> DataFrame:
    """Add ``weighted_risk``: expiry pressure, slow sales and time since last sale.

    expiry term clamp(0.5 (T - d)/T, 0, 0.5), 0 when T = 0; plus
    0.3 (1 - min(1, v/5)); plus 0.2 min(1, s/30) with s = 999 if never sold.
    """
    d, t, v = F.col("d"), F.col("threshold"), F.col("velocity")
    s = F.coalesce(F.col("days_since_last_sale"), F.lit(NEVER_SOLD_DAYS))
    expiry = F.when(t == 0, 0.0).otherwise(
        clamp(F.lit(0.5) * F.try_divide((t - d).cast("double"), t.cast("double")), 0.0, 0.5)
    )
    score = expiry + F.lit(0.3) * (F.lit(1.0) - F.least(F.lit(1.0), v / F.lit(5.0))) \
        + F.lit(0.2) * F.least(F.lit(1.0), s.cast("double") / F.lit(30.0))
    return frame.withColumn("weighted_risk", score)


URGENCY_CATEGORY_FACTORS = {
    # Category urgency factors: perishable proteins sooner, snacks later.
    "Dairy": 1.3, "Meat": 1.3, "Beverages": 1.1, "Snacks": 0.9, "Biscuits": 0.9,
}


def with_urgency(frame: DataFrame) -> DataFrame:
    """Add ``base_urgency`` and ``urgency_score`` in [0, 1].

    Expired lots score 1.  Otherwise base = 1 - exp(-2 (T - d)/T) within the
    threshold, else 0, times pace, discount, risk, category and stock
    factors, capped at 1.
    """
    d, t, v = F.col("d"), F.col("threshold"), F.col("velocity")
    disc, e, inv = F.col("disc"), F.col("engagement_rate"), F.col("inv")
    pressure = F.try_divide((t - d).cast("double"), t.cast("double"))
    base = F.when((t > 0) & (d <= t), F.lit(1.0) - F.exp(F.lit(-2.0) * pressure)).otherwise(0.0)
    velocity_f = F.when(v < 0.1, 1.5).when(v < 0.5, 1.2).otherwise(1.0)
    discount_f = F.when(disc > 0, F.when(e < 0.3, 1.3).otherwise(1.0)).otherwise(1.1)
    risk_f = F.when(F.col("is_dead_stock_risk") == 1, 1.5).otherwise(1.0)
    cat_f = F.lit(1.0)
    for name, factor in URGENCY_CATEGORY_FACTORS.items():
        cat_f = F.when(F.col("category") == name, factor).otherwise(cat_f)
    cover = F.try_divide(inv.cast("double"), v)
    stock_f = (
        F.when(v == 0, 1.3)
        .when(cover > d, F.lit(1.2) + F.least(F.lit(0.3), F.try_divide(cover - d, d.cast("double"))))
        .otherwise(1.0)
    )
    u = F.when(d <= 0, 1.0).otherwise(
        F.least(F.lit(1.0), F.col("base_urgency") * velocity_f * discount_f * risk_f * cat_f * stock_f)
    )
    return frame.withColumn("base_urgency", base).withColumn("urgency_score", u)


def with_discount(frame: DataFrame) -> DataFrame:
    """Add the recommended markdown and its reasons.

    Target by urgency (50/40/30/20/10), times a price factor and a pace
    factor, raised to the current discount, capped at 70 when urgency is
    above 0.8 else 50, then rounded to a multiple of 5 with halves to even.
    """
    u, d, v, disc = F.col("urgency_score"), F.col("d"), F.col("velocity"), F.col("disc")
    target = F.when(u >= 0.8, 50.0).when(u >= 0.6, 40.0).when(u >= 0.4, 30.0).when(u >= 0.2, 20.0).otherwise(10.0)
    price_f = F.when(F.col("price_mrp") > 400, 0.8).when(F.col("price_mrp") < 100, 1.2).otherwise(1.0)
    pace_f = F.when((v == 0) & (d < 14), 1.5).when(v < 0.5, 1.2).otherwise(1.0)
    r = F.greatest(target * price_f * pace_f, disc)
    r = F.least(r, F.when(u > 0.8, 70.0).otherwise(50.0))
    recommended = F.rint(r / F.lit(5.0)) * F.lit(5.0)
    expiry_reason = F.when(d <= 7, F.lit("Critical expiry window")).when(d <= 14, F.lit("Approaching expiry"))
    reasons = F.concat_ws(
        ", ",
        expiry_reason,
        F.when(v < 0.5, F.lit("Low sales velocity")),
        F.when(F.col("is_dead_stock_risk") == 1, F.lit("High dead stock risk")),
        F.when(u > 0.7, F.lit("High urgency score")),
    )
    return frame.withColumns({
        "recommended_discount": recommended,
    }).withColumns({
        "discount_increase": F.col("recommended_discount") - disc,
        "reasoning": F.when(reasons == "", F.lit("Standard pricing optimization")).otherwise(reasons),
    })


def scored_lots(products: DataFrame, metrics: DataFrame, as_of, **flag_limits) -> DataFrame:
    """The full product frame: metrics, thresholds, flags, risk, urgency and discount.

    ``metrics`` are those of ``product_sales_metrics``, ``flag_limits`` those of ``with_flags``.
    """
    frame = product_frame(products, metrics, as_of)
    frame = with_thresholds(frame, as_of)
    frame = with_flags(frame, **flag_limits)
    frame = with_weighted_risk(frame)
    frame = with_urgency(frame)
    return with_discount(frame)


def scored_products(products: DataFrame, purchases: DataFrame, as_of, **flag_limits) -> DataFrame:
    """The full product frame from raw lots and sales."""
    return scored_lots(products, product_sales_metrics(purchases, as_of), as_of, **flag_limits)


def live(frame: DataFrame) -> DataFrame:
    """Lots not yet expired: d > 0 (a lot expiring today is not live)."""
    return frame.where(F.col("d") > 0)


def with_days(products: DataFrame, as_of) -> DataFrame:
    """Normalised lots with ``d`` and ``disc`` only: enough for content matching."""
    p = normalize_products(products)
    return p.withColumns({
        "d": days_until(F.col("expiry_date"), as_of),
        "disc": F.col("current_discount_percent").cast("double"),
    })
