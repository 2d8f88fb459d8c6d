"""Inventory, waste and profit reports.

Weekly reports generate only the weeks asked for (at most 52) and place
each lot and each sale in its weeks with date arithmetic, so there is no
range join: a lot alive for several weeks is exploded into those weeks, a
sale lands in exactly one.  Sales are aggregated per (lot, week) before they
meet the lots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.exprs import as_date, days_until, div_or_zero, safe_div
from shelfwise.operators.features import live
from shelfwise.operators.ingest import normalize_products, sales

MAX_WEEKS = 52


def _check_weeks(weeks_back: int) -> int:
    weeks_back = int(weeks_back)
    if not 1 <= weeks_back <= MAX_WEEKS:
        raise ValueError(f"weeks_back must be in 1..{MAX_WEEKS}")
    return weeks_back


def _week1_start(as_of) -> F.Column:
    """Monday on or before as_of."""
    return F.to_date(F.date_trunc("week", as_date(as_of)))


def week_spine(spark: SparkSession, as_of, weeks_back: int) -> DataFrame:
    """One row per report week: week_number, week_start (Monday) and week_end (Sunday)."""
    w1 = _week1_start(as_of)
    spine = spark.range(1, weeks_back + 1).select(F.col("id").cast("int").alias("week_number"))
    start = F.date_sub(w1, (F.col("week_number") - 1) * 7)
    return spine.select("week_number", start.alias("week_start"), F.date_add(start, 6).alias("week_end"))


def _week_of(date_col: F.Column, as_of) -> F.Column:
    """Report week holding a date: 1 for the week of as_of, 2 the week before, ..."""
    return F.floor(F.datediff(F.date_add(_week1_start(as_of), 6), date_col) / F.lit(7)).cast("int") + 1


def _alive_weeks(products: DataFrame, as_of, weeks_back: int) -> DataFrame:
    """(lot, week) for each report week in which the lot is on the shelf.

    Alive means packaged on or before the week's end and expiring on or after
    its start.  The weeks form a contiguous range computed per lot.
    """
    w1 = _week1_start(as_of)
    last_week = F.floor(F.datediff(F.date_add(w1, 6), F.col("packaging_date")) / F.lit(7)).cast("int") + 1
    first_week = F.ceil(F.datediff(w1, F.col("expiry_date")) / F.lit(7)).cast("int") + 1
    lo = F.greatest(first_week, F.lit(1))
    hi = F.least(last_week, F.lit(weeks_back))
    weeks = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    return products.select("*", F.explode(weeks).alias("week_number"))


def weekly_inventory(products: DataFrame, purchases: DataFrame, as_of, weeks_back: int = 6) -> DataFrame:
    """Per week: lots on hand, stock units and cost, units, cost and revenue sold, utilisation.

    Stock is today's figure for every week, as the store keeps no stock
    history.  Weeks without lots or sales appear as zeros.
    """
    weeks_back = _check_weeks(weeks_back)
    spark = products.sparkSession
    p = normalize_products(products).select(
        "product_id", "packaging_date", "expiry_date", "inventory_quantity", "cost_price"
    )
    alive = _alive_weeks(p, as_of, weeks_back)
    stock = alive.groupBy("week_number").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum(F.col("inventory_quantity").cast("bigint")).alias("stock_units"),
        F.sum(F.col("inventory_quantity") * F.col("cost_price")).alias("stock_cost"),
    )
    spine = week_spine(spark, as_of, weeks_back)
    first_day = F.date_sub(_week1_start(as_of), (weeks_back - 1) * 7)
    last_day = F.date_add(_week1_start(as_of), 6)
    s = sales(purchases, "product_id", "purchase_date", "quantity", "total_price_paid").where(
        (F.col("purchase_date") >= first_day) & (F.col("purchase_date") <= last_day)
    )
    per_lot_week = s.groupBy("product_id", _week_of(F.col("purchase_date"), as_of).alias("week_number")).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("total_price_paid").alias("revenue"),
    )
    sold = per_lot_week.join(alive.select("product_id", "week_number", "cost_price"),
                             ["product_id", "week_number"], "inner")
    sold = sold.groupBy("week_number").agg(
        F.sum("units").alias("units_sold"),
        F.sum(F.col("units") * F.col("cost_price")).alias("cost_sold"),
        F.sum("revenue").alias("revenue"),
    )
    out = spine.join(F.broadcast(stock), "week_number", "left").join(F.broadcast(sold), "week_number", "left")
    zero_money = F.lit(0).cast("decimal(38,2)")
    out = out.select(
        "week_number", "week_start", "week_end",
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        F.coalesce("stock_units", F.lit(0)).cast("bigint").alias("stock_units"),
        F.coalesce(F.col("stock_cost").cast("decimal(38,2)"), zero_money).alias("stock_cost"),
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.col("cost_sold").cast("decimal(38,2)"), zero_money).alias("cost_sold"),
        F.coalesce(F.col("revenue").cast("decimal(38,2)"), zero_money).alias("revenue"),
    )
    return out.withColumns({
        "utilisation_qty_pct": F.lit(100.0) * div_or_zero(F.col("units_sold"), F.col("stock_units")),
        "utilisation_cost_pct": F.lit(100.0) * div_or_zero(F.col("cost_sold"), F.col("stock_cost")),
    }).orderBy("week_number")


def current_inventory(products: DataFrame, as_of) -> DataFrame:
    """Units and cost of stock that has not expired (expiring today counts)."""
    p = normalize_products(products).where(F.col("expiry_date") >= as_date(as_of))
    agg = p.agg(
        F.sum(F.col("inventory_quantity").cast("bigint")).alias("units"),
        F.sum(F.col("inventory_quantity") * F.col("cost_price")).alias("cost"),
    )
    return agg.select(
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("cost").cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)")).alias("cost"),
    )


def _check_metric(metric: str) -> str:
    if metric not in ("qty", "cost"):
        raise ValueError("metric must be 'qty' or 'cost'")
    return metric


def weekly_inventory_summary(products: DataFrame, purchases: DataFrame, as_of, weeks_back: int = 6,
                             metric: str = "qty") -> DataFrame:
    """One row: total and weekly mean sold by units or cost, with current stock."""
    metric = _check_metric(metric)
    weekly = weekly_inventory(products, purchases, as_of, weeks_back)
    current = current_inventory(products, as_of)
    sold_col, stock_col, label = ("units_sold", "units", "units") if metric == "qty" else ("cost_sold", "cost", "currency")
    total = weekly.agg(F.sum(F.col(sold_col).cast("double")).alias("total_sold"))
    row = total.crossJoin(current.select(F.col(stock_col).cast("double").alias("current_stock")))
    return row.select(
        F.lit(metric).alias("metric"),
        F.round("total_sold", 2).alias("total_sold"),
        F.round(F.col("total_sold") / F.lit(float(weeks_back)), 2).alias("weekly_mean"),
        F.round("current_stock", 2).alias("current_stock"),
        F.lit(int(weeks_back)).alias("weeks_analysed"),
        F.lit(label).alias("unit_label"),
    )


_EXPIRED_FIGURES = "struct<expired_count:bigint,units:bigint,mrp_value:decimal(38,2),cost_value:decimal(38,2)>"


def _expired_rows(products: DataFrame, as_of, weeks_back: int) -> DataFrame:
    p = normalize_products(products)
    w1 = _week1_start(as_of)
    first_day = F.date_sub(w1, (weeks_back - 1) * 7)
    last_day = F.date_add(w1, 6)
    return p.where((F.col("expiry_date") >= first_day) & (F.col("expiry_date") <= last_day)).select(
        "category", "inventory_quantity", "price_mrp", "cost_price",
        _week_of(F.col("expiry_date"), as_of).alias("week_number"),
    )


def weekly_expired(products: DataFrame, as_of, weeks_back: int = 6) -> DataFrame:
    """Per expiry week: lots, units and value at list price and cost, overall and by category.

    Week 1 is the week of as_of, so it includes lots expiring later this week.
    """
    weeks_back = _check_weeks(weeks_back)
    rows = _expired_rows(products, as_of, weeks_back)
    per_cat = rows.groupBy("week_number", "category").agg(
        F.count(F.lit(1)).alias("expired_count"),
        F.sum(F.col("inventory_quantity").cast("bigint")).alias("units"),
        F.sum(F.col("inventory_quantity") * F.col("price_mrp")).cast("decimal(38,2)").alias("mrp_value"),
        F.sum(F.col("inventory_quantity") * F.col("cost_price")).cast("decimal(38,2)").alias("cost_value"),
    )
    per_week = per_cat.groupBy("week_number").agg(
        F.sum("expired_count").alias("expired_count"),
        F.sum("units").alias("units"),
        F.sum("mrp_value").alias("mrp_value"),
        F.sum("cost_value").alias("cost_value"),
        F.map_from_entries(F.collect_list(F.struct(
            "category",
            F.struct("expired_count", "units", "mrp_value", "cost_value"),
        ))).alias("by_category"),
    )
    spine = week_spine(products.sparkSession, as_of, weeks_back)
    zero = F.lit(0).cast("decimal(38,2)")
    return spine.join(F.broadcast(per_week), "week_number", "left").select(
        "week_number", "week_start", "week_end",
        F.coalesce("expired_count", F.lit(0)).cast("bigint").alias("expired_count"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("mrp_value").cast("decimal(38,2)"), zero).alias("mrp_value"),
        F.coalesce(F.col("cost_value").cast("decimal(38,2)"), zero).alias("cost_value"),
        F.coalesce(F.col("by_category").cast(f"map<string,{_EXPIRED_FIGURES}>"),
                   F.create_map().cast(f"map<string,{_EXPIRED_FIGURES}>")).alias("by_category"),
    ).orderBy("week_number")


def weekly_expired_summary(products: DataFrame, as_of, weeks_back: int = 6, metric: str = "qty") -> DataFrame:
    """Expired totals and weekly means per category and overall (category null)."""
    weeks_back = _check_weeks(weeks_back)
    metric = _check_metric(metric)
    rows = _expired_rows(products, as_of, weeks_back)
    value_col = "price_mrp" if metric == "qty" else "cost_price"
    value = (F.col("inventory_quantity") * F.col(value_col))
    per_cat = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("expired_count"),
        F.sum(value).cast("decimal(38,2)").alias("value"),
    )
    overall = rows.agg(
        F.count(F.lit(1)).alias("expired_count"),
        F.sum(value).cast("decimal(38,2)").alias("value"),
    ).select(F.lit(None).cast("string").alias("category"), "*")
    agg = per_cat.unionByName(overall)
    value_out = F.coalesce(F.col("value"), F.lit(0).cast("decimal(38,2)"))
    return agg.select(
        "category",
        F.col("expired_count").cast("bigint").alias("expired_count"),
        value_out.alias("value"),
        (F.col("expired_count") / F.lit(float(weeks_back))).alias("weekly_mean_count"),
        (value_out.cast("double") / F.lit(float(weeks_back))).alias("weekly_mean_value"),
    )


def weekly_waste_by_category(products: DataFrame, as_of, weeks_back: int = 6) -> DataFrame:
    """Per week and category, lots expired against lots on hand, and the category's share of the week's expiries.

    Every category of the product table has a row in every week.
    """
    weeks_back = _check_weeks(weeks_back)
    lots = normalize_products(products)
    on_hand = _alive_weeks(lots, as_of, weeks_back).groupBy("week_number", "category").agg(
        F.count(F.lit(1)).alias("lots_on_hand"))
    expired = _expired_rows(products, as_of, weeks_back).groupBy("week_number", "category").agg(
        F.count(F.lit(1)).alias("expired_lots"),
        F.sum(F.col("inventory_quantity") * F.col("cost_price")).cast("decimal(38,2)").alias("expired_cost"))
    rows = products.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(1), F.lit(weeks_back))).alias("week_number"))
    rows = rows.join(on_hand, ["week_number", "category"], "left").join(expired, ["week_number", "category"], "left")
    rows = rows.withColumns({
        "lots_on_hand": F.coalesce("lots_on_hand", F.lit(0).cast("bigint")),
        "expired_lots": F.coalesce("expired_lots", F.lit(0).cast("bigint")),
        "expired_cost": F.coalesce("expired_cost", F.lit(0).cast("decimal(38,2)")),
    })
    week_total = F.sum("expired_lots").over(Window.partitionBy("week_number"))
    return rows.select(
        "week_number", F.date_sub(_week1_start(as_of), (F.col("week_number") - 1) * 7).alias("week_start"), "category",
        "expired_lots", "lots_on_hand", "expired_cost",
        (F.lit(100.0) * safe_div(F.col("expired_lots"), F.col("lots_on_hand"))).alias("waste_rate_pct"),
        (F.lit(100.0) * div_or_zero(F.col("expired_lots"), week_total)).alias("share_pct"))


def waste_forecast(frame: DataFrame, as_of, weeks: int = 8) -> DataFrame:
    """Per coming week and category, the stock that will be left at expiry at today's sales pace, and its cost.

    Takes the scored product frame; lots that expire on ``as_of`` are no longer live.
    """
    week = F.floor(F.datediff(F.col("expiry_date"), _week1_start(as_of)) / F.lit(7)).cast("int") + 1
    unsold = F.greatest(F.lit(0.0), F.col("inv") - F.col("velocity") * F.col("d"))
    lots = live(frame).select(week.alias("week_number"), "category", "inv", "cost_price", unsold.alias("unsold"))
    return lots.where(F.col("week_number") <= weeks).groupBy("week_number", "category").agg(
        F.count(F.lit(1)).alias("lots"),
        F.sum(F.col("inv").cast("bigint")).alias("stock_units"),
        F.sum("unsold").alias("expected_unsold"),
        F.sum(F.col("unsold") * F.col("cost_price").cast("double")).alias("expected_loss"),
    ).select("week_number", F.date_add(_week1_start(as_of), (F.col("week_number") - 1) * 7).alias("week_start"),
             "category", "lots", "stock_units", "expected_unsold", "expected_loss")


def _band(rate: F.Column) -> F.Column:
    return F.when(rate.isNull(), F.lit(None).cast("string")).when(rate < 5, "low").when(rate <= 10, "medium").otherwise("high")


def waste_rate(products: DataFrame, purchases: DataFrame, as_of, weeks_back: int = 6) -> DataFrame:
    """Weekly and overall waste rate: expired lots against stock on hand, with a band."""
    inv = weekly_inventory(products, purchases, as_of, weeks_back).select(
        "week_number", "stock_units", "stock_cost")
    exp = weekly_expired(products, as_of, weeks_back).select("week_number", "expired_count", "cost_value")
    weeks = inv.join(exp, "week_number")
    weekly = weeks.select(
        "week_number",
        (F.lit(100.0) * safe_div(F.col("expired_count"), F.col("stock_units"))).alias("waste_rate_pct"),
        (F.lit(100.0) * safe_div(F.col("cost_value"), F.col("stock_cost"))).alias("value_rate_pct"),
        safe_div(F.col("cost_value"), F.col("expired_count")).alias("value_per_expired"),
    )
    totals = weeks.agg(
        F.sum("expired_count").alias("expired"),
        F.avg(F.col("stock_units").cast("double")).alias("mean_units"),
        F.sum("cost_value").alias("cost_value"),
        F.avg(F.col("stock_cost").cast("double")).alias("mean_cost"),
    )
    overall = totals.select(
        F.lit(None).cast("int").alias("week_number"),
        (F.lit(100.0) * safe_div(F.col("expired"), F.col("mean_units"))).alias("waste_rate_pct"),
        (F.lit(100.0) * safe_div(F.col("cost_value"), F.col("mean_cost"))).alias("value_rate_pct"),
        safe_div(F.col("cost_value"), F.col("expired")).alias("value_per_expired"),
    )
    out = weekly.unionByName(overall)
    return out.withColumn("band", _band(F.col("waste_rate_pct")))


def waste_trend(products: DataFrame, as_of, span: int = 4, band: float = 10.0) -> DataFrame:
    """Recent ``span`` weeks of expiries against the ``span`` before: rising, falling or stable."""
    weekly = weekly_expired(products, as_of, 2 * span)
    agg = weekly.agg(
        F.sum(F.when(F.col("week_number") <= span, F.col("expired_count")).otherwise(0)).cast("bigint").alias("recent"),
        F.sum(F.when(F.col("week_number") > span, F.col("expired_count")).otherwise(0)).cast("bigint").alias("previous"),
    )
    change = F.lit(100.0) * safe_div(F.col("recent") - F.col("previous"), F.col("previous"))
    trend = (
        F.when(F.col("previous") == 0, F.when(F.col("recent") > 0, "increasing").otherwise("stable"))
        .when(F.col("change_pct") < -band, "decreasing")
        .when(F.col("change_pct") > band, "increasing")
        .otherwise("stable")
    )
    return agg.withColumn("change_pct", change).withColumn("trend", trend)


def stock_cover(products: DataFrame, purchases: DataFrame, as_of, weeks_back: int = 6) -> DataFrame:
    """Weeks of cover, annual turnover and mean unit cost of current stock."""
    weekly = weekly_inventory(products, purchases, as_of, weeks_back)
    mean = weekly.agg((F.sum(F.col("units_sold").cast("double")) / F.lit(float(weeks_back))).alias("mean_weekly_units"))
    cur = current_inventory(products, as_of)
    row = mean.crossJoin(cur)
    return row.select(
        "mean_weekly_units",
        safe_div(F.col("units"), F.col("mean_weekly_units")).alias("weeks_of_cover"),
        safe_div(F.lit(52.0) * F.col("mean_weekly_units"), F.col("units")).alias("annual_turnover"),
        safe_div(F.col("cost"), F.col("units")).alias("mean_unit_cost"),
    )


# ---- snapshot reports over the product frame -------------------------------------------------

def _with_status(frame: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("d") < 0, "expired")
        .when(F.col("calculated_dead_stock_risk") == 1, "at_risk")
        .otherwise("alive")
    )
    return frame.withColumns({
        "status": status,
        "lot_cost": F.col("inventory_quantity") * F.col("cost_price"),
    })


_STATUSES = ["alive", "at_risk", "expired", "total", "expiring_7"]


def inventory_summary(frame: DataFrame) -> DataFrame:
    """Stock split into alive, at-risk and expired lots, with totals and the week ahead.

    One pass of conditional aggregates, unpivoted into five rows.
    """
    f = _with_status(frame)
    conds = {
        "alive": F.col("status") == "alive",
        "at_risk": F.col("status") == "at_risk",
        "expired": F.col("status") == "expired",
        "total": F.lit(True),
        "expiring_7": (F.col("d") >= 0) & (F.col("d") <= 7),
    }
    aggs = []
    for name, cond in conds.items():
        aggs += [
            F.count_if(cond).alias(f"{name}_products"),
            F.sum(F.when(cond, F.col("inventory_quantity").cast("bigint")).otherwise(0)).alias(f"{name}_units"),
            F.sum(F.when(cond, F.col("lot_cost"))).cast("decimal(38,2)").alias(f"{name}_cost"),
        ]
    wide = f.agg(*aggs)
    zero = F.lit(0).cast("decimal(38,2)")
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("status"),
            F.col(f"{name}_products").cast("bigint").alias("products"),
            F.col(f"{name}_units").cast("bigint").alias("units"),
            F.coalesce(F.col(f"{name}_cost"), zero).alias("cost"),
        ) for name in _STATUSES
    ])
    long = wide.select(F.coalesce(F.col("total_cost"), zero).alias("_total"), F.explode(rows).alias("r"))
    return long.select(
        "r.status", "r.products", "r.units", "r.cost",
        F.coalesce(F.round(F.lit(100) * F.col("r.cost") / F.when(F.col("_total") != 0, F.col("_total")), 2),
                   F.lit(0)).cast("double").alias("cost_pct"),
    )


def inventory_summary_by_category(frame: DataFrame) -> DataFrame:
    """Per category counts and cost of alive, at-risk and expired stock, costliest first."""
    f = _with_status(frame)
    zero = F.lit(0).cast("decimal(38,2)")
    aggs = []
    for name in ["alive", "at_risk", "expired"]:
        cond = F.col("status") == name
        aggs += [
            F.count_if(cond).alias(f"{name}_products"),
            F.coalesce(F.sum(F.when(cond, F.col("lot_cost"))).cast("decimal(38,2)"), zero).alias(f"{name}_cost"),
        ]
    aggs += [
        F.count(F.lit(1)).alias("total_products"),
        F.coalesce(F.sum("lot_cost").cast("decimal(38,2)"), zero).alias("total_cost"),
    ]
    return f.groupBy("category").agg(*aggs).orderBy(F.col("total_cost").desc(), F.col("category"))


def expired_products(frame: DataFrame, basis: str = "cost") -> DataFrame:
    """Expired stock (d < 0) per category with units, value and share of value, plus totals."""
    if basis not in ("cost", "mrp"):
        raise ValueError("basis must be 'cost' or 'mrp'")
    price = F.col("cost_price") if basis == "cost" else F.col("price_mrp")
    rows = frame.where(F.col("d") < 0)
    per_cat = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum(F.col("inventory_quantity").cast("bigint")).alias("units"),
        F.sum(F.col("inventory_quantity") * price).cast("decimal(38,2)").alias("value"),
    )
    totals = rows.agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum(F.col("inventory_quantity").cast("bigint")), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.col("inventory_quantity") * price).cast("decimal(38,2)"),
                   F.lit(0).cast("decimal(38,2)")).alias("value"),
    ).select(F.lit(None).cast("string").alias("category"), "products", "units", "value")
    both = per_cat.unionByName(totals)
    grand = totals.select(F.col("value").alias("_grand"))
    out = both.crossJoin(grand)
    share = F.coalesce(F.lit(100.0) * F.try_divide(F.col("value").cast("double"), F.col("_grand").cast("double")), F.lit(0.0))
    return out.select("category", F.col("products").cast("bigint").alias("products"),
                      F.col("units").cast("bigint").alias("units"), "value", share.alias("value_share_pct"))


def category_performance(frame: DataFrame) -> DataFrame:
    """Per category: stock, investment, revenue, risk and expiry counts, and mean figures."""
    turnover = div_or_zero(F.col("units_sold"), F.col("initial_inventory_quantity"))
    return frame.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum(F.col("inventory_quantity").cast("bigint")).alias("stock"),
        F.sum("total_cost").cast("decimal(38,2)").alias("inventory_value"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count_if(F.col("calculated_dead_stock_risk") == 1).alias("at_risk"),
        F.count_if(F.col("d") < 0).alias("expired"),
        F.avg(turnover).alias("mean_turnover"),
        F.avg(F.col("d").cast("double")).alias("mean_days_until_expiry"),
        F.avg("disc").alias("mean_discount"),
        F.avg("engagement_rate").alias("mean_engagement"),
    )


def inventory_overview(frame: DataFrame) -> DataFrame:
    """Store totals from category performance: margin, mean turnover, profit estimate."""
    cats = category_performance(frame).select(
        "category", "products", "stock",
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("inventory_value").cast("double"), F.lit(0.0)).alias("inventory_value"),
        "mean_turnover",
    ).withColumn("profit", F.col("revenue") - F.col("inventory_value") * F.col("mean_turnover"))
    overall = cats.agg(
        F.sum("products").cast("bigint").alias("products"),
        F.sum("stock").cast("bigint").alias("stock"),
        F.sum("revenue").alias("revenue"),
        F.sum("inventory_value").alias("inventory_value"),
        F.avg("mean_turnover").alias("mean_turnover"),
        F.sum("profit").alias("profit"),
    ).select(F.lit(None).cast("string").alias("category"), "*")
    rows = cats.unionByName(overall)
    margin = F.when(F.col("revenue") == 0, 0.0).otherwise(
        F.lit(100.0) * (F.col("revenue") - F.col("inventory_value")) / F.col("revenue"))
    return rows.select(
        "category", F.col("products").cast("bigint").alias("products"), F.col("stock").cast("bigint").alias("stock"),
        "revenue", "inventory_value", margin.alias("margin_pct"), "mean_turnover", "profit",
    )


def top_profitable(frame: DataFrame, k: int = 10) -> DataFrame:
    """The k lots with the highest profit from sales, among lots with revenue."""
    profit = (F.col("revenue") - F.col("cost_price") * F.col("units_sold")).cast("decimal(38,2)")
    rows = frame.where(F.col("revenue") > 0).select(
        "product_id", "category", F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("units_sold").cast("bigint").alias("units_sold"), profit.alias("profit"),
    )
    order = [F.col("profit").desc(), F.col("product_id")]
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def underperformers(frame: DataFrame, k: int = 10) -> DataFrame:
    """The k slowest-turning lots with revenue and more than 50 units left."""
    turnover = div_or_zero(F.col("units_sold"), F.col("initial_inventory_quantity"))
    rows = frame.where(F.col("revenue") > 0).select(
        "product_id", "category", turnover.alias("turnover_rate"),
        F.col("inventory_quantity").cast("int").alias("inventory_quantity"),
    ).where((F.col("turnover_rate") < 0.1) & (F.col("inventory_quantity") > 50))
    order = [F.col("turnover_rate"), F.col("product_id")]
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def product_profitability(products: DataFrame, as_of) -> DataFrame:
    """Per lot that sold from stock: units, cost of goods, gross profit and margin from stored figures."""
    p = normalize_products(products, with_total_cost=True).where(
        F.col("initial_inventory_quantity") > F.col("inventory_quantity"))
    units = (F.col("initial_inventory_quantity") - F.col("inventory_quantity"))
    cogs = (units.cast("decimal(10,0)") * F.col("cost_price")).cast("decimal(21,2)")
    rows = p.select(
        "product_id", "category", units.cast("int").alias("units_sold"),
        F.col("total_cost").cast("decimal(12,2)").alias("initial_investment"),
        "revenue_generated", cogs.alias("cogs"),
        days_until(F.col("expiry_date"), as_of).alias("days_until_expiry"),
    ).withColumn("gross_profit", (F.col("revenue_generated") - F.col("cogs")).cast("decimal(22,2)"))
    margin = F.when(F.col("revenue_generated") == 0, F.lit(0.0)).otherwise(
        F.round(F.lit(100) * F.col("gross_profit") / F.col("revenue_generated"), 2).cast("double"))
    return rows.select(
        "product_id", "category", "units_sold", "initial_investment", "revenue_generated", "cogs",
        "gross_profit", margin.alias("profit_margin"), "days_until_expiry",
    ).orderBy(F.col("revenue_generated").desc(), F.col("product_id"))


def profitability_summary(products: DataFrame, as_of, category: str | None = None,
                          min_margin: float | None = None) -> DataFrame:
    """One-row totals over product profitability, optionally filtered; zeros when empty."""
    rows = product_profitability(products, as_of)
    if category is not None:
        rows = rows.where(F.col("category") == category)
    if min_margin is not None:
        rows = rows.where(F.col("profit_margin") >= float(min_margin))
    zero = F.lit(0).cast("decimal(38,2)")
    agg = rows.agg(
        F.sum("initial_investment").cast("decimal(38,2)").alias("total_investment"),
        F.sum("revenue_generated").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("gross_profit").cast("decimal(38,2)").alias("total_profit"),
        F.sum(F.col("units_sold").cast("bigint")).alias("total_units"),
        F.avg("profit_margin").alias("mean_margin"),
        F.count(F.lit(1)).alias("products"),
    )
    return agg.select(
        F.coalesce("total_investment", zero).alias("total_investment"),
        F.coalesce("total_revenue", zero).alias("total_revenue"),
        F.coalesce("total_profit", zero).alias("total_profit"),
        F.coalesce("total_units", F.lit(0)).cast("bigint").alias("total_units"),
        F.coalesce("mean_margin", F.lit(0.0)).alias("mean_margin"),
        F.col("products").cast("bigint").alias("products"),
    )


def revenue_leaders(products: DataFrame, purchases: DataFrame, k: int = 20) -> DataFrame:
    """Top lots by stored revenue with their sale counts and units, and store totals.

    The top k is taken first; only sales of those k lots are aggregated
    (a semi join against a k-row table).
    """
    p = products.select("product_id", F.coalesce("revenue_generated", F.lit(0).cast("decimal(12,2)"))
                        .cast("decimal(12,2)").alias("revenue_generated"))
    order = [F.col("revenue_generated").desc(), F.col("product_id")]
    top = p.orderBy(*order).limit(k)
    top = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")
    s = sales(purchases, "product_id", "quantity").join(F.broadcast(top.select("product_id")), "product_id", "left_semi")
    per = s.groupBy("product_id").agg(F.count(F.lit(1)).alias("sale_count"),
                                      F.sum(F.col("quantity").cast("bigint")).alias("units"))
    totals = p.agg(
        F.count_if(F.col("revenue_generated") > 0).alias("products_with_revenue"),
        F.coalesce(F.sum("revenue_generated"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
    )
    out = top.join(per, "product_id", "left").crossJoin(totals)
    return out.select(
        "rank", "product_id", "revenue_generated",
        F.coalesce("sale_count", F.lit(0)).cast("bigint").alias("sale_count"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.col("products_with_revenue").cast("bigint").alias("products_with_revenue"), "total_revenue",
    ).orderBy("rank")
