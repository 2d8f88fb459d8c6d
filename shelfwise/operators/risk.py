"""Dead-stock risk: flags, scores, reports and watch lists over the product frame.

All functions take the scored product frame of
:func:`shelfwise.operators.features.scored_products` and only add
projections, filters, small aggregates or a bounded top-k on top of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import NEVER_SOLD_DAYS
from shelfwise.functions.exprs import clamp, div_or_zero, safe_div
from shelfwise.operators.features import live


def enriched_products(frame: DataFrame) -> DataFrame:
    """Lots with sales metrics, turnover, the rule flag and the tiered risk score."""
    turnover = div_or_zero(F.col("units_sold"), F.col("initial_inventory_quantity"))
    return frame.select(
        "product_id", "category",
        F.col("d").alias("days_until_expiry"),
        F.col("units_sold").cast("bigint").alias("units_sold"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        "avg_discount", "engagement_rate", "velocity",
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        turnover.alias("turnover_rate"),
        F.col("calculated_dead_stock_risk").cast("int").alias("calculated_dead_stock_risk"),
        F.col("tiered_risk").alias("risk_score"),
    )


def live_products(frame: DataFrame) -> DataFrame:
    """Unexpired lots with threshold and dynamic flag: input of pricing and matching."""
    return live(frame).select(
        "product_id", "category",
        F.col("d").alias("days_until_expiry"),
        "velocity",
        F.coalesce(F.col("days_since_last_sale"), F.lit(NEVER_SOLD_DAYS)).alias("days_since_last_sale"),
        F.coalesce(F.col("transaction_count"), F.lit(0)).cast("bigint").alias("transaction_count"),
        F.col("disc").alias("current_discount_percent"),
        F.col("inv").cast("int").alias("inventory_quantity"),
        "threshold",
        F.col("is_dead_stock_risk").cast("int").alias("is_dead_stock_risk"),
    )


def product_thresholds(frame: DataFrame) -> DataFrame:
    """Per-lot dynamic threshold with its four factors."""
    return frame.select(
        "product_id", "category",
        F.col("base_threshold").cast("int").alias("base_threshold"),
        "velocity_multiplier", "price_multiplier", "discount_multiplier", "seasonal_multiplier",
        "threshold",
    )


def dynamic_dead_stock_flags(frame: DataFrame) -> DataFrame:
    return frame.select(
        "product_id", F.col("d").alias("days_until_expiry"), "threshold", "velocity",
        "projected_sales", F.col("is_dead_stock_risk").cast("int").alias("is_dead_stock_risk"),
    )


def static_dead_stock_flags(frame: DataFrame) -> DataFrame:
    return frame.select(
        "product_id", F.col("d").alias("days_until_expiry"), "velocity",
        F.col("static_flag").cast("int").alias("is_dead_stock_risk"),
    )


def weighted_risk_scores(frame: DataFrame) -> DataFrame:
    return live(frame).select("product_id", "threshold", F.col("weighted_risk").alias("risk_score"))


def rule_dead_stock_flags(frame: DataFrame) -> DataFrame:
    return frame.select(
        "product_id", F.col("calculated_dead_stock_risk").cast("int").alias("calculated_dead_stock_risk"),
        F.col("rule_reason").alias("reason"),
    )


def tiered_risk_scores(frame: DataFrame) -> DataFrame:
    return frame.select("product_id", F.col("d").alias("days_until_expiry"), F.col("tiered_risk").alias("risk_score"))


def at_risk_products(frame: DataFrame, category: str | None = None,
                     threshold: int | None = None) -> DataFrame:
    """Flagged live lots with score clamp((T - d)/T, 0, 1), soonest expiry first."""
    rows = live(frame).where(F.col("is_dead_stock_risk") == 1)
    if category is not None:
        rows = rows.where(F.col("category") == category)
    t = F.lit(int(threshold)) if threshold is not None else F.col("threshold")
    score = F.when(t == 0, 0.0).otherwise(clamp(safe_div(t - F.col("d"), t), 0.0, 1.0))
    return rows.select(
        "product_id", "category", F.col("d").alias("days_until_expiry"),
        t.cast("int").alias("threshold"), score.alias("risk_score"),
        F.col("inv").cast("int").alias("inventory_quantity"),
        F.col("disc").alias("current_discount_percent"),
    ).orderBy("days_until_expiry", "product_id")


def _report_rows(frame: DataFrame) -> DataFrame:
    d = F.col("d")
    level = F.when(d <= 3, "CRITICAL").when(d <= 7, "HIGH").when(d <= 14, "MEDIUM").otherwise("LOW")
    floor = F.when(d <= 3, 50.0).when(d <= 7, 30.0).when(d <= 14, 20.0)
    recommended = F.when(floor.isNull(), F.col("disc")).otherwise(F.greatest(F.col("disc"), floor))
    loss = (F.col("inv").cast("decimal(10,0)") * F.col("price_mrp")).cast("decimal(21,2)")
    return live(frame).withColumns({
        "risk_level": level,
        "report_discount": recommended,
        "potential_loss": loss,
    })


def dead_stock_report(frame: DataFrame) -> DataFrame:
    """All live lots with a days-based level, discount floor and potential loss."""
    return _report_rows(frame).select(
        "product_id", "category", F.col("d").alias("days_until_expiry"), "risk_level",
        F.col("report_discount").alias("recommended_discount"), "potential_loss",
        F.col("tiered_risk").alias("risk_score"),
        F.col("calculated_dead_stock_risk").cast("int").alias("calculated_dead_stock_risk"),
    ).orderBy(F.col("risk_score").desc(), F.col("days_until_expiry"), F.col("product_id"))


LEVELS = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


def risk_by_level(frame: DataFrame, min_level: str = "HIGH", category: str | None = None) -> DataFrame:
    """The report relabelled by score (0.75, 0.5, 0.25 cut-offs) and kept from min_level up."""
    if min_level not in LEVELS:
        raise ValueError(f"min_level must be one of {LEVELS}")
    s = F.col("tiered_risk")
    level = F.when(s >= 0.75, "CRITICAL").when(s >= 0.5, "HIGH").when(s >= 0.25, "MEDIUM").otherwise("LOW")
    rows = _report_rows(frame).withColumn("score_level", level)
    rows = rows.where(F.col("score_level").isin(*LEVELS[LEVELS.index(min_level):]))
    if category is not None:
        rows = rows.where(F.col("category") == category)
    return rows.select(
        "product_id", "category", F.col("d").alias("days_until_expiry"),
        F.col("tiered_risk").alias("risk_score"), "score_level", "threshold", "potential_loss",
    )


def expiry_watchlist(frame: DataFrame, days: int = 30) -> DataFrame:
    """Lots flagged by the static rule or expiring within ``days``, expired included."""
    return frame.where((F.col("static_flag") == 1) | (F.col("d") <= days)).select(
        "product_id", "category", F.col("d").alias("days_until_expiry"),
        F.col("static_flag").cast("int").alias("is_dead_stock_risk"),
    ).orderBy("days_until_expiry", "product_id")


def top_at_risk(frame: DataFrame, k: int = 10) -> DataFrame:
    """The k flagged live lots nearest expiry and the k highest weighted scores.

    Each list is a global top-k, planned as TakeOrderedAndProject: every
    partition keeps its own k best and only those reach one task.
    """
    rows = live(frame).select("product_id", "d", "weighted_risk", "is_dead_stock_risk")
    nearest = (
        rows.where(F.col("is_dead_stock_risk") == 1)
        .orderBy("d", "product_id").limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy("d", "product_id")))
        .withColumn("list_name", F.lit("nearest_expiry"))
    )
    key = F.round("weighted_risk", 9)
    highest = (
        rows.orderBy(key.desc(), F.col("product_id")).limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(F.round("weighted_risk", 9).desc(), F.col("product_id"))))
        .withColumn("list_name", F.lit("highest_score"))
    )
    cols = [F.col("list_name"), F.col("rank").cast("int").alias("rank"), F.col("product_id"),
            F.col("d").alias("days_until_expiry"), F.col("weighted_risk").alias("risk_score")]
    return nearest.select(cols).unionByName(highest.select(cols))


def risk_by_category(frame: DataFrame) -> DataFrame:
    """Flagged share of live lots per category, plus an overall row (category null)."""
    agg = live(frame).rollup("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum(F.when(F.col("is_dead_stock_risk") == 1, 1).otherwise(0)).cast("bigint").alias("flagged"),
    )
    return agg.select(
        "category", "products", "flagged",
        (F.lit(100.0) * safe_div(F.col("flagged"), F.col("products"))).alias("flagged_pct"),
    )


def risk_kpis(frame: DataFrame) -> DataFrame:
    """One-row summary of waste-risk indicators over live stock."""
    flagged = F.col("is_dead_stock_risk") == 1
    agg = live(frame).agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(F.col("d") <= 7).alias("expiring_7"),
        F.count_if(F.col("d") <= 30).alias("expiring_30"),
        F.avg("weighted_risk").alias("mean_risk"),
        F.count_if(F.col("weighted_risk") > 0.7).alias("high_risk"),
        F.avg(F.when(flagged, F.col("d"))).alias("mean_days_flagged"),
    )
    return agg.select(
        "products", "flagged",
        (F.lit(100.0) * div_or_zero(F.col("flagged"), F.col("products"))).alias("flagged_pct"),
        "expiring_7", "expiring_30", "mean_risk", "high_risk",
        F.col("mean_days_flagged").cast("double").alias("mean_days_flagged"),
    )
