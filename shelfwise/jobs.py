"""Jobs over a folder of store tables.

Each job takes a Spark session and the folder holding the Parquet tables
(``shoppers``, ``products``, ``purchases``, ``order_requests``, ``feedback``,
``seen_offers``), reads what it needs and returns the result DataFrame
without collecting it.  Parameters default to the documented values and the
snapshot date of the tables.

Jobs that change a table never touch the folder they read.  They write new
versions below ``out_dir``, or below a new folder in the work folder, and
return the rows written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.config import DEFAULT_AS_OF
from pyspark.sql import functions as F

from shelfwise.operators import catalogue, collaborative, content, erasure, features, history, hybrid, ingest, ledger, matching, pricing, recommend, reports, risk, validation
from shelfwise.plans.snapshots import last_version, update_snapshot, versions, write_snapshot
from shelfwise.session import new_run_dir
from shelfwise.sources.exchange import export_table, load_table
from shelfwise.sources.tables import read_table, table_path


def _scored(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, **flag_limits) -> DataFrame:
    """The scored product frame, one row per lot, worked out when it is read."""
    products = read_table(spark, tables_dir, "products")
    purchases = read_table(spark, tables_dir, "purchases")
    return features.scored_products(products, purchases, as_of, **flag_limits)


def _scored_once(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The scored product frame of this run, written for jobs that read it several times."""
    return _saved(_scored(spark, tables_dir, as_of), new_run_dir(spark, "scored-products"))


def _date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day)[:10])


def _saved(df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as a new version of a table and read that version."""
    return df.sparkSession.read.schema(df.schema).parquet(write_snapshot(df, table_dir))


# ---- product features --------------------------------------------------------------------------

def product_shelf_life(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return features.product_shelf_life(read_table(spark, tables_dir, "products"), as_of)


def product_sales_metrics(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return features.product_sales_metrics(read_table(spark, tables_dir, "purchases"), as_of)


def enriched_products(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return risk.enriched_products(_scored(spark, tables_dir, as_of))


def live_products(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return risk.live_products(_scored(spark, tables_dir, as_of))


def category_thresholds(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    products = read_table(spark, tables_dir, "products")
    purchases = read_table(spark, tables_dir, "purchases")
    return features.category_thresholds(products, purchases, as_of)


def product_thresholds(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return risk.product_thresholds(_scored(spark, tables_dir, as_of))


# ---- risk ------------------------------------------------------------------------------------------

def dynamic_dead_stock_flags(spark, tables_dir, as_of=DEFAULT_AS_OF, min_units=80, stock_share=0.5):
    return risk.dynamic_dead_stock_flags(_scored(spark, tables_dir, as_of, min_units=min_units, stock_share=stock_share))


def static_dead_stock_flags(spark, tables_dir, as_of=DEFAULT_AS_OF, horizon=30, min_units=80):
    return risk.static_dead_stock_flags(_scored(spark, tables_dir, as_of, horizon=horizon, min_units=min_units))


def weighted_risk_scores(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return risk.weighted_risk_scores(_scored(spark, tables_dir, as_of))


def rule_dead_stock_flags(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return risk.rule_dead_stock_flags(_scored(spark, tables_dir, as_of))


def tiered_risk_scores(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return risk.tiered_risk_scores(_scored(spark, tables_dir, as_of))


def at_risk_products(spark, tables_dir, as_of=DEFAULT_AS_OF, category=None, threshold=None):
    return risk.at_risk_products(_scored(spark, tables_dir, as_of), category, threshold)


def dead_stock_report(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return risk.dead_stock_report(_scored(spark, tables_dir, as_of))


def risk_by_level(spark, tables_dir, as_of=DEFAULT_AS_OF, min_level="HIGH", category=None):
    return risk.risk_by_level(_scored(spark, tables_dir, as_of), min_level, category)


def expiry_watchlist(spark, tables_dir, as_of=DEFAULT_AS_OF, days=30):
    return risk.expiry_watchlist(_scored(spark, tables_dir, as_of), days)


def top_at_risk(spark, tables_dir, as_of=DEFAULT_AS_OF, k=10):
    return risk.top_at_risk(_scored(spark, tables_dir, as_of), k)


def risk_by_category(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return risk.risk_by_category(_scored(spark, tables_dir, as_of))


def risk_kpis(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return risk.risk_kpis(_scored(spark, tables_dir, as_of))


# ---- pricing ---------------------------------------------------------------------------------------

def urgency_scores(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return pricing.urgency_scores(_scored(spark, tables_dir, as_of))


def discount_recommendations(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return pricing.discount_recommendations(_scored(spark, tables_dir, as_of))


def price_quotes(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return pricing.price_quotes(_scored(spark, tables_dir, as_of))


def pricing_recommendations(spark, tables_dir, as_of=DEFAULT_AS_OF, min_urgency=0.3, limit=20):
    return pricing.pricing_recommendations(_scored(spark, tables_dir, as_of), min_urgency, limit)


def apply_markdowns(spark, tables_dir, as_of=DEFAULT_AS_OF, cap=50.0, step=2.5, out_dir=None):
    """Deeper discounts near expiry; writes them as ``markdowns`` and the product table that has them."""
    out = out_dir or new_run_dir(spark, "markdowns")
    changes = _saved(pricing.markdowns(_scored(spark, tables_dir, as_of), cap, step), f"{out}/markdowns")
    write_snapshot(pricing.marked_down_snapshot(read_table(spark, tables_dir, "products"), changes), f"{out}/products")
    return changes


def expiry_curve_discounts(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return pricing.expiry_curve_discounts(
        read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "seen_offers"), as_of
    )


def urgent_actions(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return pricing.urgent_actions(_scored(spark, tables_dir, as_of))


def category_urgency(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return pricing.category_urgency(_scored(spark, tables_dir, as_of))


# ---- ingest -----------------------------------------------------------------------------------------

def normalize_shoppers(spark, tables_dir, out_dir=None):
    out = out_dir or new_run_dir(spark, "ingest")
    return _saved(ingest.normalize_shoppers(read_table(spark, tables_dir, "shoppers")), f"{out}/shoppers")


def normalize_products(spark, tables_dir, out_dir=None):
    out = out_dir or new_run_dir(spark, "ingest")
    return _saved(ingest.normalize_products(read_table(spark, tables_dir, "products")), f"{out}/products")


def clean_purchases(spark, tables_dir, out_dir=None):
    """Clean sales; writes them as ``purchases_clean`` and the others, with the rule they break, beside them."""
    paths = ingest.write_clean_purchases(
        read_table(spark, tables_dir, "purchases"), read_table(spark, tables_dir, "products"),
        read_table(spark, tables_dir, "shoppers"), out_dir or new_run_dir(spark, "ingest"))
    return spark.read.parquet(paths["clean"])


def prune_expired(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir=None):
    """Sales of lots that have not expired; writes the pruned products and purchases."""
    out = out_dir or new_run_dir(spark, "pruned")
    kept, kept_sales = ingest.prune_expired(
        read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "purchases"), as_of)
    write_snapshot(kept, f"{out}/products")
    return _saved(kept_sales, f"{out}/purchases").select("transaction_id", "user_id", "product_id", "purchase_date", "quantity",
                             "total_price_paid")


def backfill_revenue(spark, tables_dir, out_dir=None):
    """Revenue and stock of each lot from its sales; writes the product table that has them."""
    out = out_dir or new_run_dir(spark, "backfill")
    write_snapshot(ingest.backfilled_snapshot(*_pp(spark, tables_dir)), f"{out}/products")
    return ingest.backfill_revenue(*_pp(spark, tables_dir))


def merge_seen_offers(spark, tables_dir, out_dir=None):
    """The history of offer sightings after merging this batch into the last version below ``out_dir``."""
    table, batch = f"{out_dir or new_run_dir(spark, 'seen-offers')}/seen_offers", read_table(spark, tables_dir, "seen_offers")
    return spark.read.parquet(update_snapshot(spark, table, lambda done: ingest.merge_seen_offers(
        batch, spark.read.parquet(done[-1]) if done else None)))


def feedback_to_purchases(spark, tables_dir, out_dir=None):
    """Feedback as history rows; those whose event is not in the history below ``out_dir`` yet are appended to it."""
    history = f"{out_dir or new_run_dir(spark, 'interactions')}/interactions"
    rows = ingest.feedback_to_purchases(read_table(spark, tables_dir, "feedback"))
    update_snapshot(spark, history, lambda done: rows.join(
        spark.read.parquet(*done).select("event_id"), "event_id", "left_anti") if done else rows)
    return rows


def erase_shoppers(spark, tables_dir, as_of=DEFAULT_AS_OF, days=90, user_ids=None, out_dir=None):
    """Rows removed per erased shopper; writes the five tables that hold shoppers without them."""
    out = out_dir or new_run_dir(spark, "erasure")
    tables = {name: read_table(spark, tables_dir, name)
              for name in ("shoppers", "purchases", "order_requests", "feedback", "seen_offers")}
    erased = _saved(erasure.shoppers_to_erase(tables["shoppers"], tables["purchases"], as_of, days, user_ids),
                    new_run_dir(spark, "erased-shoppers"))
    for name, table in tables.items():
        write_snapshot(erasure.without_shoppers(table, erased), f"{out}/{name}")
    del tables["shoppers"]
    return erasure.erased_rows(erased, tables)


def exchange_files(spark, tables_dir, out_dir=None):
    """Export products, shoppers and purchases as CSV and JSON files; returns the products loaded back from both."""
    out = out_dir or new_run_dir(spark, "exchange")
    columns = ["product_id", "name", "category", "diet_type", "allergens", "expiry_date", "price_mrp", "cost_price",
               "inventory_quantity", "updated_at"]
    loaded = []
    for fmt in ("csv", "json"):
        for name in ("products", "shoppers", "purchases"):
            export_table(read_table(spark, tables_dir, name), f"{out}/{fmt}/{name}", fmt)
        loaded.append(load_table(spark, f"{out}/{fmt}/products", fmt, "products", columns).select(
            F.lit(fmt).alias("format"), *columns))
    return loaded[0].unionByName(loaded[1])


# ---- reports ----------------------------------------------------------------------------------------

def _pp(spark, tables_dir):
    return read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "purchases")


def weekly_inventory(spark, tables_dir, as_of=DEFAULT_AS_OF, weeks_back=6):
    return reports.weekly_inventory(*_pp(spark, tables_dir), as_of, weeks_back)


def weekly_inventory_summary(spark, tables_dir, as_of=DEFAULT_AS_OF, weeks_back=6, metric="qty"):
    return reports.weekly_inventory_summary(*_pp(spark, tables_dir), as_of, weeks_back, metric)


def current_inventory(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return reports.current_inventory(read_table(spark, tables_dir, "products"), as_of)


def weekly_expired(spark, tables_dir, as_of=DEFAULT_AS_OF, weeks_back=6):
    return reports.weekly_expired(read_table(spark, tables_dir, "products"), as_of, weeks_back)


def weekly_expired_summary(spark, tables_dir, as_of=DEFAULT_AS_OF, weeks_back=6, metric="qty"):
    return reports.weekly_expired_summary(read_table(spark, tables_dir, "products"), as_of, weeks_back, metric)


def waste_rate(spark, tables_dir, as_of=DEFAULT_AS_OF, weeks_back=6):
    return reports.waste_rate(*_pp(spark, tables_dir), as_of, weeks_back)


def weekly_waste_by_category(spark, tables_dir, as_of=DEFAULT_AS_OF, weeks_back=6):
    return reports.weekly_waste_by_category(read_table(spark, tables_dir, "products"), as_of, weeks_back)


def waste_forecast(spark, tables_dir, as_of=DEFAULT_AS_OF, weeks=8):
    return reports.waste_forecast(_scored(spark, tables_dir, as_of), as_of, weeks)


def waste_trend(spark, tables_dir, as_of=DEFAULT_AS_OF, span=4, band=10.0):
    return reports.waste_trend(read_table(spark, tables_dir, "products"), as_of, span, band)


def stock_cover(spark, tables_dir, as_of=DEFAULT_AS_OF, weeks_back=6):
    return reports.stock_cover(*_pp(spark, tables_dir), as_of, weeks_back)


def inventory_summary(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return reports.inventory_summary(_scored(spark, tables_dir, as_of))


def inventory_summary_by_category(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return reports.inventory_summary_by_category(_scored(spark, tables_dir, as_of))


def expired_products(spark, tables_dir, as_of=DEFAULT_AS_OF, basis="cost"):
    return reports.expired_products(_scored(spark, tables_dir, as_of), basis)


def category_performance(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return reports.category_performance(_scored(spark, tables_dir, as_of))


def inventory_overview(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return reports.inventory_overview(_scored(spark, tables_dir, as_of))


def top_profitable(spark, tables_dir, as_of=DEFAULT_AS_OF, k=10):
    return reports.top_profitable(_scored(spark, tables_dir, as_of), k)


def underperformers(spark, tables_dir, as_of=DEFAULT_AS_OF, k=10):
    return reports.underperformers(_scored(spark, tables_dir, as_of), k)


def product_profitability(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return reports.product_profitability(read_table(spark, tables_dir, "products"), as_of)


def profitability_summary(spark, tables_dir, as_of=DEFAULT_AS_OF, category=None, min_margin=None):
    return reports.profitability_summary(read_table(spark, tables_dir, "products"), as_of, category, min_margin)


def revenue_leaders(spark, tables_dir, k=20):
    return reports.revenue_leaders(*_pp(spark, tables_dir), k)


# ---- dated stock snapshots ---------------------------------------------------------------------------

def stock_discrepancies(spark, tables_dir):
    return history.stock_discrepancies(read_table(spark, tables_dir, "products_history"), *_pp(spark, tables_dir))


def restore_products(spark, tables_dir, as_of="2025-07-02", out_dir=None):
    """The lots as they stood when ``as_of`` began; the whole restored table is written below ``out_dir``."""
    products, purchases = _pp(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "restored")
    figures = _saved(history.restore_products(read_table(spark, tables_dir, "products_history"), products, purchases, as_of),
                     f"{out}/restored_figures")
    write_snapshot(ledger.with_figures(products, figures), f"{out}/products")
    return figures


def offer_conversion(spark, tables_dir):
    return history.offer_conversion(read_table(spark, tables_dir, "seen_offers"), read_table(spark, tables_dir, "purchases"))


def markdown_effect(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return history.markdown_effect(read_table(spark, tables_dir, "products_history"), *_pp(spark, tables_dir), as_of)


def risk_flag_backtest(spark, tables_dir, as_of=DEFAULT_AS_OF, weeks=12):
    """The dead-stock flag of the last ``weeks`` weeks against what was left at expiry."""
    day = _date(as_of)
    return history.risk_flag_backtest(*_pp(spark, tables_dir), read_table(spark, tables_dir, "products_history"), day,
                                      [day - dt.timedelta(days=7 * w) for w in range(1, weeks + 1)])


# ---- catalogue and profiling --------------------------------------------------------------------

def browse_products(spark, tables_dir, as_of=DEFAULT_AS_OF, category=None, diet_type=None, min_discount=None,
                    max_days=None, include_expired=False, page=1, page_size=20):
    return catalogue.browse_products(_scored(spark, tables_dir, as_of), category, diet_type, min_discount,
                                     max_days, include_expired, page, page_size)


def list_categories(spark, tables_dir):
    return catalogue.list_categories(read_table(spark, tables_dir, "products"))


def user_directory(spark, tables_dir):
    return catalogue.user_directory(read_table(spark, tables_dir, "shoppers"))


def user_purchase_patterns(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return catalogue.user_purchase_patterns(
        read_table(spark, tables_dir, "shoppers"), *_pp(spark, tables_dir), as_of)


def dataset_overview(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return catalogue.dataset_overview(read_table(spark, tables_dir, "shoppers"), *_pp(spark, tables_dir), as_of)


def value_counts(spark, tables_dir):
    return catalogue.value_counts(read_table(spark, tables_dir, "shoppers"), read_table(spark, tables_dir, "products"))


def describe_columns(spark, tables_dir):
    return catalogue.describe_columns(read_table(spark, tables_dir, "purchases"))


def histograms(spark, tables_dir, as_of=DEFAULT_AS_OF, bins=30):
    frame = _scored_once(spark, tables_dir, as_of)
    series = frame.select(F.lit("days_until_expiry").alias("series"), F.col("d").cast("double").alias("value"))
    series = series.unionByName(frame.where(F.col("velocity") > 0).select(
        F.lit("velocity").alias("series"), F.col("velocity").alias("value")))
    series = series.unionByName(features.live(frame).select(
        F.lit("risk_score").alias("series"), F.col("weighted_risk").alias("value")))
    return catalogue.histograms(series, bins)


def diet_compliance(spark, tables_dir):
    return catalogue.diet_compliance(read_table(spark, tables_dir, "purchases"))


# ---- matching and rule-based recommendations -----------------------------------------------------

def compatible_pairs(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return matching.compatible_pairs(read_table(spark, tables_dir, "shoppers"), _scored(spark, tables_dir, as_of))


def points_recommendations(spark, tables_dir, as_of=DEFAULT_AS_OF, n=5, urgency_weight=0.3):
    return recommend.points_recommendations(
        read_table(spark, tables_dir, "shoppers"), _scored(spark, tables_dir, as_of), n, urgency_weight)


def at_risk_campaign(spark, tables_dir, as_of=DEFAULT_AS_OF, n=3):
    return recommend.at_risk_campaign(read_table(spark, tables_dir, "shoppers"), _scored(spark, tables_dir, as_of), n)


def campaign_offers(spark, tables_dir, as_of=DEFAULT_AS_OF, n=3):
    return recommend.campaign_offers(read_table(spark, tables_dir, "shoppers"), _scored_once(spark, tables_dir, as_of), n)


def rule_recommendations(spark, tables_dir, as_of=DEFAULT_AS_OF, n=10):
    return recommend.rule_recommendations(read_table(spark, tables_dir, "shoppers"), _scored(spark, tables_dir, as_of), n)


def popular_expiring(spark, tables_dir, as_of=DEFAULT_AS_OF, n=10):
    return recommend.popular_expiring(read_table(spark, tables_dir, "shoppers"), _scored(spark, tables_dir, as_of),
                                      read_table(spark, tables_dir, "purchases"), n)


def plan_coverage(spark, tables_dir, as_of=DEFAULT_AS_OF, conversion_rate=0.3):
    frame = _scored_once(spark, tables_dir, as_of)
    plan = recommend.at_risk_campaign(read_table(spark, tables_dir, "shoppers"), frame, 3)
    return recommend.plan_coverage(plan, frame, conversion_rate)


def recommendation_audit(spark, tables_dir, as_of=DEFAULT_AS_OF, n=5):
    shoppers = read_table(spark, tables_dir, "shoppers")
    frame = _scored_once(spark, tables_dir, as_of)
    lists = recommend.points_recommendations(shoppers, frame, n)
    return recommend.recommendation_audit(shoppers, read_table(spark, tables_dir, "purchases"), lists, n)


# ---- content matching ------------------------------------------------------------------------------

def content_text(spark, tables_dir, as_of=DEFAULT_AS_OF):
    products = read_table(spark, tables_dir, "products")
    return content.content_text(features.with_days(products, as_of))


def tfidf_vectors(spark, tables_dir, as_of=DEFAULT_AS_OF, max_features=100, stop_words=None):
    products = read_table(spark, tables_dir, "products")
    return content.tfidf_vectors(content.content_text(features.with_days(products, as_of)), max_features, stop_words)


def content_vectors(spark, tables_dir, as_of=DEFAULT_AS_OF, text_weight=0.6, numeric_weight=0.4):
    products = read_table(spark, tables_dir, "products")
    return content.content_vectors(features.with_days(products, as_of), text_weight, numeric_weight)


def similar_products(spark, tables_dir, as_of=DEFAULT_AS_OF, k=10):
    products = read_table(spark, tables_dir, "products")
    return content.similar_products(features.with_days(products, as_of), k)


def content_recommendations(spark, tables_dir, as_of=DEFAULT_AS_OF, n=10):
    neighbours = similar_products(spark, tables_dir, as_of, n)
    return content.content_recommendations(_scored(spark, tables_dir, as_of), neighbours, n)


# ---- collaborative and hybrid recommendations --------------------------------------------------------

def interaction_strengths(spark, tables_dir):
    return collaborative.interaction_strengths(read_table(spark, tables_dir, "purchases"))


def _factors(spark, purchases, k):
    """Strengths and rank-k factors, written once to the work folder and read back.

    Later stages read the written tables instead of re-deriving them, and a
    lost executor costs a re-read, not a new factorisation.
    """
    run = new_run_dir(spark, "factors")
    collaborative.interaction_strengths(purchases).write.parquet(f"{run}/strengths")
    strengths = spark.read.parquet(f"{run}/strengths")
    return strengths, collaborative.factorize(strengths, k)


def interaction_factors(spark, tables_dir, k=50):
    strengths, factors = _factors(spark, read_table(spark, tables_dir, "purchases"), k)
    return collaborative.interaction_factors(strengths, factors)


def collaborative_recommendations(spark, tables_dir, as_of=DEFAULT_AS_OF, n=10, k=50):
    shoppers = read_table(spark, tables_dir, "shoppers")
    frame = _scored_once(spark, tables_dir, as_of)
    strengths, factors = _factors(spark, read_table(spark, tables_dir, "purchases"), k)
    popular = recommend.popular_expiring(shoppers, frame, read_table(spark, tables_dir, "purchases"), n)
    return collaborative.collaborative_recommendations(shoppers, frame, strengths, factors, popular, n)


def recommender_backtest(spark, tables_dir, cutoff="2025-07-02", days=14, n=10, k=50):
    """Four recommenders, fed with what was known at ``cutoff``, against the sales of the ``days`` after it."""
    cut = _date(cutoff)
    shoppers = read_table(spark, tables_dir, "shoppers")
    products, purchases = _pp(spark, tables_dir)
    known = purchases.where(F.col("purchase_date") <= F.lit(cut))
    frame = _saved(features.scored_products(products.where(F.col("packaging_date") <= F.lit(cut)), known, cut),
                   new_run_dir(spark, "scored-products"))
    popular = recommend.popular_expiring(shoppers, frame, known, n)
    lists = {
        "popular_expiring": popular,
        "rule_recommendations": recommend.rule_recommendations(shoppers, frame, n),
        "points_recommendations": recommend.points_recommendations(shoppers, frame, n),
        "collaborative_recommendations": collaborative.collaborative_recommendations(
            shoppers, frame, *_factors(spark, known, k), popular, n),
    }
    bought = purchases.where((F.col("quantity") >= 1) & (F.col("purchase_date") > F.lit(cut))
                             & (F.col("purchase_date") <= F.lit(cut + dt.timedelta(days=days))))
    bought = bought.select("user_id", "product_id").distinct().join(shoppers.select("user_id"), "user_id", "left_semi")
    return recommend.list_hits(lists, bought)


def hybrid_recommendations(spark, tables_dir, as_of=DEFAULT_AS_OF, n=10, k=50):
    shoppers = read_table(spark, tables_dir, "shoppers")
    purchases = read_table(spark, tables_dir, "purchases")
    frame = _scored_once(spark, tables_dir, as_of)
    strengths, factors = _factors(spark, read_table(spark, tables_dir, "purchases"), k)
    recs = content_recommendations(spark, tables_dir, as_of, n)
    popular = recommend.popular_expiring(shoppers, frame, purchases, n)
    return hybrid.hybrid_recommendations(shoppers, frame, purchases, strengths, factors, recs, popular, n)


def _content_vecs(spark, tables_dir, as_of):
    products = read_table(spark, tables_dir, "products")
    return content.dense_vectors(content.content_vectors(features.with_days(products, as_of)))


def hybrid_full(spark, tables_dir, as_of=DEFAULT_AS_OF, n=5, k=50):
    shoppers = read_table(spark, tables_dir, "shoppers")
    purchases = read_table(spark, tables_dir, "purchases")
    _, factors = _factors(spark, read_table(spark, tables_dir, "purchases"), k)
    return hybrid.hybrid_full(shoppers, _scored_once(spark, tables_dir, as_of), purchases, factors,
                              _content_vecs(spark, tables_dir, as_of), n)


def top_user_plan(spark, tables_dir, as_of=DEFAULT_AS_OF, top_users=10, n=5, k=50):
    shoppers = read_table(spark, tables_dir, "shoppers")
    purchases = read_table(spark, tables_dir, "purchases")
    _, factors = _factors(spark, read_table(spark, tables_dir, "purchases"), k)
    chosen = hybrid.top_users(purchases, shoppers, top_users)
    return hybrid.hybrid_full(shoppers, _scored_once(spark, tables_dir, as_of), purchases, factors,
                              _content_vecs(spark, tables_dir, as_of), n, users=chosen)


def similar_users(spark, tables_dir, k=10):
    strengths = collaborative.interaction_strengths(read_table(spark, tables_dir, "purchases"))
    return collaborative.similar_users(strengths, k)


def neighbor_deals(spark, tables_dir, as_of=DEFAULT_AS_OF):
    products = read_table(spark, tables_dir, "products")
    return collaborative.neighbor_deals(
        read_table(spark, tables_dir, "shoppers"), features.with_days(products, as_of),
        read_table(spark, tables_dir, "purchases"), read_table(spark, tables_dir, "seen_offers"))


# ---- ledger and streams ----------------------------------------------------------------------------

def price_orders(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir=None):
    """Priced orders; writes the accepted ones as new sales and the others with the reason."""
    out = out_dir or new_run_dir(spark, "orders")
    orders = read_table(spark, tables_dir, "order_requests")
    priced = _saved(ledger.price_orders(orders, _scored(spark, tables_dir, as_of), read_table(
        spark, tables_dir, "products"), read_table(spark, tables_dir, "shoppers")), f"{out}/priced_orders")
    asked = orders.distinct().join(priced, "order_id")
    write_snapshot(asked.where("status = 'accepted'").select(
        F.col("order_id").alias("transaction_id"), "user_id", "product_id",
        F.to_date("received_at").alias("purchase_date"), "quantity", "price_paid_per_unit", "total_price_paid",
        "discount_percent", "user_engaged_with_deal"), f"{out}/purchases")
    write_snapshot(asked.where("status <> 'accepted'").select(orders.columns + ["status"]), f"{out}/rejected_orders")
    return priced


def book_orders(spark, tables_dir, as_of=DEFAULT_AS_OF, pricing="dynamic", out_dir=None):
    """Book the order requests and return each lot's orders, stock, revenue and discount afterwards.

    Writes the decisions as ``orders`` and, worked out from all of them, the
    new sales, the rejected orders with their reason, the product table and
    the shoppers' last purchases.  A further run with the same ``out_dir``
    decides only orders that have no decision yet; of two runs at the same
    time, the slower one raises StaleVersion and books nothing.
    """
    if pricing not in ("dynamic", "current"):
        raise ValueError("pricing must be 'dynamic' or 'current'")
    out = out_dir or new_run_dir(spark, "booking")
    orders, products = read_table(spark, tables_dir, "order_requests"), read_table(spark, tables_dir, "products")
    shoppers = read_table(spark, tables_dir, "shoppers")
    if pricing == "dynamic":
        discounts = _scored(spark, tables_dir, as_of).select("product_id", F.col("recommended_discount").alias("discount"))
    else:
        discounts = products.select("product_id", F.coalesce("current_discount_percent", F.lit(0)).alias("discount"))
    last, stock = last_version(spark, f"{out}/orders"), products
    done = versions(spark, f"{out}/orders", last)
    if done:
        before = spark.read.parquet(*done)
        orders = orders.join(before.select("order_id"), "order_id", "left_anti").select(orders.columns)
        stock = ledger.with_figures(products, ledger.booked_products(products, before))
    write_snapshot(ledger.decide_orders(orders, stock, shoppers, discounts), f"{out}/orders", after=last)
    decisions = spark.read.parquet(*versions(spark, f"{out}/orders"))
    accepted = decisions.where("status = 'accepted'").withColumn("purchase_date", F.to_date("received_at"))
    write_snapshot(accepted.select(
        F.col("order_id").alias("transaction_id"), "user_id", "product_id", "purchase_date", "quantity",
        "price_paid_per_unit", "total_price_paid", "discount_percent", "user_engaged_with_deal"), f"{out}/purchases")
    write_snapshot(decisions.where("status <> 'accepted'").select(*orders.columns, "status"), f"{out}/rejected_orders")
    latest = accepted.groupBy("user_id").agg(F.max("purchase_date").alias("latest"))
    write_snapshot(shoppers.join(latest, "user_id", "left").withColumn(
        "last_purchase_date", F.greatest("last_purchase_date", "latest")).select(shoppers.columns), f"{out}/shoppers")
    figures = ledger.booked_products(products, decisions)
    write_snapshot(ledger.with_figures(products, figures), f"{out}/products")
    return figures


def apply_purchases(spark, tables_dir, out_dir=None):
    """Stock and revenue after all sales; writes them, the decision on each sale and each shopper's last purchase."""
    out = out_dir or new_run_dir(spark, "replay")
    products = read_table(spark, tables_dir, "products")
    decisions = _saved(ledger.decide_sales(read_table(spark, tables_dir, "purchases"), products), f"{out}/decisions")
    replayed = ledger.after_sales(decisions, products, read_table(spark, tables_dir, "shoppers"))
    write_snapshot(replayed["shoppers"], f"{out}/shoppers")
    return _saved(replayed["products"], f"{out}/products")


def stock_ledger(spark, tables_dir):
    return ledger.stock_ledger(read_table(spark, tables_dir, "order_requests"), read_table(spark, tables_dir, "products"),
                               read_table(spark, tables_dir, "shoppers"))


def stream_stock_ledger(spark, tables_dir, run_dir=None):
    """Run the streaming ledger over the order requests to completion and return its rows.

    Calls with the same ``run_dir`` go on where the last one stopped.
    """
    from shelfwise.streaming.ledger import read_ledger, run_ledger

    run = run_dir or new_run_dir(spark, "stock-ledger")
    query = run_ledger(spark, table_path(tables_dir, "order_requests"), read_table(spark, tables_dir, "products"),
                       read_table(spark, tables_dir, "shoppers"), f"{run}/output", f"{run}/checkpoint")
    query.awaitTermination()
    return read_ledger(spark, f"{run}/output")


def stream_feedback_retrain(spark, tables_dir, as_of=DEFAULT_AS_OF, retrain_every=100, k=50, run_dir=None):
    """Run the feedback stream to completion and return its retraining log.

    Calls with the same ``run_dir`` go on where the last one stopped.
    """
    from shelfwise.streaming.feedback import read_retrain_log, run_feedback

    run = run_dir or new_run_dir(spark, "feedback")
    products = read_table(spark, tables_dir, "products")
    query = run_feedback(spark, table_path(tables_dir, "feedback"), read_table(spark, tables_dir, "purchases"),
                         features.with_days(products, as_of), run, retrain_every, k)
    query.awaitTermination()
    return read_retrain_log(spark, run)


# ---- validation, refresh and the classifier ----------------------------------------------------------

def validate_tables(spark, tables_dir, out_dir=None):
    """Violated constraints; writes them and their number per table and rule."""
    out = out_dir or new_run_dir(spark, "validation")
    found = _saved(validation.validate_tables(read_table(spark, tables_dir, "shoppers"), *_pp(spark, tables_dir)),
                   f"{out}/violations")
    write_snapshot(validation.violation_counts(found), f"{out}/violation_counts")
    return found


def nightly_refresh(spark, tables_dir, as_of=DEFAULT_AS_OF, k=50, run_dir=None):
    """Rebuild all derived tables; with the ``run_dir`` of a stopped run, only those that it lacks."""
    from shelfwise.plans.refresh import nightly_refresh as refresh

    return refresh(spark, read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "purchases"),
                   as_of, run_dir or new_run_dir(spark, "refresh"), k)


def _classifier(spark, tables_dir, as_of, seed):
    from shelfwise.operators import classifier

    feats = _saved(classifier.classifier_features(_scored(spark, tables_dir, as_of), seed),
                   new_run_dir(spark, "lot-features"))
    model = classifier.train_risk_classifier(feats, seed)
    return feats, model


def risk_classifier(spark, tables_dir, as_of=DEFAULT_AS_OF, seed=42, out_dir=None):
    """Score every lot; writes the model and the predictions for held-out lots."""
    from shelfwise.operators import classifier

    out = out_dir or new_run_dir(spark, "risk-classifier")
    feats, model = _classifier(spark, tables_dir, as_of, seed)
    model.write().overwrite().save(f"{out}/model")
    scored = classifier.score_lots(model, feats)
    write_snapshot(scored.where("is_test"), f"{out}/held_out_predictions")
    return scored


def classifier_report(spark, tables_dir, as_of=DEFAULT_AS_OF, seed=42):
    from shelfwise.operators import classifier

    feats, model = _classifier(spark, tables_dir, as_of, seed)
    return classifier.classifier_report(classifier.score_lots(model, feats), model, feats)


def approx_similar_products(spark, tables_dir, as_of=DEFAULT_AS_OF, k=10, seed=42):
    products = read_table(spark, tables_dir, "products")
    return content.approx_similar_products(features.with_days(products, as_of), k, seed=seed)
