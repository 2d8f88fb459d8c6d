"""Jobs see the tables as they are, write what they change, and lose no late event."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.plans.snapshots import read_snapshot, versions
from shelfwise.sources.tables import read_table


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="written-test-")


def test_late_orders_are_applied(spark, data_root, out):
    tables = f"{data_root}/sf0.001"
    orders = read_table(spark, tables, "order_requests")
    middle = orders.selectExpr("percentile(unix_micros(received_at::timestamp), 0.5)").first()[0]
    late = F.unix_micros(F.col("received_at").cast("timestamp")) < middle
    for name in ("products", "shoppers"):
        read_table(spark, tables, name).write.parquet(f"{out}/{name}.parquet")
    for part in (~late, late):
        orders.where(part).write.mode("append").parquet(f"{out}/order_requests.parquet")
        rows = jobs.stream_stock_ledger(spark, out, run_dir=f"{out}/run")
    ids = [r.order_id for r in rows.select("order_id").collect()]
    assert len(ids) == len(set(ids)) == orders.select("order_id").distinct().count()


def test_replaced_tables_are_read_again(spark, data_root, out):
    products = read_table(spark, f"{data_root}/sf0.001", "products")
    read_table(spark, f"{data_root}/sf0.001", "purchases").write.parquet(f"{out}/purchases.parquet")
    products.limit(20).write.parquet(f"{out}/products.parquet")
    assert jobs.enriched_products(spark, out).count() == 20
    products.write.mode("overwrite").parquet(f"{out}/products.parquet")
    assert jobs.enriched_products(spark, out).count() == products.count()


def test_changed_tables_are_written(spark, data_root, out):
    tables = f"{data_root}/sf0.001"
    products = read_table(spark, tables, "products")

    def stored(name):
        return read_snapshot(spark, f"{out}/{name}")

    assert jobs.normalize_shoppers(spark, tables, out_dir=out).count() == stored("shoppers").count()
    clean = jobs.clean_purchases(spark, tables, out_dir=out).count()
    assert clean == spark.read.parquet(f"{out}/purchases_clean").count()
    assert spark.read.parquet(f"{out}/purchases_quarantine").where("failed_rule is null").count() == 0
    found = jobs.validate_tables(spark, tables, out_dir=out).count()
    assert stored("violations").count() == found == stored("violation_counts").agg(F.sum("violations")).first()[0]
    jobs.prune_expired(spark, tables, out_dir=out)
    assert stored("products").where("expiry_date < '2025-07-16'").count() == 0
    for _ in range(2):
        revenue = {r.product_id: r.revenue_generated for r in jobs.backfill_revenue(spark, tables, out_dir=out).collect()}
        assert {r.product_id: r.revenue_generated for r in stored("products").collect()} == revenue
    changes = jobs.apply_markdowns(spark, tables, out_dir=out)
    assert stored("products").count() == products.count()
    assert stored("markdowns").count() == changes.count()
    priced = jobs.price_orders(spark, tables, out_dir=out)
    assert stored("purchases").count() == priced.where("status = 'accepted'").count()
    assert stored("rejected_orders").count() == priced.where("status <> 'accepted'").count()
    jobs.apply_purchases(spark, tables, out_dir=f"{out}/replay")
    assert read_snapshot(spark, f"{out}/replay/decisions").count() > 0


def test_histories_grow_by_what_is_new(spark, data_root, out):
    tables = f"{data_root}/sf0.001"
    first = jobs.merge_seen_offers(spark, tables, out_dir=out).agg(F.sum("sightings")).first()[0]
    assert jobs.merge_seen_offers(spark, tables, out_dir=out).agg(F.sum("sightings")).first()[0] == 2 * first
    rows = jobs.feedback_to_purchases(spark, tables, out_dir=out).count()
    jobs.feedback_to_purchases(spark, tables, out_dir=out)
    assert spark.read.parquet(*versions(spark, f"{out}/interactions")).count() == rows
