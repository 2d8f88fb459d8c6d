"""Bookings, erasure, file exchange and backtests on hand-made rows with known answers."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators import features, history
from shelfwise.plans.snapshots import read_snapshot
from shelfwise.sources.exchange import export_table, load_table

from rows import AS_OF, frame, product, sale, shopper


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="exchange-test-")


def _order(oid, pid, qty, uid="U1"):
    at = dt.datetime(2025, 7, 17, 10) + dt.timedelta(minutes=oid)
    return {"order_id": oid, "ts": at, "received_at": at, "user_id": uid, "product_id": pid, "quantity": qty}


def test_orders_are_booked_once(spark, out):
    tables = {
        "products": [product("P1", inventory_quantity=5, current_discount_percent=Decimal("10.00"),
                             revenue_generated=Decimal("7.00"), price_mrp=Decimal("99.99")), product("P2")],
        "shoppers": [shopper("U1", last_purchase_date=dt.date(2025, 8, 1)), shopper("U2")],
        "purchases": [sale(1, "P1", AS_OF)],
        # The second order asks for more than is left; the third still fits.  The last is a re-sent copy.
        "order_requests": [_order(1, "P1", 3), _order(2, "P1", 3), _order(3, "P1", 2, "U2"), _order(4, "P9", 1),
                           _order(1, "P1", 3)],
    }
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(f"{out}/{name}.parquet")
    for _ in range(2):
        rows = {r.product_id: r for r in jobs.book_orders(spark, out, pricing="current", out_dir=f"{out}/run").collect()}
        assert rows["P1"][1:] == (2, 1, 0, Decimal("456.95"), Decimal("10.00"))  # 7 + 269.97 + 179.98
        assert rows["P2"][1:] == (0, 0, 100, Decimal("0.00"), Decimal("0.00"))
        sold = read_snapshot(spark, f"{out}/run/purchases").collect()
        assert sorted(r.transaction_id for r in sold) == [1, 3]
    assert {r.order_id: r.status for r in read_snapshot(spark, f"{out}/run/rejected_orders").collect()} == {
        2: "insufficient_stock", 4: "unknown_product"}
    dates = {r.user_id: r.last_purchase_date for r in read_snapshot(spark, f"{out}/run/shoppers").collect()}
    assert dates == {"U1": dt.date(2025, 8, 1), "U2": dt.date(2025, 7, 17)}
    assert {r.product_id: r.inventory_quantity for r in read_snapshot(spark, f"{out}/run/products").collect()} == {
        "P1": 0, "P2": 100}


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_files_keep_odd_values(spark, out, fmt):
    at = dt.datetime(2025, 3, 30, 2, 30, 0, 123456)
    names = ["", " padded ", 'say "hi", \\ and\nnew line\r\nmore', "é🍏", "\\N", "null", '""', "'", "\\", "a\\\"b", None]
    lists = [None, [], [" Nuts", "nuts", "", None], ['a"b', "c,d\\"]]
    rows = [product(f"P{i}", name=name, allergens=lists[i % 4], updated_at=at) for i, name in enumerate(names)]
    wanted = frame(spark, "products", rows)
    export_table(wanted, f"{out}/{fmt}", fmt)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = load_table(spark, f"{out}/{fmt}", fmt, "products").orderBy("product_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == wanted.orderBy("product_id").collect()
    few = load_table(spark, f"{out}/{fmt}", fmt, "products", ["name"], "product_id = 'P1'").collect()
    assert [tuple(r) for r in few] == [(" padded ",)]


def test_named_shoppers_are_erased(spark, data_root, out):
    some = [r.user_id for r in spark.read.parquet(f"{data_root}/sf0.001/shoppers.parquet").limit(2).collect()]
    got = jobs.erase_shoppers(spark, f"{data_root}/sf0.001", user_ids=[*some, "nobody"], out_dir=out).collect()
    assert sorted(r.user_id for r in got) == sorted(some)
    for name in ("shoppers", "purchases", "order_requests", "feedback", "seen_offers"):
        before = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        after = read_snapshot(spark, f"{out}/{name}")
        assert after.where(after.user_id.isin(some)).count() == 0
        assert after.count() == before.where(~before.user_id.isin(some)).count()


def test_flags_use_only_what_was_known(spark):
    day = AS_OF - dt.timedelta(days=14)
    lot = {"packaging_date": day - dt.timedelta(days=20), "expiry_date": day + dt.timedelta(days=3), "category": "Dairy"}
    products = frame(spark, "products", [product("P1", **lot), product("P2", **lot), product("P3", **lot)])
    snapshots = frame(spark, "products_history", [
        {"product_id": p, "snapshot_date": day - dt.timedelta(days=d), "inventory_quantity": q}
        for p, d, q in [("P1", 5, 90), ("P1", 2, 40), ("P1", -1, 1), ("P2", 2, 10), ("P3", -1, 10)]])
    bought = frame(spark, "purchases", [sale(1, "P1", day - dt.timedelta(days=3), 9), sale(2, "P1", day, 5),
                                        sale(3, "P2", day + dt.timedelta(days=1), 30)])
    got = history.risk_flag_backtest(products, bought, snapshots, AS_OF, [day]).collect()
    # P3 had no snapshot yet; P1 keeps 40 - 5 units and P2, sold only afterwards, none.
    assert [tuple(r) for r in got] == [(day, 1, 2, 50, 35, 70.0)]


def test_lots_as_they_stood_on_a_past_day(spark):
    day = dt.date(2025, 7, 2)

    def at(days, hour=9):
        return dt.datetime(2025, 7, 2, hour) + dt.timedelta(days=days)

    old = dt.date(2025, 6, 1)
    products = frame(spark, "products", [product("P1", packaging_date=old), product("P2", packaging_date=old),
                                         product("P3", packaging_date=day + dt.timedelta(days=1))])
    snapshots = frame(spark, "products_history", [
        {"product_id": "P1", "snapshot_date": day - dt.timedelta(days=5), "inventory_quantity": 50,
         "current_discount_percent": Decimal("5.00")},
        # The latest snapshot lacks the stock, so the one before it counts.
        {"product_id": "P1", "snapshot_date": day, "inventory_quantity": None, "current_discount_percent": Decimal("20.00")},
        {"product_id": "P1", "snapshot_date": day + dt.timedelta(days=1), "inventory_quantity": 1,
         "current_discount_percent": Decimal("40.00")}])
    purchases = frame(spark, "purchases", [
        sale(1, "P1", old, 7, created_at=at(-6)), sale(2, "P1", old, 3, created_at=at(-5, 0)),
        sale(2, "P1", old, 3, created_at=at(-5, 0)), sale(3, "P1", old, 9, created_at=at(0, 0)),
        sale(4, "P2", old, 150, created_at=at(-1))])
    rows = {r[0]: r[1:] for r in history.restore_products(snapshots, products, purchases, day).collect()}
    assert rows == {"P1": (47, Decimal("20.00"), Decimal("100.00")), "P2": (0, Decimal("0.00"), Decimal("1500.00"))}


def test_each_sale_follows_one_offer(spark):
    day = dt.date(2025, 7, 2)

    def seen(days, discount, uid="U1"):
        return {"user_id": uid, "product_id": "P1", "discount_shown": discount,
                "last_seen": dt.datetime(2025, 7, 2, 20) + dt.timedelta(days=days)}

    offers = frame(spark, "seen_offers", [seen(0, 10), seen(0, 10), seen(0, None), seen(2, 30), seen(0, 10, "U2")])
    purchases = frame(spark, "purchases", [
        sale(1, "P1", day - dt.timedelta(days=1)), sale(2, "P1", day, 2), sale(3, "P1", day + dt.timedelta(days=1)),
        sale(4, "P1", day + dt.timedelta(days=9)), sale(5, "P2", day), sale(5, "P2", day)])
    rows = {r[0]: r[1:] for r in history.offer_conversion(offers, purchases).collect()}
    assert rows == {10: (2, 1, 50.0, 2, 3, Decimal("30.00")), 30: (1, 1, 100.0, 1, 1, Decimal("10.00")),
                    None: (1, 0, 0.0, 0, 0, Decimal("0.00"))}


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_exported_files_are_small(spark, out, fmt):
    export_table(frame(spark, "products", [product(f"P{i}") for i in range(2000)]).coalesce(1), f"{out}/{fmt}", fmt)
    size = spark.read.format("binaryFile").load(f"{out}/{fmt}").agg({"length": "sum"}).first()[0]
    assert size < 50 * 2000


def test_sums_of_parts_give_the_sales_metrics(spark):
    sales = frame(spark, "purchases", [sale(i, f"P{i % 3}", AS_OF - dt.timedelta(days=i), 1 + i % 4) for i in range(40)])
    parts = features.sales_sums(sales, F.month("purchase_date").alias("month"))
    merged = features.metrics_from(features.merged_sums(parts), AS_OF)
    whole = features.product_sales_metrics(sales, AS_OF)
    assert parts.count() > whole.count() == 3 and merged.dtypes == whole.dtypes
    assert merged.orderBy("product_id").collect() == whole.orderBy("product_id").collect()
