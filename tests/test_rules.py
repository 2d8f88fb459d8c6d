"""Boundary cases of the stock-risk, pricing and report rules on hand-made rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.operators import features, matching, reports, risk
from shelfwise.operators.features import scored_products

from rows import AS_OF, frame, product, sale, shopper


def days(n):
    return AS_OF + dt.timedelta(days=n)


def scored(spark, products, sales=()):
    return scored_products(frame(spark, "products", products), frame(spark, "purchases", list(sales)), AS_OF)


def by_id(df, col):
    return {r["product_id"]: r[col] for r in df.collect()}


def test_crossed_clip_bounds_give_small_thresholds(spark):
    # Shelf life 3: bounds [3, 1.2] cross and the upper wins; shelf life 2 gives 0.
    f = scored(spark, [product("A", shelf_life_days=3), product("B", shelf_life_days=2)])
    t = by_id(risk.product_thresholds(f), "threshold")
    assert t == {"A": 1, "B": 0}


def test_lot_that_sells_through_is_not_flagged(spark):
    # 10 units a day for 10 days before as_of: velocity 10; d = 10; T is 20 from a long shelf life.
    sales = [sale(i, "A", days(-10 + i), qty=10) for i in range(10)]
    base = dict(expiry_date=days(10), shelf_life_days=50, price_mrp=Decimal("150.00"))
    f = scored(spark, [product("A", inventory_quantity=199, **base)], sales)
    row = f.select("threshold", "velocity", "is_dead_stock_risk").first()
    assert row["velocity"] == 10.0
    assert row["threshold"] >= 10
    assert row["is_dead_stock_risk"] == 0
    f2 = scored(spark, [product("A", inventory_quantity=201, **base)], sales)
    assert f2.select("is_dead_stock_risk").first()[0] == 1


def _discount_row(spark, **cols):
    base = {"urgency_score": 0.0, "d": 30, "velocity": 1.0, "disc": 0.0, "price_mrp": 200.0, "is_dead_stock_risk": 0}
    base.update(cols)
    df = spark.createDataFrame([base]).withColumn("price_mrp", F.col("price_mrp").cast("decimal(10,2)"))
    return features.with_discount(df).first()


def test_half_even_rounding_and_cap(spark):
    assert _discount_row(spark, disc=22.5, urgency_score=0.0, velocity=1.0)["recommended_discount"] == 20.0
    r = _discount_row(spark, disc=60.0, urgency_score=0.5, velocity=1.0)
    assert r["recommended_discount"] == 50.0 and r["discount_increase"] == -10.0
    assert _discount_row(spark)["reasoning"] == "Standard pricing optimization"


def test_expires_today(spark):
    # d = 0: not live, at risk in the summary (low discount near expiry), counted in current stock.
    f = scored(spark, [product("A", expiry_date=AS_OF, inventory_quantity=10)])
    assert risk.live_products(f).count() == 0
    summary = {r["status"]: r["products"] for r in reports.inventory_summary(f).collect()}
    assert summary["at_risk"] == 1 and summary["expired"] == 0 and summary["expiring_7"] == 1
    cur = reports.current_inventory(frame(spark, "products", [product("A", expiry_date=AS_OF, inventory_quantity=10)]), AS_OF)
    assert cur.first()["units"] == 10


def test_inventory_summary_shares(spark):
    # Costs alive 325,480.50, at risk 45,670.25 and expired 12,340.00 as lot cost = stock x unit cost.
    lots = [
        product("A", inventory_quantity=1, cost_price=Decimal("325480.50"), price_mrp=Decimal("400000.00"),
                current_discount_percent=Decimal("50.00"), expiry_date=days(200)),
        product("B", inventory_quantity=1, cost_price=Decimal("45670.25"), price_mrp=Decimal("50000.00"),
                expiry_date=days(3)),
        product("C", inventory_quantity=1, cost_price=Decimal("12340.00"), price_mrp=Decimal("20000.00"),
                expiry_date=days(-3)),
    ]
    f = scored(spark, lots, [sale(1, "A", days(-5))])
    rows = {r["status"]: r for r in reports.inventory_summary(f).collect()}
    assert rows["total"]["cost"] == Decimal("383490.75")
    assert rows["at_risk"]["cost_pct"] == 11.91 and rows["expired"]["cost_pct"] == 3.22
    assert rows["alive"]["products"] + rows["at_risk"]["products"] + rows["expired"]["products"] == rows["total"]["products"]


def test_compatibility_rules(spark):
    shoppers = frame(spark, "shoppers", [
        shopper("E", diet_type=" Eggs ", allergies=None),
        shopper("N", diet_type="vegan", allergies="['nuts', 'soy']"),
        shopper("X", diet_type="VEGAN", allergies="[]"),
    ])
    lots = scored(spark, [product("M", diet_type="non-vegetarian", category="Meat"),
                          product("K", allergens=[" Nuts "]), product("V")])
    pairs = matching.compatible_pairs(shoppers, lots).collect()
    got = {(r["diet_type"], tuple(r["allergies"]), r["product_id"]) for r in pairs}
    assert ("eggitarian", (), "M") not in got
    assert ("vegan", ("nuts", "soy"), "K") not in got
    assert ("vegan", (), "V") in got and ("vegan", (), "K") in got


def test_allergy_encodings_parse_alike(spark):
    from shelfwise.functions.normalize import parse_list_text

    texts = ['["Nuts", "soy"]', "['soy', ' NUTS ']", " nuts ,  soy , nuts", "soy,nuts"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,), ("",), ("[]",), (" ",)], "a string")
    got = [r[0] for r in df.select(parse_list_text(F.col("a"))).collect()]
    assert got[:4] == [["nuts", "soy"]] * 4
    assert got[4:] == [[]] * 4


def test_weekly_stock_counts_each_lot_once(spark):
    lots = [product("A", inventory_quantity=100, packaging_date=days(-30), expiry_date=days(30))]
    sales = [sale(i, "A", days(-1)) for i in range(3)]
    weekly = reports.weekly_inventory(frame(spark, "products", lots), frame(spark, "purchases", sales), AS_OF, 2)
    week1 = weekly.where("week_number = 1").first()
    assert week1["stock_units"] == 100 and week1["units_sold"] == 3


def test_week_ranges_have_that_many_rows(spark):
    lots = frame(spark, "products", [product("A")])
    sales = frame(spark, "purchases", [])
    for weeks in (2, 4, 6, 12):
        assert reports.weekly_inventory(lots, sales, AS_OF, weeks).count() == weeks
        assert reports.weekly_expired(lots, AS_OF, weeks).count() == weeks
