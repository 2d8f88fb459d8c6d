"""Round trips through the CSV writer and reader, including list columns and nulls."""

import datetime as dt
import tempfile
from decimal import Decimal

from shelfwise.sources.tables import read_csv, write_table

from rows import frame, product, sale


def test_products_round_trip_through_csv(spark):
    rows = [
        product("A", allergens=["nuts", "soy"], name="Crème Fraîche 200g"),
        product("B", allergens=[], cost_price=None, inventory_quantity=None),
        product("C", allergens=None, current_discount_percent=Decimal("12.50")),
    ]
    df = frame(spark, "products", rows)
    path = tempfile.mkdtemp(prefix="csv-test-") + "/products"
    write_table(df, path, fmt="csv")
    back = read_csv(spark, path, "products")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
    cols = [c for c in df.columns if c not in ("allergens", "created_at", "updated_at")]
    assert sorted(map(tuple, back.select(cols).collect())) == sorted(map(tuple, df.select(cols).collect()))
    lists = {r["product_id"]: r["allergens"] for r in back.collect()}
    assert lists["A"] == ["nuts", "soy"] and lists["B"] == [] and lists["C"] == []


def test_old_sales_export_without_ids_reads_as_nulls(spark):
    df = frame(spark, "purchases", [sale(1, "A", dt.date(2025, 7, 1), 2)]).drop("transaction_id")
    path = tempfile.mkdtemp(prefix="csv-test-") + "/purchases"
    write_table(df, path, fmt="csv")
    back = read_csv(spark, path, "purchases").first()
    assert back["transaction_id"] is None and back["quantity"] == 2
    assert back["purchase_date"] == dt.date(2025, 7, 1) and back["total_price_paid"] == Decimal("20.00")
