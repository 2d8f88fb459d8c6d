"""Hand-made raw rows for boundary tests.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise.sources.tables import RAW_SCHEMAS

AS_OF = dt.date(2025, 7, 16)


def product(pid: str, **kw) -> dict:
    row = {
        "product_id": pid, "name": f"Item {pid}", "brand": "Acme", "category": "Grains", "diet_type": "vegan",
        "allergens": [], "shelf_life_days": 100, "weight_grams": 500,
        "packaging_date": AS_OF - dt.timedelta(days=10), "expiry_date": AS_OF + dt.timedelta(days=90),
        "price_mrp": Decimal("200.00"), "cost_price": Decimal("90.00"), "current_discount_percent": Decimal("0.00"),
        "inventory_quantity": 100, "initial_inventory_quantity": 100, "total_cost": Decimal("9000.00"),
        "revenue_generated": Decimal("0.00"), "store_location_lat": Decimal("1.00000000"),
        "store_location_lon": Decimal("1.00000000"), "created_at": None, "updated_at": None,
    }
    row.update(kw)
    return row


def sale(tid: int, pid: str, day: dt.date, qty: int = 1, uid: str = "U1", **kw) -> dict:
    row = {
        "transaction_id": tid, "user_id": uid, "product_id": pid, "purchase_date": day, "quantity": qty,
        "price_paid_per_unit": Decimal("10.00"), "total_price_paid": Decimal("10.00") * qty,
        "discount_percent": Decimal("0.00"), "product_diet_type": "vegan", "user_diet_type": "vegan",
        "days_to_expiry_at_purchase": 10, "user_engaged_with_deal": 0, "created_at": None,
    }
    row.update(kw)
    return row


def shopper(uid: str, **kw) -> dict:
    row = {
        "user_id": uid, "age": 30, "gender": "female", "diet_type": "vegan", "allergies": "[]",
        "prefers_discount": False, "location_lat": Decimal("1.0000000"), "location_lon": Decimal("1.0000000"),
        "preferred_categories": [], "last_purchase_date": None, "created_at": None, "updated_at": None,
    }
    row.update(kw)
    return row


def frame(spark, table: str, rows: list[dict]):
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
