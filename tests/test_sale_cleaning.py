"""Cleaning of sales.  All rows are made up for the tests."""

from shelfwise.operators import ingest
from rows import AS_OF, frame, product, sale, shopper


def test_sales_are_judged_before_they_are_shuffled(spark):
    rows = [sale(1, "A", AS_OF), sale(1, "A", AS_OF), sale(2, "X", AS_OF), sale(3, "A", AS_OF, uid="U9"),
            sale(4, "A", AS_OF, 0), sale(5, None, AS_OF), sale(6, "A", AS_OF, uid=None)]
    classified = ingest.classify_purchases(
        frame(spark, "purchases", rows), frame(spark, "products", [product("A")]), frame(spark, "shoppers", [shopper("U1")]))
    clean = ingest.valid_purchases(classified)
    assert clean._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [r.transaction_id for r in clean.collect()] == [1]
    assert {r.transaction_id: r.failed_rule for r in ingest.quarantined_purchases(classified).collect()} == {
        2: "unknown_product", 3: "unknown_user", 4: "quantity_positive", 5: "unknown_product", 6: "unknown_user"}
