"""Repeated keys are counted in tasks of bounded size."""

from shelfwise.operators import ingest, validation


def test_repeated_keys_are_counted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ingest, "TASK_ROWS", 10)
    keys = [*range(60), 7, 7, 33, None, None]
    columns = ", ".join(f"{c} int" for c in dict.fromkeys(validation.REQUIRED["purchases"] + ["discount_percent"]))
    table = spark.createDataFrame([(k, *[1] * columns.count(",")) for k in keys], columns)
    found = validation._violations(table, "purchases")
    assert found.rdd.getNumPartitions() >= 7 + 1
    assert sorted((r.row_key, r.rule) for r in found.where("row_key is not null").collect()) == [
        ("33", "duplicate_key"), ("7", "duplicate_key")]
