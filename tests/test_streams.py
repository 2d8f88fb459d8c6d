"""The streaming ledger equals the batch ledger, also across a stop and restart."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import ingest


def test_seen_offer_merge_is_order_free(spark):
    # Made-up sightings; the pair (u1, p1) has two rows at its latest time.
    rows = [(1, "u1", "p1", "2025-07-01 10:00:00", 5), (2, "u1", "p1", "2025-07-02 10:00:00", None),
            (3, "u1", "p1", "2025-07-02 10:00:00", 15), (4, "u2", "p1", "2025-07-01 09:00:00", None),
            (5, "u1", "p1", "2025-07-01 10:00:00", 5)]
    seen = spark.createDataFrame(rows, "n int, user_id string, product_id string, last_seen string, discount_shown int") \
        .withColumn("last_seen", F.col("last_seen").cast("timestamp_ntz"))
    whole = {tuple(r) for r in ingest.merge_seen_offers(seen.drop("n")).collect()}
    for first in ([1, 2], [3, 4, 5], [5]):
        batch1 = seen.where(F.col("n").isin(first)).drop("n")
        batch2 = seen.where(~F.col("n").isin(first)).drop("n")
        merged = ingest.merge_seen_offers(batch2, ingest.merge_seen_offers(batch1))
        assert {tuple(r) for r in merged.collect()} == whole
    by_pair = {(r[0], r[1]): r for r in whole}
    assert by_pair[("u1", "p1")][3] == 4 and by_pair[("u1", "p1")][4] == 15
    assert by_pair[("u2", "p1")][4] is None
