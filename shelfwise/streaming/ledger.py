"""Running stock ledger over a stream of order requests.

Each lot's running stock is the state of a ``applyInPandasWithState``
operator keyed by product_id, so a lot's orders are applied by one task at
a time while lots are spread over all tasks.  Within a micro-batch a lot's
orders are applied in (received_at, order_id) order; batches arrive in
arrival order, and an order that turns up late is applied when it does.
The ids of all orders are kept as state, so a replayed copy is dropped
however late it is, and no order is ever lost to a watermark.

Each micro-batch is written to its own folder, overwritten on a retry, and
the checkpoint records offsets and state, so a restarted query resumes
without applying any order twice.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from shelfwise.config import DEFAULT_STOCK
from shelfwise.sources.tables import read_stream

OUTPUT_SCHEMA = "order_id long, product_id string, status string, stock_after long"
STATE_SCHEMA = "stock long"


def _apply_orders(key, batches, state):
    rows = pd.concat(list(batches), ignore_index=True)
    rows = rows.sort_values(["received_at", "order_id"], kind="stable")
    known = bool(rows["_known_product"].iloc[0])
    if not known:
        yield pd.DataFrame({"order_id": rows["order_id"].astype("int64"), "product_id": rows["product_id"],
                            "status": ["bad_quantity" if (pd.isna(q) or q < 1) else "unknown_product"
                                       for q in rows["quantity"]],
                            "stock_after": pd.array([None] * len(rows), dtype="Int64")})
        return
    stock = int(state.get[0]) if state.exists else int(rows["start_stock"].iloc[0])
    status, after = [], []
    for q, user_known in zip(rows["quantity"], rows["_known_user"]):
        if pd.isna(q) or q < 1:
            status.append("bad_quantity")
        elif q > stock:
            status.append("insufficient_stock")
        elif not user_known:
            status.append("unknown_user")
        else:
            status.append("accepted")
            stock -= int(q)
        after.append(stock)
    state.update((stock,))
    yield pd.DataFrame({"order_id": rows["order_id"].astype("int64"), "product_id": rows["product_id"],
                        "status": status, "stock_after": pd.array(after, dtype="Int64")})


def ledger_stream(spark: SparkSession, orders_path: str, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The streaming ledger DataFrame (not started) over order-request files at ``orders_path``."""
    orders = read_stream(spark, orders_path, "order_requests").dropDuplicates(["order_id"])
    lots = products.select("product_id", F.coalesce(F.col("inventory_quantity"), F.lit(DEFAULT_STOCK))
                           .cast("long").alias("start_stock"), F.lit(True).alias("_known_product"))
    users = shoppers.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    enriched = orders.join(lots, "product_id", "left").join(users, "user_id", "left").select(
        "order_id", "received_at", "product_id", "quantity", "start_stock",
        F.coalesce(F.col("_known_product"), F.lit(False)).alias("_known_product"),
        F.coalesce(F.col("_known_user"), F.lit(False)).alias("_known_user"),
    )
    return enriched.groupBy("product_id").applyInPandasWithState(
        _apply_orders, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def run_ledger(spark: SparkSession, orders_path: str, products: DataFrame, shoppers: DataFrame,
               output_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the ledger; each micro-batch overwrites its own ``batch=<id>`` folder."""
    stream = ledger_stream(spark, orders_path, products, shoppers)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """The ledger written so far: one row per order."""
    return spark.read.schema(OUTPUT_SCHEMA + ", batch long").parquet(output_dir).drop("batch")
