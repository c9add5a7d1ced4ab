"""Customers' orders: sales entered twice, and cancellations without a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.functions.numeric import sum_or_zero


def repeated_orders(sales: DataFrame) -> DataFrame:
    """Orders with the same contents as another order of the same customer.

    An order is all lines of one invoice and customer; lines without a customer
    are left out. Contents are the (SKU, quantity) pairs and how often each
    occurs, compared by two 64-bit hashes and their number, so no order is
    gathered as a list. Each row names the first such order and the days since.
    """
    pairs = (sales.filter("customer_id IS NOT NULL").groupBy("invoice_no", "customer_id", "sku", "quantity")
             .agg(F.count(F.lit(1)).alias("n"), F.min("invoice_ts").alias("placed_at"),
                  sum_or_zero(F.col("line_value")).alias("revenue")))
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "sku", F.col("quantity").isNull(), "quantity", "n")).alias(f"hash_{seed}")
              for seed in (1, 2)]
    orders = pairs.groupBy("invoice_no", "customer_id").agg(
        F.min("placed_at").alias("placed_at"), F.sum("n").alias("lines"), F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("pairs"), *hashes)
    same = Window.partitionBy("customer_id", "lines", "pairs", "hash_1", "hash_2")
    return (orders.withColumn("alike", F.count(F.lit(1)).over(same))
            .withColumn("first", F.min(F.struct("placed_at", "invoice_no")).over(same)).filter("alike > 1")
            .select("invoice_no", "customer_id", "placed_at", "lines", "revenue", "alike",
                    F.col("first.invoice_no").alias("first_invoice_no"),
                    F.datediff("placed_at", "first.placed_at").alias("days_after_first")))


def cancellation_backing(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Cancelled units per customer, SKU and moment, split into those that the
    customer's earlier purchases back and those that nothing explains.

    Purchases fill a balance and cancellations draw on it, never below zero.
    What could not be drawn by some moment is how far the plain running total
    has sunk below zero by then, so two running windows give the answer.
    """
    key = ["customer_id", "sku", "invoice_ts"]
    none = F.lit(0.0)
    bought = sales.select(*key, F.greatest("quantity", none).alias("bought"), none.alias("cancelled"))
    returned = cancellations.select(*key, none.alias("bought"), F.abs("quantity").alias("cancelled"))
    moments = (bought.unionByName(returned).filter("customer_id IS NOT NULL").groupBy(*key)
               .agg(sum_or_zero(F.col("bought")).alias("bought"), sum_or_zero(F.col("cancelled")).alias("units_cancelled")))
    so_far = (Window.partitionBy("customer_id", "sku").orderBy("invoice_ts")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = moments.withColumn("total", F.sum(F.col("bought") - F.col("units_cancelled")).over(so_far))
    missing = total.withColumn("missing", F.greatest(-F.min("total").over(so_far), none))
    before = F.lag("missing", 1, 0.0).over(Window.partitionBy("customer_id", "sku").orderBy("invoice_ts"))
    return (missing.withColumn("units_unbacked", F.col("missing") - before).filter("units_cancelled > 0")
            .select(*key, "units_cancelled", (F.col("units_cancelled") - F.col("units_unbacked")).alias("units_backed"),
                    "units_unbacked"))
