"""Summaries of the clean ledgers: quality, totals and description
conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockaudit.functions.numeric import sum_or_zero


def _both(sales: DataFrame, cancellations: DataFrame, cols: list[str]) -> DataFrame:
    return sales.select(*cols).unionByName(cancellations.select(*cols))


def quality_summary(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Over both ledgers: first and last date, distinct SKUs, non-null
    customers and countries, and the count and share of missing customers."""
    lines = _both(sales, cancellations, ["invoice_ts", "sku", "customer_id", "country"])
    return lines.agg(
        F.to_date(F.min("invoice_ts")).alias("first_date"),
        F.to_date(F.max("invoice_ts")).alias("last_date"),
        F.count_distinct("sku").cast("bigint").alias("skus"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.count_distinct("country").cast("bigint").alias("countries"),
        F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("null_customers"),
        F.count(F.lit(1)).alias("__rows"),
    ).select("first_date", "last_date", "skus", "customers", "countries", "null_customers",
             (F.col("null_customers") * F.lit(100.0) / F.nullif(F.col("__rows"), F.lit(0)))
             .alias("null_customer_pct"))


def invoice_totals(sales: DataFrame) -> DataFrame:
    """Per sales invoice: lines, units and total value (0 when all null)."""
    return sales.groupBy("invoice_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        sum_or_zero(F.col("quantity")).alias("units"),
        sum_or_zero(F.col("line_value")).alias("total"))


def sales_totals(sales: DataFrame) -> DataFrame:
    """Total revenue and the average ticket: the mean of per-invoice totals,
    where an invoice with no priced line counts as 0."""
    per_invoice = sales.groupBy("invoice_no").agg(sum_or_zero(F.col("line_value")).alias("total"))
    return per_invoice.agg(sum_or_zero(F.col("total")).alias("revenue"),
                           F.avg("total").alias("avg_ticket"))


def sku_description_conflicts(sales: DataFrame) -> DataFrame:
    """SKUs sold under at least two descriptions: how many, the SKU's lines,
    and its least and greatest description. Lines are counted per
    (sku, description) first, so the string extremes run over pairs."""
    pairs = sales.groupBy("sku", "description").agg(F.count(F.lit(1)).alias("lines"))
    per_sku = pairs.groupBy("sku").agg(
        F.count(F.lit(1)).cast("bigint").alias("descriptions"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.min("description").alias("first_description"),
        F.max("description").alias("last_description"))
    return per_sku.filter(F.col("descriptions") >= 2)
