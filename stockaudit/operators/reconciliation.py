"""Sales set against cancellations: rates, net balances and stock status.

Both ledgers are stacked with a flag for their origin and aggregated in one
pass, so each report needs a single shuffle of partial aggregates instead
of two aggregations and a join. Map-side partial aggregation keeps a hot
product code to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.functions.numeric import percent, round_half_away, sum_or_zero
from stockaudit.schema import STATUS_CRITICAL, STATUS_OK, STATUS_ZERO

FROM_SALES = "from_sales"


def movements(sales: DataFrame, cancellations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Both ledgers' ``columns`` stacked, flagged by origin."""
    cols = list(columns)
    return (sales.select(*cols, F.lit(True).alias(FROM_SALES))
            .unionByName(cancellations.select(*cols, F.lit(False).alias(FROM_SALES))))


def _sold() -> Column:
    return F.when(F.col(FROM_SALES), F.col("quantity"))


def _cancelled_abs() -> Column:
    return F.when(~F.col(FROM_SALES), F.abs(F.col("quantity")))


def cancellation_rate_all(sales: DataFrame, cancellations: DataFrame, min_units: float = 100) -> DataFrame:
    """Per SKU with more than ``min_units`` sold: units sold, units cancelled
    (absolute, per line) and the rate in percent, 2 decimals. SKUs that were
    only ever cancelled are absent; a rate can exceed 100."""
    agg = movements(sales, cancellations, ["sku", "quantity"]).groupBy("sku").agg(
        F.sum(_sold()).alias("units_sold"), sum_or_zero(_cancelled_abs()).alias("units_cancelled"))
    return (agg.filter(F.col("units_sold") > min_units)
            .withColumn("cancel_rate_pct",
                        round_half_away(percent(F.col("units_cancelled"), F.col("units_sold")), 2)))


def cancellation_rate(sales: DataFrame, cancellations: DataFrame, min_units: float = 100,
                      n: int = 20) -> DataFrame:
    """The ``n`` SKUs of :func:`cancellation_rate_all` with the highest rate."""
    return (cancellation_rate_all(sales, cancellations, min_units)
            .orderBy(F.col("cancel_rate_pct").desc_nulls_last(), "sku").limit(n))


def stock_status(net: Column) -> Column:
    """The stock status that a net balance stands for."""
    return F.when(net < 0, F.lit(STATUS_CRITICAL)).when(net == 0, F.lit(STATUS_ZERO)).otherwise(F.lit(STATUS_OK))


def stock_status_all(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per SKU over both ledgers: greatest description, net units, units
    sold and units cancelled (signed) and a stock status.

    Sums are taken per (sku, description) first, so the string maximum is
    computed over distinct pairs rather than over every line.
    """
    other_zero = F.lit(0.0)
    pairs = movements(sales, cancellations, ["sku", "description", "quantity"]).groupBy(
        "sku", "description").agg(
        F.sum("quantity").alias("net_units"),
        F.sum(F.when(F.col(FROM_SALES), F.col("quantity")).otherwise(other_zero)).alias("units_sold"),
        F.sum(F.when(~F.col(FROM_SALES), F.col("quantity")).otherwise(other_zero)).alias("units_cancelled"))
    per_sku = pairs.groupBy("sku").agg(
        F.max("description").alias("description"), F.sum("net_units").alias("net_units"),
        F.sum("units_sold").alias("units_sold"), F.sum("units_cancelled").alias("units_cancelled"))
    return per_sku.withColumn("status", stock_status(F.col("net_units")))


def stock_reconciliation(sales: DataFrame, cancellations: DataFrame, only_negative: bool = True,
                         n: int | None = 20) -> DataFrame:
    """The SKUs with the most negative net balance (``n`` of them), or every
    SKU when ``only_negative`` is false and ``n`` is None."""
    out = stock_status_all(sales, cancellations)
    if only_negative:
        out = out.filter(F.col("net_units") < 0)
    if n is not None:
        out = out.orderBy(F.col("net_units").asc_nulls_last(), "sku").limit(n)
    return out


def cancel_only_skus(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """SKUs with cancellation lines but no sales line: their cancellation
    line count and absolute units cancelled."""
    agg = movements(sales, cancellations, ["sku", "quantity"]).groupBy("sku").agg(
        F.count_if(F.col(FROM_SALES)).alias("sales_lines"),
        F.count_if(~F.col(FROM_SALES)).alias("cancel_lines"),
        sum_or_zero(_cancelled_abs()).alias("units_cancelled"))
    return (agg.filter((F.col("sales_lines") == 0) & (F.col("cancel_lines") > 0))
            .select("sku", F.col("cancel_lines").cast("bigint"), "units_cancelled"))


def country_cancellation_rate(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per country in either ledger: units sold, absolute units cancelled and
    the unrounded rate (null when nothing was sold)."""
    agg = movements(sales, cancellations, ["country", "quantity"]).groupBy("country").agg(
        sum_or_zero(_sold()).alias("units_sold"), sum_or_zero(_cancelled_abs()).alias("units_cancelled"))
    return agg.withColumn("cancel_rate_pct", percent(F.col("units_cancelled"), F.col("units_sold")))


def monthly_net_balance(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per (sku, year, month) in either ledger: units sold, signed units
    cancelled and the net balance."""
    agg = movements(sales, cancellations, ["sku", "year", "month", "quantity"]).groupBy(
        "sku", "year", "month").agg(
        sum_or_zero(_sold()).alias("units_sold"),
        sum_or_zero(F.when(~F.col(FROM_SALES), F.col("quantity"))).alias("units_cancelled"))
    return agg.withColumn("net_units", F.col("units_sold") + F.col("units_cancelled"))


def first_negative_balance_month(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per SKU, the first month whose running net balance since the start is
    below zero, with that running balance. The running sum is per SKU over
    its months, so each window holds one SKU's months only."""
    monthly = monthly_net_balance(sales, cancellations)
    running = F.sum("net_units").over(
        Window.partitionBy("sku").orderBy("year", "month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    negative = monthly.withColumn("running_net", running).filter(F.col("running_net") < 0)
    first = negative.groupBy("sku").agg(F.min(F.struct("year", "month", "running_net")).alias("f"))
    return first.select("sku", "f.year", "f.month", "f.running_net")


def customer_cancellation_rate(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per known customer in either ledger: sales and cancellation lines,
    units sold, absolute units cancelled and the unrounded rate (null when
    nothing was sold). Lines without a customer are left out."""
    lines = movements(sales, cancellations, ["customer_id", "quantity"]).filter(F.col("customer_id").isNotNull())
    agg = lines.groupBy("customer_id").agg(
        F.count_if(F.col(FROM_SALES)).cast("bigint").alias("sales_lines"),
        F.count_if(~F.col(FROM_SALES)).cast("bigint").alias("cancel_lines"),
        sum_or_zero(_sold()).alias("units_sold"), sum_or_zero(_cancelled_abs()).alias("units_cancelled"))
    return agg.withColumn("cancel_rate_pct", percent(F.col("units_cancelled"), F.col("units_sold")))
