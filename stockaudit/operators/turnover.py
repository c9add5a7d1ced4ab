"""Stage-two turnover reports: units, revenue and ABC classes by units.

"Turnover" is units sold. The ABC class ranks by units descending with
``percent_rank`` semantics: position (r - 1) / (n - 1) where r is 1 + the
number of entries with strictly more units; ties share a class and null
units rank last. Money is rounded to pennies, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.functions.numeric import abc_class, percent, round_half_away
from stockaudit.operators.ranking import with_percent_rank
from stockaudit.schema import ABC_A_MAX, ABC_B_MAX
from stockaudit.session import materialize


def sku_turnover(sales: DataFrame, a: float = ABC_A_MAX, b: float = ABC_B_MAX) -> DataFrame:
    """Per (sku, description): units, revenue, distinct invoices, first and
    last sale dates and the ABC class by rank of units over all pairs."""
    per_pair = sales.groupBy("sku", "description").agg(
        F.sum("quantity").alias("units"),
        F.sum("line_value").alias("revenue"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"))
    ranked = with_percent_rank(per_pair, "units")
    return ranked.select(
        "sku", "description", "units",
        round_half_away(F.col("revenue"), 2).alias("revenue"),
        F.col("invoices").cast("bigint").alias("invoices"),
        F.to_date("first_ts").alias("first_sale"),
        F.to_date("last_ts").alias("last_sale"),
        abc_class(F.col("position"), a, b).alias("abc_class"))


def top_turnover(turnover: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` turnover rows with the most units, null units last."""
    return turnover.orderBy(F.col("units").desc_nulls_last(), "sku", "description").limit(n)


def top_sku_seasonality(sales: DataFrame, n: int = 10) -> DataFrame:
    """Monthly units and revenue of the SKUs found in the ``n`` best-selling
    (sku, description) rows, over all lines and descriptions of those SKUs.

    One aggregation at (sku, description, year, month), materialized once,
    feeds both the ranking and the monthly figures, so sales are scanned
    once; the top set holds at most ``n`` SKUs and is broadcast to a
    semi-join.
    """
    cells = materialize(sales.groupBy("sku", "description", "year", "month").agg(
        F.sum("quantity").alias("units"), F.sum("line_value").alias("revenue")))
    top = (cells.groupBy("sku", "description").agg(F.sum("units").alias("units"))
           .orderBy(F.col("units").desc_nulls_last(), "sku", "description").limit(n)
           .select("sku").distinct())
    monthly = cells.groupBy("sku", "year", "month").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    return (monthly.join(F.broadcast(top), "sku", "left_semi")
            .select("sku", "year", "month", "units",
                    round_half_away(F.col("revenue"), 2).alias("revenue")))


def sku_units(sales: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Units and revenue per sku (within ``by`` groups), nulls skipped."""
    return sales.groupBy(*by, "sku").agg(
        F.sum("quantity").alias("units"), F.sum("line_value").alias("revenue"))


def abc_summary(sales: DataFrame, a: float = ABC_A_MAX, b: float = ABC_B_MAX) -> DataFrame:
    """Per units-ranked ABC class of SKUs: SKU count, units, revenue and the
    class's share of revenue (1 decimal), null when all revenue comes to 0."""
    classed = with_percent_rank(sku_units(sales), "units").withColumn(
        "abc_class", abc_class(F.col("position"), a, b))
    per_class = classed.groupBy("abc_class").agg(
        F.count(F.lit(1)).alias("skus"), F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"))
    # The window spans the (at most three) class rows.
    total = F.sum("revenue").over(Window.partitionBy())
    return per_class.select(
        "abc_class", F.col("skus").cast("bigint"), "units",
        round_half_away(F.col("revenue"), 2).alias("revenue"),
        round_half_away(percent(F.col("revenue"), total), 1).alias("revenue_pct"))


def yearly_turnover_abc(sales: DataFrame, a: float = ABC_A_MAX, b: float = ABC_B_MAX) -> DataFrame:
    """Per (year, sku): units, revenue and the units-ranked ABC class among
    the SKUs sold that year."""
    ranked = with_percent_rank(sku_units(sales, ("year",)), "units", by=("year",))
    return ranked.select(
        "year", "sku", "units", round_half_away(F.col("revenue"), 2).alias("revenue"),
        abc_class(F.col("position"), a, b).alias("abc_class"))


def abc_class_migration(sales: DataFrame, a: float = ABC_A_MAX, b: float = ABC_B_MAX) -> DataFrame:
    """SKUs sold in consecutive years whose units-ranked class changes."""
    yearly = yearly_turnover_abc(sales, a, b).select("year", "sku", "abc_class")
    nxt = yearly.select((F.col("year") - 1).alias("year"), "sku", F.col("abc_class").alias("class_to"))
    return (yearly.join(nxt, ["year", "sku"])
            .filter(F.col("abc_class") != F.col("class_to"))
            .select("sku", F.col("year").alias("year_from"),
                    F.col("abc_class").alias("class_from"), "class_to"))


def peak_slots_all(sales: DataFrame) -> DataFrame:
    """Per (weekday, hour) with sales: distinct invoices, units and revenue."""
    return sales.groupBy("weekday", "hour").agg(
        F.count_distinct("invoice_no").cast("bigint").alias("invoices"),
        F.sum("quantity").alias("units"),
        round_half_away(F.sum("line_value"), 2).alias("revenue"))


def peak_slots(sales: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` weekday-hour slots with the most units, null units last."""
    return peak_slots_all(sales).orderBy(F.col("units").desc_nulls_last(), "weekday", "hour").limit(n)
