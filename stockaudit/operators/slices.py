"""The dashboard's figures as table operators over a slice of sales.

A slice is sales restricted to chosen years and countries. Cancellations
are never sliced: a narrow slice is set against cancellations of every year
and country, as the dashboard does. A caller who wants like-for-like
figures slices the cancellations too. Sums here skip nulls and are 0 when
nothing is added, and nothing is rounded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.functions.numeric import abc_class, percent, sum_or_zero
from stockaudit.operators.ranking import with_row_position
from stockaudit.schema import ABC_A_MAX, ABC_B_MAX, DEFAULT_COUNTRIES
from stockaudit.session import materialize


def _member(col: str, values: Iterable | None):
    if values is None:
        return F.lit(True)
    values = list(values)
    return F.col(col).isin(*values) if values else F.lit(False)


def slice_sales(sales: DataFrame, years: Iterable[int] | None = None,
                countries: Iterable[str] | None = DEFAULT_COUNTRIES) -> DataFrame:
    """Lines whose year and country are in the lists; None means every
    value and an empty list selects nothing. The filter reaches the Parquet
    scan, and partition pruning applies when ledgers are stored by year."""
    return sales.filter(_member("year", years) & _member("country", countries))


def filter_options(sales: DataFrame) -> DataFrame:
    """The distinct years (as text) and countries a user can pick."""
    years = sales.select(F.lit("year").alias("dimension"), F.col("year").cast("string").alias("value")).distinct()
    countries = sales.select(F.lit("country").alias("dimension"), F.col("country").alias("value")).distinct()
    return years.unionByName(countries)


def sales_kpis(sliced: DataFrame) -> DataFrame:
    """One row: revenue and the distinct SKUs, invoices and countries."""
    return sliced.agg(
        sum_or_zero(F.col("line_value")).alias("revenue"),
        F.count_distinct("sku").cast("bigint").alias("skus"),
        F.count_distinct("invoice_no").cast("bigint").alias("invoices"),
        F.count_distinct("country").cast("bigint").alias("countries"))


def kpis_by_slice(sales: DataFrame) -> DataFrame:
    """The headline figures for every (year, country) slice at once, plus
    the slice's line count."""
    return sales.groupBy("year", "country").agg(
        sum_or_zero(F.col("line_value")).alias("revenue"),
        F.count_distinct("sku").cast("bigint").alias("skus"),
        F.count_distinct("invoice_no").cast("bigint").alias("invoices"),
        F.count(F.lit(1)).cast("bigint").alias("lines"))


def revenue_abc(sliced: DataFrame, a: float = ABC_A_MAX, b: float = ABC_B_MAX,
                by: tuple[str, ...] = ()) -> DataFrame:
    """Per SKU (within ``by`` groups): revenue, units, position (k - 1) / n in
    the revenue ranking, greatest first, and the ABC class of that position.
    Tied revenues take consecutive positions in an arbitrary order."""
    per_sku = sliced.groupBy(*by, "sku").agg(
        sum_or_zero(F.col("line_value")).alias("revenue"), sum_or_zero(F.col("quantity")).alias("units"))
    ranked = with_row_position(per_sku, "revenue", "sku", by=by, out="position_pct")
    return ranked.select(*by, "sku", "revenue", "units", "position_pct",
                         abc_class(F.col("position_pct"), a, b).alias("abc_class"))


def revenue_abc_by_country(sales: DataFrame, a: float = ABC_A_MAX, b: float = ABC_B_MAX) -> DataFrame:
    """:func:`revenue_abc` computed separately within every country."""
    return revenue_abc(sales, a, b, by=("country",))


def revenue_abc_summary(sliced: DataFrame, a: float = ABC_A_MAX, b: float = ABC_B_MAX) -> DataFrame:
    """Per revenue-ranked class: SKU count, revenue and share of revenue."""
    per_class = revenue_abc(sliced, a, b).groupBy("abc_class").agg(
        F.count(F.lit(1)).cast("bigint").alias("skus"), F.sum("revenue").alias("revenue"))
    # The window spans the (at most three) class rows.
    total = F.sum("revenue").over(Window.partitionBy())
    return per_class.withColumn("revenue_pct", percent(F.col("revenue"), total))


def _period() -> F.Column:
    return F.format_string("%d-%02d", F.col("year"), F.col("month"))


def monthly_revenue(sliced: DataFrame) -> DataFrame:
    """Revenue per calendar month with a ``YYYY-MM`` period; months without
    lines are absent."""
    return (sliced.groupBy("year", "month").agg(sum_or_zero(F.col("line_value")).alias("revenue"))
            .select("year", "month", _period().alias("period"), "revenue"))


def monthly_revenue_by_country(sales: DataFrame) -> DataFrame:
    """:func:`monthly_revenue` for every country at once."""
    return (sales.groupBy("country", "year", "month").agg(sum_or_zero(F.col("line_value")).alias("revenue"))
            .select("country", "year", "month", _period().alias("period"), "revenue"))


def sku_descriptions(sliced: DataFrame) -> DataFrame:
    """Distinct (sku, description) pairs; one SKU can have several."""
    return sliced.select("sku", "description").distinct()


def sliced_cancellation_rate(sliced: DataFrame, cancellations: DataFrame, min_units: float = 100,
                             n: int = 20) -> DataFrame:
    """The ``n`` slice SKUs with more than ``min_units`` sold and the highest
    rate of units cancelled (all cancellations, absolute, unrounded), one
    row per description the SKU has in the slice.

    Sales are aggregated once per (sku, description) and materialized; that
    table gives both the units sold and the descriptions. The top set has at most ``n`` rows
    and is broadcast.
    """
    pairs = materialize(sliced.groupBy("sku", "description").agg(F.sum("quantity").alias("quantity")))
    sold = pairs.groupBy("sku").agg(sum_or_zero(F.col("quantity")).alias("sold"))
    cancelled = cancellations.groupBy("sku").agg(sum_or_zero(F.abs(F.col("quantity"))).alias("cancelled"))
    rates = (sold.join(cancelled, "sku", "left").fillna(0.0, ["cancelled"])
             .filter(F.col("sold") > min_units)
             .withColumn("rate", percent(F.col("cancelled"), F.col("sold"))))
    top = rates.orderBy(F.col("rate").desc_nulls_last(), "sku").limit(n)
    # Every slice SKU has at least one description row, so the inner join
    # keeps every top SKU.
    return (pairs.select("sku", "description").join(F.broadcast(top), "sku")
            .select("sku", "description", "sold", "cancelled", "rate"))


def negative_balances(sliced: DataFrame, cancellations: DataFrame) -> DataFrame:
    """(sku, description) pairs whose slice units plus all cancellation
    units are below zero, most negative first."""
    cols = ["sku", "description", "quantity"]
    net = (sliced.select(*cols).unionByName(cancellations.select(*cols))
           .groupBy("sku", "description").agg(sum_or_zero(F.col("quantity")).alias("net_units")))
    return net.filter(F.col("net_units") < 0)


def audit_counts(anomalies: DataFrame, balances: DataFrame) -> DataFrame:
    """One row: the number of anomaly rows and of negative-balance pairs.
    Each count is a scalar subquery, so no join of the two is needed."""
    n_balances = balances.select(F.count(F.lit(1))).scalar()
    return anomalies.agg(F.count(F.lit(1)).cast("bigint").alias("anomalies")).select(
        "anomalies", n_balances.cast("bigint").alias("negative_balances"))
