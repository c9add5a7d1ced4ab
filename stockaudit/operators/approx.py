"""Approximate summaries for ledgers too large for exact distinct counts or
exact global ranks.

* Distinct counts use Theta sketches: exact while a column has fewer
  distinct values than the sketch's nominal size, and within about 1% above
  it, with a fixed memory per aggregation buffer.
* The units-ranked ABC class uses a KLL quantile sketch of per-SKU units,
  built in one aggregation and read back per SKU as a scalar subquery.
* Heavy hitters use mergeable Misra-Gries summaries: one ``mapInPandas``
  pass keeps a bounded set of counters per partition, and the summaries
  are summed by SKU.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockaudit.functions import kernels
from stockaudit.functions.numeric import abc_class, sum_or_zero
from stockaudit.session import ensure_checkpoint_dir
from stockaudit.schema import ABC_A_MAX, ABC_B_MAX

# log2 of the Theta sketch's nominal entries: exact below 16384 distinct
# values, relative standard error about 0.8% above.
THETA_LG_ENTRIES = 14
# KLL accuracy parameter: exact below this many SKUs, rank error about
# 0.04% above.
KLL_K = 8000
# Misra-Gries counters per partition: units undercount by at most
# 1 / (capacity + 1) of the total.
HEAVY_HITTER_CAPACITY = 2000


def approx_distinct(c: str) -> Column:
    """Estimated number of distinct non-null values of ``c``."""
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(c, THETA_LG_ENTRIES)), F.lit(0)).cast("bigint")


def approx_sales_kpis(sliced: DataFrame) -> DataFrame:
    """Revenue (exact) and estimated distinct SKUs, invoices and countries."""
    return sliced.agg(sum_or_zero(F.col("line_value")).alias("revenue"), approx_distinct("sku").alias("skus"),
                      approx_distinct("invoice_no").alias("invoices"), approx_distinct("country").alias("countries"))


def approx_quality_summary(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """:func:`stockaudit.operators.quality.quality_summary` with estimated
    distinct SKUs, customers and countries; dates and null counts exact."""
    cols = ["invoice_ts", "sku", "customer_id", "country"]
    lines = sales.select(*cols).unionByName(cancellations.select(*cols))
    return lines.agg(
        F.to_date(F.min("invoice_ts")).alias("first_date"), F.to_date(F.max("invoice_ts")).alias("last_date"),
        approx_distinct("sku").alias("skus"), approx_distinct("customer_id").alias("customers"),
        approx_distinct("country").alias("countries"),
        F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("null_customers"),
        F.count(F.lit(1)).alias("__rows"),
    ).select("first_date", "last_date", "skus", "customers", "countries", "null_customers",
             (F.col("null_customers") * F.lit(100.0) / F.nullif(F.col("__rows"), F.lit(0)))
             .alias("null_customer_pct"))


def _border(sketch: Column, share: float, n: int, n_units: int) -> Column | None:
    """Smallest units value whose position is at most ``share``.

    With values sorted descending, the entry at 0-based index
    k = floor(share x (n - 1)) is the last one whose count of strictly
    larger values can be at most share x (n - 1); any SKU with at least
    that many units is within the share. None means every non-null SKU is.
    """
    k = math.floor(share * (n - 1))
    if k >= n_units:
        return None
    # Ascending normalized rank of that entry, taken half a step low so the
    # lookup is not at the mercy of rounding.
    rank = (n_units - k - 0.5) / n_units
    return F.kll_sketch_get_quantile_double(sketch, F.lit(rank))


def approx_abc_classes(sales: DataFrame, a: float = ABC_A_MAX, b: float = ABC_B_MAX) -> DataFrame:
    """Per SKU: exact units and the units-ranked ABC class read from a
    quantile sketch of all SKUs' units.

    One aggregation builds the sketch and the SKU counts; the sketch has a
    fixed size however many SKUs there are, and is brought to the driver to
    turn the two class borders into constant lookups. Each SKU's class then
    follows from comparing its units with the two borders. SKUs with null
    units rank after all others and take the class of their exact position.
    """
    per_sku = sales.groupBy("sku").agg(F.sum("quantity").alias("units"))
    stats = per_sku.agg(F.kll_sketch_agg_double("units", KLL_K).alias("sketch"),
                        F.count(F.lit(1)).alias("n"), F.count("units").alias("n_units")).first()
    n, n_units = int(stats["n"]), int(stats["n_units"])
    if n <= 1 or n_units == 0:
        # One SKU, or every SKU tied at null units: all share position 0.
        return per_sku.select("sku", "units", F.lit("A").alias("abc_class"))
    sketch = F.lit(bytes(stats["sketch"]))
    units = F.col("units")
    null_class = abc_class(F.lit(n_units / (n - 1)), a, b)
    cls = F.when(units.isNull(), null_class)
    for share, label in ((a, "A"), (b, "B")):
        border = _border(sketch, share, n, n_units)
        cls = cls.when(F.lit(True) if border is None else units >= border, F.lit(label))
    return per_sku.select("sku", "units", cls.otherwise(F.lit("C")).alias("abc_class"))


def approx_top_skus(sales: DataFrame, min_share: float = 0.01,
                    capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """SKUs holding at least ``min_share`` of positive units sold, with
    estimated units and share, from one bounded-memory pass.

    Estimates undercount by at most 1 / (capacity + 1) of the total, so
    every SKU at or above ``min_share`` is kept by keeping estimates at or
    above ``min_share`` less that error; a SKU below ``min_share`` less
    twice the error cannot pass.
    """
    summaries = sales.select("sku", "quantity").mapInPandas(
        kernels.heavy_hitter_summarizer(capacity), "sku string, weight double, is_total boolean")
    merged = summaries.groupBy("is_total", "sku").agg(F.sum("weight").alias("weight"))
    # The merged summaries are small; checkpointing them keeps the pass over
    # the lines to one although both the total and the counters are read.
    ensure_checkpoint_dir(sales.sparkSession)
    merged = merged.checkpoint(eager=True)
    total = merged.filter(F.col("is_total")).select(F.sum("weight")).scalar()
    floor = (F.lit(min_share) - F.lit(1.0 / (capacity + 1))) * total
    return (merged.filter(~F.col("is_total") & (F.col("weight") >= floor))
            .select("sku", F.col("weight").alias("units_estimate"),
                    (F.col("weight") / total).alias("share_estimate")))
