"""Reports that bring several signals of a product together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockaudit.functions.numeric import abc_class, percent, ratio, round_half_away, sum_or_zero
from stockaudit.operators.anomalies import ANOMALY_THRESHOLD, with_zscores
from stockaudit.operators.components import connected_components
from stockaudit.operators.ranking import with_percent_rank
from stockaudit.operators.reconciliation import FROM_SALES, movements, stock_status
from stockaudit.schema import MISSING_SKU, STATUS_CRITICAL
from stockaudit.session import materialize

#: Most that monthly demand may vary, as a share of its mean, to count as steady (X) or fair (Y).
STEADY, FAIR = 0.5, 1.0


def recoded_product_balances(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per SKU: its ``product``, the number of that product's ``codes``, the balance
    of the SKU and of the product, and whether the product's balance explains a
    negative one of the SKU.

    SKUs that share a description are one product, also through a chain of others.
    A product is named by its least SKU. Lines without a SKU are a product of their own.
    Each SKU is linked with the least one of its descriptions, so a description that very
    many SKUs share gives one link for each and no list of them.
    """
    pairs = materialize(movements(sales, cancellations, ["sku", "description", "quantity"])
                        .groupBy("sku", "description").agg(F.sum("quantity").alias("units"))
                        .withColumn("description", F.sha2("description", 256)))
    coded = pairs.filter(F.col("sku") != MISSING_SKU).select("sku", "description")
    least = coded.groupBy("description").agg(F.min("sku").alias("least"))
    products = connected_components(coded.join(least, "description"), "sku", "least").toDF("sku", "product")
    balances = (pairs.groupBy("sku").agg(sum_or_zero(F.col("units")).alias("net_units")).join(products, "sku", "left")
                .withColumn("product", F.coalesce("product", "sku")))
    whole = balances.groupBy("product").agg(F.count(F.lit(1)).alias("codes"), F.sum("net_units").alias("product_net_units"))
    return (balances.join(whole, "product")
            .withColumn("explained", (F.col("net_units") < 0) & (F.col("product_net_units") >= 0))
            .select("sku", "product", "codes", "net_units", "product_net_units", "explained"))


def abc_xyz_classes(sales: DataFrame) -> DataFrame:
    """Per SKU: the ABC class by rank of units, and an XYZ class by how much monthly
    demand varies from the SKU's first sale to the ledger's last month.

    Months without a sale count as 0 but are never made into rows: the spread of
    the months that exist and that of so many zeros are merged by their means.
    """
    month = F.col("year") * 12 + F.col("month")
    monthly = materialize(sales.groupBy("sku", month.alias("at")).agg(F.sum("quantity").alias("units")))
    filled = F.coalesce("units", F.lit(0.0))
    last = monthly.agg(F.max("at")).first()[0]
    per_sku = monthly.groupBy("sku").agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("active"), F.avg(filled).alias("active_mean"),
        F.var_pop(filled).alias("active_variance"), (F.lit(last) - F.min("at") + 1).cast("bigint").alias("months"))
    active, months = F.col("active"), F.col("months")
    squares = active * F.col("active_variance") + F.col("active_mean") ** 2 * active * (months - active) / months
    mean = F.coalesce("units", F.lit(0.0)) / months
    variation = F.when((months > 1) & (F.col("mean_units") > 0), F.sqrt(ratio(squares, months - 1)) / F.col("mean_units"))
    steadiness = (F.when(F.col("variation") <= STEADY, "X").when(F.col("variation") <= FAIR, "Y").otherwise("Z"))
    return (with_percent_rank(per_sku, "units").withColumn("abc_class", abc_class(F.col("position")))
            .withColumn("mean_units", mean).withColumn("variation", variation)
            .select("sku", "abc_class", "months", "mean_units", "variation", steadiness.alias("xyz_class")))


def sku_audit_priorities(sales: DataFrame, cancellations: DataFrame, min_units: float = 100) -> DataFrame:
    """Per SKU of either ledger: net balance and stock status, ABC class, cancellation
    rate, number of anomalous months, and the ``priority`` that follows: 1 for a
    negative balance, 2 for an anomalous month, 3 otherwise.

    Both ledgers are read once, into one row per SKU and month that all signals share.
    """
    sold = F.when(F.col(FROM_SALES), F.col("quantity"))
    returned = F.when(~F.col(FROM_SALES), F.abs("quantity"))
    cells = materialize(movements(sales, cancellations, ["sku", "year", "month", "quantity"])
                        .groupBy("sku", "year", "month").agg(
        F.sum("quantity").alias("net"), F.sum(sold).alias("sold"), F.sum(returned).alias("returned"),
        F.count_if(FROM_SALES).alias("sales_lines")))
    per_sku = cells.groupBy("sku").agg(
        F.sum("net").alias("net_units"), F.sum("sold").alias("sold"), sum_or_zero(F.col("returned")).alias("returned"),
        F.sum("sales_lines").alias("sales_lines"))
    ranked = with_percent_rank(per_sku.filter("sales_lines > 0").select("sku", "sold"), "sold")
    classes = ranked.select("sku", abc_class(F.col("position")).alias("abc_class"))
    series = cells.filter("sales_lines > 0").select("sku", "year", "month", F.coalesce("sold", F.lit(0.0)).alias("units"))
    odd = (with_zscores(series).filter(F.abs("zscore") > ANOMALY_THRESHOLD)
           .groupBy("sku").agg(F.count(F.lit(1)).alias("anomalous_months")))
    rate = F.when(F.col("sold") > min_units, round_half_away(percent(F.col("returned"), F.col("sold")), 2))
    priority = F.when(F.col("status") == STATUS_CRITICAL, 1).when(F.col("anomalous_months") > 0, 2).otherwise(3)
    return (per_sku.join(classes, "sku", "left").join(odd, "sku", "left")
            .withColumn("status", stock_status(F.col("net_units"))).withColumn("cancel_rate_pct", rate)
            .withColumn("anomalous_months", F.coalesce("anomalous_months", F.lit(0)))
            .select("sku", "net_units", "status", "abc_class", "cancel_rate_pct", "anomalous_months",
                    priority.cast("int").alias("priority")))


def audit_state(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per SKU of either ledger: ``net_units``, ``status`` and ``abc_class``."""
    return sku_audit_priorities(sales, cancellations).select("sku", "net_units", "status", "abc_class")


def audit_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """SKUs whose status or ABC class differs between two audits of :func:`audit_state`.
    A SKU that one audit lacks has nulls there."""
    sides = [audit.select("sku", *(F.col(c).alias(f"{c}_{name}") for c in ("status", "abc_class", "net_units")))
             for name, audit in (("before", before), ("after", after))]
    changed = F.expr("status_before IS DISTINCT FROM status_after OR abc_class_before IS DISTINCT FROM abc_class_after")
    critical = F.lit(STATUS_CRITICAL)
    became = F.col("status_after").eqNullSafe(critical) & ~F.col("status_before").eqNullSafe(critical)
    return (sides[0].join(sides[1], "sku", "full").filter(changed)
            .select("sku", "status_before", "status_after", "abc_class_before", "abc_class_after", "net_units_before",
                    "net_units_after", became.alias("became_critical")))
