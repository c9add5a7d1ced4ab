"""Time courses: busy periods, stock cards and lasting shifts in demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.functions.numeric import sum_or_zero
from stockaudit.operators.reconciliation import movements
from stockaudit.session import materialize

#: Longest pause within a busy period, in minutes.
LONGEST_PAUSE = 30
#: Chance up to which a change of level counts as a shift.
SHIFT_CHANCE = 0.05


def trading_bursts(sales: DataFrame, pause: int = LONGEST_PAUSE) -> DataFrame:
    """Unbroken busy periods: from ``started_at`` to ``ended_at`` no two sales follow
    each other by more than ``pause`` minutes. With invoices, lines, units and revenue.

    Periods are found day by day, and a table with one row per day then joins those
    that pass midnight, however many days they last. No task sorts the whole ledger.
    """
    cells = materialize(sales.groupBy("invoice_ts", "invoice_no").agg(
        F.count(F.lit(1)).alias("lines"), sum_or_zero(F.col("quantity")).alias("units"),
        sum_or_zero(F.col("line_value")).alias("revenue")))
    day = Window.partitionBy("day").orderBy("invoice_ts")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    longest = F.expr(f"INTERVAL '{int(pause)}' MINUTE")
    moments = (cells.select("invoice_ts").distinct().withColumn("day", F.to_date("invoice_ts"))
               .withColumn("before", F.lag("invoice_ts").over(day)))
    begins = F.col("before").isNull() | (F.col("invoice_ts") > F.col("before") + longest)
    moments = materialize(moments.withColumn("start", F.max(F.when(begins, F.col("invoice_ts"))).over(so_far)).drop("before"))

    days = moments.groupBy("day").agg(F.min("invoice_ts").alias("first"), F.max("invoice_ts").alias("last"),
                                      F.max("start").alias("tail"))
    order = Window.orderBy("day")
    goes_on = F.coalesce(F.col("first") <= F.lag("last").over(order) + longest, F.lit(False))
    days = days.withColumn("goes_on", goes_on)
    # A day that is one period and continues another has no start of its own.
    own = F.when((F.col("tail") > F.col("first")) | ~F.col("goes_on"), F.col("tail"))
    days = days.withColumn("tail_start", F.last(own, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    head = F.when(F.col("goes_on"), F.lag("tail_start").over(order)).otherwise(F.col("first"))
    days = days.select("day", "first", head.alias("head"))
    started = (moments.join(days, "day")
               .select("invoice_ts", F.when(F.col("start") == F.col("first"), F.col("head")).otherwise(F.col("start"))
                       .alias("started_at")))
    return (cells.join(started, "invoice_ts").groupBy("started_at").agg(
        F.max("invoice_ts").alias("ended_at"), F.count_distinct("invoice_no").alias("invoices"), F.sum("lines").alias("lines"),
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))


def sku_movement_history(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """A stock card per SKU: one row per moment and invoice with its lines and signed
    units, its place ``movement`` and the ``balance`` after it, which starts from 0.

    Places and balances run within a SKU's month and start from what its earlier
    months add up to, so a product with a large part of all lines is spread over tasks.
    """
    rows = materialize(movements(sales, cancellations, ["sku", "invoice_ts", "invoice_no", "quantity"])
                       .groupBy("sku", "invoice_ts", "invoice_no")
                       .agg(F.count(F.lit(1)).alias("lines"), sum_or_zero(F.col("quantity")).alias("units"))
                       .withColumn("month", F.trunc("invoice_ts", "month")))
    earlier = Window.partitionBy("sku").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy("sku", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("units").alias("total"))
    months = months.select("sku", "month", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("places"),
                           F.coalesce(F.sum("total").over(earlier), F.lit(0.0)).alias("opening"))
    within = Window.partitionBy("sku", "month").orderBy("invoice_ts", "invoice_no")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.join(months, ["sku", "month"])
            .select("sku", "invoice_ts", "invoice_no", (F.col("places") + F.row_number().over(within)).alias("movement"), "lines",
                    "units", (F.col("opening") + F.sum("units").over(so_far)).alias("balance")))


def demand_level_shifts(sales: DataFrame) -> DataFrame:
    """Per SKU with two months or more: the month from which its demand most clearly
    lies on another level, the level before and after, and whether that is a shift
    rather than chance, by Pettitt's test.

    The test only compares months, so one odd month can't pass for a shift however
    extreme it is. Months run to the last complete one of the ledger, and those without
    a sale count as 0. The comparisons of all pairs of months follow from their ranks.
    """
    at = F.col("year") * 12 + F.col("month") - 1
    monthly = materialize(sales.groupBy("sku", at.alias("at")).agg(sum_or_zero(F.col("quantity")).alias("units")))
    last = monthly.agg(F.max("at")).first()[0]
    spans = monthly.groupBy("sku").agg(F.min("at").alias("first")).filter(F.col("first") < F.lit(last) - 1)
    months = (spans.select("sku", F.explode(F.sequence("first", F.lit(last).cast("int") - 1)).alias("at"))
              .join(monthly, ["sku", "at"], "left").withColumn("units", F.coalesce("units", F.lit(0.0))))
    sku = Window.partitionBy("sku")
    so_far = sku.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ties = F.count(F.lit(1)).over(Window.partitionBy("sku", "units"))
    months = months.withColumns({"n": F.count(F.lit(1)).over(sku), "t": F.row_number().over(sku.orderBy("at")),
                                 "twice_rank": 2 * F.rank().over(sku.orderBy("units")) - 1 + ties})
    months = months.withColumns({"score": F.abs(F.col("t") * (F.col("n") + 1) - F.sum("twice_rank").over(so_far)),
                                 "before": F.sum("units").over(so_far), "whole": F.sum("units").over(sku)})
    best = months.filter("t < n").groupBy("sku").agg(
        F.max_by(F.struct("at", "t", "n", "score", "before", "whole"), F.struct("score", -F.col("t"))).alias("b")).select("sku", "b.*")
    chance = F.least(2 * F.exp(-6.0 * F.col("score") ** 2 / (F.col("n") ** 3 + F.col("n") ** 2)), F.lit(1.0))
    starts = F.col("at") + 1
    return best.select(
        "sku", F.floor(starts / 12).cast("int").alias("year"), (starts % 12 + 1).cast("int").alias("month"),
        F.col("score").cast("bigint").alias("statistic"), chance.alias("p_value"), (F.col("before") / F.col("t")).alias("mean_before"),
        ((F.col("whole") - F.col("before")) / (F.col("n") - F.col("t"))).alias("mean_after"), (chance <= SHIFT_CHANCE).alias("is_shift"))
