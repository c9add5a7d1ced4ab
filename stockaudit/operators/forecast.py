"""Monthly demand forecasts per SKU.

The model is a seasonal level. A SKU's level is the median of its deseasoned
monthly units since its first sale, months without sales counted as 0; the
median resists the occasional huge order. Its season for a calendar month is the
number of order lines in that month over the SKU's monthly average, which a single
huge order doesn't move either. It leans on the season of the whole catalogue as if
``PRIOR_LINES`` further lines a month had followed that, so a SKU with few lines
follows the catalogue and one with many its own pattern.

Training ends with the last complete month of data: when the last sale
falls before the last day of its month, that month is treated as partial
and left out. Forecasts cover the ``horizon`` months after the data ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.functions.numeric import ratio, sum_or_zero


#: Monthly order lines that the catalogue's season counts for.
PRIOR_LINES = 5.0

FORECAST_SCHEMA = "sku string, year int, month int, forecast_units double"


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive months differ by one."""
    return year * F.lit(12) + month - F.lit(1)


def _calendar(idx: Column) -> tuple[Column, Column]:
    return F.floor(idx / F.lit(12)).cast("int"), (F.pmod(idx, F.lit(12)) + F.lit(1)).cast("int")


def sku_demand_forecast(sales: DataFrame, horizon: int = 3, train_until: int | None = None) -> DataFrame:
    """Forecast units per SKU for the ``horizon`` months after the data.

    ``train_until`` (a :func:`month_index`) fits on months up to and
    including it and forecasts the months after it instead, which serves
    to measure accuracy on held-out months.
    """
    monthly = (sales.select("sku", month_index(F.col("year"), F.col("month")).alias("idx"), "quantity")
               .groupBy("sku", "idx").agg(sum_or_zero(F.col("quantity")).alias("units"), F.count(F.lit(1)).alias("lines")))
    if train_until is None:
        # One small job finds where the data ends; the month bounds are then
        # constants of the plan.
        last = sales.agg(F.max("invoice_ts").alias("ts")).select(
            month_index(F.year("ts"), F.month("ts")).alias("idx"),
            (F.to_date("ts") < F.last_day("ts")).alias("partial")).first()
        if last is None or last["idx"] is None:
            return sales.sparkSession.createDataFrame([], FORECAST_SCHEMA)
        train_end = F.lit(last["idx"] - (1 if last["partial"] else 0))
        first_target = F.lit(last["idx"] + 1)
    else:
        train_end = F.lit(train_until)
        first_target = F.lit(train_until + 1)
    training = monthly.filter(F.col("idx") <= train_end)

    totals = training.groupBy("idx").agg(F.sum("units").alias("total"))
    _, month = _calendar(F.col("idx"))
    by_month = totals.groupBy(month.alias("month")).agg(
        F.avg("total").alias("month_avg"), F.sum("total").alias("month_total"), F.count(F.lit(1)).alias("months"))
    # The window spans the (at most twelve) calendar-month rows.
    whole = Window.partitionBy()
    overall = F.sum("month_total").over(whole) / F.sum("months").over(whole)
    season = by_month.select("month", F.coalesce(ratio(F.col("month_avg"), overall), F.lit(1.0)).alias("season"))

    span = (training.groupBy("sku").agg(F.min("idx").alias("first_idx"))
            .select("sku", F.explode(F.sequence("first_idx", train_end)).alias("idx")))
    series = (span.join(training, ["sku", "idx"], "left").withColumn("month", month)
              .join(F.broadcast(season), "month")
              .select("sku", "month", F.coalesce("units", F.lit(0.0)).alias("units"),
                      F.coalesce("lines", F.lit(0)).alias("lines"), "season"))
    level = series.groupBy("sku").agg(
        F.median(F.coalesce(ratio(F.col("units"), F.col("season")), F.lit(0.0))).alias("level"),
        F.avg("lines").alias("usual_lines"))
    own = series.groupBy("sku", "month").agg(F.avg("lines").alias("month_lines"))

    targets = level.select("sku", "level", "usual_lines", F.explode(
        F.sequence(first_target, first_target + F.lit(horizon - 1))).alias("idx"))
    year, month = _calendar(F.col("idx"))
    common = F.coalesce("season", F.lit(1.0))
    own_season = ((F.coalesce("month_lines", F.col("usual_lines") * common) + PRIOR_LINES * common)
                  / (F.col("usual_lines") + PRIOR_LINES))
    return (targets.select("sku", "level", "usual_lines", year.alias("year"), month.alias("month"))
            .join(F.broadcast(season), "month", "left").join(own, ["sku", "month"], "left")
            .select("sku", "year", "month", (F.col("level") * own_season).alias("forecast_units")))
