"""Forecasts cover the months after the data and beat a flat mean on
held-out months."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockaudit.operators.forecast import month_index, sku_demand_forecast
from stockaudit.sources.ledgers import load_ledgers


def test_forecast_months_follow_the_data(spark, sf001):
    sales, _ = load_ledgers(spark, sf001)
    out = sku_demand_forecast(sales, horizon=3)
    months = sorted({(r.year, r.month) for r in out.select("year", "month").collect()})
    assert months == [(2012, 1), (2012, 2), (2012, 3)]
    assert out.select("sku").distinct().count() == sales.select("sku").distinct().count()
    assert out.filter(F.col("forecast_units").isNull()).count() == 0


def test_held_out_accuracy_beats_flat_mean(spark, sf001):
    sales, _ = load_ledgers(spark, sf001)
    train_until = 2011 * 12 + 8 - 1  # fit through August 2011, score Sep-Nov 2011
    pred = sku_demand_forecast(sales, horizon=3, train_until=train_until)
    idx = month_index(F.col("year"), F.col("month"))
    monthly = sales.groupBy("sku", idx.alias("idx")).agg(F.sum("quantity").alias("units"))
    actual = (pred.select("sku", idx.alias("idx"), "forecast_units")
              .join(monthly, ["sku", "idx"], "left").fillna(0.0, ["units"]))
    flat = (monthly.filter(F.col("idx") <= train_until).groupBy("sku")
            .agg((F.sum("units") / (F.lit(train_until + 1) - F.min("idx"))).alias("flat")))
    scored = actual.join(flat, "sku").agg(
        F.avg(F.abs(F.col("forecast_units") - F.col("units"))).alias("model"),
        F.avg(F.abs(F.col("flat") - F.col("units"))).alias("baseline")).first()
    assert scored.model < scored.baseline
