"""Relations that must hold on the real tables whatever the data holds."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockaudit.operators import cleaning, reconciliation, slices, turnover
from stockaudit.plans.ingest import load_extracts
from stockaudit.sources.ledgers import load_ledgers


def test_net_is_sold_plus_cancelled(spark, sf001):
    status = reconciliation.stock_status_all(*load_ledgers(spark, sf001))
    bad = status.filter(F.col("units_sold").isNotNull() & F.col("units_cancelled").isNotNull()
                        & F.col("net_units").isNotNull()
                        & (F.abs(F.col("net_units") - F.col("units_sold") - F.col("units_cancelled")) > 1e-6))
    assert bad.count() == 0


def test_every_sku_has_exactly_one_class(spark, sf001):
    sales, _ = load_ledgers(spark, sf001)
    skus = sales.select("sku").distinct().count()
    assert sum(r.skus for r in turnover.abc_summary(sales).collect()) == skus
    revenue = slices.revenue_abc(sales)
    assert revenue.count() == skus and revenue.select("sku").distinct().count() == skus
    pairs = sales.select("sku", "description").distinct().count()
    assert turnover.sku_turnover(sales).count() == pairs


def test_rule_counts_add_up_to_the_input(spark, sf001):
    current, legacy = load_extracts(spark, sf001)
    log = {r.step: r.lines for r in cleaning.cleaning_log(cleaning.canonical_lines(current, legacy)).collect()}
    total = current.count() + legacy.count()
    assert log["removed_total"] + log["remaining"] == total
    assert sum(log[s] for s in ("invalid_date", "nonpositive_price", "zero_quantity", "system_code",
                                "blank_description")) == log["removed_total"]


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    sales, _ = load_ledgers(spark, sf001)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(turnover.peak_slots_all(sales).collect())
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = sorted(turnover.peak_slots_all(sales).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other
