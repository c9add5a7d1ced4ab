"""Approximate summaries stay within their stated error of the exact
answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockaudit.operators import approx, quality, slices, turnover
from stockaudit.operators.ranking import with_percent_rank
from stockaudit.functions.numeric import abc_class
from stockaudit.sources.ledgers import load_ledgers


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _within(estimate, exact, rel):
    return abs(estimate - exact) <= rel * exact if exact >= 100 else estimate == exact


def test_sales_kpis_estimates(spark, tables):
    sales, _ = load_ledgers(spark, tables)
    sliced = slices.slice_sales(sales)
    est = approx.approx_sales_kpis(sliced).first()
    exact = slices.sales_kpis(sliced).first()
    assert est.revenue == pytest.approx(exact.revenue)
    for c in ("skus", "invoices", "countries"):
        assert _within(est[c], exact[c], 0.05), c


def test_quality_estimates(spark, tables):
    est = approx.approx_quality_summary(*load_ledgers(spark, tables)).first()
    exact = quality.quality_summary(*load_ledgers(spark, tables)).first()
    assert (est.first_date, est.last_date, est.null_customers) == (exact.first_date, exact.last_date,
                                                                   exact.null_customers)
    for c in ("skus", "customers", "countries"):
        assert abs(est[c] - exact[c]) <= 0.05 * exact[c], c


def test_abc_classes_match_exact_away_from_borders(spark, tables):
    sales, _ = load_ledgers(spark, tables)
    per_sku = turnover.sku_units(sales)
    exact = with_percent_rank(per_sku, "units", out="p").select("sku", "p", abc_class(F.col("p")).alias("exact"))
    got = approx.approx_abc_classes(sales).join(exact, "sku").collect()
    assert len(got) == per_sku.count()
    for r in got:
        near = abs(r.p - 0.2) <= 0.01 or abs(r.p - 0.5) <= 0.01
        assert near or r.abc_class == r.exact, (r.sku, r.p, r.abc_class, r.exact)


def test_top_skus_keep_every_heavy_hitter(spark, tables):
    sales, _ = load_ledgers(spark, tables)
    positive = sales.filter(F.col("quantity") > 0)
    total = positive.agg(F.sum("quantity")).first()[0]
    exact = {r.sku: r.u for r in positive.groupBy("sku").agg(F.sum("quantity").alias("u")).collect()}
    got = {r.sku: r.units_estimate for r in approx.approx_top_skus(sales).collect()}
    for sku, units in exact.items():
        if units >= 0.01 * total:
            assert sku in got
        if units < 0.005 * total:
            assert sku not in got
    for sku, est in got.items():
        assert abs(est - exact[sku]) <= 0.001 * total


def test_top_skus_with_small_counter_budget_and_a_hot_key(spark):
    # Made-up lines: one code holds a third of all units, the rest spread thin.
    rows = [("HOT", 10.0)] * 3000 + [(f"C{i % 700}", 1.0 + (i % 7)) for i in range(12000)] + [("NEG", -5.0)] * 50
    df = spark.createDataFrame(rows, "sku string, quantity double").repartition(6)
    total = sum(q for _, q in rows if q > 0)
    got = {r.sku: r for r in approx.approx_top_skus(df, min_share=0.01, capacity=100).collect()}
    assert "HOT" in got and "NEG" not in got
    assert abs(got["HOT"].units_estimate - 30000.0) <= total / 101
    assert got["HOT"].share_estimate == pytest.approx(got["HOT"].units_estimate / total)


def test_abc_classes_when_every_unit_is_missing(spark):
    from stockaudit.schema import LEDGER_SCHEMA
    import datetime as dt
    # Made-up ledger lines with no known quantity.
    rows = [(f"{i}", f"S{i % 3}", "D", None, dt.datetime(2011, 1, 1), 1.0, 1, "United Kingdom", False, None,
             2011, 1, "Saturday", 0) for i in range(6)]
    got = approx.approx_abc_classes(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()
    assert sorted((r.sku, r.abc_class) for r in got) == [("S0", "A"), ("S1", "A"), ("S2", "A")]
