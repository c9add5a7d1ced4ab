"""Edge cases of thresholds, z-scores, ABC borders and slices, on ledger rows
made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockaudit.operators import anomalies, cleaning, reconciliation, slices, turnover
from stockaudit.schema import LEDGER_SCHEMA
from stockaudit.sources.extracts import require_columns
from tests.frames import raw_frame


def _ledger(spark, rows):
    """Ledger rows from (sku, description, quantity, year, month[, country, price])."""
    full = []
    for i, r in enumerate(rows):
        sku, desc, qty, year, month = r[:5]
        country = r[5] if len(r) > 5 else "United Kingdom"
        price = r[6] if len(r) > 6 else 1.0
        import datetime as dt
        ts = dt.datetime(year, month, 1, 10, 0)
        line_value = None if qty is None or price is None else qty * price
        full.append((f"{i}", sku, desc, qty, ts, price, 1, country, False, line_value, year, month, "Monday", 10))
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def _months(n):
    return [(2009 + (k + 11) // 12, (k + 11) % 12 + 1) for k in range(n)]


def test_eleven_months_can_be_flagged(spark):
    series = [("S", "D", 1.0, y, m) for y, m in _months(10)] + [("S", "D", 100.0, 2010, 11)]
    z = anomalies.monthly_sku_zscores(_ledger(spark, series))
    top = z.orderBy(F.col("zscore").desc()).first()
    assert top.zscore == pytest.approx(3.015113, abs=1e-6)
    assert anomalies.demand_anomalies(_ledger(spark, series)).count() == 1


def test_ten_months_cannot_be_flagged(spark):
    series = [("S", "D", 1.0, y, m) for y, m in _months(9)] + [("S", "D", 100.0, 2010, 10)]
    top = anomalies.monthly_sku_zscores(_ledger(spark, series)).orderBy(F.col("zscore").desc()).first()
    assert top.zscore == pytest.approx(2.846050, abs=1e-6)
    assert anomalies.demand_anomalies(_ledger(spark, series)).count() == 0


def test_single_month_and_constant_series_give_null_scores(spark):
    rows = [("A", "D", 5.0, 2010, 1)] + [("B", "D", 2.0, y, m) for y, m in _months(5)]
    z = anomalies.monthly_sku_zscores(_ledger(spark, rows)).collect()
    assert all(r.zscore is None for r in z)


def test_anomaly_rows_repeat_per_description(spark):
    series = [("S", "D", 1.0, y, m) for y, m in _months(10)] + [("S", "E", 100.0, 2010, 11)]
    got = anomalies.demand_anomalies(_ledger(spark, series)).collect()
    assert sorted(r.description for r in got) == ["D", "E"]


def test_cancellation_threshold_is_strict(spark):
    sales = _ledger(spark, [("P", "D", 100.0, 2010, 1), ("Q", "D", 101.0, 2010, 1)])
    cancel = _ledger(spark, [("P", "D", -5.0, 2010, 1), ("Q", "D", -5.0, 2010, 1), ("Q", "D", 3.0, 2010, 1)])
    got = reconciliation.cancellation_rate(sales, cancel).collect()
    assert [(r.sku, r.units_cancelled) for r in got] == [("Q", 8.0)]
    status = {r.sku: r.units_cancelled for r in reconciliation.stock_status_all(sales, cancel).collect()}
    assert status["Q"] == -2.0


def test_abc_borders_for_ten_skus(spark):
    rows = [(f"S{i}", "D", float(100 - i), 2010, 1) for i in range(10)]
    sales = _ledger(spark, rows)
    units_classes = {r.abc_class: r.skus for r in turnover.abc_summary(sales).collect()}
    assert units_classes == {"A": 2, "B": 3, "C": 5}
    revenue_classes = {r.abc_class: r.skus for r in slices.revenue_abc_summary(sales).collect()}
    assert revenue_classes == {"A": 3, "B": 3, "C": 4}


def test_equal_units_are_all_class_a(spark):
    sales = _ledger(spark, [(f"S{i}", "D", 7.0, 2010, 1) for i in range(6)])
    assert {r.abc_class: r.skus for r in turnover.abc_summary(sales).collect()} == {"A": 6}


def test_empty_slice_gives_zero_kpis(spark):
    sales = _ledger(spark, [("S", "D", 1.0, 2010, 1)])
    for sliced in (slices.slice_sales(sales, years=[]), slices.slice_sales(sales, countries=[])):
        r = slices.sales_kpis(sliced).first()
        assert (r.revenue, r.skus, r.invoices, r.countries) == (0.0, 0, 0, 0)


def test_top_sku_with_apostrophe(spark):
    sales = _ledger(spark, [("O'BRIEN", "D", 50.0, 2010, 1), ("X", "D", 1.0, 2010, 1)])
    got = turnover.top_sku_seasonality(sales, n=1).collect()
    assert [(r.sku, r.units) for r in got] == [("O'BRIEN", 50.0)]


def test_missing_headers_are_all_named(spark):
    raw = raw_frame(spark, [("1", "X", "D", "1", "2010-01-01 10:00:00", "1")],
                    ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "CustomerID"])
    with pytest.raises(ValueError) as err:
        require_columns(raw)
    assert "unit_price" in str(err.value) and "country" in str(err.value)
    with pytest.raises(ValueError):
        cleaning.canonical_lines(raw)


def test_headers_in_another_case_do_not_count(spark):
    raw = raw_frame(spark, [("1",) * 8], ["invoice", "StockCode", "Description", "Quantity", "InvoiceDate",
                                          "Price", "CustomerID", "Country"])
    with pytest.raises(ValueError) as err:
        require_columns(raw)
    assert "invoice_no" in str(err.value)


def test_iterative_trimming_matches_a_plain_loop(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    rows = []
    for s in range(12):
        vals = rng.integers(1, 20, size=24).astype(float)
        vals[rng.integers(0, 24)] = 400.0
        vals[rng.integers(0, 24)] = 150.0
        rows += [(f"S{s}", "D", float(v), y, m) for v, (y, m) in zip(vals, _months(24))]
    sales = _ledger(spark, rows)
    got = {(r.sku, r.year, r.month): (r.round, r.zscore) for r in anomalies.iterative_anomaly_trimming(sales).collect()}
    expected = {}
    for s in range(12):
        series = [(y, m, q) for sku, _, q, y, m in rows if sku == f"S{s}"]
        units = np.array([q for _, _, q in series])
        active = np.ones(len(units), bool)
        k = 0
        while True:
            k += 1
            live = units[active]
            sd = live.std(ddof=1) if len(live) > 1 else 0
            if sd == 0:
                break
            z = (units - live.mean()) / sd
            hit = active & (np.abs(z) > 3)
            if not hit.any():
                break
            for i in np.where(hit)[0]:
                expected[(f"S{s}", series[i][0], series[i][1])] = (k, z[i])
            active &= ~hit
    assert got.keys() == expected.keys()
    assert any(r == 2 for r, _ in got.values())
    for key, (r, z) in expected.items():
        assert got[key][0] == r and got[key][1] == pytest.approx(z)
