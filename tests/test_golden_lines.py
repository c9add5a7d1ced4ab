"""Sixteen raw lines made up for the test, covering every cleaning case, and
the results worked out by hand from the rules each operator states."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockaudit.operators import anomalies, cleaning, quality, reconciliation, slices, turnover
from tests.frames import raw_frame, rows_of

GOLDEN = [
    ("1001", " x1 ", " RED MUG ", "120", "2010-01-04 10:00:00", "2.50", "1", "United Kingdom"),
    ("1001", "X2", "CHILD'S T-LIGHT", "10", "2010-01-04 10:00:00", "40.00", "1", "United Kingdom"),
    ("1002", "X1", "RED MUG LARGE", "30", "2010-02-02 11:30:00", "2.50", None, "United Kingdom"),
    ("1003", "X3", "BLUE BAG", "5", "2011-03-06 12:00:00", None, "2", "France"),
    ("c1004", "X3", "BLUE BAG", "-2", "2011-03-06 12:00:00", "1.00", "2", "France"),
    ("1005", "X5", "TEA SET", "abc", "2010-01-04 10:00:00", "4.00", "1", "United Kingdom"),
    ("C1006", "X1", "RED MUG", "-15", "2010-02-03 09:00:00", "2.50", "1", "France"),
    ("C1007", "X2", "CHILD'S T-LIGHT", "-12", "2010-02-03 09:00:00", "0", "1", "United Kingdom"),
    ("C1008", "X3", "BLUE BAG", "-3", "2011-03-07 09:00:00", "1.00", "2", "France"),
    ("C1009", "X4", "OLD LAMP", "-4", "2010-02-03 09:00:00", "3.00", "3", "United Kingdom"),
    ("1010", "POST", "POSTAGE", "0", "not-a-date", "0", "1", "United Kingdom"),
    ("1011", "X1", "RED MUG", "0", "2010-01-04 10:00:00", "-1", "1", "United Kingdom"),
    ("1012", "X1", "RED MUG", "0", "2010-01-04 10:00:00", "2.50", "1", "United Kingdom"),
    ("1013", " post ", "POSTAGE", "1", "2010-01-04 10:00:00", "18.00", "1", "United Kingdom"),
    ("1014", "X1", None, "3", "2010-01-04 10:00:00", "2.50", "1", "United Kingdom"),
    ("1015", "X1", "NAN", "3", "2010-01-04 10:00:00", "2.50", "1", "United Kingdom"),
]


@pytest.fixture(scope="module")
def canonical(spark):
    return cleaning.canonical_lines(raw_frame(spark, GOLDEN)).cache()


@pytest.fixture(scope="module")
def ledgers(canonical):
    sales, cancellations = cleaning.split_ledgers(cleaning.clean_lines(canonical))
    return sales.cache(), cancellations.cache()


def test_cancellation_share(spark):
    r = cleaning.cancellation_share(raw_frame(spark, GOLDEN)).first()
    assert (r.cancelled_lines, r.total_lines, r.cancelled_pct) == (4, 16, 25.0)


def test_cleaning_log(canonical):
    got = {r.step: (r.rule_order, r.lines) for r in cleaning.cleaning_log(canonical).collect()}
    assert got == {"invalid_date": (1, 1), "nonpositive_price": (2, 1), "zero_quantity": (3, 1),
                   "system_code": (4, 1), "blank_description": (5, 2), "removed_total": (6, 6),
                   "remaining": (7, 10)}
    pct = {r.step: r.pct_of_input for r in cleaning.cleaning_log(canonical).collect()}
    assert pct["removed_total"] == pytest.approx(37.5)


def test_rejected_lines_name_first_rule(canonical):
    got = rows_of(cleaning.rejected_lines(canonical), "invoice_no", "rule")
    assert got == sorted([("1010", "invalid_date"), ("1011", "nonpositive_price"), ("1012", "zero_quantity"),
                          ("1013", "system_code"), ("1014", "blank_description"),
                          ("1015", "blank_description")], key=repr)


def test_split(ledgers, canonical):
    sales, cancellations = ledgers
    assert sorted(r.invoice_no for r in sales.collect()) == ["1001", "1001", "1002", "1003", "1005", "c1004"]
    assert sorted(r.invoice_no for r in cancellations.collect()) == ["C1006", "C1007", "C1008", "C1009"]
    counts = {r.ledger: r.lines for r in cleaning.ledger_split_counts(canonical).collect()}
    assert counts == {"sales": 6, "cancellations": 4}


def test_normalized_text_and_types(ledgers):
    sales, _ = ledgers
    first = sales.filter(F.col("invoice_no") == "1001").orderBy("sku").collect()
    assert [r.sku for r in first] == ["X1", "X2"]
    assert [r.description for r in first] == ["Red Mug", "Child'S T-Light"]
    assert first[0].invoice_ts == dt.datetime(2010, 1, 4, 10, 0)
    assert (first[0].year, first[0].month, first[0].weekday, first[0].hour) == (2010, 1, "Monday", 10)
    tea = sales.filter(F.col("sku") == "X5").first()
    assert tea.quantity is None and tea.line_value is None


def test_quality_summary(ledgers):
    r = quality.quality_summary(*ledgers).first()
    assert (r.first_date, r.last_date) == (dt.date(2010, 1, 4), dt.date(2011, 3, 7))
    assert (r.skus, r.customers, r.countries, r.null_customers) == (5, 3, 2, 1)
    assert r.null_customer_pct == pytest.approx(10.0)


def test_sales_totals_count_unpriced_invoices_as_zero(ledgers):
    r = quality.sales_totals(ledgers[0]).first()
    assert r.revenue == pytest.approx(773.0)
    assert r.avg_ticket == pytest.approx(154.6)


def test_sku_turnover(ledgers):
    got = rows_of(turnover.sku_turnover(ledgers[0]), "sku", "description", "units", "revenue", "abc_class")
    assert got == sorted([("X1", "Red Mug", 120.0, 300.0, "A"), ("X1", "Red Mug Large", 30.0, 75.0, "B"),
                          ("X2", "Child'S T-Light", 10.0, 400.0, "B"), ("X3", "Blue Bag", 3.0, -2.0, "C"),
                          ("X5", "Tea Set", None, None, "C")], key=repr)


def test_top_sku_seasonality_with_two_rows(ledgers):
    got = rows_of(turnover.top_sku_seasonality(ledgers[0], n=2), "sku", "year", "month", "units", "revenue")
    assert got == sorted([("X1", 2010, 1, 120.0, 300.0), ("X1", 2010, 2, 30.0, 75.0)], key=repr)


def test_cancellation_rate(ledgers):
    got = rows_of(reconciliation.cancellation_rate(*ledgers), "sku", "units_sold", "units_cancelled",
                  "cancel_rate_pct")
    assert got == [("X1", 150.0, 15.0, 10.0)]


def test_stock_reconciliation(ledgers):
    got = reconciliation.stock_reconciliation(*ledgers).collect()
    assert [(r.sku, r.net_units, r.units_sold, r.units_cancelled) for r in got] == [
        ("X4", -4.0, 0.0, -4.0), ("X2", -2.0, 10.0, -12.0)]
    status = {r.sku: r.status for r in reconciliation.stock_status_all(*ledgers).collect()}
    assert status == {"X1": "OK", "X2": "DIVERGÊNCIA CRÍTICA", "X3": "ZERADO", "X4": "DIVERGÊNCIA CRÍTICA",
                      "X5": "OK"}


def test_peak_slots(ledgers):
    got = [(r.weekday, r.hour, r.invoices, r.units, r.revenue) for r in turnover.peak_slots(ledgers[0]).collect()]
    assert got == [("Monday", 10, 2, 130.0, 700.0), ("Tuesday", 11, 1, 30.0, 75.0), ("Sunday", 12, 2, 3.0, -2.0)]


def test_abc_summary(ledgers):
    got = rows_of(turnover.abc_summary(ledgers[0]), "abc_class", "skus", "units", "revenue", "revenue_pct")
    assert got == sorted([("A", 1, 150.0, 375.0, 48.5), ("B", 1, 10.0, 400.0, 51.7), ("C", 2, 3.0, -2.0, -0.3)], key=repr)


def test_dashboard_default_slice(ledgers):
    sales, cancellations = ledgers
    sliced = slices.slice_sales(sales)
    k = slices.sales_kpis(sliced).first()
    assert (k.revenue, k.skus, k.invoices, k.countries) == (775.0, 3, 3, 1)
    abc = rows_of(slices.revenue_abc(sliced), "sku", "revenue", "abc_class")
    assert abc == sorted([("X1", 375.0, "B"), ("X2", 400.0, "A"), ("X5", 0.0, "C")], key=repr)
    summary = {r.abc_class: r.revenue_pct for r in slices.revenue_abc_summary(sliced).collect()}
    assert summary == pytest.approx({"A": 51.6129032, "B": 48.3870968, "C": 0.0})
    months = rows_of(slices.monthly_revenue(sliced), "period", "revenue")
    assert months == sorted([("2010-01", 700.0), ("2010-02", 75.0)], key=repr)
    rates = rows_of(slices.sliced_cancellation_rate(sliced, cancellations), "sku", "description", "rate")
    assert rates == sorted([("X1", "Red Mug", 10.0), ("X1", "Red Mug Large", 10.0)], key=repr)
    assert anomalies.demand_anomalies(sliced).count() == 0
    balances = rows_of(slices.negative_balances(sliced, cancellations), "sku", "net_units")
    assert balances == sorted([("X2", -2.0), ("X3", -3.0), ("X4", -4.0)], key=repr)
    counts = slices.audit_counts(anomalies.demand_anomalies(sliced),
                                 slices.negative_balances(sliced, cancellations)).first()
    assert (counts.anomalies, counts.negative_balances) == (0, 3)
