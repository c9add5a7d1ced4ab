"""Reports that combine a product's signals, on lines made up for the test and on the test tables."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from stockaudit.operators import priorities
from stockaudit.operators.anomalies import monthly_sku_zscores
from stockaudit.operators.reconciliation import cancellation_rate_all, stock_status_all
from stockaudit.operators.turnover import abc_summary
from stockaudit.schema import LEDGER_SCHEMA, STATUS_CRITICAL
from stockaudit.sources.ledgers import load_ledgers


def lines(spark, rows, cancelled=False):
    """Ledger lines from (sku, description, quantity, year, month)."""
    return spark.createDataFrame(
        [("1", sku, text, q, dt.datetime(y, m, 4, 9), 2.0, 1, "France", cancelled, None, y, m, "Monday", 9)
         for sku, text, q, y, m in rows], LEDGER_SCHEMA)


def test_codes_of_one_product(spark):
    sales = lines(spark, [(s, d, q, 2011, 1) for s, d, q in [
        ("B", "Mug", 5.0), ("A", "Mug", 1.0), ("C", "mug", 2.0), ("C", "Cup", None), ("NAN", "Mug", 9.0), ("D", "Vase", None),
        ("E", "Jug", 1.0)]])
    returned = lines(spark, [(s, d, q, 2011, 1) for s, d, q in [
        ("D", "Cup", -3.0), ("A", "Mug", -4.0), ("NAN", "Vase", -1.0), ("E", "Jug", -3.0), ("F", "Lid", -1.0)]], True)
    got = {r.sku: tuple(r)[1:] for r in priorities.recoded_product_balances(sales, returned).collect()}
    assert got == {"A": ("A", 2, -3.0, 2.0, True), "B": ("A", 2, 5.0, 2.0, False), "C": ("C", 2, 2.0, -1.0, False),
                   "D": ("C", 2, -3.0, -1.0, False), "NAN": ("NAN", 1, 8.0, 8.0, False), "E": ("E", 1, -2.0, -2.0, False),
                   "F": ("F", 1, -1.0, -1.0, False)}


def test_codes_chained_by_many_descriptions(spark):
    chain = [(f"S{i:03}", f"D{j}", 1.0, 2011, 1) for i in range(120) for j in (i, i + 1)]
    shared = [(f"T{i:03}", "Same", -1.0, 2011, 1) for i in range(300)]
    got = priorities.recoded_product_balances(lines(spark, chain + shared), lines(spark, [], True)).collect()
    assert {(r.product, r.codes, r.product_net_units) for r in got} == {("S000", 120, 240.0), ("T000", 300, -300.0)}


def test_steadiness_equals_a_filled_series(spark):
    rng = random.Random(8)
    rows = [(f"S{i}", "D", rng.choice([1.0, 4.0, 5.0, -2.0, None]), y, m) for i in range(30) for y in (2010, 2011)
            for m in range(1, 13) if rng.random() < i / 25]
    rows += [("one", "D", 4.0, 2011, 12), ("even", "D", 3.0, 2011, 11), ("even", "D", 3.0, 2011, 12), ("null", "D", None, 2011, 11)]
    last, series = 2011 * 12 + 12, defaultdict(lambda: defaultdict(float))
    for sku, _, q, y, m in rows:
        series[sku][y * 12 + m] += q or 0.0
    got = {r.sku: r for r in priorities.abc_xyz_classes(lines(spark, rows)).collect()}
    assert got.keys() == series.keys()
    for sku, months in series.items():
        units = [months.get(t, 0.0) for t in range(min(months), last + 1)]
        mean = sum(units) / len(units)
        variation = statistics.stdev(units) / mean if len(units) > 1 and mean > 0 else None
        assert (got[sku].months, got[sku].mean_units) == (len(units), pytest.approx(mean))
        assert got[sku].variation == (None if variation is None else pytest.approx(variation, abs=1e-12))
    assert (got["one"].xyz_class, got["even"].xyz_class, got["null"].xyz_class) == ("Z", "X", "Z")


def test_priorities_equal_the_single_reports(spark, odd_dir):
    sales, cancellations = load_ledgers(spark, odd_dir)
    got = {r.sku: r for r in priorities.sku_audit_priorities(sales, cancellations).collect()}
    for r in stock_status_all(sales, cancellations).collect():
        assert (got[r.sku].net_units, got[r.sku].status) == (r.net_units, r.status)
    assert len(got) == stock_status_all(sales, cancellations).count()
    rates = {r.sku: r.cancel_rate_pct for r in cancellation_rate_all(sales, cancellations).collect()}
    assert {s: r.cancel_rate_pct for s, r in got.items() if r.cancel_rate_pct is not None} == rates
    odd = defaultdict(int)
    for r in monthly_sku_zscores(sales).filter("abs(zscore) > 3").collect():
        odd[r.sku] += 1
    assert {s: r.anomalous_months for s, r in got.items() if r.anomalous_months} == odd
    classes = {r.abc_class: r.skus for r in abc_summary(sales).collect()}
    found = [r.abc_class for r in got.values() if r.abc_class]
    assert {c: found.count(c) for c in classes} == classes
    for r in got.values():
        assert r.priority == (1 if r.status == STATUS_CRITICAL else 2 if r.anomalous_months else 3)


def test_changes_between_audits(spark):
    schema = "sku string, net_units double, status string, abc_class string"
    before = spark.createDataFrame([("A", 1.0, "OK", "A"), ("B", 1.0, "OK", "B"), ("C", -1.0, STATUS_CRITICAL, None),
                                    ("D", None, "OK", None)], schema)
    after = spark.createDataFrame([("A", 9.0, "OK", "A"), ("B", -1.0, STATUS_CRITICAL, "B"), ("C", -2.0, STATUS_CRITICAL, "C"),
                                   ("D", 5.0, "OK", None), ("E", -3.0, STATUS_CRITICAL, None)], schema)
    got = {r.sku: (r.status_before, r.abc_class_after, r.net_units_after, r.became_critical)
           for r in priorities.audit_changes(before, after).collect()}
    assert got == {"B": ("OK", "B", -1.0, True), "C": (STATUS_CRITICAL, "C", -2.0, False), "E": (None, None, -3.0, True)}
