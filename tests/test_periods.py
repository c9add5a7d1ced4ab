"""Busy periods, stock cards, level shifts and stored slice figures against plain programs."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockaudit.operators import kpi_store, periods, slices
from stockaudit.operators.reconciliation import stock_status_all
from stockaudit.plans.audit import write_movement_history
from stockaudit.schema import LEDGER_SCHEMA
from stockaudit.sources.ledgers import load_ledgers


def lines(spark, rows, cancelled=False):
    """Ledger lines, made up for the test, from (invoice, sku, quantity, moment)."""
    return spark.createDataFrame(
        [(inv, sku, "D", q, at, 2.0, 1, "France", cancelled, None if q is None else 2 * q, at.year, at.month, "Monday", at.hour)
         for inv, sku, q, at in rows], LEDGER_SCHEMA)


def test_bursts_equal_a_plain_loop(spark):
    rng, at, rows = random.Random(4), dt.datetime(2011, 3, 4, 22, 10), []
    for i in range(400):  # pauses of exactly the limit, just above it, and bursts over several midnights
        at += dt.timedelta(minutes=rng.choice([0, 29, 30, 30, 30, 30] if i % 150 > 20 else [30, 31, 900, 4000]))
        rows += [(str(i // 3), "A", rng.choice([1.0, None]), at)] * rng.randint(1, 2)
    bursts = []
    for row in sorted(rows, key=lambda r: r[3]):
        if not bursts or row[3] - bursts[-1][-1][3] > dt.timedelta(minutes=30):
            bursts.append([])
        bursts[-1].append(row)
    expected = sorted((b[0][3], b[-1][3], len({r[0] for r in b}), len(b), sum(r[2] or 0 for r in b), sum(2 * (r[2] or 0) for r in b))
                      for b in bursts)
    assert any(e[1] - e[0] > dt.timedelta(days=2) for e in expected)
    assert sorted(map(tuple, periods.trading_bursts(lines(spark, rows)).collect())) == expected


def test_stock_cards(spark, odd_dir, scratch):
    sales, cancellations = load_ledgers(spark, odd_dir)
    write_movement_history(sales, cancellations, scratch + "/cards")
    cards, rows = spark.read.parquet(scratch + "/cards"), defaultdict(lambda: [0, 0.0])
    for r in sales.select("sku", "invoice_ts", "invoice_no", "quantity").union(
            cancellations.select("sku", "invoice_ts", "invoice_no", "quantity")).collect():
        cell = rows[r.sku, r.invoice_ts, r.invoice_no]
        cell[0], cell[1] = cell[0] + 1, cell[1] + (r.quantity or 0.0)
    expected, balance, place = [], defaultdict(float), defaultdict(int)
    for (sku, at, invoice), (n, units) in sorted(rows.items(), key=lambda x: (x[0][0].encode(), x[0][1], x[0][2].encode())):
        balance[sku], place[sku] = balance[sku] + units, place[sku] + 1
        expected.append((sku, at, invoice, place[sku], n, units, balance[sku]))
    assert sorted(map(tuple, cards.collect())) == sorted(expected)
    net = {r.sku: r.net_units or 0.0 for r in stock_status_all(sales, cancellations).collect()}
    assert {r.sku: r.balance for r in cards.groupBy("sku").agg(F.max_by("balance", "movement").alias("balance")).collect()} == net


def test_level_shifts_equal_all_pairs_of_months(spark):
    rng, rows = random.Random(6), [("1", "last", 1.0, dt.datetime(2011, 12, 1))]
    for i in range(25):
        for at in range(rng.randint(0, 20 if i % 2 else 3), 23):
            if i % 2 == 0 or rng.random() < 0.8:
                units = rng.choice([1.0, 2.0, 3.0, None]) if i % 2 else (2.0 if at < 12 else 9.0) + rng.choice([0.0, 1.0])
                rows.append(("1", f"S{i}", units, dt.datetime(2010 + at // 12, at % 12 + 1, 5)))
    # One huge month isn't a shift.
    rows += [("1", "spike", 1000.0 if at == 9 else 5.0, dt.datetime(2010 + at // 12, at % 12 + 1, 5)) for at in range(23)]
    series = defaultdict(lambda: defaultdict(float))
    for _, sku, q, at in rows:
        series[sku][at.year * 12 + at.month - 1] += q or 0.0
    last = 2011 * 12 + 11
    got = {r.sku: tuple(r)[1:] for r in periods.demand_level_shifts(lines(spark, rows)).collect()}
    expected = {}
    for sku, months in series.items():
        x = [months.get(t, 0.0) for t in range(min(months), last)]
        n = len(x)
        if n >= 2:
            scores = [abs(sum((b > a) - (b < a) for a in x[:t] for b in x[t:])) for t in range(1, n)]
            best = max(scores)
            t = scores.index(best) + 1
            p = min(1.0, 2 * math.exp(-6 * best ** 2 / (n ** 3 + n ** 2)))
            start = min(months) + t
            expected[sku] = (start // 12, start % 12 + 1, best, pytest.approx(p), pytest.approx(sum(x[:t]) / t),
                             pytest.approx(sum(x[t:]) / (n - t)), p <= 0.05)
    assert got == expected and not got["spike"][-1] and sum(v[-1] for v in got.values()) >= 5


def test_stored_figures_equal_those_of_the_lines(spark, odd_dir, scratch):
    sales, _ = load_ledgers(spark, odd_dir)
    kpi_store.write_kpi_store(sales, scratch + "/kpis")
    store = kpi_store.read_kpi_store(spark, scratch + "/kpis")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in kpi_store.slice_kpis(store, kpi_store.year_run_slices(store)).collect()}
    years, countries = ([r[0] for r in sales.select(c).distinct().collect()] for c in ("year", "country"))
    held = {(r.year, r.country) for r in sales.select("year", "country").distinct().collect()}
    runs = [(a, b) for a in years for b in years if a <= b]
    assert got.keys() == {(a, b, c) for a, b in runs for y, home in held if a <= y <= b for c in (home, "*")}
    for a, b, chosen in [(min(years), max(years), "*"), (2010, 2011, "France"), (2011, 2011, "United Kingdom"), (2009, 2010, "*")]:
        part = slices.slice_sales(sales, range(a, b + 1), countries if chosen == "*" else [chosen])
        expected = slices.sales_kpis(part).first()
        assert got[a, b, chosen] == (pytest.approx(expected.revenue), expected.skus, expected.invoices, expected.countries)
    # Any other choice: two years that aren't neighbours and three countries.
    chosen = [(y, c) for y in (2009, 2011) for c in ("France", "Germany", "EIRE")]
    parts = spark.createDataFrame([("mine", *c) for c in chosen], "name string, of_year int, of_country string")
    found = kpi_store.slice_kpis(store, parts).first()
    expected = slices.sales_kpis(slices.slice_sales(sales, [2009, 2011], ["France", "Germany", "EIRE"])).first()
    assert tuple(found)[1:] == (pytest.approx(expected.revenue), expected.skus, expected.invoices, expected.countries)
