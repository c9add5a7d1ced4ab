"""Operators on a few lines made up for the test, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from stockaudit.functions import parse, text
from stockaudit.operators import anomalies, forecast, reconciliation, turnover
from stockaudit.plans.audit import query_ledgers
from stockaudit.plans.dashboard import stack_panels
from stockaudit.plans.ingest import run_ingest
from stockaudit.schema import LEDGER_SCHEMA
from stockaudit.sources.extracts import read_transactions, stacked_extracts
from stockaudit.sources.ledgers import read_ledgers
from stockaudit.streaming import aggregates

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "CustomerID", "Country"]


def ledger(spark, rows):
    """Ledger lines from (sku, year, month, quantity, price)."""
    return spark.createDataFrame(
        [(str(i), sku, "D", q, dt.datetime(y, m, 5, 10), p, None, "United Kingdom", False,
          None if p is None or q is None else q * p, y, m, "Monday", 10)
         for i, (sku, y, m, q, p) in enumerate(rows)], LEDGER_SCHEMA)


def test_long_ids_infinities_and_caseless_letters(spark):
    row = spark.createDataFrame([("9007199254740993.0", "1e999", "ªBC d'E", "12.5")], "a string, b string, c string, d string").select(
        parse.whole_number(F.col("a")), parse.number(F.col("b")), text.title_case(F.col("c")),
        parse.whole_number(F.col("d"))).first()
    assert tuple(row) == (9007199254740993, None, "ªbc D'E", None)


def test_abc_summary_without_revenue(spark):
    rows = turnover.abc_summary(ledger(spark, [("A", 2011, 1, 5.0, 0.0), ("B", 2011, 1, 3.0, 0.0)])).collect()
    assert sum(r.skus for r in rows) == 2 and {r.revenue_pct for r in rows} == {None}


def test_class_changes_between_years(spark):
    # Eleven SKUs a year; X leads in 2010 and comes last in 2011.
    rows = [(f"S{i}", y, 1, 10.0 + i, 1.0) for y in (2010, 2011) for i in range(10)]
    rows += [("X", 2010, 1, 99.0, 1.0), ("X", 2011, 1, 1.0, 1.0), ("X", 2011, 2, None, 1.0)]
    sales = ledger(spark, rows)
    yearly = {(r.year, r.sku): (r.units, r.abc_class) for r in turnover.yearly_turnover_abc(sales).collect()}
    assert yearly[2010, "X"] == (99.0, "A") and yearly[2011, "X"] == (1.0, "C")
    moved = {(r.sku, r.year_from, r.class_from, r.class_to) for r in turnover.abc_class_migration(sales).collect()}
    assert ("X", 2010, "A", "C") in moved and not any(a == b for _, _, a, b in moved)


def test_first_month_with_a_negative_running_balance(spark):
    sales = ledger(spark, [("A", 2010, 1, 5.0, 1.0), ("A", 2010, 3, 1.0, 1.0), ("B", 2010, 1, 2.0, 1.0)])
    cancelled = ledger(spark, [("A", 2010, 2, -5.0, 1.0), ("A", 2010, 4, -2.0, 1.0), ("C", 2010, 2, -1.0, 1.0),
                               ("C", 2010, 2, -1.0, 1.0)])
    got = {(r.sku, r.year, r.month) for r in reconciliation.first_negative_balance_month(sales, cancelled).collect()}
    assert got == {("A", 2010, 4), ("C", 2010, 2)}


def test_each_sku_keeps_its_own_season(spark):
    # Twenty lines in the month of the peak, two in the others.
    rows = [(sku, y, m, 10.0, 1.0) for sku, peak in (("MAY", 5), ("OCT", 10)) for y in (2009, 2010)
            for m in range(1, 13) for _ in range(20 if m == peak else 2)]
    got = {(r.sku, r.month): r.forecast_units
           for r in forecast.sku_demand_forecast(ledger(spark, rows), 12, train_until=2010 * 12 + 11).collect()}
    assert got["MAY", 5] > 2 * got["MAY", 10] and got["OCT", 10] > 2 * got["OCT", 5]


def test_seasonal_expectation(spark):
    # All SKUs double in December; one with a mean near 0 must not bend the index.
    rows = [(s, 2010, m, 20.0 if m == 12 else 10.0, 1.0) for s in ("A", "B") for m in (10, 11, 12)]
    rows += [("Z", 2010, 10, 100.0, 1.0), ("Z", 2010, 11, -99.9, 1.0)]
    got = {(r.sku, r.month): r.expected for r in anomalies.seasonal_anomaly_model(ledger(spark, rows)).collect()}
    assert got["A", 12] == pytest.approx(20.0)
    assert abs(got["A", 10]) < 100


def test_outlier_search_never_shuffles_lines_by_sku(spark):
    sales = ledger(spark, [("A", 2010, 1, float(q), 1.0) for q in (8, 9, 10, 10, 11, 12, 900)])
    plan = anomalies.quantity_outliers(sales)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(sku#\d+, \d+", plan)


def test_panel_rows_have_unique_keys(spark):
    panel = spark.createDataFrame([("A", 2010, 1, 5.0, 3.5), ("A", 2010, 2, 6.0, 3.6)],
                                  "sku string, year int, month int, units double, zscore double")
    long = stack_panels({"anomalies": panel})
    assert long.count() == long.select("panel", "item", "metric").distinct().count() == 4
    assert {r.item for r in long.collect()} == {"A|2010|1", "A|2010|2"}


def test_statement_leaves_the_callers_views_alone(spark):
    spark.range(3).createOrReplaceTempView("sales")
    lines = ledger(spark, [("A", 2010, 1, 5.0, 1.0)])
    assert query_ledgers(lines, lines, "SELECT count(*) n FROM sales").first().n == 1
    assert spark.table("sales").count() == 3
    spark.catalog.dropTempView("sales")


def test_second_ingest_replaces_ledgers_and_report(spark, scratch):
    def raw(n):
        return spark.createDataFrame([("1", "A", "x", "2", "2011-01-01 10:00:00", "1.5", None, "UK")] * n
                                     + [("2", "A", "x", "0", "2011-01-01 10:00:00", "1.5", None, "UK")],
                                     ", ".join(f"{c} string" for c in HEADER))
    run_ingest([raw(3)], f"{scratch}/out")
    run_ingest([raw(2)], f"{scratch}/out")
    sales, cancelled = read_ledgers(spark, f"{scratch}/out")
    assert (sales.count(), cancelled.count()) == (2, 0)
    report = {r.step: r.lines for r in spark.read.parquet(f"{scratch}/out-report").collect()}
    assert report["zero_quantity"] == 1 and report["remaining"] == 2


def test_csv_extract_gives_the_same_lines(spark, scratch):
    rows = [("007", "A", 'say "hi", x', "12.0", "2011-01-01 10:00:00", "1.5", None, "Éire"),
            ("8", "nan", "two\nlines", " 3", "bad", "£2", "12841", "UK")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in HEADER))
    raw.write.csv(f"{scratch}/csv", header=True, escape='"', quoteAll=False, ignoreLeadingWhiteSpace=False,
                  ignoreTrailingWhiteSpace=False)
    back = read_transactions(spark, [f"{scratch}/none", f"{scratch}/csv"], options={"multiLine": "true"})
    assert sorted(stacked_extracts(back).collect(), key=str) == sorted(stacked_extracts(raw).collect(), key=str)
    with pytest.raises(FileNotFoundError):
        read_transactions(spark, f"{scratch}/none")


def test_readers_see_the_last_complete_result(spark, scratch):
    write = aggregates._write_result(f"{scratch}/live")
    write(spark.range(2), 0)
    write(spark.range(5), 1)
    # A third batch that stopped half way: files, but no mark of success.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch}/live/result=2")
    assert aggregates.read_result(spark, f"{scratch}/live").count() == 5
