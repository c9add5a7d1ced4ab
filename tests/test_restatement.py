"""Ledgers restated by overlapping extracts, on lines made up for the test and on the test tables."""

from __future__ import annotations

import os

from stockaudit.operators import cleaning, quality
from stockaudit.operators.cleaning import canonical_lines, clean_lines
from stockaudit.plans.ingest import classify, ingest_run_report, ledger_restatement, load_extracts
from stockaudit.sources.restatement import read_restated, restate, versions
from tests.frames import raw_frame, rows_of


def line(invoice, sku="A1", quantity="2", day="2011-03-04", price="1.50", description="MUG"):
    return (invoice, sku, description, quantity, f"{day} 09:00:00", price, "7", "France")


def held(spark, path, **chosen):
    sales, cancellations = read_restated(spark, path, **chosen)
    return [rows_of(ledger, "invoice_no", "sku", "quantity") for ledger in (sales, cancellations)]


def test_redelivered_invoices_are_replaced(spark, scratch):
    first = raw_frame(spark, [
        line("10"), line("10"), line("11"), line("12", day="2010-12-30"), line("C13", quantity="-1"), line("c13"), line("14"),
        line("15", price="0")])
    second = raw_frame(spark, [
        line(" 10 ", "B2", "5"),                       # corrected, with spaces around the number
        line("11", price="0"),                         # every line rejected now
        line("C13", quantity="-3", day="2011-05-01"),  # moved to another month
        line("15"), line("16"), line("16")])           # rejected before; new, twice
    path = f"{scratch}/ledgers"
    assert held(spark, path) == [[], []]
    assert restate(classify(first), path) == 1
    before = held(spark, path)
    assert before == [[("10", "A1", 2.0)] * 2 + [(i, "A1", 2.0) for i in ("11", "12", "14", "c13")], [("C13", "A1", -1.0)]]
    assert restate(classify(second), path) == 2
    after = held(spark, path)
    assert after == [[("10", "B2", 5.0), ("12", "A1", 2.0), ("14", "A1", 2.0), ("15", "A1", 2.0)] + [("16", "A1", 2.0)] * 2
                     + [("c13", "A1", 2.0)], [("C13", "A1", -3.0)]]
    assert held(spark, path, version=1) == before
    assert held(spark, path, years=[2010]) == [[("12", "A1", 2.0)], []]
    restate(classify(second), path)
    restate(classify(second.limit(0)), path)
    assert held(spark, path) == after and versions(spark, path) == [1, 2, 3, 4]


def test_untouched_months_keep_their_files(spark, scratch):
    def files(ledger):
        return {os.path.basename(f) for f in ledger.inputFiles()}

    restate(classify(raw_frame(spark, [line("1", day="2011-01-05"), line("2", day="2011-02-05")])), scratch)
    old = {m: files(read_restated(spark, scratch)[0].filter(f"month = {m}")) for m in (1, 2)}
    restate(classify(raw_frame(spark, [line("2", quantity="9", day="2011-02-05"), line("3", day="2011-01-06")])), scratch)
    new = files(read_restated(spark, scratch)[0])
    assert len(new & old[1]) == 1 and held(spark, scratch)[0] == [("1", "A1", 2.0), ("2", "A1", 9.0), ("3", "A1", 2.0)]


def test_an_unfinished_load_isnt_seen(spark, scratch):
    restate(classify(raw_frame(spark, [line("1")])), scratch)
    os.makedirs(f"{scratch}/versions/2")
    assert versions(spark, scratch) == [1] and held(spark, scratch)[0] == [("1", "A1", 2.0)]


def test_loading_the_tables_takes_overlapping_invoices_once(spark, odd_dir):
    current, legacy = load_extracts(spark, odd_dir)
    named = canonical_lines(current).select("invoice_no").distinct()
    expected = clean_lines(canonical_lines(legacy)).join(named, "invoice_no", "left_anti").unionByName(
        clean_lines(canonical_lines(current)))
    got = ledger_restatement(spark, odd_dir)
    assert got.exceptAll(expected.select(*got.columns)).isEmpty() and got.count() == expected.count()


def test_run_summary_equals_the_single_reports(spark, odd_dir):
    raws = load_extracts(spark, odd_dir)
    summary = ingest_run_report(spark, odd_dir).first()
    canonical = canonical_lines(*raws)
    log = {r.step: r.lines for r in cleaning.cleaning_log(canonical).collect()}
    sales, cancellations = cleaning.split_ledgers(clean_lines(canonical))
    totals, share = quality.sales_totals(sales).first(), cleaning.cancellation_share(*raws).first()
    rules = {name: summary[name] for name in log if name not in ("removed_total", "remaining")}
    assert rules == {name: log[name] for name in rules} and len(rules) == 5
    assert summary.sales_lines + summary.cancellation_lines == log["remaining"]
    assert sum(rules.values()) + log["remaining"] == summary.raw_lines == share.total_lines
    assert summary.cancelled_lines == share.cancelled_lines
    expected = quality.quality_summary(sales, cancellations).first()
    for name in ("first_date", "last_date", "skus", "customers", "countries", "null_customers"):
        assert summary[name] == expected[name]
    assert abs(summary.revenue - totals.revenue) < 1e-4 and abs(summary.avg_ticket - totals.avg_ticket) < 1e-6
