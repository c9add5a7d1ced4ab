"""Written outputs read back with the same rows, schema and order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stockaudit.operators import cleaning
from stockaudit.plans import audit, ingest
from stockaudit.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from stockaudit.sources import ledgers
from stockaudit.sources.ledgers import load_ledgers


def test_ledger_round_trip_keeps_rows_schema_and_wall_time(spark, odd_dir, scratch):
    sales, cancellations = load_ledgers(spark, odd_dir)
    path = os.path.join(scratch, "ledgers")
    ledgers.write_ledgers(sales, cancellations, path)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        back_sales, back_cancel = ledgers.read_ledgers(spark, path)
        assert back_sales.schema == LEDGER_SCHEMA
        assert back_sales.columns == list(LEDGER_COLUMNS)
        assert back_sales.exceptAll(sales).count() == 0 and sales.exceptAll(back_sales).count() == 0
        assert back_cancel.exceptAll(cancellations).count() == 0
        assert cancellations.exceptAll(back_cancel).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_year_range_read_prunes_partitions(spark, odd_dir, scratch):
    sales, cancellations = load_ledgers(spark, odd_dir)
    path = os.path.join(scratch, "ledgers")
    ledgers.write_ledgers(sales, cancellations, path)
    back, _ = ledgers.read_ledgers(spark, path, years=[2011])
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2011" in plan
    assert back.count() == sales.filter(F.col("year") == 2011).count()


def test_ingest_accounts_for_every_line(spark, odd_dir, scratch):
    current, legacy = ingest.load_extracts(spark, odd_dir)
    path = os.path.join(scratch, "ledgers")
    result = ingest.run_ingest([current, legacy], path)
    report = {r.step: r.lines for r in result.report.collect()}
    sales, cancellations = ledgers.read_ledgers(spark, path)
    rejected = ledgers.read_quarantine(spark, path)
    total = current.count() + legacy.count()
    assert report["sales"] == sales.count() and report["cancellations"] == cancellations.count()
    assert report["removed_total"] == rejected.count()
    assert sales.count() + cancellations.count() + rejected.count() == total
    assert sales.filter(F.col("is_cancelled")).count() == 0
    assert cancellations.filter(~F.col("is_cancelled")).count() == 0
    per_rule = {r.rule: r["count"] for r in rejected.groupBy("rule").count().collect()}
    log = {r.step: r.lines for r in cleaning.cleaning_log(cleaning.canonical_lines(current, legacy)).collect()}
    assert all(per_rule.get(k, 0) == log[k] for k in per_rule)


def test_report_bundle_writes_every_report(spark, odd_dir, scratch):
    sales, cancellations = load_ledgers(spark, odd_dir)
    index = audit.run_audit_reports(sales, cancellations, os.path.join(scratch, "reports")).collect()
    assert sorted(r.report for r in index) == sorted(
        ["sku_turnover", "top_sku_seasonality", "cancellation_rate", "stock_reconciliation", "peak_slots",
         "abc_summary"])
    assert spark.read.parquet(os.path.join(scratch, "reports", "turnover")).count() == \
        [r.rows for r in index if r.report == "sku_turnover"][0]
    csv_index = audit.run_audit_reports(sales, cancellations, os.path.join(scratch, "csv"), fmt="csv").collect()
    assert {r.report: r.rows for r in csv_index} == {r.report: r.rows for r in index}


def test_sql_over_the_ledgers_takes_parameters(spark, odd_dir):
    sales, cancellations = load_ledgers(spark, odd_dir)
    out = audit.query_ledgers(sales, cancellations,
                              "SELECT COUNT(*) AS n FROM sales WHERE quantity > :q", {"q": 10})
    assert out.first().n == sales.filter(F.col("quantity") > 10).count()
