"""Every query with an exact answer equals its DuckDB statement on the
sf0.01 tables and on the small tables with nulls, repeats and odd keys."""

from __future__ import annotations

import duckdb
import pytest

from stockaudit.operators.reference_sql import reference_sql
from stockaudit.plans import audit, dashboard, ingest
from stockaudit.streaming import aggregates
from stockaudit.streaming import ingest as stream_ingest
from tests.frames import assert_same_rows

TABLES = ["retail_lines", "retail_lines_legacy", "sales_ledger", "cancel_ledger"]

# Queries whose answer is fixed and stated by a statement of the same name.
CHECKED = [
    "canonical_lines", "cleaning_log", "rejected_lines", "ledger_split_counts", "ingest_clean_ledgers",
    "cancellation_share", "stacked_extracts", "required_column_check", "raw_column_profile",
    "raw_preview_rows", "duplicate_line_groups", "extract_overlap_merge", "sku_turnover", "top_turnover",
    "top_sku_seasonality",     "peak_slots", "peak_slots_all", "yearly_turnover_abc",
    "abc_class_migration", "quality_summary", "sales_totals", "invoice_totals", "sku_description_conflicts",
    "cancel_only_skus", "country_cancellation_rate", "monthly_net_balance", "first_negative_balance_month",
    "sku_month_series", "ledger_reload", "filter_options", "slice_sales", "sales_kpis", "revenue_abc_summary",
    "monthly_revenue", "sliced_cancellation_rate", "sku_descriptions", "monthly_sku_zscores",
    "demand_anomalies", "negative_balances", "audit_counts", "kpis_by_slice", "monthly_revenue_by_country",
    "anomalies_by_country", "rejected_lines_by_source", "customer_cancellation_rate",
    "extract_overlap_differences", "iterative_anomaly_trimming", "incremental_ledger_ingest",
    "streaming_sku_turnover", "streaming_hourly_revenue", "streaming_cancellation_watch", "ledger_sql_query",
]


def _job(name):
    for module in (ingest, audit, dashboard, aggregates, stream_ingest):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def cons(sf001, odd_dir):
    return {"sf0.01": (sf001, _duck(sf001)), "odd": (odd_dir, _duck(odd_dir))}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, cons, name, tables):
    tables_dir, con = cons[tables]
    actual = _job(name)(spark, tables_dir).toPandas()
    expected = con.execute(reference_sql(name)).df()
    assert_same_rows(actual, expected)


def test_revenue_abc_triples_are_fixed(spark, cons):
    """Ties may take their places in any order, but the multiset of
    (revenue, position, class) triples is fixed."""
    tables_dir, con = cons["odd"]
    actual = dashboard.revenue_abc(spark, tables_dir).toPandas()[["revenue", "position_pct", "abc_class"]]
    expected = con.execute(reference_sql("revenue_abc")).df()[["revenue", "position_pct", "abc_class"]]
    assert_same_rows(actual, expected)
    actual = dashboard.revenue_abc_by_country(spark, tables_dir).toPandas()[
        ["country", "revenue", "position_pct", "abc_class"]]
    expected = con.execute(reference_sql("revenue_abc_by_country")).df()[
        ["country", "revenue", "position_pct", "abc_class"]]
    assert_same_rows(actual, expected)
