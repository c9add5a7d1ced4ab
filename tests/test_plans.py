"""The physical plans do what the library promises: no Python in the core
reports, filters reaching the scan, top-k without a full sort, and results
that do not depend on the number of partitions."""

from __future__ import annotations

from stockaudit.operators import profiling, reconciliation, slices, turnover
from stockaudit.plans import ingest
from stockaudit.sources.ledgers import load_ledgers
from tests.frames import raw_frame


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_reports_run_without_python(spark, sf001):
    sales, cancellations = load_ledgers(spark, sf001)
    for df in (turnover.sku_turnover(sales), turnover.abc_summary(sales),
               reconciliation.stock_reconciliation(sales, cancellations),
               slices.revenue_abc(slices.slice_sales(sales))):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_slice_filter_reaches_the_scan(spark, sf001):
    sales, _ = load_ledgers(spark, sf001)
    plan = _plan(slices.sales_kpis(slices.slice_sales(sales, years=[2010])))
    assert "PushedFilters" in plan and "United Kingdom" in plan


def test_top_k_uses_an_ordered_take(spark, sf001):
    sales, cancellations = load_ledgers(spark, sf001)
    for df in (turnover.peak_slots(sales), reconciliation.cancellation_rate(sales, cancellations)):
        assert "TakeOrderedAndProject" in _plan(df)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    sales, cancellations = load_ledgers(spark, sf001)
    before = sorted(turnover.sku_turnover(sales).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(turnover.sku_turnover(sales.repartition(5)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_each_line_is_parsed_once(spark, sf001):
    from stockaudit.operators import cleaning
    from stockaudit.plans.ingest import classify, load_extracts
    current, legacy = load_extracts(spark, sf001)
    for df in (classify(current, legacy), cleaning.clean_lines(cleaning.canonical_lines(current, legacy)),
               cleaning.rejected_lines(cleaning.canonical_lines(current, legacy))):
        plan = _plan(df)
        # One title-case per extract: the parse is not repeated by a filter.
        assert plan.count("initcap(") == 2


def test_repeated_lines_are_counted_once_together(spark):
    # Lines made up for the test.
    mug = ("1", "S1", "RED MUG", "2", "2011-03-01 10:00:00", "1.5", None, "France")
    groups = profiling.duplicate_line_groups(raw_frame(spark, [mug, ("2", *mug[1:]), mug, ("1 ", *mug[1:]), mug]))
    # A task that reads lines only passes them on and holds none.
    plan = _plan(groups)
    assert "HashAggregate" not in plan[plan.index("Exchange"):]
    assert [tuple(r) for r in groups.collect()] == [(*mug, 3)]


def test_run_summary_copies_no_lines(spark):
    # Lines made up for the test.
    rows = [("1", "S1", "RED MUG", "2", "2011-03-01 10:00:00", "1.5", "7", "France"),
            ("1", "S2", "BLUE MUG", "1", "2011-03-01 10:00:00", "4", "7", "France"),
            ("2", "S1", "RED MUG", "1", "2011-03-02 10:00:00", "3", None, "Spain"),
            ("C3", "S3", "OLD MUG", "-1", "2011-03-03 10:00:00", "3", "8", "Spain"),
            ("4", "S4", "NEW MUG", "0", "2011-03-04 10:00:00", "3", "9", "Italy")]
    summary = ingest.run_summary(ingest.classify(raw_frame(spark, rows)))
    assert "Expand" not in _plan(summary)
    got = summary.first()
    assert (got.raw_lines, got.sales_lines, got.cancellation_lines, got.zero_quantity) == (5, 3, 1, 1)
    assert (got.skus, got.customers, got.countries, got.null_customers) == (3, 2, 2, 1)
    assert (got.revenue, got.avg_ticket) == (10.0, 5.0)
