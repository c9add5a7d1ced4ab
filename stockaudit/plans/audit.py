"""Stage two: audit reports over the full clean ledgers.

:func:`run_audit_reports` computes the six reports and saves each one, plus
the full turnover table on its own. The remaining functions run one report
from a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockaudit.operators import (anomalies, catalogue, kpi_store, orders, periods, priorities, quality, reconciliation,
                                  slices, turnover)
from stockaudit.plans.ingest import load_in_turn
from stockaudit.session import scratch_path, stored
from stockaudit.sources import ledgers
from stockaudit.sources.ledgers import load_ledgers
from stockaudit.sources.reports import read_report_index, write_reports, write_table, write_turnover
from stockaudit.sources.restatement import read_restated


def audit_reports(sales: DataFrame, cancellations: DataFrame) -> dict[str, DataFrame]:
    """The six stage-two reports, by name, each sorted for reading."""
    turnover_all = turnover.sku_turnover(sales)
    return {
        "sku_turnover": turnover_all.orderBy(F.col("units").desc_nulls_last(), "sku", "description"),
        "top_sku_seasonality": turnover.top_sku_seasonality(sales).orderBy("sku", "year", "month"),
        "cancellation_rate": reconciliation.cancellation_rate(sales, cancellations),
        "stock_reconciliation": reconciliation.stock_reconciliation(sales, cancellations),
        "peak_slots": turnover.peak_slots(sales),
        "abc_summary": turnover.abc_summary(sales).orderBy("abc_class"),
    }


def run_audit_reports(sales: DataFrame, cancellations: DataFrame, out_path: str, fmt: str = "parquet",
                      with_anomalies: bool = False) -> DataFrame:
    """Compute and save the six reports under ``out_path/<name>`` and the
    full turnover table under ``out_path/turnover``; return the index of
    what was written (report name, path, rows). ``with_anomalies`` adds the
    default slice's demand anomalies as a seventh report."""
    spark = sales.sparkSession
    reports = audit_reports(sales, cancellations)
    if with_anomalies:
        reports["demand_anomalies"] = anomalies.demand_anomalies(slices.slice_sales(sales))
    write_reports(reports, out_path, fmt)
    # The standalone turnover table is copied from the saved report rather
    # than computed from the ledger a second time.
    saved = spark.read.format(fmt)
    if fmt == "csv":
        saved = saved.option("header", "true").schema(reports["sku_turnover"].schema)
    write_turnover(saved.load(f"{out_path}/sku_turnover"), f"{out_path}/turnover")
    return read_report_index(spark, out_path, list(reports), fmt)


def audit_report_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run stage two on the ledgers into a fresh folder; return its index."""
    return run_audit_reports(*load_ledgers(spark, tables_dir), scratch_path(spark, "audit-reports"))


def sku_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnover per (sku, description), saved whole as Parquet and read back."""
    sales, _ = load_ledgers(spark, tables_dir)
    path = scratch_path(spark, "turnover")
    write_table(turnover.sku_turnover(sales), path)
    return spark.read.parquet(path)


def top_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return turnover.top_turnover(turnover.sku_turnover(sales))


def top_sku_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return turnover.top_sku_seasonality(sales)


def cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation.cancellation_rate(*load_ledgers(spark, tables_dir))


def cancellation_rate_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation.cancellation_rate_all(*load_ledgers(spark, tables_dir))


def stock_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation.stock_reconciliation(*load_ledgers(spark, tables_dir))


def stock_status_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation.stock_status_all(*load_ledgers(spark, tables_dir))


def peak_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return turnover.peak_slots(sales)


def peak_slots_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return turnover.peak_slots_all(sales)


def abc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return turnover.abc_summary(sales)


def yearly_turnover_abc(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return turnover.yearly_turnover_abc(sales)


def abc_class_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return turnover.abc_class_migration(sales)


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_summary(*load_ledgers(spark, tables_dir))


def sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return quality.sales_totals(sales)


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return quality.invoice_totals(sales)


def sku_description_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return quality.sku_description_conflicts(sales)


def cancel_only_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation.cancel_only_skus(*load_ledgers(spark, tables_dir))


def country_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation.country_cancellation_rate(*load_ledgers(spark, tables_dir))


def monthly_net_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation.monthly_net_balance(*load_ledgers(spark, tables_dir))


def first_negative_balance_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation.first_negative_balance_month(*load_ledgers(spark, tables_dir))


def sku_month_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return anomalies.sku_month_series(sales)


def customer_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation.customer_cancellation_rate(*load_ledgers(spark, tables_dir))


def ledger_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both ledgers partitioned by ledger and year, then read them back
    in declared order; the read names the year range it needs, which prunes
    the files of other years."""
    sales, cancellations = load_ledgers(spark, tables_dir)
    path = scratch_path(spark, "ledgers")
    ledgers.write_ledgers(sales, cancellations, path)
    years = sorted(set(ledgers.written_years(spark, path, ledgers.SALES))
                   | set(ledgers.written_years(spark, path, ledgers.CANCELLATIONS)))
    back_sales, back_cancellations = ledgers.read_ledgers(spark, path, years=years)
    return back_sales.unionByName(back_cancellations)


# Parameterised SQL over the two ledger tables: units sold and cancelled per
# country, for countries with at least :min_lines sales lines.
LEDGER_SQL_EXAMPLE = """
SELECT s.country, s.lines, s.units_sold, COALESCE(c.units_cancelled, 0) AS units_cancelled
FROM (SELECT country, COUNT(*) AS lines, SUM(quantity) AS units_sold
      FROM sales GROUP BY country) s
LEFT JOIN (SELECT country, SUM(ABS(quantity)) AS units_cancelled
           FROM cancellations GROUP BY country) c
  ON s.country = c.country
WHERE s.lines >= :min_lines
"""


def query_ledgers(sales: DataFrame, cancellations: DataFrame, sql: str, args: dict | None = None) -> DataFrame:
    """Expose the ledgers as tables ``sales`` and ``cancellations`` and run a
    caller's SQL statement with named parameters (``:name``) over them.

    The names only hold for this statement; views of the caller with the same
    names are put back."""
    spark = sales.sparkSession
    frames = {"sales": sales, "cancellations": cancellations}
    earlier = {name: spark.table(name) for name in frames if spark.catalog.tableExists(name)}
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    try:
        return spark.sql(sql, args=args or {})
    finally:
        for name in frames:
            spark.catalog.dropTempView(name)
            if name in earlier and not spark.catalog.tableExists(name):
                earlier[name].createOrReplaceTempView(name)


def ledger_sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return query_ledgers(*load_ledgers(spark, tables_dir), LEDGER_SQL_EXAMPLE, {"min_lines": 10})


def repeated_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that a customer seems to have been charged for twice."""
    sales, _ = load_ledgers(spark, tables_dir)
    return orders.repeated_orders(sales)


def cancellation_backing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled units that earlier purchases of the customer back, or don't."""
    return orders.cancellation_backing(*load_ledgers(spark, tables_dir))


def recoded_product_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances of SKUs beside those of the products that they are codes of."""
    return priorities.recoded_product_balances(*load_ledgers(spark, tables_dir))


def abc_xyz_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs by rank of units and by how steady their demand is."""
    sales, _ = load_ledgers(spark, tables_dir)
    return priorities.abc_xyz_classes(sales)


def sku_audit_priorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All audit signals of each SKU, and which to count first."""
    return priorities.sku_audit_priorities(*load_ledgers(spark, tables_dir))


def audit_changes_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs whose status or ABC class changed when the newer extract was loaded."""
    path = load_in_turn(spark, tables_dir)
    before = stored(priorities.audit_state(*read_restated(spark, path, version=1)), "earlier-audit")
    return priorities.audit_changes(before, priorities.audit_state(*read_restated(spark, path)))


def trading_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken busy periods of any length."""
    sales, _ = load_ledgers(spark, tables_dir)
    return periods.trading_bursts(sales)


def write_movement_history(sales: DataFrame, cancellations: DataFrame, path: str) -> None:
    """Replace the stock cards at ``path``. Files hold ranges of SKUs and are sorted
    within, so reading one product's card opens few files and skips most of their rows."""
    history = periods.sku_movement_history(sales, cancellations)
    (history.repartitionByRange("sku", "invoice_ts").sortWithinPartitions("sku", "movement")
     .write.mode("overwrite").parquet(path))


def sku_movement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock cards of all SKUs, written and read back."""
    path = scratch_path(spark, "movement-history")
    write_movement_history(*load_ledgers(spark, tables_dir), path)
    return spark.read.parquet(path)


def demand_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs and the month from which their demand lies on another level."""
    sales, _ = load_ledgers(spark, tables_dir)
    return periods.demand_level_shifts(sales)


def slice_kpi_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the summary behind the headline figures and answer every run of years
    with every country, and with all, from it."""
    sales, _ = load_ledgers(spark, tables_dir)
    path = scratch_path(spark, "kpi-store")
    kpi_store.write_kpi_store(sales, path)
    store = kpi_store.read_kpi_store(spark, path)
    return kpi_store.slice_kpis(store, kpi_store.year_run_slices(store)).withColumnRenamed("chosen", "country")


def misspelt_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All descriptions, and what the misspelt ones were meant to be."""
    sales, _ = load_ledgers(spark, tables_dir)
    return catalogue.misspelt_descriptions(sales)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that at least one order in a hundred holds together."""
    sales, _ = load_ledgers(spark, tables_dir)
    return catalogue.products_bought_together(sales)
