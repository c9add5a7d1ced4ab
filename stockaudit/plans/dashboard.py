"""The dashboard: KPIs and panels for a chosen (years, countries) slice.

:func:`compute_panels` returns every panel of one slice as lazy
DataFrames; :func:`dashboard_panels` stacks them into one long table for a
front end to pick from. The other functions run one panel on the default
slice (every year, United Kingdom) from a folder of tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockaudit.operators import anomalies, forecast, slices
from stockaudit.schema import DEFAULT_COUNTRIES
from stockaudit.sources.ledgers import load_ledgers


def compute_panels(sales: DataFrame, cancellations: DataFrame, years: Iterable[int] | None = None,
                   countries: Iterable[str] | None = DEFAULT_COUNTRIES) -> dict[str, DataFrame]:
    """The KPI row and the five panels of one slice."""
    sliced = slices.slice_sales(sales, years, countries)
    anomaly_rows = anomalies.demand_anomalies(sliced)
    balances = slices.negative_balances(sliced, cancellations)
    return {
        "kpis": slices.sales_kpis(sliced),
        "abc": slices.revenue_abc_summary(sliced),
        "seasonality": slices.monthly_revenue(sliced),
        "cancellations": slices.sliced_cancellation_rate(sliced, cancellations),
        "anomalies": anomaly_rows,
        "negative_balances": balances,
        "audit_counts": slices.audit_counts(anomaly_rows, balances),
    }


def stack_panels(panels: dict[str, DataFrame]) -> DataFrame:
    """Panels as one long table: panel, row key, metric name and value.

    Text columns, year and month form the row key, which is unique within a
    panel; other columns become metrics.
    """
    parts = []
    for name, df in panels.items():
        keys = [c for c, t in df.dtypes if t == "string" or c in ("year", "month")]
        num_cols = [c for c in df.columns if c not in keys]
        key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in keys]) if keys else F.lit("")
        metrics = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                            for c in num_cols])
        parts.append(df.select(F.lit(name).alias("panel"), key.alias("item"), F.explode(metrics).alias("m"))
                     .select("panel", "item", "m.metric", "m.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stack_panels(compute_panels(*load_ledgers(spark, tables_dir)))


def _sliced(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    sales, cancellations = load_ledgers(spark, tables_dir)
    return slices.slice_sales(sales), cancellations


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return slices.filter_options(sales)


def slice_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sliced(spark, tables_dir)[0]


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.sales_kpis(_sliced(spark, tables_dir)[0])


def revenue_abc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.revenue_abc(_sliced(spark, tables_dir)[0])


def revenue_abc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.revenue_abc_summary(_sliced(spark, tables_dir)[0])


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.monthly_revenue(_sliced(spark, tables_dir)[0])


def sliced_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.sliced_cancellation_rate(*_sliced(spark, tables_dir))


def sku_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.sku_descriptions(_sliced(spark, tables_dir)[0])


def monthly_sku_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.monthly_sku_zscores(_sliced(spark, tables_dir)[0])


def demand_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.demand_anomalies(_sliced(spark, tables_dir)[0])


def negative_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.negative_balances(*_sliced(spark, tables_dir))


def audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sliced, cancellations = _sliced(spark, tables_dir)
    return slices.audit_counts(anomalies.demand_anomalies(sliced),
                               slices.negative_balances(sliced, cancellations))


def kpis_by_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return slices.kpis_by_slice(sales)


def monthly_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return slices.monthly_revenue_by_country(sales)


def revenue_abc_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return slices.revenue_abc_by_country(sales)


def anomalies_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return anomalies.anomalies_by_country(sales)


def iterative_anomaly_trimming(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.iterative_anomaly_trimming(_sliced(spark, tables_dir)[0])


def seasonal_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.seasonal_anomaly_model(_sliced(spark, tables_dir)[0])


def sku_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return forecast.sku_demand_forecast(sales)


def quantity_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return anomalies.quantity_outliers(sales)
