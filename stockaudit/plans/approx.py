"""Approximate summaries from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockaudit.operators import approx, slices
from stockaudit.sources.ledgers import load_ledgers


def approx_sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return approx.approx_sales_kpis(slices.slice_sales(sales))


def approx_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_quality_summary(*load_ledgers(spark, tables_dir))


def approx_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return approx.approx_abc_classes(sales)


def approx_top_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, _ = load_ledgers(spark, tables_dir)
    return approx.approx_top_skus(sales)
