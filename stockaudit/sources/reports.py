"""Saving report tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace ``path`` with ``df`` in ``fmt`` (Parquet, or CSV with a header)."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def write_turnover(turnover: DataFrame, path: str) -> None:
    """Save the whole turnover table as Parquet, replacing ``path``."""
    write_table(turnover, path)


def write_reports(reports: dict[str, DataFrame], path: str, fmt: str = "parquet", parallel: int = 4) -> None:
    """Save each report under ``path/<name>``.

    Reports are independent, so up to ``parallel`` of them are written at
    once from separate threads; Spark schedules their jobs side by side and
    small reports no longer wait for each other.
    """
    if parallel <= 1 or len(reports) <= 1:
        for name, df in reports.items():
            write_table(df, f"{path}/{name}", fmt)
        return
    with ThreadPoolExecutor(max_workers=min(parallel, len(reports))) as pool:
        futures = [pool.submit(write_table, df, f"{path}/{name}", fmt) for name, df in reports.items()]
        for f in futures:
            f.result()


def read_report_index(spark: SparkSession, path: str, names: list[str], fmt: str = "parquet") -> DataFrame:
    """One row per saved report: its name, location and row count."""
    parts = []
    for name in names:
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", "true")
        parts.append(reader.load(f"{path}/{name}").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("report"), F.lit(f"{path}/{name}").alias("path"),
                             F.col("rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
