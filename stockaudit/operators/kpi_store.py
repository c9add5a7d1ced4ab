"""Headline figures of any slice of sales from a small stored summary.

Distinct counts of two years don't add up, as a product sold in both counts once. The
summary therefore keeps, per year and country, a bitmap of the SKUs and one of the
invoices found there. Bitmaps of any choice of years and countries merge into exact
counts, and the sales lines aren't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockaudit.functions.numeric import sum_or_zero
from stockaudit.session import materialize

#: Numbers that one bitmap holds.
_BITS = 32768
ALL_COUNTRIES = "*"


def _bitmaps(cells: DataFrame, column: str) -> DataFrame:
    """``year``, ``country``, ``kind``, ``bucket`` and ``bits`` of the values of a column.

    Values are numbered in the order of the country and year in which they first occur,
    so those of one slice lie side by side and fill few bitmaps.
    """
    known = cells.groupBy(column).agg(F.min(F.struct("country", "year")).alias("home"))
    numbered = materialize(known.sort("home", column).select(column, F.monotonically_increasing_id().alias("number")))
    pairs = cells.select("year", "country", column).distinct().join(numbered, column)
    return (pairs.groupBy("year", "country", F.floor(F.col("number") / _BITS).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.col("number") % _BITS).alias("bits"))
            .select("year", "country", F.lit(column).alias("kind"), "bucket", "bits", F.lit(0.0).alias("revenue")))


def write_kpi_store(sales: DataFrame, path: str) -> None:
    """Write the summary of ``sales`` to ``path``, replacing an earlier one."""
    cells = materialize(sales.groupBy("year", "country", "sku", "invoice_no").agg(
        sum_or_zero(F.col("line_value")).alias("revenue")))
    money = cells.groupBy("year", "country").agg(F.sum("revenue").alias("revenue")).select(
        "year", "country", F.lit("revenue").alias("kind"), F.lit(0).cast("bigint").alias("bucket"),
        F.lit(None).cast("binary").alias("bits"), "revenue")
    store = money.unionByName(_bitmaps(cells, "sku")).unionByName(_bitmaps(cells, "invoice_no"))
    store.write.mode("overwrite").partitionBy("kind").parquet(path)


def slice_kpis(store: DataFrame, slices: DataFrame) -> DataFrame:
    """Figures of each slice that has a line, from the summary alone.

    ``slices`` lists the parts of each slice: its own columns, and ``of_year`` and
    ``of_country``, one row for every year and country that it takes in.
    """
    names = [c for c in slices.columns if c not in ("of_year", "of_country")]
    parts = store.join(slices, (F.col("year") == F.col("of_year")) & (F.col("country") == F.col("of_country")))
    merged = parts.groupBy(*(F.col(c) if c in ("kind", "bucket") else slices[c] for c in [*names, "kind", "bucket"])).agg(
        F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"), F.sum("revenue").alias("revenue"),
        F.count_distinct(store["country"]).alias("countries"))

    def total(kind: str, column: str = "n"):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(column))), F.lit(0))

    return merged.groupBy(*names).agg(total("revenue", "revenue").alias("revenue"), total("sku").alias("skus"),
                                      total("invoice_no").alias("invoices"), total("revenue", "countries").alias("countries"))


def year_run_slices(store: DataFrame) -> DataFrame:
    """All runs of years, each with every single country and with all together (``*``)."""
    held = store.filter("kind = 'revenue'").select("year", "country").distinct()
    years = held.select("year").distinct()
    runs = years.toDF("first_year").join(years.toDF("last_year"), F.col("first_year") <= F.col("last_year"))
    parts = runs.join(held, F.col("year").between(F.col("first_year"), F.col("last_year")))
    return parts.select("first_year", "last_year", F.explode(F.array("country", F.lit(ALL_COUNTRIES))).alias("chosen"),
                        F.col("year").alias("of_year"), F.col("country").alias("of_country"))


def read_kpi_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
