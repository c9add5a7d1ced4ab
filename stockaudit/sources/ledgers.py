"""The clean ledgers on disk.

Ledgers live in one Parquet dataset partitioned by ``ledger`` (``sales``,
``cancellations`` and, after ingest, ``rejected``) and by ``year``. One job
writes every ledger in a single pass, readers prune to the ledger and years
they need, and a year-range read touches only those years' files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockaudit.schema import CANONICAL_COLUMNS, LEDGER_COLUMNS, LEDGER_SCHEMA
from stockaudit.sources.tables import load_table

LEDGER_PARTITION = "ledger"
SALES = "sales"
CANCELLATIONS = "cancellations"
REJECTED = "rejected"


def conform(df: DataFrame) -> DataFrame:
    """The fourteen ledger columns in ledger order with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])


def load_ledgers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(sales, cancellations) from the ``sales_ledger`` and ``cancel_ledger``
    tables of a folder of tables."""
    return (conform(load_table(spark, tables_dir, "sales_ledger")),
            conform(load_table(spark, tables_dir, "cancel_ledger")))


def write_ledgers(sales: DataFrame, cancellations: DataFrame, path: str, rejected: DataFrame | None = None) -> None:
    """Replace the ledger dataset at ``path`` with the given ledgers, one
    write partitioned by ledger and year."""
    parts = [sales.select(*LEDGER_COLUMNS, F.lit(SALES).alias(LEDGER_PARTITION)),
             cancellations.select(*LEDGER_COLUMNS, F.lit(CANCELLATIONS).alias(LEDGER_PARTITION))]
    out = parts[0].unionByName(parts[1])
    if rejected is not None:
        out = out.unionByName(rejected.withColumn(LEDGER_PARTITION, F.lit(REJECTED)), allowMissingColumns=True)
    write_partitioned(out, path)


def write_partitioned(lines: DataFrame, path: str) -> None:
    """Write lines that carry a ``ledger`` column, replacing ``path``.

    Lines are first gathered by ledger and year, large years in several parts, so
    the number of files follows the size of the ledgers and not the number of tasks.
    """
    gathered = lines.hint("rebalance", F.col(LEDGER_PARTITION), F.col("year"))
    gathered.write.mode("overwrite").partitionBy(LEDGER_PARTITION, "year").parquet(path)


def read_ledger(spark: SparkSession, path: str, ledger: str, years: Iterable[int] | None = None) -> DataFrame:
    """One ledger of the dataset at ``path``, optionally only some years;
    both filters prune partitions before any file is opened."""
    df = spark.read.parquet(path).filter(F.col(LEDGER_PARTITION) == ledger)
    if years is not None:
        df = df.filter(F.col("year").isin(*list(years)))
    return df


def read_ledgers(spark: SparkSession, path: str, years: Iterable[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """(sales, cancellations) read back with their declared schema and order."""
    years = None if years is None else list(years)
    return (conform(read_ledger(spark, path, SALES, years)),
            conform(read_ledger(spark, path, CANCELLATIONS, years)))


def written_years(spark: SparkSession, path: str, ledger: str = SALES) -> list[int]:
    """Years present in one ledger of the dataset, from its partition folder
    names; no data file is read."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{LEDGER_PARTITION}={ledger}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    years = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("year=") and name[5:].lstrip("-").isdigit():
            years.append(int(name[5:]))
    return sorted(years)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected lines with the first rule each failed."""
    return read_ledger(spark, path, REJECTED).select(*CANONICAL_COLUMNS, "rule")
