"""Stored ledgers that later extracts restate.

Extracts overlap: an invoice delivered again, perhaps corrected, has to replace the
stored one. A load therefore takes every invoice that the extract names out of the
stored ledgers and adds the extract's clean lines. Loading an extract twice changes
nothing.

Files are never changed. Lines lie in folders by ledger, year and month, and each
version of the ledgers is a short list of folders. A load writes its new lines,
rewrites only the folders that hold re-delivered invoices, and then publishes its
list, so readers see the ledgers before the load or after it, never in between.
Earlier versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockaudit.operators.cleaning import RULE_COLUMN
from stockaudit.schema import LEDGER_SCHEMA
from stockaudit.sources.ledgers import CANCELLATIONS, LEDGER_PARTITION, REJECTED, SALES, conform

#: Folder names hold these copies, so that the files keep all columns of the ledgers.
_PARTS = {"in_ledger": LEDGER_PARTITION, "in_year": "year", "in_month": "month"}
_STORED = T.StructType([*LEDGER_SCHEMA.fields, T.StructField(RULE_COLUMN, T.StringType())])
_FOLDER = "in_ledger=([^/]+)/in_year=([^/]+)/in_month=[^/]+"


@dataclass(frozen=True)
class Folder:
    """One folder of lines: its ledger, its year as the folder names it, and its place."""

    ledger: str
    year: str
    path: str


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the published versions of the ledgers at ``path``, oldest first."""
    folder, fs = _file_system(spark, f"{path}/versions")
    if not fs.exists(folder):
        return []
    done = [s.getPath() for s in fs.listStatus(folder) if s.isDirectory() and s.getPath().getName().isdigit()]
    return sorted(int(p.getName()) for p in done if fs.exists(p.suffix("/_SUCCESS")))


def _folders(spark: SparkSession, path: str, version: int | None) -> list[Folder]:
    """The folders of a version, by default the latest; one per load and month at most."""
    published = versions(spark, path)
    if version is None and not published:
        return []
    listed = spark.read.parquet(f"{path}/versions/{published[-1] if version is None else version}")
    return [Folder(r.ledger, r.year, f"{path}/{r.path}") for r in listed.collect()]


def _lines(spark: SparkSession, folders: Iterable[Folder]) -> DataFrame:
    paths = [f.path for f in folders]
    return spark.read.schema(_STORED).parquet(*paths) if paths else spark.createDataFrame([], _STORED)


def _write(lines: DataFrame, path: str) -> None:
    """Write lines in folders by ledger and month, each in few files of even size."""
    copies = {copy: F.col(column) for copy, column in _PARTS.items()}
    placed = lines.withColumns(copies).select(*_STORED.fieldNames(), *copies)
    placed.hint("rebalance", *map(F.col, copies)).write.partitionBy(*copies).parquet(path)


def _written(spark: SparkSession, path: str, load: str) -> list[Folder]:
    """The folders that a load has written, from their names."""
    root, fs = _file_system(spark, f"{path}/{load}")
    found = []
    for ledger in fs.listStatus(root):
        if ledger.isDirectory():
            for year in fs.listStatus(ledger.getPath()):
                for month in fs.listStatus(year.getPath()):
                    names = [p.getPath().getName() for p in (ledger, year, month)]
                    found.append(Folder(*(n.split("=", 1)[1] for n in names[:2]), "/".join([load, *names])))
    return found


def restate(classified: DataFrame, path: str) -> int:
    """Load the lines of an extract into the ledgers at ``path`` and return the new
    version's number.

    ``classified`` holds all lines, rejected ones included, each with its target
    ledger. Every stored line whose invoice the extract names goes, in both ledgers
    and among the rejected lines, even if the extract's own lines are all rejected.
    A load that fails leaves the ledgers as they were. Two loads at a time would
    publish the same number, at which the later one fails.
    """
    spark = classified.sparkSession
    path = path.rstrip("/")
    load = f"loads/{uuid.uuid4().hex}"
    _write(classified, f"{path}/{load}/new")
    new = _written(spark, path, f"{load}/new")
    invoices = spark.read.schema(_STORED).parquet(f"{path}/{load}/new").select("invoice_no").distinct()

    stored = _folders(spark, path, None)
    if stored:
        place = F.regexp_extract(F.col("_metadata.file_path"), f"(loads/[^/]+/[^/]+/{_FOLDER})/", 1)
        named = _lines(spark, stored).select("invoice_no", place.alias("place")).join(invoices, "invoice_no", "left_semi")
        touched = {f"{path}/{r.place}" for r in named.select("place").distinct().collect()}
        if touched:
            rest = _lines(spark, [f for f in stored if f.path in touched]).join(invoices, "invoice_no", "left_anti")
            ledger = (F.when(F.col(RULE_COLUMN).isNotNull(), REJECTED).when(F.col("is_cancelled"), CANCELLATIONS)
                      .otherwise(SALES))
            _write(rest.withColumn(LEDGER_PARTITION, ledger), f"{path}/{load}/kept")
            new += _written(spark, path, f"{load}/kept")
        stored = [f for f in stored if f.path not in touched]

    number = (versions(spark, path) or [0])[-1] + 1
    rows = [(f.ledger, f.year, f.path.removeprefix(f"{path}/")) for f in stored + new]
    listed = spark.createDataFrame(rows, "ledger string, year string, path string")
    listed.coalesce(1).write.mode("error").parquet(f"{path}/versions/{number}")
    return number


def read_restated(spark: SparkSession, path: str, years: Iterable[int] | None = None,
                  version: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(sales, cancellations) of the latest version, or of an earlier one. With
    ``years``, only their folders are read. Ledgers never loaded are empty."""
    path = path.rstrip("/")
    wanted = None if years is None else {str(y) for y in years}
    folders = [f for f in _folders(spark, path, version) if wanted is None or f.year in wanted]
    return (conform(_lines(spark, [f for f in folders if f.ledger == SALES])),
            conform(_lines(spark, [f for f in folders if f.ledger == CANCELLATIONS])))
