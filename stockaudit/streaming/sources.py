"""Streaming sources over folders of arriving Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockaudit.schema import LEDGER_SCHEMA
from stockaudit.sources.tables import table_path


def stream_files(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files in ``folder`` whose names match
    ``pattern``; each new file is read once, in arrival order."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_ledger(spark: SparkSession, folder: str, pattern: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ledger lines with the declared ledger schema."""
    return stream_files(spark, folder, pattern, LEDGER_SCHEMA, max_files_per_trigger)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A stream of the rows of the table ``name``, which may be one Parquet file or
    a folder of them."""
    path = table_path(tables_dir, name)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(place).isDirectory():
        return stream_files(spark, path, "*", schema)
    return stream_files(spark, tables_dir, f"{name}.parquet", schema)


def text_schema(spark: SparkSession, sample_path: str) -> T.StructType:
    """The raw extract's columns, every one as nullable text, taken from a
    file already present."""
    names = spark.read.parquet(sample_path).columns
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
