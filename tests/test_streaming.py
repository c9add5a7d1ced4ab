"""Streaming jobs give the batch answers however input is split into
arrivals and across a stop and restart, and the watermark drops only lines
that arrive after their day closed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockaudit.operators import cleaning
from stockaudit.plans.ingest import load_extracts
from stockaudit.schema import LEDGER_SCHEMA
from stockaudit.sources import ledgers
from stockaudit.sources.ledgers import load_ledgers
from stockaudit.streaming import aggregates, ingest
from stockaudit.streaming.sources import run_to_end, stream_files, stream_ledger, text_schema
from tests.frames import assert_same_rows


def _land(df, folder, prefix, parts):
    """Write ``df`` as ``parts`` files named <prefix>-<i>.parquet, in arrival order."""
    keyed = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        tmp = os.path.join(folder, f".tmp-{prefix}-{i}")
        keyed.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, src), os.path.join(folder, f"{prefix}-{i}.parquet"))


@pytest.fixture(scope="module")
def odd_ledgers(spark, odd_dir):
    return load_ledgers(spark, odd_dir)


def test_sku_turnover_survives_restart(spark, odd_ledgers, scratch):
    sales, _ = odd_ledgers
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "partials", "ckpt"))
    _land(sales.limit(30000), landing, "a", 3)
    run_to_end(aggregates.start_sku_turnover(stream_ledger(spark, landing, "*.parquet", 1), out, ckpt,
                                             available_now=True))
    assert aggregates.compact_sku_turnover(spark, out) == 2
    # The job stops; more lines arrive; it restarts from its checkpoint.
    _land(sales.exceptAll(sales.limit(30000)), landing, "b", 2)
    run_to_end(aggregates.start_sku_turnover(stream_ledger(spark, landing, "*.parquet", 1), out, ckpt,
                                             available_now=True))
    run_to_end(aggregates.start_sku_turnover(stream_ledger(spark, landing, "*.parquet", 1), out, ckpt,
                                             available_now=True))
    # A batch that is still being written, with content made up for the test.
    os.makedirs(os.path.join(out, "batch=99"))
    with open(os.path.join(out, "batch=99", "part-0.parquet"), "w") as part:
        part.write("half of a file")
    got = aggregates.read_sku_turnover(spark, out).toPandas()
    expected = sales.groupBy("sku").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("quantity").alias("units"),
        F.sum("line_value").alias("revenue"), F.count_distinct("invoice_no").cast("bigint").alias("invoices"))
    assert_same_rows(got, expected.toPandas())


def test_hourly_revenue_and_cancellation_watch_equal_batch(spark, odd_ledgers, scratch):
    sales, cancellations = odd_ledgers
    landing = os.path.join(scratch, "landing")
    _land(sales, landing, "sales", 3)
    _land(cancellations, landing, "cancel", 2)
    out = os.path.join(scratch, "hourly")
    run_to_end(aggregates.start_hourly_revenue(stream_ledger(spark, landing, "sales-*.parquet", 1), out,
                                               out + "-ckpt", available_now=True))
    expected = (sales.groupBy(F.date_trunc("hour", "invoice_ts").cast("timestamp_ntz").alias("window_start"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                     F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("units"),
                     F.coalesce(F.sum("line_value"), F.lit(0.0)).alias("revenue")))
    assert_same_rows(aggregates.read_result(spark, out).toPandas(), expected.toPandas())

    out = os.path.join(scratch, "watch")
    run_to_end(aggregates.start_cancellation_watch(
        stream_ledger(spark, landing, "sales-*.parquet", 1), stream_ledger(spark, landing, "cancel-*.parquet", 1),
        out, out + "-ckpt", available_now=True))
    got = aggregates.read_result(spark, out).toPandas()
    sold = sales.groupBy("sku").agg(F.sum("quantity").alias("s"))
    canc = cancellations.groupBy("sku").agg(F.sum(F.abs("quantity")).alias("c"))
    exp = (sold.join(canc, "sku", "full").select(
        "sku", F.coalesce("s", F.lit(0.0)).alias("units_sold"), F.coalesce("c", F.lit(0.0)).alias("units_cancelled"))
        .withColumn("cancel_rate_pct", F.try_divide(F.col("units_cancelled") * 100.0,
                                                    F.nullif(F.col("units_sold"), F.lit(0.0)))))
    assert_same_rows(got, exp.toPandas())


def test_incremental_ingest_equals_batch_ingest(spark, odd_dir, scratch):
    current, legacy = load_extracts(spark, odd_dir)
    landing = os.path.join(scratch, "raw")
    _land(current, landing, "current", 3)
    _land(legacy, landing, "legacy", 2)
    out, ckpt = os.path.join(scratch, "ledgers"), os.path.join(scratch, "ckpt")

    def streams():
        return [stream_files(spark, landing, "current-*.parquet", text_schema(spark, f"{landing}/current-0.parquet"), 1),
                stream_files(spark, landing, "legacy-*.parquet", text_schema(spark, f"{landing}/legacy-0.parquet"), 1)]
    run_to_end(ingest.start_ledger_ingest(streams(), out, ckpt, available_now=True))
    run_to_end(ingest.start_ledger_ingest(streams(), out, ckpt, available_now=True))
    sales, cancellations = ledgers.read_ledgers(spark, out)
    got = sales.unionByName(cancellations)
    expected = cleaning.clean_lines(cleaning.canonical_lines(current, legacy))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    rejected = ledgers.read_quarantine(spark, out)
    assert rejected.count() == cleaning.rejected_lines(cleaning.canonical_lines(current, legacy)).count()


def test_daily_kpis_drop_only_late_lines(spark, scratch):
    def line(i, day, hour, value):
        ts = dt.datetime(2011, 3, day, hour)
        return (f"{i}", "S", "D", 1.0, ts, value, 1, "United Kingdom", False, value, 2011, 3, "x", hour)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up arrivals: days 1-3; days 5-8; a late line for the closed day 1
    # with a line for the still open day 8; then day 12, which closes day 8.
    batches = [[line(1, 1, 10, 5.0), line(2, 1, 11, 7.0), line(3, 2, 9, 1.0), line(4, 3, 9, 2.0)],
               [line(5, 5, 9, 3.0), line(6, 6, 9, 4.0), line(7, 8, 9, 1.0)],
               [line(8, 1, 12, 100.0), line(9, 8, 10, 10.0)],
               [line(10, 12, 9, 1.0)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.parquet(f"{landing}/arrival-{i}")
    out, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema(LEDGER_SCHEMA).option("maxFilesPerTrigger", "1") \
        .option("recursiveFileLookup", "true").parquet(landing)
    run_to_end(aggregates.start_daily_kpis(stream, out, ckpt, lateness="1 day", available_now=True))
    got = {r.day: (r.invoices, r.revenue) for r in spark.read.parquet(out).collect()}
    assert got[dt.date(2011, 3, 1)] == (2, 12.0)
    assert got[dt.date(2011, 3, 8)] == (2, 11.0)
    assert dt.date(2011, 3, 12) not in got


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The same small tables twice: each one file, and each a folder of several files."""
    files, folders = (str(tmp_path_factory.mktemp(name)) for name in ("files", "folders"))
    # Lines made up for the test.
    i = F.col("id")
    at = F.timestamp_seconds(F.lit(1_300_000_000) + i * 7200).cast("timestamp_ntz")
    raw = spark.range(90).select(
        F.concat(F.when(i % 9 == 0, "C").otherwise(""), (i / 3).cast("int")).alias("Invoice"),
        F.concat(F.lit("S"), i % 5).alias("StockCode"), F.lit("RED MUG").alias("Description"),
        (i % 4).cast("string").alias("Quantity"), F.date_format(at, "yyyy-MM-dd HH:mm:ss").alias("InvoiceDate"),
        F.lit("1.5").alias("Price"), F.lit("12").alias("CustomerID"), F.lit("France").alias("Country"))
    clean = cleaning.clean_lines(cleaning.canonical_lines(raw))
    sales, cancellations = cleaning.split_ledgers(clean)
    made = {"retail_lines": raw, "retail_lines_legacy": raw.withColumnRenamed("Invoice", "InvoiceNo"),
            "sales_ledger": sales, "cancel_ledger": cancellations}
    for name, rows in made.items():
        rows.repartition(3).write.parquet(f"{folders}/{name}.parquet")
        rows.toPandas().to_parquet(f"{files}/{name}.parquet", index=False, coerce_timestamps="us")
    return files, folders


@pytest.mark.parametrize("query", [
    ingest.incremental_ledger_ingest,
    aggregates.streaming_cancellation_watch,
    aggregates.streaming_daily_kpis_watermark,
    aggregates.streaming_hourly_revenue,
    aggregates.streaming_sku_turnover,
])
def test_tables_may_be_folders_of_files(spark, tables, query):
    expected, got = (query(spark, folder) for folder in tables)
    assert got.count() > 0
    assert_same_rows(got.toPandas(), expected.toPandas())
