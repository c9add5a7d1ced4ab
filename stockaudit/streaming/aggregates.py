"""Running audit figures over streams of ledger lines.

* Hourly revenue and per-SKU cancellation figures keep their state in the
  state store. The state is one row per hour window or per SKU, so it is
  bounded by the calendar and the catalogue rather than by the number of
  lines; no watermark is set, so late lines still count. Each trigger
  rewrites the whole current result.
* Per-SKU turnover needs exact distinct invoices, which a single streaming
  aggregation cannot give. Each micro-batch is reduced to partial sums per
  (sku, invoice) and stored under its batch id; the current figures are an
  aggregation over those partials, and ``compact_sku_turnover`` folds them
  into a snapshot so that reads do not grow with the number of batches.
* Daily KPIs use an event-time watermark: a day is emitted once, when the
  watermark passes its end, and lines arriving after that are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockaudit.functions.numeric import percent, sum_or_zero
from stockaudit.schema import LEDGER_SCHEMA
from stockaudit.session import scratch_path
from stockaudit.streaming.sources import run_to_end, stream_table


def _start(writer, available_now: bool, trigger_interval: str) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def _write_result(path: str):
    """Each batch writes the whole result into a folder of its own, so that
    readers have the last complete one while the next is being written."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/result={batch_id}")
    return write


def _complete(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the finished folders ``<prefix><number>`` under ``path``."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory()]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit()
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{n}/_SUCCESS")))


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result of a stream that keeps a whole table current."""
    done = _complete(spark, path, "result=")
    if not done:
        raise FileNotFoundError(f"no complete result under {path} yet")
    return spark.read.parquet(f"{path.rstrip('/')}/result={done[-1]}")


def hourly_revenue(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per one-hour event-time window."""
    return (lines.groupBy(F.window("invoice_ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("lines"), sum_or_zero(F.col("quantity")).alias("units"),
                 sum_or_zero(F.col("line_value")).alias("revenue"))
            .select(F.col("w.start").alias("window_start"), "lines", "units", "revenue"))


def start_hourly_revenue(sales_stream: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = False, trigger_interval: str = "1 minute") -> StreamingQuery:
    writer = (hourly_revenue(sales_stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(_write_result(out_path)))
    return _start(writer, available_now, trigger_interval)


def cancellation_watch(sales_stream: DataFrame, cancel_stream: DataFrame) -> DataFrame:
    """Units sold, absolute units cancelled and the rate per SKU."""
    cols = ["sku", "quantity"]
    lines = (sales_stream.select(*cols, F.lit(True).alias("from_sales"))
             .unionByName(cancel_stream.select(*cols, F.lit(False).alias("from_sales"))))
    agg = lines.groupBy("sku").agg(
        sum_or_zero(F.when(F.col("from_sales"), F.col("quantity"))).alias("units_sold"),
        sum_or_zero(F.when(~F.col("from_sales"), F.abs(F.col("quantity")))).alias("units_cancelled"))
    return agg.withColumn("cancel_rate_pct", percent(F.col("units_cancelled"), F.col("units_sold")))


def start_cancellation_watch(sales_stream: DataFrame, cancel_stream: DataFrame, out_path: str, checkpoint: str,
                             available_now: bool = False, trigger_interval: str = "1 minute") -> StreamingQuery:
    writer = (cancellation_watch(sales_stream, cancel_stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(_write_result(out_path)))
    return _start(writer, available_now, trigger_interval)


def _turnover_partials(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("sku", "invoice_no").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
            F.count("quantity").alias("units_n"), F.sum("line_value").alias("revenue"),
            F.count("line_value").alias("revenue_n"))
        partial.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def start_sku_turnover(sales_stream: DataFrame, partials_path: str, checkpoint: str,
                       available_now: bool = False, trigger_interval: str = "1 minute") -> StreamingQuery:
    """Keep per-(sku, invoice) partial sums of each micro-batch under
    ``partials_path/batch=<id>``; read the figures with :func:`read_sku_turnover`."""
    writer = (sales_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_turnover_partials(partials_path)))
    return _start(writer, available_now, trigger_interval)


_PARTIAL_SUMS = ["lines", "units", "units_n", "revenue", "revenue_n"]


def _sum_partials(df: DataFrame) -> DataFrame:
    return df.groupBy("sku", "invoice_no").agg(*[F.sum(c).alias(c) for c in _PARTIAL_SUMS])


def _snapshots(spark: SparkSession, partials_path: str) -> list[int]:
    return _complete(spark, f"{partials_path.rstrip('/')}-snapshots", "upto=")


def compact_sku_turnover(spark: SparkSession, partials_path: str) -> int | None:
    """Fold every stored batch into one snapshot of sums per (sku, invoice).

    The snapshot is written beside the partials as ``upto=<last batch>``;
    readers then combine the newest snapshot with the batches after it, so
    a read no longer grows with the number of batches. Nothing is deleted:
    batches folded into a snapshot can be removed by whoever manages the
    storage. Returns the last batch id folded in, or None if there is none.
    """
    current = _current_partials(spark, partials_path)
    if current is None:
        return None
    data, last = current
    _sum_partials(data).write.mode("overwrite").parquet(f"{partials_path.rstrip('/')}-snapshots/upto={last}")
    return last


def _current_partials(spark: SparkSession, partials_path: str) -> tuple[DataFrame, int] | None:
    """All partial sums to date, the newest snapshot and the complete batches after
    it, and the last batch id they cover; None if nothing is complete yet."""
    root, snaps = partials_path.rstrip("/"), _snapshots(spark, partials_path)
    upto = snaps[-1] if snaps else -1
    later = [batch for batch in _complete(spark, root, "batch=") if batch > upto]
    folders = [f"{root}-snapshots/upto={upto}" for _ in snaps[-1:]] + [f"{root}/batch={batch}" for batch in later]
    return (spark.read.parquet(*folders), max([upto, *later])) if folders else None


def read_sku_turnover(spark: SparkSession, partials_path: str) -> DataFrame:
    """Current per-SKU lines, units, revenue and distinct invoices."""
    current = _current_partials(spark, partials_path)
    if current is None:
        raise FileNotFoundError(f"no complete batch under {partials_path} yet")
    data, _ = current
    per_invoice = _sum_partials(data)
    per_sku = per_invoice.groupBy("sku").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("units").alias("units"),
        F.sum("units_n").alias("units_n"), F.sum("revenue").alias("revenue"),
        F.sum("revenue_n").alias("revenue_n"), F.count(F.lit(1)).cast("bigint").alias("invoices"))
    return per_sku.select(
        "sku", "lines", F.when(F.col("units_n") > 0, F.col("units")).alias("units"),
        F.when(F.col("revenue_n") > 0, F.col("revenue")).alias("revenue"), "invoices")


def wall_time_instant(ts):
    """The instant whose UTC reading equals the zone-less wall time ``ts``.

    Watermarks need an instant; reading wall time as UTC keeps windows on
    wall-clock midnights in any session time zone, with no daylight-saving
    gaps.
    """
    return F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                            F.second(ts), F.lit("UTC"))


def daily_kpis(sales_stream: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Final revenue, lines and distinct invoices per calendar day.

    Lines are first summed per (day, invoice), then per day, both as
    event-time window aggregations under the same watermark; a day is final
    once the watermark passes its end, and later lines for it are dropped.
    """
    per_invoice = (sales_stream.withColumn("event_time", wall_time_instant(F.col("invoice_ts")))
                   .withWatermark("event_time", lateness)
                   .groupBy(F.window("event_time", "1 day").alias("day"), "invoice_no")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_value").alias("revenue")))
    per_day = (per_invoice.groupBy(F.window(F.window_time("day"), "1 day").alias("d"))
               .agg(F.count(F.lit(1)).alias("invoices"), F.sum("lines").alias("lines"),
                    sum_or_zero(F.col("revenue")).alias("revenue")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("d.start")) / F.lit(86400)).cast("int"))
    return per_day.select(day.alias("day"), F.col("invoices").cast("bigint"),
                          F.col("lines").cast("bigint"), "revenue")


def start_daily_kpis(sales_stream: DataFrame, out_path: str, checkpoint: str, lateness: str = "2 days",
                     available_now: bool = False, trigger_interval: str = "1 minute") -> StreamingQuery:
    writer = (daily_kpis(sales_stream, lateness).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return _start(writer, available_now, trigger_interval)


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "sales_ledger", LEDGER_SCHEMA)


def streaming_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "hourly-revenue")
    run_to_end(start_hourly_revenue(_sales(spark, tables_dir), out, f"{out}-checkpoint", available_now=True))
    return read_result(spark, out)


def streaming_cancellation_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "cancellation-watch")
    cancels = stream_table(spark, tables_dir, "cancel_ledger", LEDGER_SCHEMA)
    run_to_end(start_cancellation_watch(_sales(spark, tables_dir), cancels, out, f"{out}-checkpoint",
                                        available_now=True))
    return read_result(spark, out)


def streaming_sku_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "sku-turnover-partials")
    run_to_end(start_sku_turnover(_sales(spark, tables_dir), out, f"{out}-checkpoint", available_now=True))
    return read_sku_turnover(spark, out)


def streaming_daily_kpis_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "daily-kpis")
    run_to_end(start_daily_kpis(_sales(spark, tables_dir), out, f"{out}-checkpoint", available_now=True))
    return spark.read.parquet(out)
