"""Incremental stage one: raw lines to ledgers as they arrive.

Every rule judges a line alone, so the stream needs no state: each
micro-batch is typed, normalized, flagged, checked and derived exactly as
the batch ingest does, and appended to one Parquet dataset partitioned by
ledger (sales, cancellations, rejected) and year. The file sink records
each committed batch in its log, so after a restart no line is lost or
written twice, and readers of the dataset see only committed files. Late
lines are accepted: no watermark is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockaudit.plans.ingest import CURRENT_EXTRACT, LEGACY_EXTRACT, classify
from stockaudit.session import scratch_path
from stockaudit.sources import ledgers
from stockaudit.sources.tables import table_path
from stockaudit.streaming.sources import run_to_end, stream_table, text_schema


def start_ledger_ingest(raw_streams: list[DataFrame], out_path: str, checkpoint: str,
                        available_now: bool = False, trigger_interval: str = "1 minute") -> StreamingQuery:
    """Start appending the classified lines of ``raw_streams`` to the ledger
    dataset at ``out_path``.
    """
    writer = (classify(*raw_streams).writeStream.format("parquet")
              .partitionBy(ledgers.LEDGER_PARTITION, "year")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start(out_path)


def incremental_ledger_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both raw extracts of a folder of tables into fresh ledgers and
    return the clean lines once everything present has been ingested."""
    streams = [stream_table(spark, tables_dir, name, text_schema(spark, table_path(tables_dir, name)))
               for name in (CURRENT_EXTRACT, LEGACY_EXTRACT)]
    out = scratch_path(spark, "stream-ledgers")
    run_to_end(start_ledger_ingest(streams, out, f"{out}-checkpoint", available_now=True))
    sales, cancellations = ledgers.read_ledgers(spark, out)
    return sales.unionByName(cancellations)
