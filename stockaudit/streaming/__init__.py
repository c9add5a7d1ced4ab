"""Structured Streaming jobs: incremental ingest and running audit figures.

Each job reads a folder of arriving Parquet files, keeps its progress in a
checkpoint folder and writes to a Parquet output that is safe to replay:
the file sink commits each micro-batch once, and ``foreachBatch`` writers
overwrite the output of their batch id, so a batch that is replayed after a
restart replaces its own earlier attempt instead of adding to it.
"""
