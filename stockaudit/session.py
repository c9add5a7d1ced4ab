"""Session construction and shared scratch locations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on. Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed join
# partitions, which matters because one product code carries a large share
# of all lines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "stockaudit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults applied.

    ``master`` is only set when given, so that a cluster launcher's choice
    wins. Extra ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage intermediate output write beneath it
    so that every executor can reach the files. A machine-local folder would
    not survive the loss of that machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        # A folder set with SparkContext.setCheckpointDir after start-up.
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share before running jobs that write scratch output")
    return base.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder named
    by ``spark.checkpoint.dir`` and return that folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


@contextmanager
def _shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within, Spark deletes the shuffle files of each query as soon as it has run.

    What is written under the shared folder doesn't need them any more, and jobs
    of many steps would otherwise pile them up on the executors' disks.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Used for small aggregates (one row per product, pair or month) that a
    plan reads in several branches: each branch prunes different columns,
    so Spark cannot share one computation between them and would scan the
    ledger once per branch. The checkpoint cuts the lineage, so a lost
    executor does not force the scan to run again either.
    """
    ensure_checkpoint_dir(df.sparkSession)
    with _shuffles_released(df.sparkSession):
        # Spark takes the setting up when a DataFrame is made.
        return df.select("*").checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Later steps that read it several times neither repeat the work nor depend
    on the executors that did it, and Spark knows its size when it plans them.
    """
    path = scratch_path(df.sparkSession, label)
    with _shuffles_released(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
