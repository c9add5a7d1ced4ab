"""Inspection of raw extracts before cleaning: profiles, previews, header
checks, repeated lines and the overlap between two deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.functions import text
from stockaudit.schema import HEADER_ALIASES, RAW_COLUMNS, REQUIRED_COLUMNS
from stockaudit.sources.extracts import mapped_names, raw_text_columns


def raw_column_profile(raw: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``raw``: name, 1-based position, type, nulls
    and the table's row count. One aggregation pass counts every column."""
    cols = raw.columns
    types = dict(raw.dtypes)
    totals = raw.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(types[c]).alias("data_type"), F.col(f"__n{i}").alias("null_count"))
               for i, c in enumerate(cols)]
    return (totals.select(F.explode(F.array(*entries)).alias("e"), "__rows")
            .select(F.lit(table_name).alias("table_name"), "e.column_name",
                    F.col("e.position").cast("int").alias("position"), "e.data_type",
                    F.col("e.null_count").cast("bigint").alias("null_count"),
                    F.col("__rows").cast("bigint").alias("row_count")))


def raw_preview_rows(raw: DataFrame, table_name: str, n: int = 3) -> DataFrame:
    """The first ``n`` rows in stored order (file, then row within the file),
    raw text under canonical names, numbered from 1.

    Only rows among the first ``n`` of their file can qualify, so the ordered
    take sees at most ``n`` rows per file.
    """
    mapping = mapped_names(raw.columns)
    by_target = {t: h for h, t in mapping.items()}
    positioned = raw.select(
        *[F.col(f"`{by_target[c]}`").cast("string").alias(c) for c in REQUIRED_COLUMNS],
        F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    head = positioned.filter(F.col("__row") < n).orderBy("__file", "__row").limit(n)
    # The window numbers the at most n rows that survive the take.
    order = F.row_number().over(Window.orderBy("__file", "__row"))
    return head.select(
        F.lit(table_name).alias("table_name"), order.cast("int").alias("row_number"),
        *[F.col(c).alias(r) for c, r in zip(REQUIRED_COLUMNS, RAW_COLUMNS)])


def required_column_check(raw: DataFrame, table_name: str) -> DataFrame:
    """For each required canonical column, whether a header maps to it."""
    present = set(mapped_names(raw.columns, HEADER_ALIASES).values())
    spark = raw.sparkSession
    return spark.createDataFrame(
        [(table_name, c, c in present) for c in REQUIRED_COLUMNS],
        "table_name string, required_column string, present boolean")


def duplicate_line_groups(raw: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (nulls equal, no trimming) that
    have at least two members, with the group size as ``copies``.

    Few lines repeat, so counting them before they are brought together would
    hold nearly every line that a task reads in memory and save no shuffling.
    """
    cols = [F.col(f"`{c}`") for c in raw.columns]
    return (raw.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
            .filter(F.col("copies") > 1))


def extract_overlap_merge(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every current row, plus the legacy rows whose stripped invoice number
    matches no stripped invoice number of the current extract; raw text
    under canonical names with the source of each row.

    The current side is reduced to its distinct stripped invoice numbers
    before the anti-join, so a heavily repeated invoice is one key row.
    """
    cur = raw_text_columns(current)
    old = raw_text_columns(legacy)
    keys = cur.select(text.strip(F.col("invoice_no")).alias("__inv")).distinct()
    kept = old.join(keys, text.strip(old["invoice_no"]) == keys["__inv"], "left_anti")
    return (cur.withColumn("source", F.lit("current"))
            .unionByName(kept.withColumn("source", F.lit("legacy")))
            .select(*RAW_COLUMNS, "source"))
