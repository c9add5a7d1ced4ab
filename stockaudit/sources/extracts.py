"""Raw invoice-line extracts: reading, header mapping and stacking.

Raw extracts arrive with one of two header spellings and every value as
text. Columns are mapped to canonical names per extract, before extracts
are stacked, so that mixed spellings line up.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockaudit.schema import HEADER_ALIASES, RAW_COLUMNS, RAW_DATE_COLUMN, REQUIRED_COLUMNS


def read_transactions(spark: SparkSession, paths: str | Iterable[str], fmt: str = "csv",
                      options: Mapping[str, str] | None = None) -> DataFrame:
    """Load raw lines from the first of ``paths`` that exists.

    CSV is read with a header and no type inference, so every column is
    nullable text exactly as keyed; Parquet extracts are read as stored.
    ``options`` override the reader's. Large CSV files are read in pieces by
    many tasks; files whose values hold line breaks need ``multiLine``, which
    makes each file one task.
    Raises ``FileNotFoundError`` when none of the paths exists.
    """
    candidates = [paths] if isinstance(paths, str) else list(paths)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in candidates:
        p = jvm_path(path)
        if p.getFileSystem(hadoop_conf).exists(p):
            defaults = {"header": "true", "inferSchema": "false", "escape": '"'} if fmt == "csv" else {}
            return spark.read.format(fmt).options(**{**defaults, **(options or {})}).load(path)
    raise FileNotFoundError(f"no raw extract found at any of: {candidates}")


def mapped_names(columns: Iterable[str], aliases: Mapping[str, str] = HEADER_ALIASES) -> dict[str, str]:
    """Map each recognised header to its canonical name (exact match)."""
    mapping: dict[str, str] = {}
    seen: dict[str, str] = {}
    for header in columns:
        target = aliases.get(header)
        if target is None:
            continue
        if target in seen:
            raise ValueError(
                f"headers {seen[target]!r} and {header!r} both map to {target!r}")
        seen[target] = header
        mapping[header] = target
    return mapping


def missing_columns(columns: Iterable[str], required: Iterable[str] = REQUIRED_COLUMNS,
                    aliases: Mapping[str, str] = HEADER_ALIASES) -> list[str]:
    """Required canonical columns that no header of ``columns`` maps to."""
    present = set(mapped_names(columns, aliases).values())
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS,
                    aliases: Mapping[str, str] = HEADER_ALIASES) -> None:
    """Raise ``ValueError`` naming every required column that is missing."""
    missing = missing_columns(df.columns, required, aliases)
    if missing:
        raise ValueError(f"columns not found after header mapping: {missing}")


def standardize_columns(raw: DataFrame, aliases: Mapping[str, str] = HEADER_ALIASES,
                        required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rename recognised headers, check that all required columns are
    present and keep only those, in canonical order, as text."""
    require_columns(raw, required, aliases)
    mapping = mapped_names(raw.columns, aliases)
    by_target = {target: header for header, target in mapping.items()}
    return raw.select(*[F.col(f"`{by_target[c]}`").cast("string").alias(c) for c in required])


def raw_text_columns(raw: DataFrame, aliases: Mapping[str, str] = HEADER_ALIASES) -> DataFrame:
    """Raw values, unchanged, under canonical names; the date column keeps
    its text under ``invoice_date``. Unmapped columns are dropped."""
    std = standardize_columns(raw, aliases)
    return std.withColumnRenamed("invoice_ts", RAW_DATE_COLUMN).select(*RAW_COLUMNS)


def union_extracts(*extracts: DataFrame) -> DataFrame:
    """Stack extracts by column name, keeping duplicates; a column missing
    from one extract is filled with nulls."""
    if not extracts:
        raise ValueError("union_extracts needs at least one extract")
    out = extracts[0]
    for df in extracts[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def stacked_extracts(*raws: DataFrame) -> DataFrame:
    """Every row of every raw extract under canonical names, as raw text."""
    return union_extracts(*[raw_text_columns(r) for r in raws])


def load_csv_extracts(spark: SparkSession, sources: Iterable[str | Iterable[str]],
                      options: Mapping[str, str] | None = None) -> DataFrame:
    """The lines of several CSV extracts under canonical names, as keyed.

    Each source is a path, or a list of paths of which the first that exists
    counts. Empty fields are null, quoted or not. Raises when a source has no
    file or lacks a required column.
    """
    lines = stacked_extracts(*(read_transactions(spark, paths, "csv", options) for paths in sources))
    return lines.select(*(F.nullif(F.col(c), F.lit("")).alias(c) for c in lines.columns))


def attach_columns(left: DataFrame, right: DataFrame, key: str | list[str]) -> DataFrame:
    """Place two column groups that describe the same lines side by side.

    Lines are matched on ``key``, which both groups carry; a line present in
    only one group keeps nulls in the other group's columns.
    """
    return left.join(right, key, "full")


def with_line_position(raw: DataFrame) -> DataFrame:
    """Add the stored position of each line: its file and row index there."""
    return raw.select("*", F.col("_metadata.file_path").alias("source_file"),
                      F.col("_metadata.row_index").alias("row_index"))


def line_key(source_file: Column, row_index: Column) -> Column:
    """A key that names one stored line: its file and row index."""
    return F.concat_ws("#", source_file, row_index.cast(T.StringType()))
