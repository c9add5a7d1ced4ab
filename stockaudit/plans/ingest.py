"""Stage one: raw extracts to clean ledgers.

:func:`run_ingest` reads the raw extracts once. Typing, normalization,
rule evaluation and derivation are per-line expressions, so the whole stage
is one pass that writes the sales ledger, the cancellation ledger and the
quarantine of rejected lines together, partitioned by ledger and year. The
rule counts and ledger sizes are then counted from the written dataset,
which reads only partition values and the rule column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockaudit.functions.numeric import ratio, sum_or_zero
from stockaudit.operators import cleaning, profiling
from stockaudit.schema import RULES
from stockaudit.session import scratch_path
from stockaudit.sources import ledgers, restatement
from stockaudit.sources.extracts import require_columns, stacked_extracts as stack_raw
from stockaudit.sources.tables import load_table

CURRENT_EXTRACT = "retail_lines"
LEGACY_EXTRACT = "retail_lines_legacy"


@dataclass
class IngestResult:
    """Where the ledgers were written and what the cleaning did."""

    path: str
    report: DataFrame


def load_extracts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(current, legacy) raw extracts of a folder of tables, as text."""
    return load_table(spark, tables_dir, CURRENT_EXTRACT), load_table(spark, tables_dir, LEGACY_EXTRACT)


def classify(*raws: DataFrame) -> DataFrame:
    """Canonical lines with derived fields, the first failed rule and the
    ledger each line goes to: sales, cancellations or rejected."""
    lines = cleaning.derive(cleaning.with_rule(cleaning.canonical_lines(*raws)))
    target = (F.when(F.col(cleaning.RULE_COLUMN).isNotNull(), F.lit(ledgers.REJECTED))
              .when(F.col("is_cancelled"), F.lit(ledgers.CANCELLATIONS))
              .otherwise(F.lit(ledgers.SALES)))
    return lines.withColumn(ledgers.LEDGER_PARTITION, target)


def run_ingest(raws: list[DataFrame], out_path: str) -> IngestResult:
    """Clean ``raws`` and replace the ledger dataset at ``out_path``.

    Every extract is checked for its required columns before anything is
    written. The report lists lines removed per rule, the total removed,
    the lines left and the size of each ledger, each with its share of the
    input. It is counted from the written dataset, which needs only the
    partition values and the rule column, and written to ``<out_path>-report``,
    replacing an earlier one.
    """
    for raw in raws:
        require_columns(raw)
    ledgers.write_partitioned(classify(*raws), out_path)
    spark = raws[0].sparkSession
    rule, target = F.col(cleaning.RULE_COLUMN), F.col(ledgers.LEDGER_PARTITION)
    totals = spark.read.parquet(out_path).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(target == ledgers.REJECTED).alias("removed_total"),
        F.count_if(target != ledgers.REJECTED).alias("remaining"),
        *(F.count_if(rule == name).alias(name) for name in RULES),
        *(F.count_if(target == name).alias(name) for name in (ledgers.SALES, ledgers.CANCELLATIONS)))
    steps = [*RULES, "removed_total", "remaining", ledgers.SALES, ledgers.CANCELLATIONS]
    rows = F.array(*(F.struct(F.lit(i).alias("rule_order"), F.lit(step).alias("step"), F.col(step).alias("lines"))
                     for i, step in enumerate(steps, 1)))
    report = (totals.select("total", F.inline(rows))
              .select("rule_order", "step", "lines",
                      (F.col("lines") * F.lit(100.0) / F.nullif(F.col("total"), F.lit(0))).alias("pct_of_input"))
              .orderBy("rule_order"))
    report_path = f"{out_path.rstrip('/')}-report"
    report.coalesce(1).write.mode("overwrite").parquet(report_path)
    return IngestResult(out_path, spark.read.parquet(report_path).orderBy("rule_order"))


def run_summary(lines: DataFrame) -> DataFrame:
    """One row on the classified ``lines`` of an ingest: raw and cancelled lines, lines
    removed by each rule, ledger sizes, and the quality and totals of the clean lines.

    Distinct values are counted each from its own column, since several distinct counts
    in one aggregation would copy every line once for each. The average ticket is the
    revenue over the number of sales invoices, as an invoice without a price counts as 0.
    """
    rule, target = F.col(cleaning.RULE_COLUMN), F.col(ledgers.LEDGER_PARTITION)
    clean, sale = rule.isNull(), target == ledgers.SALES

    def distinct(column: str, where: Column) -> Column:
        return lines.filter(where).select(column).distinct().agg(F.count(column)).scalar()

    invoices = F.nullif(distinct("invoice_no", sale), F.lit(0))
    revenue = sum_or_zero(F.when(sale, F.col("line_value")))
    return lines.agg(
        F.count(F.lit(1)).alias("raw_lines"), F.count_if("is_cancelled").alias("cancelled_lines"),
        *(F.count_if(rule == name).alias(name) for name in RULES),
        F.count_if(sale).alias("sales_lines"), F.count_if(target == ledgers.CANCELLATIONS).alias("cancellation_lines"),
        F.to_date(F.min(F.when(clean, F.col("invoice_ts")))).alias("first_date"),
        F.to_date(F.max(F.when(clean, F.col("invoice_ts")))).alias("last_date"),
        distinct("sku", clean).alias("skus"), distinct("customer_id", clean).alias("customers"),
        distinct("country", clean).alias("countries"), F.count_if(clean & F.col("customer_id").isNull()).alias("null_customers"),
        revenue.alias("revenue"), ratio(revenue, invoices).alias("avg_ticket"))


def write_run_summary(spark: SparkSession, path: str) -> DataFrame:
    """Write the summary of the ingest whose output lies at ``path`` to
    ``<path>-summary``, replacing an earlier one, and return it.

    All figures are counted from what was written, so they can't disagree.
    """
    place = f"{path.rstrip('/')}-summary"
    run_summary(spark.read.parquet(path)).write.mode("overwrite").parquet(place)
    return spark.read.parquet(place)


def ingest_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run stage one on both raw extracts and return the summary it leaves behind."""
    path = scratch_path(spark, "ledgers")
    run_ingest(list(load_extracts(spark, tables_dir)), path)
    return write_run_summary(spark, path)


def load_in_turn(spark: SparkSession, tables_dir: str) -> str:
    """Load the older raw extract into empty ledgers, then the newer one, and return
    where they lie. Version 1 is the ledgers between the loads."""
    path = scratch_path(spark, "restated-ledgers")
    current, legacy = load_extracts(spark, tables_dir)
    for raw in (legacy, current):
        restatement.restate(classify(raw), path)
    return path


def ledger_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of both ledgers after both extracts were loaded in turn, with
    invoices delivered in both taken from the newer one."""
    sales, cancellations = restatement.read_restated(spark, load_in_turn(spark, tables_dir))
    return sales.unionByName(cancellations)


def ingest_clean_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run stage one on both raw extracts into a fresh folder under the
    shared folder and return both clean ledgers as read back."""
    result = run_ingest(list(load_extracts(spark, tables_dir)), scratch_path(spark, "ledgers"))
    sales, cancellations = ledgers.read_ledgers(spark, result.path)
    return sales.unionByName(cancellations)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine of both extracts, without the ledgers, and return it."""
    lines = cleaning.with_rule(cleaning.canonical_lines(*load_extracts(spark, tables_dir)))
    path = scratch_path(spark, "quarantine")
    cleaning.rejected_lines(lines).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def canonical_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, normalized and flagged lines of both extracts."""
    return cleaning.canonical_lines(*load_extracts(spark, tables_dir))


def cleaning_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines removed per rule, total removed and lines left."""
    return cleaning.cleaning_log(cleaning.canonical_lines(*load_extracts(spark, tables_dir)))


def ledger_split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines going to the sales and the cancellation ledger."""
    return cleaning.ledger_split_counts(cleaning.canonical_lines(*load_extracts(spark, tables_dir)))


def cancellation_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled raw lines and their share, before cleaning."""
    return cleaning.cancellation_share(*load_extracts(spark, tables_dir))


def stacked_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw extracts stacked under canonical names, as raw text."""
    return stack_raw(*load_extracts(spark, tables_dir))


def required_column_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which required columns each raw extract supplies."""
    current, legacy = load_extracts(spark, tables_dir)
    return (profiling.required_column_check(current, CURRENT_EXTRACT)
            .unionByName(profiling.required_column_check(legacy, LEGACY_EXTRACT)))


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, columns, types and nulls of each raw extract."""
    current, legacy = load_extracts(spark, tables_dir)
    return (profiling.raw_column_profile(current, CURRENT_EXTRACT)
            .unionByName(profiling.raw_column_profile(legacy, LEGACY_EXTRACT)))


def raw_preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three stored rows of each raw extract."""
    current, legacy = load_extracts(spark, tables_dir)
    return (profiling.raw_preview_rows(current, CURRENT_EXTRACT)
            .unionByName(profiling.raw_preview_rows(legacy, LEGACY_EXTRACT)))


def duplicate_line_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated raw lines of the newer extract with their copy counts."""
    current, _ = load_extracts(spark, tables_dir)
    return profiling.duplicate_line_groups(current)


def write_merged_extract(current: DataFrame, legacy: DataFrame, out_path: str) -> None:
    """Replace ``out_path`` with the merged extract."""
    profiling.extract_overlap_merge(current, legacy).write.mode("overwrite").parquet(out_path)


def extract_overlap_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the older extract into the newer one, write it and read it back."""
    current, legacy = load_extracts(spark, tables_dir)
    path = scratch_path(spark, "merged-extract")
    write_merged_extract(current, legacy, path)
    return spark.read.parquet(path)


def rejected_lines_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where rejected lines come from: per extract, month and rule."""
    current, legacy = load_extracts(spark, tables_dir)
    return cleaning.rejected_lines_by_source({CURRENT_EXTRACT: current, LEGACY_EXTRACT: legacy})


def extract_overlap_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the copies of twice-delivered invoices differ between extracts."""
    return cleaning.extract_overlap_differences(*load_extracts(spark, tables_dir))
