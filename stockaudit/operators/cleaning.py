"""Stage one: typed canonical lines, the five cleaning rules and the split
into sales and cancellation ledgers.

Everything here is a per-line expression, so typing, normalizing, flagging,
rule evaluation and derivation fuse into one shuffle-free pass over the raw
extracts. Each rule's predicate is defined once and shared by the filter,
the quarantine and the cleaning log so the three always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.functions import parse, text
from stockaudit.schema import (
    BLANK_DESCRIPTIONS, CANCELLATION_PREFIX, CANONICAL_COLUMNS, LEDGER_COLUMNS,
    RULES, SYSTEM_CODES,
)
from stockaudit.sources.extracts import standardize_columns, union_extracts

RULE_COLUMN = "rule"


def coerce_types(std: DataFrame, day_first: bool = False) -> DataFrame:
    """Parse timestamp, quantity, price and customer from text; unreadable
    values become null. Slash dates are month first unless ``day_first``."""
    return std.withColumns({
        "invoice_ts": parse.timestamp(F.col("invoice_ts"), day_first),
        "quantity": parse.number(F.col("quantity")),
        "unit_price": parse.number(F.col("unit_price")),
        "customer_id": parse.whole_number(F.col("customer_id")),
    })


def normalize_text(df: DataFrame) -> DataFrame:
    """Missing text to 'nan', strip every text column, upper-case the product
    code and title-case the description."""
    return df.withColumns({
        "invoice_no": text.normalized(F.col("invoice_no")),
        "sku": F.upper(text.normalized(F.col("sku"))),
        "description": text.title_case(text.normalized(F.col("description"))),
        "country": text.normalized(F.col("country")),
    })


def flag_cancellations(df: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """A line is a cancellation when its invoice number starts with the
    capital prefix; the sign of the quantity plays no part."""
    return df.withColumn("is_cancelled", F.col("invoice_no").startswith(prefix))


def canonical_lines(*raws: DataFrame, day_first: bool = False) -> DataFrame:
    """Typed, normalized and flagged lines of every raw extract, before any
    line is removed. Headers are mapped per extract, then extracts stack."""
    std = union_extracts(*[standardize_columns(r) for r in raws])
    return flag_cancellations(normalize_text(coerce_types(std, day_first))).select(*CANONICAL_COLUMNS)


def _known(c: Column) -> Column:
    # A comparison with a missing value is false, so it never removes a line.
    return F.coalesce(c, F.lit(False))


def rule_predicates(system_codes=SYSTEM_CODES, blank_descriptions=BLANK_DESCRIPTIONS) -> dict[str, Column]:
    """Each rule's rejection test on a canonical line, in rule order."""
    return {
        "invalid_date": F.col("invoice_ts").isNull(),
        "nonpositive_price": _known((F.col("unit_price") <= 0) & ~F.col("is_cancelled")),
        "zero_quantity": _known(F.col("quantity") == 0),
        "system_code": _known(F.col("sku").isin(*system_codes)),
        "blank_description": _known(F.col("description").isin(*blank_descriptions)),
    }


def _drop(df: DataFrame, rule: str, predicates: dict[str, Column]) -> DataFrame:
    return keep_rows(df, ~predicates[rule], df.columns)


def drop_invalid_dates(df: DataFrame) -> DataFrame:
    """Rule 1: remove lines whose timestamp could not be read."""
    return _drop(df, "invalid_date", rule_predicates())


def drop_nonpositive_prices(df: DataFrame) -> DataFrame:
    """Rule 2: remove lines priced at or below zero unless cancelled; a
    missing price stays."""
    return _drop(df, "nonpositive_price", rule_predicates())


def drop_zero_quantities(df: DataFrame) -> DataFrame:
    """Rule 3: remove lines with quantity 0; negative and missing stay."""
    return _drop(df, "zero_quantity", rule_predicates())


def drop_system_codes(df: DataFrame, codes=SYSTEM_CODES) -> DataFrame:
    """Rule 4: remove bookkeeping codes (exact match after normalization)."""
    return _drop(df, "system_code", rule_predicates(system_codes=codes))


def drop_blank_descriptions(df: DataFrame) -> DataFrame:
    """Rule 5: remove descriptions that are empty or mean "missing"."""
    return _drop(df, "blank_description", rule_predicates())


def first_failed_rule(predicates: dict[str, Column] | None = None) -> Column:
    """Name of the first rule the line fails, or null when it passes all."""
    predicates = predicates or rule_predicates()
    out = None
    for name in RULES:
        cond = predicates[name]
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def with_rule(canonical: DataFrame) -> DataFrame:
    """Canonical lines with the first rule each fails (null if none)."""
    return canonical.withColumn(RULE_COLUMN, first_failed_rule())


def add_line_value(df: DataFrame) -> DataFrame:
    """Quantity times unit price, signed and unrounded."""
    return df.withColumn("line_value", F.col("quantity") * F.col("unit_price"))


def add_calendar(df: DataFrame) -> DataFrame:
    """Year, month, English weekday name and hour of the invoice time."""
    ts = F.col("invoice_ts")
    return df.withColumns({
        "year": F.year(ts),
        "month": F.month(ts),
        "weekday": F.date_format(ts, "EEEE"),
        "hour": F.hour(ts),
    })


def derive(df: DataFrame) -> DataFrame:
    """Add the five derived ledger fields."""
    return add_calendar(add_line_value(df))


def keep_rows(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    Each row generates zero or one output row instead of passing a filter.
    A filter on a computed column would be pushed below the projection that
    computes it, with the column's expression substituted in, so the
    per-line parsing would run twice; a generator keeps it to once.
    """
    kept = F.when(condition, F.array(F.struct(*columns))).otherwise(F.array())
    return df.select(F.inline(kept))


def clean_lines(canonical: DataFrame) -> DataFrame:
    """Lines that pass every rule, with derived fields: both ledgers."""
    lines = derive(with_rule(canonical))
    return keep_rows(lines, F.col(RULE_COLUMN).isNull(), list(LEDGER_COLUMNS))


def rejected_lines(canonical: DataFrame) -> DataFrame:
    """Every line some rule removes, with the first rule it fails."""
    return keep_rows(with_rule(canonical), F.col(RULE_COLUMN).isNotNull(),
                     list(CANONICAL_COLUMNS) + [RULE_COLUMN])


def split_ledgers(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sales, cancellations): clean lines split on the cancellation flag."""
    return (clean.filter(~F.col("is_cancelled")), clean.filter(F.col("is_cancelled")))


def cleaning_log(canonical: DataFrame) -> DataFrame:
    """Lines removed by each rule in order (zero counts included), the total
    removed and the lines left, each with its share of the input.

    One aggregation pass counts every rule at once.
    """
    counts = [F.count_if(F.col(RULE_COLUMN) == F.lit(name)).alias(name) for name in RULES]
    totals = with_rule(canonical).agg(*counts, F.count(F.lit(1)).alias("input_lines"))
    rows = [F.struct(F.lit(i + 1).alias("rule_order"), F.lit(name).alias("step"),
                     F.col(name).alias("lines")) for i, name in enumerate(RULES)]
    removed = sum((F.col(n) for n in RULES), F.lit(0).cast("bigint"))
    rows.append(F.struct(F.lit(len(RULES) + 1).alias("rule_order"), F.lit("removed_total").alias("step"),
                         removed.alias("lines")))
    rows.append(F.struct(F.lit(len(RULES) + 2).alias("rule_order"), F.lit("remaining").alias("step"),
                         (F.col("input_lines") - removed).alias("lines")))
    return (totals.select(F.explode(F.array(*rows)).alias("r"), "input_lines")
            .select(F.col("r.rule_order").cast("int").alias("rule_order"), "r.step",
                    F.col("r.lines").cast("bigint").alias("lines"),
                    (F.col("r.lines") * F.lit(100.0) / F.nullif(F.col("input_lines"), F.lit(0)))
                    .alias("pct_of_input")))


def ledger_split_counts(canonical: DataFrame) -> DataFrame:
    """Clean lines per ledger: 'sales' and 'cancellations', 0 when empty.

    Counted over the canonical lines with the rule test inside the counts,
    so no filter runs ahead of the aggregation.
    """
    clean = F.col(RULE_COLUMN).isNull()
    totals = with_rule(canonical).agg(
        F.count_if(clean & ~F.col("is_cancelled")).alias("sales"),
        F.count_if(clean & F.col("is_cancelled")).alias("cancellations"))
    return totals.select(F.explode(F.array(
        F.struct(F.lit("sales").alias("ledger"), F.col("sales").alias("lines")),
        F.struct(F.lit("cancellations").alias("ledger"), F.col("cancellations").alias("lines")),
    )).alias("r")).select("r.ledger", F.col("r.lines").cast("bigint").alias("lines"))


def cancellation_share(*raws: DataFrame) -> DataFrame:
    """Cancelled raw lines and their share of all raw lines, before cleaning.

    Lines are counted, not invoices; only the capital prefix counts.
    """
    inv = union_extracts(*[standardize_columns(r).select("invoice_no") for r in raws])
    flag = text.normalized(F.col("invoice_no")).startswith(CANCELLATION_PREFIX)
    totals = inv.agg(F.count_if(flag).alias("cancelled_lines"), F.count(F.lit(1)).alias("total_lines"))
    return totals.select(
        F.col("cancelled_lines").cast("bigint"), F.col("total_lines").cast("bigint"),
        (F.col("cancelled_lines") * F.lit(100.0) / F.nullif(F.col("total_lines"), F.lit(0)))
        .alias("cancelled_pct"))


def rejected_lines_by_source(extracts: dict[str, DataFrame]) -> DataFrame:
    """Rejected lines per extract, invoice month and first failed rule, with
    the extract-month's line count and the rejected share of it; lines
    whose date cannot be read have no month.

    Lines are counted per (extract, month, rule) first; the share is a
    window over that small table.
    """
    parts = [with_rule(canonical_lines(raw)).select(
        F.lit(name).alias("source"), F.year("invoice_ts").alias("year"), F.month("invoice_ts").alias("month"),
        RULE_COLUMN) for name, raw in extracts.items()]
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    counts = lines.groupBy("source", "year", "month", RULE_COLUMN).agg(F.count(F.lit(1)).alias("lines"))
    month_lines = F.sum("lines").over(Window.partitionBy("source", "year", "month"))
    return (counts.withColumn("month_lines", month_lines)
            .filter(F.col(RULE_COLUMN).isNotNull())
            .select("source", "year", "month", RULE_COLUMN, F.col("lines").cast("bigint"),
                    F.col("month_lines").cast("bigint"),
                    (F.col("lines") * F.lit(100.0) / F.col("month_lines")).alias("pct_of_month")))


def extract_overlap_differences(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Invoices delivered in both extracts, with each copy's canonical line
    count, units and value, and whether the copies disagree.

    Each extract is reduced to one row per invoice before the join, so the
    join sees invoices, not lines; sums skip nulls and are 0 when nothing is
    added.
    """
    def per_invoice(raw: DataFrame, tag: str) -> DataFrame:
        lines = canonical_lines(raw)
        return lines.groupBy("invoice_no").agg(
            F.count(F.lit(1)).cast("bigint").alias(f"{tag}_lines"),
            F.coalesce(F.sum("quantity"), F.lit(0.0)).alias(f"{tag}_units"),
            F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0.0)).alias(f"{tag}_value"))
    both = per_invoice(current, "current").join(per_invoice(legacy, "legacy"), "invoice_no")
    differs = ((F.col("current_lines") != F.col("legacy_lines"))
               | (F.col("current_units") != F.col("legacy_units"))
               | (F.abs(F.col("current_value") - F.col("legacy_value")) > F.lit(1e-6)))
    return both.withColumn("differs", differs)
