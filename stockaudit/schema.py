"""Column names, types and the fixed value lists of the invoice-line model."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw header spellings and the canonical column each maps to. Matching is
# exact and case-sensitive: a header in another case does not count.
HEADER_ALIASES: dict[str, str] = {
    "Invoice": "invoice_no",
    "InvoiceNo": "invoice_no",
    "StockCode": "sku",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "Price": "unit_price",
    "UnitPrice": "unit_price",
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
    "Country": "country",
}

# The eight canonical columns every raw extract must supply, in order.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "invoice_no", "sku", "description", "quantity",
    "invoice_ts", "unit_price", "customer_id", "country",
)

# Raw text columns keep the date column's text under this name.
RAW_DATE_COLUMN = "invoice_date"
RAW_COLUMNS: tuple[str, ...] = (
    "invoice_no", "sku", "description", "quantity",
    RAW_DATE_COLUMN, "unit_price", "customer_id", "country",
)

# Product codes that are bookkeeping entries rather than products.
SYSTEM_CODES: tuple[str, ...] = ("POST", "D", "C2", "M", "BANK CHARGES", "PADS", "DOT")

# Descriptions that mean "no description" once text has been normalized.
BLANK_DESCRIPTIONS: tuple[str, ...] = ("", "Nan", "nan", "None")

# The product code of lines that came without one.
MISSING_SKU = "NAN"

# Cleaning rules in the order they are applied; a line is charged to the
# first rule it fails.
RULES: tuple[str, ...] = (
    "invalid_date", "nonpositive_price", "zero_quantity",
    "system_code", "blank_description",
)

# Invoice numbers of cancellations start with this capital letter.
CANCELLATION_PREFIX = "C"

# Stock status labels of the reconciliation report.
STATUS_CRITICAL = "DIVERGÊNCIA CRÍTICA"
STATUS_ZERO = "ZERADO"
STATUS_OK = "OK"

# ABC class borders on a position in [0, 1].
ABC_A_MAX = 0.20
ABC_B_MAX = 0.50

# The dashboard's default slice.
DEFAULT_COUNTRIES: tuple[str, ...] = ("United Kingdom",)

CANONICAL_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("is_cancelled", T.BooleanType()),
])

LEDGER_SCHEMA = T.StructType(CANONICAL_SCHEMA.fields + [
    T.StructField("line_value", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("hour", T.IntegerType()),
])

CANONICAL_COLUMNS: tuple[str, ...] = tuple(CANONICAL_SCHEMA.fieldNames())
LEDGER_COLUMNS: tuple[str, ...] = tuple(LEDGER_SCHEMA.fieldNames())
