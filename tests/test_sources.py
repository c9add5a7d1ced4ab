"""Reading raw extracts, header mapping, stacking and the single rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockaudit.functions import parse
from stockaudit.operators import cleaning
from stockaudit.plans import audit
from stockaudit.sources.extracts import load_csv_extracts, read_transactions, stacked_extracts, union_extracts
from stockaudit.sources.ledgers import load_ledgers
from tests.frames import raw_frame


def test_read_transactions_takes_the_first_existing_csv(spark, scratch):
    path = os.path.join(scratch, "lines.csv")
    # Made-up lines for the test, in the older header spelling.
    with open(path, "w", encoding="utf-8") as f:
        f.write('InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n')
        f.write('900001," 11111A","BLUE, STRIPED JUG",6,12/1/2010 8:26,2.55,10001.0,United Kingdom\n')
        f.write('900002,22222,,,,,,United Kingdom\n')
    raw = read_transactions(spark, [os.path.join(scratch, "missing.csv"), path])
    assert dict(raw.dtypes) == {c: "string" for c in raw.columns}
    rows = raw.collect()
    assert rows[0]["Description"] == "BLUE, STRIPED JUG" and rows[0]["StockCode"] == " 11111A"
    assert rows[1]["Description"] is None
    canon = cleaning.canonical_lines(raw).collect()
    assert canon[0].invoice_ts == dt.datetime(2010, 12, 1, 8, 26) and canon[0].customer_id == 10001
    assert canon[1].description == "Nan"


def test_read_transactions_fails_without_input(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_transactions(spark, [os.path.join(scratch, "none.csv")])


def test_parquet_extract_and_stacking_keep_every_row(spark, odd_dir):
    current = read_transactions(spark, f"{odd_dir}/retail_lines.parquet", fmt="parquet")
    legacy = read_transactions(spark, f"{odd_dir}/retail_lines_legacy.parquet", fmt="parquet")
    stacked = stacked_extracts(current, legacy)
    assert stacked.count() == current.count() + legacy.count()
    assert "Notes" not in stacked.columns
    assert union_extracts(current.limit(5), legacy.limit(5)).count() == 10


def test_day_first_slash_dates(spark):
    df = spark.createDataFrame([("3/4/2010 9:05",)], "s string")
    r = df.select(parse.timestamp(F.col("s")).alias("m"), parse.timestamp(F.col("s"), day_first=True).alias("d")).first()
    assert r.m == dt.datetime(2010, 3, 4, 9, 5) and r.d == dt.datetime(2010, 4, 3, 9, 5)


def test_single_rules_drop_only_their_lines(spark):
    raw = raw_frame(spark, [
        ("1", "X", "A", "1", "bad", "1", "1", "UK"),
        ("2", "X", "A", "1", "2010-01-01 10:00:00", "0", "1", "UK"),
        ("C3", "X", "A", "-1", "2010-01-01 10:00:00", "0", "1", "UK"),
        ("4", "X", "A", "0", "2010-01-01 10:00:00", "1", "1", "UK"),
        ("5", "dot", "A", "1", "2010-01-01 10:00:00", "1", "1", "UK"),
        ("6", "X", "none", "1", "2010-01-01 10:00:00", "1", "1", "UK"),
        ("7", "X", "A", None, "2010-01-01 10:00:00", None, "1", "UK"),
    ])
    canon = cleaning.canonical_lines(raw)
    kept = {f.__name__: sorted(r.invoice_no for r in f(canon).collect()) for f in (
        cleaning.drop_invalid_dates, cleaning.drop_nonpositive_prices, cleaning.drop_zero_quantities,
        cleaning.drop_system_codes, cleaning.drop_blank_descriptions)}
    everyone = ["1", "2", "4", "5", "6", "7", "C3"]
    assert kept["drop_invalid_dates"] == [i for i in everyone if i != "1"]
    assert kept["drop_nonpositive_prices"] == [i for i in everyone if i != "2"]
    assert kept["drop_zero_quantities"] == [i for i in everyone if i != "4"]
    assert kept["drop_system_codes"] == [i for i in everyone if i != "5"]
    assert kept["drop_blank_descriptions"] == [i for i in everyone if i != "6"]


def test_bundle_can_add_anomalies(spark, odd_dir, scratch):
    sales, cancellations = load_ledgers(spark, odd_dir)
    index = audit.run_audit_reports(sales, cancellations, os.path.join(scratch, "r"), with_anomalies=True)
    assert "demand_anomalies" in [r.report for r in index.collect()]


def test_csv_extracts_keep_the_text_as_keyed(spark, scratch):
    path = os.path.join(scratch, "lines.csv")
    # Made-up lines for the test: quotes, a line break, a backslash and empty fields.
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n')
        f.write('007, 1A,"A ""BIG""\nJUG\\",12.0,nan,"",,Österreich\n')
    lines = load_csv_extracts(spark, [[os.path.join(scratch, "none.csv"), path]], {"multiLine": "true"}).collect()
    assert [tuple(r) for r in lines] == [("007", " 1A", 'A "BIG"\nJUG\\', "12.0", "nan", None, None, "Österreich")]
