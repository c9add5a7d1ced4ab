"""Robust per-SKU quantity outliers on ledger lines made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from stockaudit.operators.anomalies import quantity_outliers
from stockaudit.schema import LEDGER_SCHEMA


def _lines(spark, rows):
    ts = dt.datetime(2011, 1, 3, 10)
    return spark.createDataFrame(
        [(f"{i}", sku, "D", q, ts, 1.0, 1, "United Kingdom", False, q, 2011, 1, "Monday", 10)
         for i, (sku, q) in enumerate(rows)], LEDGER_SCHEMA)


def test_flags_a_huge_line_against_a_robust_centre(spark):
    rows = [("A", float(q)) for q in (10, 12, 8, 10, 11, 9, 10, 12, 8, 10)] + [("A", 5000.0)]
    rows += [("B", 1.0)] * 8 + [("B", 2.0)]          # MAD 0: nothing flagged
    rows += [("C", -80000.0), ("C", 3.0), ("C", 4.0)]  # negative adjustments are ignored
    got = quantity_outliers(_lines(spark, rows)).collect()
    assert [(r.sku, r.quantity) for r in got] == [("A", 5000.0)]
    r = got[0]
    assert r.median_quantity == pytest.approx(10.0)
    assert r.log_mad == pytest.approx(math.log(10 / 9))
    assert r.robust_score == pytest.approx(0.6745 * math.log(500) / math.log(10 / 9))


def test_runs_on_a_hot_sku(spark):
    rows = [("HOT", float(1 + i % 5)) for i in range(6000)] + [("HOT", 900.0)] + [("X", 2.0), ("X", 3.0)]
    got = quantity_outliers(_lines(spark, rows).repartition(8)).collect()
    assert [(r.sku, r.quantity) for r in got] == [("HOT", 900.0)]
