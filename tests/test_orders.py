"""Orders and cancellations made up for the test, with answers worked out by hand or by a plain loop."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from stockaudit.operators.orders import cancellation_backing, repeated_orders
from stockaudit.schema import LEDGER_SCHEMA


def lines(spark, rows):
    """Ledger lines from (invoice, customer, sku, quantity, day)."""
    return spark.createDataFrame(
        [(inv, sku, "D", q, dt.datetime(2011, 3, day, 9), 2.0, customer, "France", inv.startswith("C"),
          None if q is None else 2 * q, 2011, 3, "Monday", 9) for inv, customer, sku, q, day in rows], LEDGER_SCHEMA)


def test_repeated_orders(spark):
    found = repeated_orders(lines(spark, [
        ("10", 1, "A", 2.0, 4), ("10", 1, "B", None, 4),
        ("11", 1, "B", None, 6), ("11", 1, "A", 2.0, 6),
        ("12", 1, "A", 2.0, 7),                                # lacks B
        ("13", 1, "A", 2.0, 7), ("13", 1, "A", 2.0, 7), ("13", 1, "B", None, 7),  # A twice
        ("14", 2, "A", 2.0, 4), ("14", 2, "B", None, 4),       # another customer
        ("15", None, "A", 2.0, 4), ("16", None, "A", 2.0, 4),  # no customer
        ("17", 3, "C", None, 5), ("09", 3, "C", None, 5),      # tie: the lesser number is first
    ])).collect()
    assert sorted((r.invoice_no, r.lines, r.revenue, r.alike, r.first_invoice_no, r.days_after_first)
                  for r in found) == [("09", 1, 0.0, 2, "09", 0), ("10", 2, 4.0, 2, "10", 0),
                                      ("11", 2, 4.0, 2, "10", 2), ("17", 1, 0.0, 2, "09", 0)]


def test_cancellations_draw_on_earlier_purchases(spark):
    rng = random.Random(5)
    sales = [(str(i), rng.choice([1, 2, None]), rng.choice("AB"), rng.choice([3.0, 5.0, -2.0, None]), rng.randint(1, 28))
             for i in range(60)]
    cancelled = [(f"C{i}", rng.choice([1, 2, None]), rng.choice("AB"), rng.choice([-4.0, -6.0, 1.0, None]),
                  rng.randint(1, 28)) for i in range(50)]
    moments = defaultdict(lambda: [0.0, 0.0])
    for _, customer, sku, q, day in sales:
        moments[customer, sku, day][0] += max(q or 0.0, 0.0)
    for _, customer, sku, q, day in cancelled:
        moments[customer, sku, day][1] += abs(q or 0.0)
    balance, expected = defaultdict(float), []
    for (customer, sku, day), (bought, back) in sorted(
            ((k, v) for k, v in moments.items() if k[0] is not None), key=lambda m: m[0]):
        balance[customer, sku] += bought
        backed = min(balance[customer, sku], back)
        balance[customer, sku] -= backed
        if back:
            expected.append((customer, sku, day, back, backed, back - backed))
    found = cancellation_backing(lines(spark, sales), lines(spark, cancelled)).collect()
    assert sorted((r.customer_id, r.sku, r.invoice_ts.day, r.units_cancelled, r.units_backed, r.units_unbacked)
                  for r in found) == expected
