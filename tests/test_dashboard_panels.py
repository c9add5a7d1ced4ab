"""The dashboard's panels for one slice agree with the single operators."""

from __future__ import annotations

import pytest

from stockaudit.operators import slices
from stockaudit.plans.dashboard import compute_panels, stack_panels
from stockaudit.sources.ledgers import load_ledgers


def test_panels_of_a_custom_slice(spark, odd_dir):
    sales, cancellations = load_ledgers(spark, odd_dir)
    panels = compute_panels(sales, cancellations, years=[2011], countries=["France", "Norway"])
    assert set(panels) == {"kpis", "abc", "seasonality", "cancellations", "anomalies", "negative_balances",
                           "audit_counts"}
    sliced = slices.slice_sales(sales, [2011], ["France", "Norway"])
    assert panels["kpis"].first() == slices.sales_kpis(sliced).first()
    assert {r.period[:4] for r in panels["seasonality"].collect()} <= {"2011"}
    counts = panels["audit_counts"].first()
    assert counts.negative_balances == panels["negative_balances"].count()
    assert counts.anomalies == panels["anomalies"].count()
    long = stack_panels(panels)
    kpi = {r.metric: r.value for r in long.filter("panel = 'kpis'").collect()}
    assert kpi["revenue"] == pytest.approx(panels["kpis"].first().revenue)
