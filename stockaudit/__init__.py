"""Stock-audit analytics for retail invoice lines, built on Spark DataFrames.

The library turns raw invoice-line extracts into clean sales and
cancellation ledgers, accounts for every rejected line, and computes the
audit reports (turnover, ABC classes, seasonality, cancellation rates,
net-balance reconciliation, trading peaks), the dashboard's sliceable
figures and z-score demand anomalies.

Operators are ``DataFrame -> DataFrame`` functions and lazy, except that a
few checkpoint a small per-key aggregate their plan reads more than once;
only the jobs in :mod:`stockaudit.plans` and :mod:`stockaudit.streaming`
write output.
"""

__version__ = "0.1.0"
