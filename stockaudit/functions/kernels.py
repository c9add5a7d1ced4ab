"""Pandas functions that run inside Spark tasks (``applyInPandas`` and
``mapInPandas``).

This module is pickled by value, so executors run these functions without
the package being installed on them; they may only depend on numpy and
pandas.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trim_series(pdf: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Flag months of the SKU series in ``pdf`` round by round.

    ``pdf`` holds whole series of one or more SKUs (columns sku, year,
    month, units). Round 1 scores every month against the mean and sample
    deviation of its SKU's months; each later round rescores only the
    months not yet flagged against the mean and deviation of those months.
    A SKU stops after a round that flags none of its months, or when fewer
    than two months remain or the deviation is 0. All SKUs of the frame
    advance together with vectorized per-SKU sums.
    """
    codes, _ = pd.factorize(pdf["sku"])
    groups = int(codes.max()) + 1 if len(codes) else 0
    units = pdf["units"].to_numpy(dtype="float64")
    live = np.ones(len(units), dtype=bool)
    rounds = np.zeros(len(units), dtype="int32")
    scores = np.full(len(units), np.nan)
    stopped = np.zeros(groups, dtype=bool)
    k = 0
    while groups and not stopped.all():
        k += 1
        weight = (live & ~stopped[codes]).astype("float64")
        n = np.bincount(codes, weights=weight, minlength=groups)
        mean = np.divide(np.bincount(codes, weights=units * weight, minlength=groups), n,
                         out=np.full(groups, np.nan), where=n > 0)
        centred = units - mean[codes]
        ss = np.bincount(codes, weights=centred * centred * weight, minlength=groups)
        sd = np.sqrt(np.divide(ss, n - 1, out=np.full(groups, np.nan), where=n > 1))
        usable = np.isfinite(sd) & (sd > 0)
        z = np.divide(centred, sd[codes], out=np.full(len(units), np.nan), where=usable[codes])
        hit = (weight > 0) & usable[codes] & (np.abs(z) > threshold)
        hit_groups = np.bincount(codes, weights=hit.astype("float64"), minlength=groups) > 0
        stopped |= ~hit_groups
        rounds[hit] = k
        scores[hit] = z[hit]
        live &= ~hit
    flagged = rounds > 0
    return pd.DataFrame({
        "sku": pdf["sku"].to_numpy()[flagged], "year": pdf["year"].to_numpy()[flagged],
        "month": pdf["month"].to_numpy()[flagged], "round": rounds[flagged],
        "units": units[flagged], "zscore": scores[flagged]})


def series_trimmer(threshold: float):
    """A one-argument form of :func:`trim_series` for ``applyInPandas``."""
    def trim(pdf: pd.DataFrame) -> pd.DataFrame:
        return trim_series(pdf, threshold)
    return trim


def heavy_hitter_summarizer(capacity: int):
    """A ``mapInPandas`` function that reduces one partition of (sku,
    quantity) rows to a Misra-Gries summary of at most ``capacity``
    counters over positive quantities, plus one row with the partition's
    total positive quantity.

    Batches are folded in as they arrive: sums per SKU are added to the
    counters, and whenever more than ``capacity`` counters exist the
    (capacity + 1)-th largest value is subtracted from all of them and
    counters that reach zero are dropped. Each SKU's counter then
    undercounts its true total by at most total / (capacity + 1), and
    memory stays bounded by the counters plus one batch.
    """
    def summarize(batches):
        counters = pd.Series(dtype="float64")
        total = 0.0
        for pdf in batches:
            positive = pdf[pdf["quantity"] > 0]
            if positive.empty:
                continue
            total += float(positive["quantity"].sum())
            counters = counters.add(positive.groupby("sku")["quantity"].sum(), fill_value=0.0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({"sku": counters.index.astype(object), "weight": counters.to_numpy(dtype="float64"),
                            "is_total": np.zeros(len(counters), dtype=bool)})
        yield pd.DataFrame({"sku": [None], "weight": [total], "is_total": [True]})
    return summarize
