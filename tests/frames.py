"""Helpers to build small raw extracts and compare results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

RAW_HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


def raw_frame(spark: SparkSession, rows: list[tuple], header: list[str] = RAW_HEADER) -> DataFrame:
    """A raw extract: every column nullable text."""
    schema = ", ".join(f"`{h}` string" for h in header)
    return spark.createDataFrame(rows, schema)


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    """Rows of ``df`` as sorted tuples of ``cols``."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _clean(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    """Equal as multisets of rows; floats compared with a relative tolerance."""
    actual = actual.copy()
    expected = expected.copy()
    actual.columns = [c.lower() for c in actual.columns]
    expected.columns = [c.lower() for c in expected.columns]
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for c in actual.columns:
        numeric = [pd.api.types.is_numeric_dtype(df[c]) and not pd.api.types.is_bool_dtype(df[c])
                   for df in (actual, expected)]
        for df in (actual, expected):
            if any(numeric):
                df[c] = pd.to_numeric(df[c].map(_clean), errors="coerce").astype("float64")
            else:
                df[c] = df[c].map(_clean).astype(str)
    cols = list(actual.columns)
    a = actual.sort_values(cols).reset_index(drop=True)
    e = expected.sort_values(cols).reset_index(drop=True)
    for c in cols:
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c]):
            x = a[c].astype(float).to_numpy()
            y = e[c].astype(float).to_numpy()
            both_null = np.isnan(x) & np.isnan(y)
            close = np.abs(x - y) <= rel * np.maximum(1.0, np.abs(y))
            bad = ~(both_null | close)
            assert not bad.any(), f"column {c}: {x[bad][:5]} vs {y[bad][:5]}"
        else:
            bad = a[c] != e[c]
            assert not bad.any(), f"column {c}: {a[c][bad].head().tolist()} vs {e[c][bad].head().tolist()}"
