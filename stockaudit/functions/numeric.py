"""Rounding, ratios and null-aware sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockaudit.schema import ABC_A_MAX, ABC_B_MAX


def round_half_away(c: Column, digits: int) -> Column:
    """Round to ``digits`` places, halves away from zero."""
    return F.round(c, digits)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; null when the denominator is 0 or null."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0)))


def percent(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator, null when the denominator is 0."""
    return ratio(numerator * F.lit(100.0), denominator)


def sum_or_zero(c: Column) -> Column:
    """Sum that skips nulls and is 0 when nothing is added."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def abc_class(position: Column, a_max: float = ABC_A_MAX, b_max: float = ABC_B_MAX) -> Column:
    """A for positions up to ``a_max``, B up to ``b_max``, C otherwise."""
    return (F.when(position <= a_max, F.lit("A"))
            .when(position <= b_max, F.lit("B"))
            .otherwise(F.lit("C")))
