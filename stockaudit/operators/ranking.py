"""Exact global ranks without moving every row to one task.

``percent_rank()`` or ``row_number()`` over a window with no partition key
sorts the whole input in a single task. The helpers here give the same
answers with bounded tasks:

* Rows are first collapsed to distinct ranking values with their counts, so
  a value shared by a third of all rows becomes one row.
* Distinct values are cut into order-preserving buckets (about sixteen per
  doubling of the magnitude). A prefix count inside each bucket, plus the
  count of every higher bucket taken from a table with one row per bucket,
  gives each value the number of rows ranked above it.
* The per-value result joins back to the rows on the value; adaptive
  execution broadcasts that side when it is small and splits skewed keys.

Optional ``by`` columns rank within groups (per year, per country).

The input, normally one row per product, is read several times, so it is
materialized once under the checkpoint folder first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.session import materialize

_VALUE = "__rank_value"
_COUNT = "__rank_count"
_BUCKET = "__rank_bucket"
_INNER = "__rank_inner"
_BUCKET_ROWS = "__rank_bucket_rows"
_OFFSET = "__rank_offset"
_TOTAL = "__rank_total"
_SALT = "__rank_salt"
_SALT_OFFSET = "__rank_salt_offset"

# Buckets per doubling of |value|; more buckets mean smaller window tasks.
_BUCKETS_PER_OCTAVE = 16
# Nulls rank after every value and sit below every bucket.
_NULL_BUCKET = -(1 << 40)
# Ties are numbered in this many independent slices.
_TIE_SALTS = 64


def _order_bucket(v: Column) -> Column:
    """A coarse bucket that never decreases as ``v`` grows."""
    mag = F.least(F.abs(v), F.lit(1e300))
    b = F.floor(F.log2(mag + F.lit(1.0)) * F.lit(float(_BUCKETS_PER_OCTAVE)))
    return (F.when(v.isNull(), F.lit(_NULL_BUCKET))
            .when(F.isnan(v), F.lit(-_NULL_BUCKET))
            .otherwise(F.signum(v).cast("bigint") * b))


def _before(partition: Sequence, order: Column) -> Window:
    return (Window.partitionBy(*partition).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1))


def value_ranks(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct (``by``, ``value``) with ``n_greater`` (rows of
    the same group whose value is strictly greater; nulls count as smallest)
    and ``n_rows`` (rows in the group).

    Values are collapsed with map-side partial counts first, then hashed on
    their bucket once: the prefix count inside each bucket and the bucket
    totals both run on that partitioning without another shuffle. The table
    of bucket offsets has one row per bucket, a number bounded by the range
    of a double, and is broadcast.
    """
    by = list(by)
    vc = df.groupBy(*by, F.col(value).alias(_VALUE)).agg(F.count(F.lit(1)).alias(_COUNT))
    vc = vc.withColumn(_BUCKET, _order_bucket(F.col(_VALUE))).repartition(*by, _BUCKET)
    inner = vc.withColumn(
        _INNER, F.coalesce(F.sum(_COUNT).over(_before(by + [_BUCKET], F.col(_VALUE).desc_nulls_last())),
                           F.lit(0)))
    buckets = vc.groupBy(*by, _BUCKET).agg(F.sum(_COUNT).alias(_BUCKET_ROWS))
    # One row per bucket: the offset windows see at most a few thousand rows
    # per group, however many rows are ranked.
    whole = Window.partitionBy(*by) if by else Window.partitionBy()
    buckets = buckets.select(
        *by, _BUCKET,
        F.coalesce(F.sum(_BUCKET_ROWS).over(_before(by, F.col(_BUCKET).desc())), F.lit(0)).alias(_OFFSET),
        F.sum(_BUCKET_ROWS).over(whole).alias(_TOTAL))
    joined = _join_null_safe(inner, buckets, by + [_BUCKET]) if by else inner.join(F.broadcast(buckets), _BUCKET)
    return (joined
            .select(*by, F.col(_VALUE).alias(value),
                    (F.col(_OFFSET) + F.col(_INNER)).cast("bigint").alias("n_greater"),
                    F.col(_TOTAL).cast("bigint").alias("n_rows")))


def _join_null_safe(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``other`` on ``keys``, a null key matching a null key."""
    renamed = other
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__rank_key_{k}")
    cond = [df[k].eqNullSafe(renamed[f"__rank_key_{k}"]) for k in keys]
    return df.join(renamed, cond, "left").drop(*[f"__rank_key_{k}" for k in keys])


def with_percent_rank(df: DataFrame, value: str, by: Sequence[str] = (),
                      out: str = "position") -> DataFrame:
    """Add ``out`` = (r - 1) / (n - 1) for a descending rank r, 0 when n = 1.

    r is 1 + the number of rows of the same group with a strictly greater
    value; tied values share a position and nulls rank last, together.
    This equals ``percent_rank()`` over ``value`` descending, nulls last.
    """
    df = materialize(df)
    ranked = _join_null_safe(df, value_ranks(df, value, by), list(by) + [value])
    n = F.col("n_rows")
    pos = F.when(n <= 1, F.lit(0.0)).otherwise(F.col("n_greater") / (n - F.lit(1)))
    return ranked.withColumn(out, pos).drop("n_greater", "n_rows")


def with_row_position(df: DataFrame, value: str, tiebreak: str, by: Sequence[str] = (),
                      out: str = "position") -> DataFrame:
    """Add ``out`` = (k - 1) / n, where k is a row's 1-based place when the
    group is ordered by ``value`` descending (nulls last) and n its size.

    Tied rows take consecutive places in ``tiebreak`` order within slices
    chosen by a hash of ``tiebreak``, so a large tie is numbered by many
    tasks; which tied row takes which place is therefore not by
    ``tiebreak`` alone.
    """
    by = list(by)
    df = materialize(df)
    ranked = _join_null_safe(df, value_ranks(df, value, by), by + [value])
    salted = ranked.withColumn(_SALT, F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(_TIE_SALTS)))
    slices = salted.groupBy(*by, value, _SALT).agg(F.count(F.lit(1)).alias(_COUNT))
    slices = slices.withColumn(
        _SALT_OFFSET, F.coalesce(F.sum(_COUNT).over(_before(by + [value], F.col(_SALT))), F.lit(0)))
    slices = slices.drop(_COUNT)
    numbered = _join_null_safe(salted, slices, by + [value, _SALT])
    local = F.row_number().over(Window.partitionBy(*by, value, _SALT).orderBy(tiebreak)) - F.lit(1)
    place = F.col("n_greater") + F.col(_SALT_OFFSET) + local
    return (numbered.withColumn(out, place / F.col("n_rows"))
            .drop("n_greater", "n_rows", _SALT, _SALT_OFFSET))
