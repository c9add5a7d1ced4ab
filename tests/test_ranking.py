"""The distributed ranks equal the single-window answers, ties and nulls
included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stockaudit.operators.ranking import with_percent_rank, with_row_position


def _values(n: int, seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    pool = [None, 0.0, -0.0, 1.0, 1.0, 2.5, -3.0, 1e9, -1e9, 7.0, 0.001, 123456.789]
    return [(f"k{i:04d}", rnd.choice(["g1", "g2", "g3"]),
             rnd.choice(pool) if rnd.random() < 0.5 else round(rnd.uniform(-1000, 1000), rnd.choice([0, 2])))
            for i in range(n)]


def test_percent_rank_equals_window(spark):
    df = spark.createDataFrame(_values(600, 1), "key string, grp string, v double")
    ours = with_percent_rank(df, "v", out="p").select("key", "p")
    ref = df.select("key", F.percent_rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("r"))
    joined = ours.join(ref, "key").collect()
    assert len(joined) == 600
    assert all(abs(r.p - r.r) < 1e-12 for r in joined)


def test_percent_rank_by_group_equals_window(spark):
    df = spark.createDataFrame(_values(600, 2), "key string, grp string, v double")
    ours = with_percent_rank(df, "v", by=("grp",), out="p").select("key", "p")
    w = Window.partitionBy("grp").orderBy(F.col("v").desc_nulls_last())
    ref = df.select("key", F.percent_rank().over(w).alias("r"))
    assert all(abs(r.p - r.r) < 1e-12 for r in ours.join(ref, "key").collect())


def test_single_row_ranks_zero(spark):
    df = spark.createDataFrame([("a", 5.0)], "key string, v double")
    assert with_percent_rank(df, "v").first().position == 0.0


def test_row_position_is_a_permutation_in_value_order(spark):
    df = spark.createDataFrame(_values(500, 3), "key string, grp string, v double")
    rows = with_row_position(df, "v", "key", by=("grp",), out="pos").collect()
    by_group: dict[str, list] = {}
    for r in rows:
        by_group.setdefault(r.grp, []).append(r)
    for members in by_group.values():
        n = len(members)
        places = sorted(round(r.pos * n) for r in members)
        assert places == list(range(n))
        ordered = sorted(members, key=lambda r: r.pos)
        keys = [(-(r.v if r.v is not None else float("-inf"))) for r in ordered]
        nulls_last = [r.v is None for r in ordered]
        assert nulls_last == sorted(nulls_last)
        non_null = [k for k, r in zip(keys, ordered) if r.v is not None]
        assert non_null == sorted(non_null)


def test_large_tie_is_numbered_across_slices(spark):
    df = spark.range(3000).select(F.format_string("s%05d", "id").alias("key"), F.lit(1.0).alias("v"))
    rows = with_row_position(df, "v", "key").collect()
    assert sorted(round(r.position * 3000) for r in rows) == list(range(3000))
