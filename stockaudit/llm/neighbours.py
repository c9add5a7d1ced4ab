"""Approximate nearest neighbours by multiprobe p-stable hashing.

Every table cuts space into cells with a few random projections, each rounded to
steps of one width. A query visits its own cell and then neighbouring ones, those
first that its true neighbours most likely fell into (Lv et al., 2007): the
nearer the query lies to a border, the likelier the cell behind it. Candidates of
all tables are merged and ranked by exact inner products.

Cells hold directions, so vectors of any length are spread alike. Very long
vectors have large inner products even with queries that point elsewhere, so the
longest ones are candidates for every query. They also give each query enough
candidates, however few its cells hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.llm.shingles import mix
from stockaudit.session import materialize, stored

#: Tables, projections of each, their step, and cells that a query visits per table.
TABLES, PROJECTIONS, WIDTH, PROBES = 3, 4, 1.5, 40
#: Cells of these that set the bar for the later ones.
FIRST_PROBES = 3
#: The longest vectors that every query is compared with, and the cell that holds them.
LONGEST, _LONGEST_CELL = 1024, 0
#: Vectors, and queries, that are compared in one block.
BLOCK = 2048


def _cells(vectors: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """Numbers of the first ``probes`` cells of each table for unit vectors, in
    order of estimated success; (rows, tables, probes)."""
    rng = np.random.default_rng(20)
    steps = np.array(list(product((0, -1, 1), repeat=PROJECTIONS)))
    out = np.empty((len(vectors), tables, probes), np.int64)
    for table in range(tables):
        along = vectors @ rng.standard_normal((vectors.shape[1], PROJECTIONS)) / WIDTH + rng.random(PROJECTIONS)
        home = np.floor(along)
        inside = along - home
        below, above = inside ** 2, (1 - inside) ** 2
        distance = below @ (steps == -1).T + above @ (steps == 1).T
        order = np.argsort(distance, axis=1, kind="stable")[:, :probes]
        cell = (home[:, None, :] + steps[order]).astype(np.int64).view(np.uint64)
        key = np.full(cell.shape[:2], table, np.uint64)
        for k in range(PROJECTIONS):
            key = mix(key + cell[:, :, k])
        out[:, table] = key.view(np.int64)
    return out


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _with_cells(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """``vec_id``, ``vector`` and ``cells``, ``tables`` runs of ``probes`` cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch.column(1))
            cells = _cells(x / np.linalg.norm(x, axis=1, keepdims=True), tables, probes).transpose(0, 2, 1).reshape(len(x), -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(cells))],
                                             names=["vec_id", "vector", "cells"])

    return vectors.mapInArrow(run, "vec_id long, vector array<double>, cells array<long>")


def _best(queries: pa.Table, vectors: pa.Table, n: int) -> pa.Table:
    """The ``n`` best vectors of a block for each of its queries that reach the
    query's bar. Matrix products choose; the scores themselves are summed
    in the order of the components, so that equal vectors get equal scores."""
    q, v = (_rows(t.column("vector").combine_chunks()) for t in (queries, vectors))
    query_id, vec_id = (t.column("vec_id").to_numpy() for t in (queries, vectors))
    rough = q @ v.T
    rough[query_id[:, None] == vec_id[None, :]] = -np.inf
    bar = queries.column("bar").to_numpy().copy()
    if len(v) > n:
        bar = np.maximum(bar, np.partition(rough, len(v) - n, axis=1)[:, len(v) - n])
    slack = 1e-12 * np.linalg.norm(q, axis=1) * np.linalg.norm(v, axis=1).max()
    i, j = np.nonzero((rough >= (bar - slack)[:, None]) & (rough > -np.inf))
    score = np.zeros(len(i))
    for k in range(q.shape[1]):
        score += q[i, k] * v[j, k]
    order = np.lexsort((vec_id[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    place = np.arange(len(i)) - np.searchsorted(i, i)
    i, j, score = i[place < n], j[place < n], score[place < n]
    return pa.table({"query_id": query_id[i], "vec_id": vec_id[j], "score": score})


def _search(queries: DataFrame, index: DataFrame, sizes: DataFrame, n: int) -> DataFrame:
    """Best candidates from the cells that ``queries`` (``vec_id``, ``vector``,
    ``bar``, ``cell``) visit.

    A cell is cut into blocks by the number of its vectors and of its
    visitors, and each block of one meets each block of the other, so no task
    holds a whole cell.
    """
    def block(count: str) -> Column:
        return F.ceil(F.col(count) / BLOCK).cast("int")

    def cut(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(grid, "cell").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))))

    visits = queries.groupBy("cell").agg(F.count(F.lit(1)).alias("visitors"))
    grid = materialize(sizes.join(visits, "cell").select(
        "cell", block("size").alias("v_blocks"), block("visitors").alias("q_blocks")))
    keys = ["cell", "v_block", "q_block"]
    left = cut(queries, "q_block", "v_block").groupBy(*keys)
    right = cut(index, "v_block", "q_block").groupBy(*keys)

    def run(q: pa.Table, v: pa.Table) -> pa.Table:
        if not q.num_rows or not v.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        return _best(q, v, n)

    return left.cogroup(right).applyInArrow(run, "query_id long, vec_id long, score double")


def _ranked(found: DataFrame, n: int) -> DataFrame:
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def nearest_neighbours(vectors: DataFrame, is_query: Column, n: int = 20, tables: int = TABLES,
                       probes: int = PROBES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``, the inner product, of the
    ``n`` best vectors found for each row of ``vectors`` (``vec_id``,
    ``embedding``) that ``is_query`` selects.

    Every row but the query's own is a candidate. Ties go to the smaller id.
    Vectors that are null, zero, of an unusual length or hold a null or
    non-finite number take no part, nor do rows without ``vec_id``. Rows that
    share an id count as one vector, the nearest of them. The first cells set
    a bar for each query, and the others report only what reaches it.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    valid = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("vector"),
                            is_query.alias("asks")).filter(F.col("vec_id").isNotNull() & sound)
             .withColumn("norm", norm).filter("norm > 0"))
    length = valid.agg(F.mode(F.size("vector"))).first()[0]
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.filter(F.size("vector") == length)
    placed = _with_cells(valid.select("vec_id", "vector"), tables, 1)
    longest = materialize(valid.groupBy("vec_id").agg(F.max("norm").alias("norm"))
                          .orderBy(F.col("norm").desc(), "vec_id").limit(max(LONGEST, n + 1)).select("vec_id"))
    shared = valid.join(longest, "vec_id").select("vec_id", "vector", F.lit(_LONGEST_CELL).cast("long").alias("cell"))
    index = stored(placed.select("vec_id", "vector", F.explode("cells").alias("cell")).union(shared), "vector-cells")
    sizes = index.groupBy("cell").agg(F.count(F.lit(1)).alias("size"))
    asking = stored(_with_cells(valid.filter("asks").select("vec_id", "vector"), tables, probes)
                    .withColumn("cells", F.concat(F.array(F.lit(_LONGEST_CELL).cast("long")), "cells"))
                    .withColumn("bar", F.lit(float("-inf"))), "query-cells")
    early = 1 + FIRST_PROBES * tables

    def visits(rows: DataFrame, cells: Column) -> DataFrame:
        return rows.select("vec_id", "vector", "bar", F.explode(cells).alias("cell"))

    first = materialize(_ranked(_search(visits(asking, F.slice("cells", 1, early)), index, sizes, n), n))
    bars = first.filter(F.col("rank") == n).select(F.col("query_id").alias("vec_id"), F.col("score").alias("reached"))
    later = asking.join(bars, "vec_id", "left").withColumn("bar", F.coalesce("reached", "bar"))
    rest = _search(visits(later, F.slice("cells", early + 1, tables * probes)), index, sizes, n)
    return (_ranked(first.drop("rank").unionByName(rest), n)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
