"""Near-duplicate documents by SuperMinHash signatures and banding.

Documents with equal shingle sets form a class, and one of each class goes
on. Banded signatures put likely partners into shared buckets. In a bucket
every document is first compared with one central document only, which joins
most of a large group at the cost of one comparison per document. Linked documents
are joined into components, and buckets that still span several components are
compared around a second centre until no new link appears. Then the documents
outside a bucket's main component are compared with all others of the bucket, in
blocks of bounded size, by matrix products. All comparisons are exact ones of full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.llm.shingles import band_keys, portions, shingle_set, superminhash
from stockaudit.operators.components import connected_components
from stockaudit.session import materialize, stored

#: Documents, and shingles of them, that a block of a bucket holds on average, and columns multiplied at a time.
_BLOCK_DOCS, _BLOCK_SHINGLES, _COLUMNS = 1024, 500_000, 4096


def signature_table(docs: DataFrame, shingle_words: int, slots: int, band_rows: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the shingle set (null when
    empty) and ``bands``, the bucket keys of the signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, 1):
            sets = [shingle_set(t, shingle_words) for t in part.column(1).cast(pa.binary()).to_pylist()]
            keys = band_keys(superminhash(sets, slots), band_rows)
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(map(len, sets), pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([k if len(s) else None for k, s in zip(list(keys), sets)], pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``shingles``, the full set, of the wanted documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, 1):
            sets = [shingle_set(t, shingle_words).view(np.int64) for t in part.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["doc_id", "shingles"])

    return (docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
            .mapInArrow(run, "doc_id long, shingles array<long>"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    short, long = F.least(F.size("set_a"), F.size("set_b")), F.greatest(F.size("set_a"), F.size("set_b"))
    common = F.when(100 * short >= percent * long, F.size(F.array_intersect("set_a", "set_b"))).otherwise(0)
    return (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .select("a", "b", (short + long).alias("both"), common.alias("common"))
            .filter(100 * F.col("common") >= percent * (F.col("both") - F.col("common"))).select("a", "b"))


def _labelled(members: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``members`` with the ``label`` of their component."""
    if labels is None:
        return members.withColumn("label", F.col("doc_id"))
    return (members.join(labels.toDF("doc_id", "label"), "doc_id", "left")
            .withColumn("label", F.coalesce("label", "doc_id")))


def _place() -> Column:
    return F.struct("weight", (-F.col("doc_id")).alias("less"), "label")


def _centres(members: DataFrame) -> DataFrame:
    """``c``, the most central document of each bucket that spans several components."""
    return (members.groupBy("bucket").agg(F.max(_place()).alias("c"), F.min("label").alias("low"),
                                          F.max("label").alias("high")).filter("low < high").select("bucket", "c"))


def _round_pairs(members: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Pairs of each bucket's most central document with the members of other
    components; later rounds take the most central one outside the first's
    component as a second centre.

    The central document is the one that shares most buckets with most
    others. The one nearest to the common original of a group of edited
    copies stands out this way.
    """
    members = _labelled(members, labels)
    around = members.join(_centres(members), "bucket").filter("label <> c.label")
    pairs = around.select("doc_id", (-F.col("c.less")).alias("centre"))
    if labels is not None:
        second = around.groupBy("bucket").agg(F.max(_place()).alias("c"))
        pairs = pairs.union(members.join(second, "bucket").filter("label <> c.label")
                            .select("doc_id", (-F.col("c.less")).alias("centre")))
    return pairs.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()


def _block_links(block: pa.Table, percent: int) -> pa.Table:
    """One link for every two components of a block that have any. Documents outside
    the main component are compared with all."""
    sets = block.column("shingles").combine_chunks()
    label, doc_id = block.column("label").to_numpy(), block.column("doc_id").to_numpy()
    sizes = np.diff(sets.offsets.to_numpy()).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, count = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = np.cumsum(shared)[column][shared[column]] - 1, owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    outside = np.flatnonzero(block.column("outside").to_numpy(zero_copy_only=False))
    common = np.zeros((len(outside), len(sizes)), np.float32)
    for start in range(0, int(shared.sum()), _COLUMNS):
        low, high = np.searchsorted(column, [start, start + _COLUMNS])
        holds = np.zeros((len(sizes), _COLUMNS), np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        common += holds[outside] @ holds.T
    linked = 100.0 * common >= percent * (sizes[outside][:, None] + sizes - common.astype(np.float64))
    i, j = np.nonzero(linked & (label[outside][:, None] != label))
    _, one = np.unique(np.stack([label[outside[i]], label[j]]), axis=1, return_index=True)
    return pa.table({"a": doc_id[outside[i[one]]], "b": doc_id[j[one]]})


def _remaining_links(members: DataFrame, labels: DataFrame | None, table: DataFrame, sets: DataFrame,
                     percent: int) -> DataFrame:
    """Links (``a``, ``b``) that still join components within buckets.

    Buckets with the same members are looked at once. A large bucket is cut into
    blocks, and each two blocks meet in a task of their own.
    """
    members = _labelled(members, labels)
    size = table.groupBy("doc_id").agg(F.sum("n_shingles").alias("size"))
    mixed = materialize(members.join(_centres(members), "bucket").join(size, "doc_id")
                        .select("bucket", "doc_id", "label", (F.col("label") != F.col("c.label")).alias("outside"), "size"))
    alike = [F.bit_xor(F.xxhash64(F.lit(seed), "doc_id")) for seed in (1, 2)]
    buckets = mixed.groupBy("bucket").agg(*(x.alias(f"alike_{i}") for i, x in enumerate(alike)), F.ceil(F.greatest(
        F.count(F.lit(1)) / _BLOCK_DOCS, F.sum("size") / _BLOCK_SHINGLES)).cast("int").alias("blocks"))
    buckets = buckets.groupBy("alike_0", "alike_1", "blocks").agg(F.min("bucket").alias("bucket")).select("bucket", "blocks")
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.least("own", k).alias("x"), F.greatest("own", k).alias("y")))
    placed = (mixed.join(buckets, "bucket").withColumn("own", own)
              .select("bucket", "doc_id", "label", "outside", F.explode(meets).alias("block")).join(sets, "doc_id"))
    return placed.groupBy("bucket", "block").applyInArrow(lambda block: _block_links(block, percent), "a long, b long")


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                              slots: int = 128, band_rows: int = 4) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id reachable over links) and
    ``kept`` (true for that smallest one).

    Two documents are linked when 100 x common shingles >= ``percent`` x all
    shingles of both. With 32 bands of 4 slots a pair at 80 % shares no bucket
    once in twenty million cases. Null, empty and blank texts have no shingle
    and are linked with nothing. Rows that share a ``doc_id`` count as one
    document, linked with whatever one of them is linked with. A row without
    ``doc_id`` is kept, its component is null, and it takes part in nothing.
    """
    table = stored(signature_table(docs, shingle_words, slots, band_rows), "signatures")
    usable = table.filter("digest is not null and doc_id is not null")
    classes = usable.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    # Bands of equal sets are equal, so any row's will do for the class.
    one_each = (usable.join(classes.select("digest", F.col("first").alias("doc_id")), ["digest", "doc_id"], "left_semi")
                .dropDuplicates(["digest", "doc_id"]).select("doc_id", F.explode("bands").alias("bucket")))
    one_each = stored(one_each, "bands")
    shared = one_each.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = materialize(one_each.join(shared, "bucket"))
    weight = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    members = materialize(members.drop("size").join(weight, "doc_id"))
    # The texts are shuffled once, and only the sets that may be compared are kept.
    sets = stored(_sets(docs, members.select("doc_id").distinct(), shingle_words), "shingle-sets")

    links = usable.join(classes.filter("n > 1").drop("n"), "digest").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b")).filter("a <> b")
    labels, tried = None, None
    last = False
    while not last:
        pairs = _round_pairs(members, labels)
        pairs = materialize(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        found = materialize(_confirmed(pairs, sets, percent))
        tried = pairs if tried is None else tried.union(pairs)
        last = found.isEmpty()
        if last:
            found = materialize(_remaining_links(members, labels, usable, sets, percent))
        if labels is None or not found.isEmpty():
            links = links.union(found)
            labels = connected_components(links, "a", "b")
    component = labels.toDF("doc_id", "component_id")
    return (table.select("doc_id", "n_shingles").join(component, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the
    smallest ``doc_id``. Rows that share that id stay if their texts differ; of those
    that share the text as well one stays. Rows without ``doc_id`` all stay."""
    verdict = stored(near_duplicate_components(docs.select("doc_id", "text"), shingle_words, percent), "near-duplicates")
    left = docs.join(verdict.filter("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    repeated = materialize(verdict.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
                           .filter("n > 1").select("doc_id"))
    if repeated.isEmpty():
        return left
    place = "__place"
    rows = Window.partitionBy("doc_id", F.xxhash64("text"), "text").orderBy(F.lit(1))
    once = (left.join(repeated, "doc_id", "left_semi").select(*docs.columns, F.row_number().over(rows).alias(place))
            .filter(F.col(place) == 1).drop(place))
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)
