"""A Merkle manifest of a document table.

Every document is a leaf. Leaves are ordered by id within their language, each
language has a subroot, and the subroots lead to one root. Whoever holds the root
can check any single document with its short proof.

Leaves get their places without a sort. The ids of a language form a bitmap of
which only words with a set bit are stored. A directory of counts says how many
ids lie before each word, and the bits below an id's own bit give the rest. Nodes
are then collected in arrays keyed by place, which shrink by ``FAN`` from level to
level, so no task ever holds a whole tree.

All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.session import materialize, stored

#: Nodes of one array, and the tree levels that it spans.
FAN, FAN_BITS = 64, 6
#: What a leaf is made of, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def field_text(value: Column) -> Column:
    """``-`` for null, otherwise the length in UTF-8 bytes, a colon and the value."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf_digest(**changed: Column) -> Column:
    """The leaf of a document; ``changed`` replaces single fields."""
    return F.sha2(F.concat(*(field_text(changed.get(c, F.col(c))) for c in FIELDS)), 256)


def _directory(counts: DataFrame) -> DataFrame:
    """``counts`` (``tree``, ``known``, ``word``, ``n``) with ``before``, the sum of
    ``n`` over the tree's earlier words, and ``total``.

    Runs of ``FAN`` words are counted first and placed the same way, so no window
    spans more than a few thousand rows.
    """
    widest = counts.groupBy("tree", "known").agg(F.count(F.lit(1)).alias("words")).agg(F.max("words")).first()[0]
    if (widest or 0) <= FAN * FAN:
        order = Window.partitionBy("tree").orderBy("known", "word").rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumns({"before": F.coalesce(F.sum("n").over(order), F.lit(0)),
                                   "total": F.sum("n").over(Window.partitionBy("tree"))})
    run = F.shiftright("word", FAN_BITS)
    runs = materialize(counts.groupBy("tree", "known", run.alias("word")).agg(F.sum("n").alias("n")))
    placed = _directory(runs).select("tree", "known", F.col("word").alias("run"), F.col("before").alias("start"), "total")
    order = Window.partitionBy("tree", "known", "run").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("run", run).join(placed, ["tree", "known", "run"])
            .withColumn("before", F.col("start") + F.coalesce(F.sum("n").over(order), F.lit(0))).drop("run", "start"))


def with_places(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree``, ``known``, ``id``, ``leaf``) with ``at``, the number of
    the tree's leaves before each, and ``total``, the number of all of them.

    Leaves with a known id follow those without. Rows that share an id are
    ordered by leaf.
    """
    word, bit = F.shiftright("id", FAN_BITS), F.col("id").bitwiseAND(FAN - 1).cast("int")

    def shifted(value: int, bits: Column) -> Column:
        return F.call_function("shiftleft", F.lit(value).cast("long"), bits)

    ids = leaves.groupBy("tree", "known", "id").agg(F.count(F.lit(1)).alias("n"))
    words = materialize(ids.groupBy("tree", "known", word.alias("word")).agg(
        F.bit_or(shifted(1, bit)).alias("bits"), F.sum("n").alias("n"),
        F.collect_list(F.when(F.col("n") > 1, F.struct(bit.alias("bit"), (F.col("n") - 1).alias("more")))).alias("repeats")))
    placed = _directory(words.select("tree", "known", "word", "n")).drop("n")
    copy = F.lit(0)
    if not words.filter("size(repeats) > 0").isEmpty():
        copy = F.row_number().over(Window.partitionBy("tree", "known", "id").orderBy("leaf")) - 1
    lower = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(shifted(-1, F.col("bit")))))
    more = F.aggregate(F.filter("repeats", lambda r: r["bit"] < F.col("bit")), F.lit(0).cast("long"),
                       lambda a, r: a + r["more"])
    return (leaves.withColumns({"word": word, "bit": bit, "copy": copy})
            .join(words.drop("n").join(placed, ["tree", "known", "word"]), ["tree", "known", "word"])
            .withColumn("at", F.col("before") + lower + more + F.col("copy"))
            .drop("known", "id", "word", "bit", "copy", "bits", "repeats", "before"))


def _levels(nodes: str) -> Column:
    """The array ``nodes`` and the levels above it within the array, up to the level
    that the next array continues, or to the tree's last node."""
    height = "CASE WHEN total = 1 THEN 0 WHEN total > {0} THEN {1} ELSE length(bin(total - 1)) END".format(FAN, FAN_BITS)
    return F.expr(f"""
        aggregate(sequence(0, {height}), cast(array() AS array<array<string>>), (done, level) ->
          array_append(done, if(level = 0, {nodes},
            transform(sequence(0, (size(element_at(done, -1)) - 1) div 2), i -> sha2(concat(
              element_at(done, -1)[2 * i], coalesce(get(element_at(done, -1), 2 * i + 1), '')), 256)))))""")


def _siblings(slot: str) -> Column:
    """For each level below the last of ``levels``, the node beside the one that
    ``slot`` leads to, null if there is none, and whether it stands left of it."""
    return F.expr(f"""
        transform(slice(levels, 1, size(levels) - 1), (nodes, level) -> named_struct(
          'node', get(nodes, cast(shiftright({slot}, level) ^ 1 AS int)),
          'left', shiftright({slot}, level) % 2 = 1))""")


def _with_proofs(nodes: DataFrame, last: bool = False) -> DataFrame:
    """Arrays of ``nodes`` (``tree``, ``at``, ``total``, ``hash``, ``row``) with their
    ``levels``, the ``path`` of siblings from the array's top to the ``root``, the
    tree's ``subroot`` and ``root``.

    Trees that have come down to one node each are the nodes of one last tree,
    ordered by name. That step sees one row per tree.
    """
    arrays = stored(nodes.groupBy("tree", F.shiftright("at", FAN_BITS).alias("array")).agg(
        F.first("total").alias("total"), F.array_sort(F.collect_list(F.struct("at", "hash", "row"))).alias("nodes")),
        "manifest-nodes")
    arrays = arrays.withColumn("levels", _levels("nodes.hash"))
    top = F.element_at(F.element_at("levels", -1), 1)
    tops = materialize(arrays.select("tree", "array", F.ceil(F.col("total") / FAN).alias("total"), top.alias("hash")))
    if not tops.filter("total > 1").isEmpty():
        tops = tops.withColumns({"up": F.col("tree"), "at": F.col("array")})
        subroot = F.col("subroot")
    elif not last:
        tops = tops.withColumns({"up": F.lit(""), "at": F.row_number().over(Window.orderBy("tree")).cast("long") - 1,
                                 "total": F.count(F.lit(1)).over(Window.partitionBy())})
        last, subroot = True, F.col("hash")
    else:
        return arrays.join(tops.select("tree", "array", F.col("hash").alias("subroot"), F.col("hash").alias("root"), F.expr(
            "cast(array() AS array<struct<node: string, left: boolean>>)").alias("path")), ["tree", "array"])
    above = _with_proofs(tops.select(F.col("up").alias("tree"), "at", "total", "hash", F.lit(None).cast("int").alias("row")), last)
    above = above.select(F.col("tree").alias("up"), F.col("array").alias("over"), "levels", "path", "subroot", "root")
    slot = f"at % {FAN}"
    paths = (tops.select("tree", "array", "up", "at", "hash", F.shiftright("at", FAN_BITS).alias("over"))
             .join(above, ["up", "over"])
             .select("tree", "array", subroot.alias("subroot"), "root", F.concat(_siblings(slot), "path").alias("path")))
    return arrays.join(materialize(paths), ["tree", "array"])


def folded(leaf: str, path: str) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.expr(f"""
        aggregate({path}, {leaf}, (h, s) -> sha2(
          CASE WHEN s.node IS NULL THEN h WHEN s.left THEN s.node || h ELSE h || s.node END, 256))""")


def build_manifest(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``source``, ``lang``, ``n_chars``, ``text``):
    ``doc_id``, ``leaf``, ``subroot`` of its language, ``root``, ``proof`` (an array
    of siblings from leaf to root), ``proof_sha256``, ``folded_root`` and ``verified``.

    ``received`` replaces fields by the values that are to be checked against the
    manifest; ``folded_root`` is what they lead to, and ``verified`` says whether
    it is the root. Other columns take no part. Rows without ``doc_id`` come first
    in their language, ordered by leaf; rows that share one are ordered by leaf
    too. A null language is one of its own and comes first. An empty table has no
    rows and no root.
    """
    leaf = leaf_digest()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", leaf.alias("leaf"),
                       (leaf_digest(**received) if received else leaf).alias("received"))
    rows = stored(rows, "manifest-leaves")
    known = F.col("doc_id").isNotNull()
    # Ids missing from many rows are spread by what their leaves begin with.
    spread = F.conv(F.substring("leaf", 1, 15), 16, 10).cast("long")
    leaves = with_places(rows.select(
        "doc_id", "leaf", "received", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        known.alias("known"), F.coalesce("doc_id", spread).alias("id")))
    arrays = _with_proofs(leaves.select("tree", "at", "total", F.col("leaf").alias("hash"),
                                        F.struct("doc_id", "received").alias("row")))
    each = arrays.select("subroot", "root", "levels", "path", F.explode("nodes").alias("n"))
    slot = f"n.at % {FAN}"
    return (each.select(F.col("n.row.doc_id").alias("doc_id"), F.col("n.hash").alias("leaf"), "subroot", "root",
                        F.col("n.row.received").alias("received"), F.concat(_siblings(slot), "path").alias("proof"))
            .withColumn("folded_root", folded("received", "proof"))
            .select("doc_id", "leaf", "subroot", "root", "proof", "folded_root",
                    F.sha2(F.array_join("proof.node", ""), 256).alias("proof_sha256"),
                    (F.col("folded_root") == F.col("root")).alias("verified")))
