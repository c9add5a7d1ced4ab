"""Mixing sources to target weights along a training run, as a curriculum.

Each source gets a share of all words and a schedule, its relative rate from
the start to the end of training. The schedule's integral says how many of the
source's words training has consumed by any moment. Laying a source's
documents end to end and inverting that integral gives each document the
moment at which it is due; sorting by it gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Relative rates at evenly spaced moments, one schedule for each weight: heavy
#: sources gain towards the end of training, light ones fade.
SCHEDULES = ((1.0, 1.0, 2.0), (1.0, 1.0, 1.0), (2.0, 1.0, 1.0))
#: A source is repeated so many times at most.
MAX_REPEATS = 3
# Slices of a source in which running totals are taken side by side.
_SLICES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source_size`` and ``target`` words per ``key`` of ``sizes`` (``key``, ``words``).

    Targets share all words by weight. One above ``max_repeats`` times its
    source's size stops there and the others share the rest, which comes to
    target = min(limit, level x weight) with one level for all. With sources
    in order of limit / weight, the level is the largest of (words left over by
    the sources before) / (weight from this source on). The window holds one
    row per source.
    """
    per_source = sizes.groupBy("key").agg(F.sum("words").alias("source_size"))
    place = F.pmod(F.row_number().over(Window.orderBy(F.col("key").asc_nulls_last())) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place + 1).cast("int"))
    everything = Window.partitionBy()
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("key").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(full_first.rowsBetween(0, Window.unboundedFollowing))
    return (per_source.withColumn("class", place.cast("int")).withColumn("weight", weight)
            .withColumn("limit", (F.col("source_size") * max_repeats).cast("double"))
            .withColumn("level", (F.sum("source_size").over(everything) - before) / onward)
            .select("key", "source_size", "class",
                    F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target")))


def due_moment(share: Column, rates: Sequence[float]) -> Column:
    """When a source has delivered ``share`` of its words, from 0 to 1.

    ``rates`` are joined by straight lines. Within the piece where the
    integral reaches the share, the moment is the root of a quadratic.
    """
    areas = [(a + b) / 2 for a, b in zip(rates, rates[1:])]
    pieces = len(areas)
    moment, reached = F.lit(1.0), sum(areas)
    for k in reversed(range(pieces)):
        start = sum(areas[:k])
        rest = F.greatest(share * reached - start, F.lit(0.0))
        rise = rates[k + 1] - rates[k]
        root = 2 * rest / (rates[k] + F.sqrt(F.greatest(rates[k] ** 2 + 2 * rise * rest, F.lit(1e-300))))
        moment = F.when(share * reached < start + areas[k], (k + root) / pieces).otherwise(moment)
    return moment


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, schedules: Sequence[Sequence[float]] = SCHEDULES,
             max_repeats: int = MAX_REPEATS, name: str = "mix") -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``text``) with the struct ``name``, in
    place of a column that has this name already. It holds the words of the
    document and of its source, the source's target, the words ``taken`` from
    the document over all its repeats, and ``due``, the moment of each repeat.

    A source's documents are laid out in an order drawn from their ids and
    taken until the target is met, over and over if it exceeds the source;
    the last one is taken in part. Null and blank texts have no words and are
    never taken. A null source is a source of its own. Running totals are taken
    in slices of each source, so a source with a large share of all rows is
    spread over many tasks.
    """
    own = {c: f"__mix_{c}" for c in ("key", "words", "order", "slice", "before", "offset")}
    draw = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    keyed = docs.select(
        *docs.columns, F.col("source").alias(own["key"]), draw.alias(own["order"]),
        F.pmod(draw, F.lit(_SLICES)).alias(own["slice"]),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias(own["words"]))
    slices = stored(keyed.groupBy(F.col(own["key"]).alias("key"), F.col(own["slice"]).alias("slice"))
                    .agg(F.sum(own["words"]).alias("words")), "source-slices")
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = (slices.withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words").alias("s")
            .join(source_targets(slices, weights, max_repeats).alias("t"),
                  F.expr("s.key <=> t.key")).select("s.key", "slice", "offset", "source_size", "class", "target"))
    within = (Window.partitionBy(own["key"], own["slice"]).orderBy(own["order"], "doc_id", own["words"])
              .rowsBetween(Window.unboundedPreceding, -1))
    laid = keyed.withColumn(own["before"], F.coalesce(F.sum(own["words"]).over(within), F.lit(0)))
    plan = plan.select(F.struct("*").alias(own["offset"]))
    p, words = F.col(own["offset"]), F.col(own["words"])
    joined = laid.join(plan, F.col(own["key"]).eqNullSafe(p["key"]) & (F.col(own["slice"]) == p["slice"]))
    begin = p["offset"] + F.col(own["before"])
    budget = F.round(p["target"]).cast("long")
    rounds = F.when(p["source_size"] > 0, F.floor(budget / p["source_size"])).otherwise(F.lit(0)).cast("long")
    part = F.greatest(F.least(budget - rounds * p["source_size"] - begin, words), F.lit(0))
    repeats = F.when(words > 0, rounds + F.when(part > 0, 1).otherwise(0)).otherwise(F.lit(0))
    moments = F.transform(F.sequence(F.lit(1), F.greatest(repeats, F.lit(1))), lambda k: _due(
        (begin + (k - 1) * p["source_size"]) / p["target"], p["class"], schedules))
    return joined.select(*(c for c in docs.columns if c != name), F.struct(
        words.alias("size"), p["source_size"].alias("source_size"), p["target"].alias("target"),
        (rounds * words + part).alias("taken"),
        F.when(repeats > 0, moments).otherwise(F.array().cast("array<double>")).alias("due")).alias(name))


def _due(share: Column, kind: Column, schedules: Sequence[Sequence[float]]) -> Column:
    moment = F.lit(None).cast("double")
    for k, rates in enumerate(schedules):
        moment = F.when(kind % len(schedules) == k, due_moment(share, rates)).otherwise(moment)
    return moment


def mix_in_training_order(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                          schedules: Sequence[Sequence[float]] = SCHEDULES) -> DataFrame:
    """The documents that the mix takes, with repeats, sorted by the moment at
    which they are due. A document that the plan takes in part comes whole if that
    is nearer to the target, otherwise not at all."""
    own, mix = "__mix_turn", "__mix_plan"
    planned = plan_mix(docs, weights, schedules, name=mix).filter(f"{mix}.taken > 0")
    turns = planned.select(*docs.columns, mix, F.posexplode(f"{mix}.due").alias(own, f"{own}_due"))
    whole = turns.filter(f"2 * ({mix}.taken - {own} * {mix}.size) >= {mix}.size")
    return whole.orderBy(f"{own}_due", "doc_id").select(*docs.columns)
