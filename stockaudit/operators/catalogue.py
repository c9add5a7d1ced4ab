"""The catalogue as orders and typists leave it: products sold together, and misspelt names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of all orders, in percent, that must hold a pair of products.
PAIR_PERCENT = 1
#: Letters that a word needs before it can count as misspelt.
LEAST_LETTERS = 5

_PART = "cast(m div 3 AS int)"
_LENGTH = f"if(i = 2, m - 2 * {_PART}, {_PART})"


def products_bought_together(sales: DataFrame, percent: int = PAIR_PERCENT) -> DataFrame:
    """Pairs of SKUs that ``percent`` of all orders hold together, and ``lift``, how
    much oftener that is than chance.

    An order holds what it has a positive quantity of. Only SKUs that are in enough
    orders by themselves are paired. Their number is at most 100 / ``percent`` times
    the SKUs of an average order, so an order's pairs don't grow with the ledger.
    """
    held = sales.filter("quantity > 0 AND sku <> 'NAN'").select("invoice_no", "sku").distinct()
    orders = held.agg(F.count_distinct("invoice_no")).first()[0]
    often = held.groupBy("sku").agg(F.count(F.lit(1)).alias("n")).filter(100 * F.col("n") >= percent * orders)
    common = held.join(often, "sku")
    one, other = (common.select("invoice_no", F.col("sku").alias(f"sku_{x}"), F.col("n").alias(f"orders_{x}")) for x in "ab")
    return (one.join(other, "invoice_no").filter("sku_a < sku_b").groupBy("sku_a", "sku_b", "orders_a", "orders_b")
            .agg(F.count(F.lit(1)).alias("orders")).filter(100 * F.col("orders") >= percent * orders)
            .select("sku_a", "sku_b", "orders", "orders_a", "orders_b",
                    (F.col("orders") * float(orders) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def misspelt_descriptions(sales: DataFrame) -> DataFrame:
    """Every description with its ``lines`` and a ``suggestion``: a commoner one that
    differs in one word only, by one or two letters, if no other description has that word.

    Two edits leave one third of a word as it was, moved by two letters at most. So
    descriptions only meet if they share a third of the word and all other words,
    and a word in many descriptions isn't compared with all of them.
    """
    counts = sales.groupBy("description").agg(F.count(F.lit(1)).alias("lines"))
    words = counts.withColumn("words", F.expr(r"filter(split(lower(description), '(?U)\\s+'), w -> w <> '')"))
    marks = "transform(words, (w, place) -> xxhash64(place, w))"
    placed = (words.withColumn("all", F.expr(f"aggregate({marks}, xxhash64(size(words)), (a, x) -> a ^ x)"))
              .select("description", "lines", "words", "all", F.posexplode("words").alias("place", "word"))
              .withColumn("rest", F.expr("all ^ xxhash64(place, word)")).withColumn("m", F.length("word")))
    rare = placed.groupBy("word").agg(F.count_distinct("description").alias("n")).filter("n = 1").select("word")
    doubtful = placed.filter((F.col("m") >= LEAST_LETTERS) & ~F.col("word").rlike(r"(?U)\d")).join(rare, "word")
    wanted = F.expr(f"""array_distinct(flatten(flatten(transform(sequence(m - 2, m + 2), m -> transform(sequence(0, 2), i ->
        transform(filter(sequence(-2, 2), s -> i * {_PART} + s >= 0), s ->
          xxhash64(rest, place, m, i, substring(word, i * {_PART} + s + 1, {_LENGTH}))))))))""")
    parts = F.expr(f"transform(sequence(0, 2), i -> xxhash64(rest, place, m, i, substring(word, i * {_PART} + 1, {_LENGTH})))")
    known = placed.filter("m >= 3").select(F.explode(parts).alias("part"), F.col("description").alias("other"),
                                           F.col("lines").alias("other_lines"), F.col("words").alias("other_words"))
    differ = F.filter(F.zip_with("words", "other_words", lambda a, b: F.when(~a.eqNullSafe(b), F.levenshtein(a, b))),
                      lambda edits: edits.isNotNull())
    found = (doubtful.select("description", "lines", "words", "word", "place", F.explode(wanted).alias("part"))
             .join(known, "part").filter("other_lines > lines AND size(words) = size(other_words)")
             .filter("words[place] <> other_words[place]").withColumn("edits", differ)
             .filter("size(edits) = 1 AND edits[0] <= 2").groupBy("description")
             .agg(F.min(F.struct((-F.col("other_lines")).alias("less"), "other")).alias("best")))
    return counts.join(found, "description", "left").select("description", "lines", F.col("best.other").alias("suggestion"))
