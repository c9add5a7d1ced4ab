"""Personal data in texts: fixed patterns, and identifiers found by their context.

Matches of four fixed patterns are the seeds. The words next to them are
lexical patterns ("call" before, "for" after). A bipartite graph joins these
patterns with everything that looks like an identifier. In each round a pattern
is as reliable for a kind as the share of its identifiers that are known to be
of that kind, and an identifier is as certain as its reliable patterns make it.
Identifiers that end up certain are personal data too, wherever they occur.

All of it is DataFrame and SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockaudit.session import materialize, stored

#: Patterns of the four kinds. Possessive quantifiers and the look-behinds only
#: save retries inside long runs; they don't change what matches.
_NAME = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_NAME}])|\G)[{_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
#: What may be an identifier: a run without white space that holds a digit or @.
_IDENTIFIER = r"(?<![^\x20\x09-\x0D])[^0-9@\x20\x09-\x0D]*+[0-9@][^\x20\x09-\x0D]*+"
_MIN_LENGTH = 6
#: Matches that are located in one run.
_RUN = 256
#: Characters around a match in which its neighbouring words are looked for.
_CONTEXT = 48

#: Rounds of scoring, distinct identifiers that a pattern needs, and the
#: reliability and certainty from which patterns and identifiers count.
ROUNDS = 3
MIN_SUPPORT = 5
MIN_RELIABILITY = 0.8
MIN_CERTAINTY = 0.9


def _located(pieces: str, matches: str) -> Column:
    """Matches with code point positions and neighbouring words, from the
    ``pieces`` of text between them."""
    word = r"[^\x20\x09-\x0D]+"
    struct = "struct<start: int, end: int, value: string, left: string, right: string>"
    # A lambda's own variables hold values, while columns named in its body may be worked out anew in every turn.
    # Matches are appended to short runs, as every append copies its array.
    return F.expr(rf"""
        transform(array(zip_with(zip_with(slice({pieces}, 1, size({matches})), {matches}, (b, m) -> named_struct('b', b, 'm', m)),
                                 slice({pieces}, 2, size({matches})), (p, n) -> named_struct('b', p.b, 'm', p.m, 'n', n))),
          t -> aggregate(
            sequence(0, (size(t) - 1) div {_RUN}),
            named_struct('at', 0, 'runs', cast(array() AS array<array<{struct}>>)),
            (a, k) -> transform(array(aggregate(
              slice(t, k * {_RUN} + 1, {_RUN}),
              named_struct('at', a.at, 'found', cast(array() AS array<{struct}>)),
              (r, p) -> named_struct(
                'at', r.at + length(p.b) + length(p.m),
                'found', array_append(r.found, named_struct(
                  'start', r.at + length(p.b), 'end', r.at + length(p.b) + length(p.m), 'value', p.m,
                  'left', lower(regexp_extract(right(p.b, {_CONTEXT}), r'({word})[\x20\x09-\x0D]*$', 1)),
                  'right', lower(regexp_extract(left(p.n, {_CONTEXT}), r'^[^\x20\x09-\x0D]*[\x20\x09-\x0D]*({word})', 1)))))
              )), r -> named_struct('at', r.at, 'runs', array_append(a.runs, r.found)))[0],
            a -> flatten(a.runs)))[0]""")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less nine above nine."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(places, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(_digits(value)).between(16, 19), _passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def find_matches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key``, the valid matches of each kind, and ``other``,
    whatever else looks like an identifier. Null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.xxhash64(F.lit(7), "doc_id", "text").alias("row_key"), text.alias("text"))
    asked = {**PATTERNS, "other": _IDENTIFIER}
    # Most texts lack the characters that a kind needs, and most others have no match to locate.
    found = found.withColumn("numbers", F.rlike("text", F.lit("[0-9]")))
    marks = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+")),
             "other": F.col("numbers") | F.contains("text", F.lit("@"))}
    found = found.select("doc_id", "row_key", "text", *(
        F.when(marks.get(kind, F.col("numbers")), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        .alias(f"{kind}_matches") for kind, pattern in asked.items()))
    found = found.select("doc_id", "row_key", *(f"{kind}_matches" for kind in asked), *(
        F.when(F.size(f"{kind}_matches") > 0, F.split("text", pattern, -1)).alias(f"{kind}_between")
        for kind, pattern in asked.items()))
    found = found.select("doc_id", "row_key", *(
        F.coalesce(_located(f"{kind}_between", f"{kind}_matches"), F.array()).alias(kind) for kind in asked))
    found = found.select("doc_id", "row_key", *(
        F.filter(kind, lambda m: _valid(kind, m["value"])).alias(kind) for kind in KINDS), "other")
    # Runs of identifiers are set against the matches near them only.
    apart = F.expr(f"""
        transform(array(named_struct('other', filter(other, o -> length(o.value) >= {_MIN_LENGTH}), 'base', concat({', '.join(KINDS)}))),
          t -> if(size(t.other) = 0, t.other, flatten(transform(sequence(0, (size(t.other) - 1) div {_RUN}),
            k -> transform(array(slice(t.other, k * {_RUN} + 1, {_RUN})),
              run -> transform(array(filter(t.base, b -> b.start < element_at(run, -1).end AND run[0].start < b.end)),
                near -> filter(run, o -> NOT exists(near, b -> b.start < o.end AND o.start < b.end)))[0])[0]))))[0]""")
    return found.withColumn("other", apart)


def _graph(found: DataFrame) -> DataFrame:
    """Distinct ``pattern`` - ``value`` edges; ``seed`` is the kind of a seed."""
    labelled = F.concat(*(F.transform(k, lambda m: F.struct(
        m["value"].alias("value"), m["left"].alias("left"), m["right"].alias("right"),
        F.lit(None if k == "other" else k).cast("string").alias("seed"))) for k in (*KINDS, "other")))
    one = found.select(F.explode(labelled).alias("m")).select("m.*")
    sides = F.explode(F.array(F.concat(F.lit("< "), "left"), F.concat(F.lit("> "), "right")))
    return (one.select(sides.alias("pattern"), "value", "seed").filter("length(pattern) > 2")
            .groupBy("pattern", "value").agg(F.max("seed").alias("seed")))


def discover_identifiers(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``value`` and ``kind`` of identifiers that their contexts give away.

    Patterns are scored per kind over distinct identifiers, so a text copied
    many times counts once, and sums are formed before the shuffle.
    """
    edges = stored(_graph(found), "contexts")
    certain = (edges.filter("seed IS NOT NULL").select("value", F.col("seed").alias("kind")).distinct()
               .withColumn("certainty", F.lit(1.0)))
    size = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= MIN_SUPPORT)
    size = materialize(size)
    unknown = edges.filter("seed IS NULL").select("pattern", "value")
    known = certain
    for _ in range(rounds):
        reliable = (edges.select("pattern", "value").join(known, "value").groupBy("pattern", "kind")
                    .agg(F.sum("certainty").alias("mass"), F.count(F.lit(1)).alias("n")).join(size, "pattern")
                    .withColumn("reliability", F.col("mass") / (F.col("size") + 1))
                    .filter((F.col("reliability") >= MIN_RELIABILITY)))
        doubt = F.sum(F.log(1 - F.least("reliability", F.lit(0.999))))
        learnt = materialize(unknown.join(reliable.select("pattern", "kind", "reliability"), "pattern")
                             .groupBy("value", "kind").agg((1 - F.exp(doubt)).alias("certainty")))
        known = certain.unionByName(learnt)
    best = learnt.groupBy("value").agg(F.max(F.struct("certainty", "kind")).alias("b"))
    return best.filter(F.col("b.certainty") >= MIN_CERTAINTY).select("value", "b.kind")


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``row_key``, and
    per kind the array ``base`` of pattern matches and ``spans`` of these and
    the discovered ones, in the order of ``KINDS`` and then of position.

    Rows alike in id and text get the same spans. Null and empty texts have none.
    """
    found = stored(find_matches(docs), "matches")
    added = (found.select("doc_id", "row_key", F.explode("other").alias("o"))
             .select("doc_id", "row_key", "o.start", "o.end", "o.value")
             .join(discover_identifiers(found), "value").groupBy("row_key")
             .agg(F.collect_set(F.struct("kind", "start", "end")).alias("added")))
    base = F.concat(*(F.transform(k, lambda m: F.struct(
        F.lit(k).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))) for k in KINDS))
    both = F.concat("base", F.coalesce("added", F.array()))
    ordered = reduce(F.concat, (F.array_sort(F.filter(both, lambda s: s["kind"] == k)) for k in KINDS))
    return (found.select("doc_id", "row_key", base.alias("base")).join(added, "row_key", "left")
            .select("doc_id", "row_key", "base", ordered.alias("spans")))


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the pattern matches and all spans as text,
    each span written kind:start:end with the end left out."""
    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return personal_data(docs).select("doc_id", *counts, F.sha2(_written("base"), 256).alias("base_sha256"),
                                      _written("spans").alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as
    ``[EMAIL]``. Overlapping spans become one. ``n_chars``, if there is one,
    follows the text."""
    own = "__personal"
    spans = (personal_data(docs).filter("size(spans) > 0").dropDuplicates(["row_key"])
             .select(F.col("row_key").alias(f"{own}_key"),
                     F.array_sort(F.transform("spans", lambda s: F.struct(
                         s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias(own)))
    # The text is cut once for each run of spans, and then within that piece.
    masked = F.expr(f"""
        transform(array(named_struct('text', text, 'spans', {own})), t -> aggregate(
          sequence(0, (size(t.spans) - 1) div {_RUN}),
          named_struct('at', 0, 'parts', cast(array() AS array<string>)),
          (a, k) -> transform(array(slice(t.spans, k * {_RUN} + 1, {_RUN})), run -> transform(array(named_struct(
              'end', greatest(a.at, array_max(transform(run, s -> s.end))))), to ->
            transform(array(substring(t.text, a.at + 1, to.end - a.at)), piece -> named_struct(
              'at', to.end,
              'parts', array_append(a.parts, aggregate(run, named_struct('at', a.at, 'parts', cast(array() AS array<string>)),
                (r, s) -> named_struct(
                  'at', greatest(r.at, s.end),
                  'parts', if(s.start < r.at, r.parts, concat(r.parts, array(
                    substring(piece, r.at - a.at + 1, s.start - r.at), '[' || upper(s.kind) || ']')))),
                r -> array_join(r.parts, '')))))[0])[0])[0],
          a -> array_join(a.parts, '') || substring(t.text, a.at + 1)))[0]""")
    keyed = docs.withColumn(f"{own}_row", F.xxhash64(F.lit(7), "doc_id", "text"))
    joined = keyed.join(spans, F.col(f"{own}_row") == F.col(f"{own}_key"), "left")
    text = F.when(F.col(own).isNull(), F.col("text")).otherwise(masked)
    out = joined.select(*(text.alias(c) if c == "text" else F.col(c) for c in docs.columns), own)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(own).isNull(), F.col("n_chars"))
                             .otherwise(F.char_length("text").cast("long")))
    return out.select(*docs.columns)
