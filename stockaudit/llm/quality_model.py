"""Document quality by a factorisation machine.

A text's words are hashed to columns and stand beside figures on its structure and its
stated length. The machine gives every column a weight and a short vector; the product
of two vectors is the weight of that pair of columns. As the sum over all pairs
equals half of (the squared sum less the sum of squares), a text is scored in time
linear in its words.

The machine is Spark's own. It is fitted to a bounded sample of labelled documents, and
every document is scored on its whole text.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockaudit.session import stored

#: Labelled documents that the machine is fitted to, at most.
SAMPLE = 20_000
#: Columns that words are hashed to, length of their vectors, and passes over the sample.
COLUMNS, FACTORS, PASSES = 2048, 4, 60
#: Score from which a document is taken for good.
THRESHOLD = 0.7
_SPACE = r"[\x20\x09-\x0D]+"


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))


def _figures() -> dict[str, Column]:
    """Structure and metadata, each about 0 to 1."""
    text, n = F.col("text"), F.size("words")
    length = F.char_length(text)

    def chars(kept: str) -> Column:
        return _share(length - F.char_length(F.regexp_replace(text, kept, "")), length)

    lines = F.filter(F.split(text, "\n"), lambda line: F.length(line) > 0)
    return {
        "repeated": _share(F.expr("size(filter(words, (w, i) -> i > 0 AND w = words[i - 1]))"), n),
        "distinct": _share(F.size(F.array_distinct("words")), n),
        "symbols": chars(r"[#*$%&|<>{}=_\\/]+"),
        "digits": chars("[0-9]+"),
        "capitals": chars(r"\p{Lu}+"),
        "stops": chars("[.,;:!?]+"),
        "lines": _share(F.size(F.array_distinct(lines)), F.size(lines)),
        "word_length": F.least(_share(length, n) / 20, F.lit(1.0)),
        "n_words": F.log1p(n) / 12,
        "stated": F.log1p(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0))) / 15,
    }


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of ``docs`` (``doc_id``, ``text``, ``n_chars``)."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", text.alias("text"), F.col("n_chars").cast("double").alias("n_chars"),
                        F.filter(F.split(F.lower(text), _SPACE), lambda w: w != "").alias("words"))
    figures = _figures()
    steps = PipelineModel([
        HashingTF(inputCol="words", outputCol="counts", numFeatures=COLUMNS),
        Normalizer(inputCol="counts", outputCol="shares"),
        VectorAssembler(inputCols=[*figures, "shares"], outputCol="features"),
    ])
    return steps.transform(words.withColumns(figures)).select("doc_id", "features")


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE):
    """A factorisation machine fitted to ``docs`` with ``labels`` (``doc_id``,
    ``quality``), or null if there aren't labels of both kinds.

    Beyond ``sample`` labelled documents, those whose ids hash lowest are taken. Of
    several labels of one document the lowest counts.
    """
    known = labels.filter("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    known = (known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    known = stored(known, "quality-sample")
    if known.select("label").distinct().count() < 2:
        return None
    rows = with_features(docs.join(F.broadcast(known), "doc_id", "left_semi")).join(known, "doc_id")
    machine = FMClassifier(factorSize=FACTORS, maxIter=PASSES, stepSize=0.1, regParam=1e-4, seed=7)
    return machine.fit(stored(rows.select("features", "label"), "quality-features"))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` for every row of ``docs``
    (``doc_id``, ``text``, ``n_chars``).

    Null texts count as empty and are scored as well. Without labels of both kinds
    every score is 0.5.
    """
    machine = fit_quality(docs, labels, sample)
    if machine is None:
        scored = docs.select("doc_id", F.lit(0.5).alias("score"))
    else:
        scored = machine.transform(with_features(docs)).select(
            "doc_id", F.get(vector_to_array("probability"), F.lit(1)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
