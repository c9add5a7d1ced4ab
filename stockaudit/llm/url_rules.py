"""URL verdicts: listed rules first, then association rules mined from labels.

Frequent combinations of URL words are mined with FP-growth from labelled
URLs. Combinations that mostly occur in bad URLs become rules. An inverted index
from words to rules finds the rules whose words a URL holds.

All of it is DataFrame functions and Spark's own FP-growth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockaudit.session import materialize

#: Listed rules: host and start of the path, and the verdict.
LISTED = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
          ("com/fr/", "allow"), ("com/de/", "block"))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BAD = "label:bad"

#: Number of labelled URLs that a combination must be bad in, however many there
#: are, and share of its URLs that must be bad.
MIN_URLS = 25
MIN_CONFIDENCE = 0.6


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = LISTED) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null
    if none does. A rule fits its host and all subdomains."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def url_words(url: Column) -> Column:
    """Distinct words of a URL in lower case, without pure numbers."""
    words = F.split(F.lower(F.coalesce(url, F.lit(""))), "[^a-z0-9]+")
    return F.array_distinct(F.filter(words, lambda w: w.rlike("[a-z]")))


def mine_rules(labelled: DataFrame, min_urls: int = MIN_URLS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``words`` and ``confidence`` of the combinations that give bad URLs away,
    from ``labelled`` (``url``, ``bad``). Rows without a label don't count."""
    baskets = labelled.filter("bad IS NOT NULL").select(
        F.concat(url_words(F.col("url")), F.when(F.col("bad"), F.array(F.lit(_BAD))).otherwise(F.array())).alias("items"))
    # FP-growth rounds support x URLs up, so half a URL less gives exactly min_urls.
    support = min(1.0, (min_urls - 0.5) / max(baskets.count(), 1))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    return (model.associationRules.filter(F.col("consequent") == F.array(F.lit(_BAD)))
            .select(F.array_sort("antecedent").alias("words"), "confidence"))


def matched_confidence(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url`` and the highest ``confidence`` of the rules whose words it all
    holds, for the distinct URLs with such a rule.

    The inverted index has one row per rule and word, so a URL meets only rules
    that share a word with it, and the words met are counted per rule.
    """
    index = rules.select(F.xxhash64("words").alias("rule"), F.size("words").alias("need"), "confidence",
                         F.explode("words").alias("word"))
    words = urls.select("url").distinct().select("url", F.explode(url_words(F.col("url"))).alias("word"))
    met = words.join(index, "word").groupBy("url", "rule").agg(
        F.count(F.lit(1)).alias("met"), F.first("need").alias("need"), F.first("confidence").alias("confidence"))
    return met.filter("met = need").groupBy("url").agg(F.max("confidence").alias("confidence"))


def judge_urls(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the mined rules'
    ``confidence`` for every row of ``pages`` (``page_id``, ``url``).

    A listed rule decides; otherwise a URL is blocked if it holds all words of
    a mined rule. Null URLs have an empty host and path and are allowed.
    """
    rules = materialize(mine_rules(labelled))
    url = F.col("url")
    judged = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("listed", listed_rule(F.col("host"), F.col("path")))
    scored = judged.join(matched_confidence(judged.filter("listed IS NULL"), rules), "url", "left")
    learnt = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "listed.rule",
                         F.coalesce("listed.verdict", learnt).alias("verdict"), "confidence")
