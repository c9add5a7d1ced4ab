"""Line-first quality rules: bad lines go, then documents that lost too much.

Words are runs of anything but ASCII white space. A line fails when

* *punctuation*: symbols, or repeated ``!`` and ``?``, make up a large share of it;
* *navigation*: it is a row of short labels between separators, or of links;
* *boilerplate*: it is short and holds a stock phrase of web pages.

A document is rejected when the failed lines held more than ``MAX_LOST`` of its
text, when it has too few words, or when too many words repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockaudit.llm.shingles import mix

SYMBOLS = b"#*$%&|<>"
#: Largest share of symbols and doubled marks in a line's characters.
MAX_SYMBOLS = 0.1
#: A navigation line has at least so many separators, and labels of so many words at most.
MIN_SEPARATORS, MAX_LABEL_WORDS = 2, 3
#: A boilerplate phrase only counts in lines of so many words at most.
MAX_BOILERPLATE_WORDS = 20
#: Largest share of word characters that may stand in failed lines.
MAX_LOST = 0.3
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_MARKS = re.compile(rb"[!?]{2,}|\.{4,}|[~^=_\\{}+]{2,}")
_SEPARATORS = re.compile("\\s(?:[|/>·•»›]|>>|::)\\s".encode())
_BOILERPLATE = re.compile(
    rb"(?i)\b(?:accept (?:all )?cookies|cookie (?:policy|settings)|privacy policy|terms of (?:use|service)|"
    rb"click here|read more|sign (?:up|in) (?:now|here|to)|log ?in to|subscribe to|enable javascript|"
    rb"share (?:this|on)|follow us|skip to (?:main )?content|back to top|add to cart)\b")

_RESULT = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
           "n_failed_lines:bigint,lost_chars:bigint,cleaned:string>")


def _characters(words: Iterable[bytes]) -> int:
    return len(b"".join(words).decode("utf-8", "replace"))


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of ``REPEAT_WINDOW`` words that occur twice or more."""
    count = len(words) - REPEAT_WINDOW + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    windows = np.zeros(count, np.uint64)
    for k in range(REPEAT_WINDOW):
        windows = mix(windows + hashes[k:k + count])
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    begins = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[begins] += 1
    edges[begins + REPEAT_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def failed_rule(line: bytes) -> str | None:
    """The first rule that a line breaks. Blank lines break none."""
    words = line.split()
    if not words:
        return None
    marks = sum(map(len, _MARKS.findall(line))) + len(line) - len(line.translate(None, SYMBOLS))
    size = sum(map(len, words))
    parts = _SEPARATORS.split(line)
    if len(parts) > MIN_SEPARATORS and max(len(p.split()) for p in parts) <= MAX_LABEL_WORDS:
        return "navigation"
    if marks > MAX_SYMBOLS * size:
        return "punctuation"
    if len(words) <= MAX_BOILERPLATE_WORDS and _BOILERPLATE.search(line):
        return "boilerplate"
    return None


def _judge(text: bytes | None) -> tuple:
    words = text.split() if text else []
    if not words:
        return 0, 0, len(text or b"") - len((text or b"").translate(None, SYMBOLS)), 0, 0, 0, 0, text
    lines = text.split(b"\n")
    full = [line for line in lines if line.strip()]
    failed = [failed_rule(line) is not None for line in lines]
    lost = [w for line, bad in zip(lines, failed) if bad for w in line.split()]
    cleaned = b"\n".join(line for line, bad in zip(lines, failed) if not bad) if lost else text
    return (len(words), _characters(words), len(text) - len(text.translate(None, SYMBOLS)),
            len(full) - len(set(full)), repeated_words(words), sum(failed), _characters(lost), cleaned)


def _judged(texts: pa.Array) -> pa.Array:
    columns = list(zip(*map(_judge, texts.cast(pa.binary()).to_pylist()))) or [()] * 8
    names = [part.partition(":")[0] for part in _RESULT[7:-1].split(",")]
    arrays = [pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.binary()).cast(pa.string())]
    return pa.StructArray.from_arrays(arrays, names=names)


def _judgement(text: str) -> Column:
    """Marked as not deterministic, so that Spark neither repeats the call nor moves it."""
    return F.arrow_udf(_judged, _RESULT).asNondeterministic()(text)


def _verdict(judged: Column) -> dict[str, Column]:
    base_failed = ((judged.n_words < MIN_WORDS)
                   | (100 * judged.n_repeat_words > MAX_REPEATED_PERCENT * judged.n_words))
    return {"base_failed": base_failed,
            "kept": ~base_failed & (judged.lost_chars <= F.lit(MAX_LOST) * judged.word_chars)}


def quality_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) its word, symbol, repeat and
    failed-line figures, ``base_failed`` and ``kept``.

    Null and blank texts have no words, so they fail. Repeated rows are judged
    alike, one by one.
    """
    judged = docs.select("doc_id", _judgement("text").alias("j"))
    verdict = [c.alias(name) for name, c in _verdict(F.col("j")).items()]
    return judged.select("doc_id", "j.n_words", "j.word_chars", "j.n_symbols", "j.n_dup_lines", "j.n_repeat_words",
                         *verdict, "j.n_failed_lines", "j.lost_chars")


def keep_clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected rows, and without failed lines in those that
    stay; ``n_chars``, if there is one, follows the text."""
    own = "__line_quality"
    judged = docs.withColumn(own, _judgement("text"))
    changed = {"text": F.col(own).cleaned, "n_chars": F.char_length(F.col(own).cleaned).cast("long")}
    return judged.filter(_verdict(F.col(own))["kept"]).select(
        *(F.when(F.col(own).n_failed_lines > 0, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else c
          for c in docs.columns))
