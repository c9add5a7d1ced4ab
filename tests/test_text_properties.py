"""Generated text and numbers: the Spark expressions agree with Python's
own str.strip, str.title and float on every generated value."""

from __future__ import annotations

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockaudit.functions import parse, text

LATIN = string.ascii_letters + string.digits + " '-/.()&,\t" + "éèàçÉÈÀÇüÜöÖñÑ" + "  　"
texts = st.lists(st.text(alphabet=LATIN, max_size=30), min_size=1, max_size=40)
decimals = st.lists(
    st.builds(lambda sign, whole, frac, exp: f"{sign}{whole}{frac}{exp}",
              st.sampled_from(["", "-", "+"]), st.integers(0, 10 ** 9).map(str),
              st.one_of(st.just(""), st.integers(0, 999).map(lambda f: f".{f}")),
              st.one_of(st.just(""), st.integers(-30, 30).map(lambda e: f"e{e}"))),
    min_size=1, max_size=40)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=texts)
def test_strip_and_title_match_python(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "s string").select(
        "s", text.strip(F.col("s")).alias("stripped"), text.title_case(F.col("s")).alias("titled")).collect()
    for r in rows:
        assert r.stripped == r.s.strip()
        assert r.titled == r.s.title()


@SETTINGS
@given(values=decimals)
def test_decimal_text_matches_python_float(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "s string").select(
        "s", parse.number(F.col("s")).alias("n")).collect()
    for r in rows:
        assert r.n == float(r.s)
