"""Archives, URL rules, vector search and chats, on small rows made up for the test."""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import functions as F

from stockaudit.llm.chats import training_chats
from stockaudit.llm.neighbours import nearest_neighbours
from stockaudit.llm.url_rules import judge_urls, mine_rules
from stockaudit.llm.warc_bundles import read_bundles, write_bundles

PAGES = "page_id long, url string, html string, digest int"


def test_archive_round_trip(spark, scratch):
    long = "<p>é" + "x" * 200
    rows = [(3, "http://a/1", long, 0), (1, "http://a/2", long, 0), (2, "http://a/3", "short", 0), (4, None, "short", 0),
            (5, "http://a/\r\nX: y", None, 0), (6, "u", "z" * 3_000_000, 0), (7, "u", long, 0)]
    write_bundles(spark.createDataFrame(rows, PAGES), f"{scratch}/a")
    got = {r.page_id: r for r in read_bundles(spark, f"{scratch}/a").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None),
        6: ("response", None), 7: ("revisit", 1)}
    assert got[3].payload_bytes == len(long.encode()) and got[3].payload_digest == got[1].payload_digest
    assert got[1].payload == long and got[5].payload == "" and len(got[6].payload) == 3_000_000
    assert [r.page_id for r in read_bundles(spark, f"{scratch}/a", [2]).collect()] == [2]
    # Any Zstandard reader unpacks the records.
    for file in spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{scratch}/a").collect():
        with zstandard.ZstdDecompressor().stream_reader(bytes(file.content), read_across_frames=True) as reader:
            assert reader.read(8) == b"WARC/1.1"
    write_bundles(spark.createDataFrame([], PAGES), f"{scratch}/empty")
    assert read_bundles(spark, f"{scratch}/empty").count() == 0


def test_listed_and_mined_url_rules(spark):
    labelled = spark.createDataFrame([(f"http://win-{w}.example.net/a{i}", w == "casino")
                                      for w in ("casino", "garden") for i in range(60)] + [(None, None)],
                                     "url string, bad boolean")
    urls = ["http://EXAMPLE.org/es/1", "https://a.example.org/en/123?x", "https://b.org", "https://b.org/#x", "none",
            "s://q.com/de/#a", "http://new.casino.example.net/x", "http://garden.example.net/x", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, labelled).collect()}
    assert got == {
        0: ("example.org", "/es/1", "example.org/es/", "block"), 1: ("a.example.org", "/en/123", "example.org/en/1", "block"),
        2: ("b.org", "", None, "allow"), 3: ("b.org", "/", "org/", "allow"), 4: ("", "", None, "allow"),
        5: ("q.com", "/de/", "com/de/", "block"), 6: ("new.casino.example.net", "/x", None, "block"),
        7: ("garden.example.net", "/x", None, "allow"), 8: ("", "", None, "allow")}
    assert judge_urls(pages.limit(0), labelled.limit(0)).count() == 0


def test_a_bad_site_gives_a_rule_among_many_urls(spark):
    site = F.when(F.col("id") < 25, "casino").when(F.col("id") < 49, "bets").otherwise("garden")
    labelled = spark.range(40_000).select(F.concat(F.lit("//"), site, F.lit("/"), "id").alias("url"),
                                          (F.col("id") < 49).alias("bad"))
    assert [r.words for r in mine_rules(labelled).collect()] == [["casino"]]


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((1500, 16)) * rng.random((1500, 1)) * 3
    x[100:400] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0]), (2080, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, 1500, 20))
    hits = 0
    for q, found in got.items():
        scores = sum(x[q, k] * x[:, k] for k in range(16))
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        hits += len({v for v, _ in found.values()} & set(best.tolist()))
        assert all(s == scores[v] for v, s in found.values())
        assert [found[k] for k in range(1, 21)] == sorted(found.values(), key=lambda f: (-f[1], f[0]))
    assert hits >= 0.9 * 20 * len(got)
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_every_query_gets_its_neighbours_whatever_the_lengths(spark):
    rng = np.random.default_rng(8)
    few = rng.standard_normal((15, 64))
    uneven = rng.standard_normal((3000, 64)) * np.exp(rng.standard_normal((3000, 1)))
    uneven[5] *= 50
    for x, n in ((few, 14), (uneven, 20)):
        vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        got = {}
        for r in nearest_neighbours(vectors, F.col("vec_id") % 10 == 0).collect():
            got.setdefault(r.query_id, set()).add(r.vec_id)
        assert sorted(got) == list(range(0, len(x), 10)) and {len(found) for found in got.values()} == {n}
        scores = x @ x.T
        np.fill_diagonal(scores, -np.inf)
        hits = sum(len(found & set(np.argsort(-scores[q])[:n].tolist())) for q, found in got.items())
        assert hits >= 0.9 * n * len(got)


def test_snapshots_collapse_into_the_longest_chat(spark):
    turns = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None)]
    rows = [(c, t, *turns[t], "x") for c, n in ((1, 1), (2, 3), (3, 2), (4, 3)) for t in range(n)]
    rows += [(5, 0, "user", "other", "x"), (5, 0, "user", "other", "x"), (6, 0, "user", "hi", "x"), (6, 1, "user", None, "x"),
             (7, None, None, None, "x"), (None, 0, "user", "hi", "x")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    got = {r.conv_id: (r.n_turns, r.n_copies, r.chat) for r in training_chats(chats).collect()}
    assert {k: v[:2] for k, v in got.items()} == {2: (3, 2), 5: (1, 1), 6: (2, 1), 7: (1, 1)}
    assert got[2][2] == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n"
                         "<|im_start|>user\n<|im_end|>\n")
    assert training_chats(chats.limit(0)).count() == 0
