"""Merkle manifests, whitened vectors and quality scores, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockaudit.llm.manifest import build_manifest
from stockaudit.llm.quality_model import score_quality
from stockaudit.llm.whitening import polynomial_modulo, whiten

DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf int"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str | None, bool]]]]:
    """The top of a tree, and each node's siblings with whether they stand left."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for i, nodes_below in enumerate(below):
            pair = pairs[i // 2]
            other = pair[1 - i % 2] if len(pair) == 2 else None
            for leaf in nodes_below:
                paths[leaf].append((other, i % 2 == 1))
        below = [sum(below[i:i + 2], []) for i in range(0, len(below), 2)]
        nodes = [_hash(*pair) for pair in pairs]
    return nodes[0], paths


def _plain_manifest(rows: list[tuple], more: set[int]) -> list[tuple]:
    def leaf(row: tuple, added: int = 0) -> str:
        doc_id, text, lang, source, n_chars, _ = row
        fields = (doc_id, source, lang, n_chars if n_chars is None else n_chars + added, text)
        return _hash(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))

    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for x in langs]
    trees = [_tree([leaf(r) for r in g]) for g in groups]
    root, upper = _tree([top for top, _ in trees])
    out = []
    for group, (subroot, paths), rest in zip(groups, trees, upper):
        for row, path in zip(group, paths):
            fold = leaf(row, row[0] in more)
            for node, left in path + rest:
                fold = _hash(*([fold] if node is None else [node, fold] if left else [fold, node]))
            proof = _hash(*(node for node, _ in path + rest if node))
            out.append((row[0], leaf(row), subroot, root, proof, fold, fold == root))
    return out


@pytest.mark.parametrize("langs, count", [(["en"], 1), (["en", None, "", "é"], 70), (["en"] * 40 + ["de", "fr"], 4500)])
def test_manifest_equals_a_plain_tree(spark, langs, count):
    rng = random.Random(count)
    ids = rng.sample(range(-50, 20 * count + 5), count)
    rows = [(i, f"text {i} é", rng.choice(langs), None if i % 9 == 0 else "s", None if i % 5 == 0 else i, 1) for i in ids]
    if count > 1:  # rows without an id, with a repeated one, and at the ends of the range
        rows += [(None, "a", "en", "s", 1, 1), (None, "a", "en", "s", 1, 1), (None, None, None, None, None, 1),
                 (7, "x", "en", "s", 1, 1), (7, "y", "en", "s", 1, 1), (7, "y", "en", "s", 1, 1),
                 (2 ** 63 - 1, "", "en", "s", 0, 1), (-2 ** 63, "last", "en", "s", 4, 1)]
    more = {i for i in ids if i % 3 == 0}
    added = F.when(F.col("doc_id").isin(list(more)), 1).otherwise(0)
    got = build_manifest(spark.createDataFrame(rows, DOCS), {"n_chars": F.col("n_chars") + added})
    got = got.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _plain_manifest(rows, more)))


def test_manifest_of_nothing(spark):
    assert build_manifest(spark.createDataFrame([], DOCS)).count() == 0


VECTORS = "vec_id long, embedding array<double>, n int"


def _whitened(spark, rows):
    got = whiten(spark.createDataFrame(
        [(i, v and [x if x is None else float(x) for x in v], 0) for i, v in rows], VECTORS), 3).toPandas()
    return got.sort_values(["vec_id", "component"])


def test_whitening_equals_plain_linear_algebra(spark):
    rng = np.random.default_rng(3)
    values = rng.standard_normal((300, 5)) * [5, 3, 2, 1, 0.5] + 40
    odd = [(900, None), (901, [1.0, None, 1, 1, 1]), (902, [float("nan"), 1, 1, 1, 1]), (903, [float("inf")] * 5), (904, []), (905, [1.0])]
    got = _whitened(spark, [*enumerate(values.tolist()), *odd])
    x = np.floor(1024 * values).astype(np.int64) + 100000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variances, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ vectors[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    white = got.whitened.to_numpy().reshape(n, 3)
    assert np.allclose(white * np.sign(white[0]), expected * np.sign(expected[0]), atol=1e-9)
    assert [int(d) for d in got.deviation[::3]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(got.explained[:3], variances[::-1][:3] / variances.sum()) and set(got.n) == {n}
    assert got.identity_error.max() < 1e-9


def test_whitening_of_equal_variances_and_flat_directions(spark):
    # A square in a plane: two equal variances, and nothing in the third direction.
    got = _whitened(spark, [(i, v) for i, v in enumerate([[1.0, 0, 3], [-1.0, 0, 3], [0.0, 1, 3], [0.0, -1, 3]])])
    assert len(got) == 8 and np.allclose(got.explained, 0.5) and got.identity_error.max() < 1e-9
    # One huge component beside small ones, whose products exceed any machine number.
    got = _whitened(spark, [(i, v) for i, v in enumerate([[1e11, 1.0], [-1e11, 2.0], [0.0, 4.0], [3.0, -1.0]])])
    assert len(got) == 8 and got.identity_error.max() < 1e-6
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3, [(1, None)]):
        assert len(_whitened(spark, rows)) == 0


def test_characteristic_polynomial_modulo_a_prime():
    matrix, p = np.array([[2, 0, 1], [0, 3, 0], [1, 0, 2]], object), 2 ** 31 - 1
    assert polynomial_modulo(matrix, p).tolist() == [p - 9, 15, p - 7, 1]  # (x - 3)(x - 3)(x - 1)


def test_quality_scores_of_unseen_documents(spark):
    rng = random.Random(5)
    def word() -> str:
        return "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))

    texts = [" ".join(word() for _ in range(40)) + "." if i % 2 else " ".join([word()] * 40) + " ###" for i in range(400)]
    docs = spark.createDataFrame([(i, t, len(t), 9) for i, t in enumerate(texts)] + [(1000, None, None, 9), (None, "", 0, 9), (1, "", 0, 9)],
                                 "doc_id long, text string, n_chars long, label int")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(200)] + [(0, 0, 0), (5000, 1, 0), (None, 1, 0), (3, None, 0)],
                                   "doc_id long, quality int, toxic int")
    got = score_quality(docs, labels).collect()
    assert len(got) == 403 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    unseen = [r for r in got if r.doc_id is not None and 200 <= r.doc_id < 400]
    assert sum(r.predicted == r.doc_id % 2 for r in unseen) >= 190
    assert {r.score for r in score_quality(docs, labels.filter("quality = 1")).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0
