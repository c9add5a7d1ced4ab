"""Operators on texts against plain Python, on small rows made up for the test.

Personal data, addresses and identifiers in them are invented.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockaudit.llm.curriculum import due_moment, mix_in_training_order, plan_mix
from stockaudit.llm.licenses import TEXTS, known_licenses, scan_licenses
from stockaudit.llm.line_quality import failed_rule, keep_clean_documents, quality_report
from stockaudit.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from stockaudit.llm.personal_data import mask_personal_data, personal_data_report
from stockaudit.llm.piece_lattice import transducer
from stockaudit.llm.pieces import add_pieces, read_model, round_trips
from stockaudit.llm.shingles import shingle_set, superminhash

DOCS = "doc_id long, text string, source string, n_chars long, kept string, mix int"


def documents(spark, rows):
    """Rows of (doc_id, text, source) with two columns whose names clash with results."""
    return spark.createDataFrame([(i, t, s, None if t is None else len(t), "x", 1) for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    words = " ".join(f"w{i}" for i in range(60))
    return documents(spark, [(1, None, "a"), (2, "", None), (3, " \n\t", "a"), (4, words, "b"), (4, words, "b"),
                             (5, words.upper(), "b"), (None, "no id here", "c"), (6, "x" * 200_000, None),
                             (7, words + " end", "a")])


def test_pieces_equal_the_library(spark, odd):
    from sentencepiece import SentencePieceProcessor
    model = read_model()
    library = SentencePieceProcessor(model_proto=model)
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcdeth   \n\t.,'-01▁ñß漢🙂ABthe ing") for _ in range(rng.randrange(50)))
             for _ in range(3000)] + [" " * k + "x" + " " * k for k in range(35)]
    machine = transducer(model)
    ids = [np.frombuffer(i, np.int32).tolist() for i in machine.encode(texts)]
    assert ids == library.encode(texts)
    assert [machine.decode(i) for i in ids] == [library.decode(i) for i in ids]
    assert all(r.restored for r in round_trips(odd, model).collect())
    assert add_pieces(odd.limit(0), model).collect() == []


def test_quality_figures_and_rules(spark, odd):
    text = "one two three four five six\nHome | News | Shop | About\none two three four five six\nwow!! so!! $$$$ ####"
    got = quality_report(documents(spark, [(1, text, "a")])).first()
    assert (got.n_words, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (23, 11, 1, 12)
    assert got.base_failed and not got.kept and got.n_failed_lines == 2
    assert failed_rule(b"Please accept cookies to go on.") == "boilerplate"
    assert failed_rule("Ein ganz gewöhnlicher Satz, nicht mehr.".encode()) is None
    good = "\n".join(f"Line {i} has words number {i * 7} and {i * 11} in it." for i in range(9))
    kept = keep_clean_documents(documents(spark, [(1, good, "a"), (2, good + "\nHome | News | Shop", "a"), (3, None, "a")]))
    assert {r.doc_id: (r.text, r.n_chars, r.kept) for r in kept.collect()} == {
        1: (good, len(good), "x"), 2: (good, len(good), "x")}
    assert quality_report(odd).count() == 9 and keep_clean_documents(odd.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(spark, odd):
    rng = random.Random(2)
    base = [f"word{rng.randrange(999)}" for _ in range(120)]
    rows = []
    for i in range(60):
        copy = list(base)
        for _ in range(rng.randrange(14)):
            copy[rng.randrange(120)] = f"new{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(copy), "a"))
    sets = [set(shingle_set(t.encode(), 2).tolist()) for _, t, _ in rows]
    label = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = near_duplicate_components(documents(spark, rows), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(label))
    # Rows 4, 4, 5 and 7 are copies of each other; odd rows stay alone.
    left = drop_near_duplicates(odd)
    assert left.columns == odd.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["1", "2", "3", "4", "6", "None"]
    assert drop_near_duplicates(odd.limit(0)).count() == 0


def components_by_all_pairs(texts):
    sets = [set(shingle_set(t.encode(), 2).tolist()) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return dict(enumerate(label))


def test_separate_groups_in_shared_buckets_are_all_found(spark):
    rng = random.Random(6)

    def words(n):
        return [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]

    # Pairs just above the limit that share most of their text with all others, just below it.
    passage, texts = words(200), []
    for _ in range(60):
        common = passage + words(4)
        texts += [" ".join(common + words(24)) for _ in range(2)]
    # Edited copies, near the limit to each other, of an original that isn't there.
    original = words(200)
    for _ in range(80):
        copy = list(original)
        for at in rng.sample(range(200), 11):
            copy[at] = words(1)[0]
        texts.append(" ".join(copy))
    expected = components_by_all_pairs(texts)
    assert len(set(expected.values())) >= 60
    got = near_duplicate_components(documents(spark, [(i, t, "a") for i, t in enumerate(texts)]), shingle_words=2)
    assert {r.doc_id: r.component_id for r in got.collect()} == expected


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2 ** 63, 300).astype(np.uint64)
    a, b = np.unique(pool[:240]), np.unique(pool[60:])
    signatures = superminhash([a, b, a[:3], np.empty(0, np.uint64)], 1024)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(180 / 300, abs=0.06)
    assert (signatures[2] < np.iinfo(np.int64).max).all() and (signatures[3] == np.iinfo(np.int64).max).all()


def test_personal_data_equals_python_patterns(spark, odd):
    texts = ["a@b.c_d@e.f x@y@z.com 1.2.3.4.5.6.7.8 300.1.1.1 🙂 4111 1111 1111 1111x+1 (234) 567-8901 9", None, "@@a.b@c.d..e",
             "a" * 30_000 + "@x" + ".y" * 3000, "4111111111111112 0000255.1.1.1 +123"]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    got = {r.doc_id: r for r in personal_data_report(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    assert [got[i].n_email for i in range(5)] == [len(list(email.finditer(t or ""))) for t in texts]
    assert (got[0].n_ip, got[0].n_card, got[0].n_phone, got[4].n_ip, got[4].n_card) == (2, 1, 1, 1, 0)
    assert got[1].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[2].spans == "email:2:9"
    assert personal_data_report(odd).count() == 9 and personal_data_report(odd.limit(0)).count() == 0


def test_contexts_give_unseen_identifiers_away(spark):
    rows = [(i, f"write to e-mail: user{i}@mail.example today", "a") for i in range(12)]
    rows += [(50, "write to e-mail: jane7(at)mail.example today", "a"), (51, "room 12345678 is free", "a")]
    masked = {r.doc_id: r.text for r in mask_personal_data(documents(spark, rows)).collect()}
    assert masked[3] == masked[50] == "write to e-mail: [EMAIL] today"
    assert masked[51] == "room 12345678 is free"


def test_mix_meets_targets(spark, odd):
    rng = random.Random(3)
    rows = [(i, " ".join("w" * rng.randrange(1, 9) for _ in range(rng.randrange(1, 80))), f"s{i % 5 if i > 200 else 0}")
            for i in range(400)] + [(900, None, None), (901, "only one here", None)]
    docs = documents(spark, rows)
    mix = plan_mix(docs).select("source", "mix.*").collect()
    assert all(r.taken <= 3 * r.size for r in mix)
    taken, target, size = {}, {}, {}
    for r in mix:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken)
    # Words by weight 5, 2, 1, 5, 2, 1; null comes last and stops at three times its three words.
    total = sum(size.values())
    free = {s: w for s, w in zip(["s0", "s1", "s2", "s3", "s4", None], (5, 2, 1, 5, 2, 1))}
    fixed = {}
    while over := [s for s in free if (total - sum(fixed.values())) * free[s] / sum(free.values()) > 3 * size[s]]:
        fixed |= {s: 3 * size[s] for s in over}
        free = {s: w for s, w in free.items() if s not in over}
    expected = fixed | {s: (total - sum(fixed.values())) * w / sum(free.values()) for s, w in free.items()}
    assert target == pytest.approx(expected)
    ordered = mix_in_training_order(docs)
    # Documents come whole, so a source misses its target by half a document at most.
    got = ordered.collect()
    assert {(r.doc_id, r.text) for r in got} <= {(r.doc_id, r.text) for r in docs.collect()}
    for source in taken:
        assert abs(sum(len(r.text.split()) for r in got if r.source == source) - target[source]) <= 40
    assert ordered.columns == docs.columns and mix_in_training_order(odd.limit(0)).count() == 0
    assert plan_mix(odd).count() == 9


def test_due_moments_invert_the_schedule(spark):
    row = spark.range(1).select(*(due_moment(F.lit(s), (1.0, 1.0, 2.0)) for s in (0.0, 0.2, 0.4, 1.0))).first()
    # The integral is t up to one half and t + (2t - 1)^2 / 4 after it, over 1.25.
    assert list(row)[:3] == pytest.approx([0.0, 0.25, 0.5]) and row[3] == pytest.approx(1.0)


def test_license_texts_and_notices(spark, odd):
    changed = TEXTS["MIT"].upper().replace("SUBLICENSE", "sub-licence").replace("\n", "\n * ")
    rows = [(1, changed.replace("MIT LICENSE", "The MIT Licence\n\nCopyright (c) 2020 A. Person"), "a"),
            (2, "Some prose.\nReleased under the MIT License.\nMore.", "a"), (3, "I permit a licence.", "a"),
            (4, "She studied at\nMIT\nand ISC", "a"), (5, "License: MIT\nLicensed under ISC.", "a")]
    known = known_licenses(spark)
    got = {r.doc_id: (r.text_license, r.notices) for r in scan_licenses(documents(spark, rows), known).collect()}
    assert got[1][0] == "MIT" and got[2] == (None, ["MIT"]) and got[3] == (None, [])
    assert got[4] == (None, []) and got[5] == (None, ["ISC", "MIT"])
    assert scan_licenses(odd, known).count() == 9 and scan_licenses(odd.limit(0), known).count() == 0


def test_whole_bsd_licenses_in_several_layouts(spark):
    rights = "Copyright (c) 2020, A. Person\nAll rights reserved.\n\n"
    two, three = (TEXTS[name].partition("\n\n")[2] for name in ("BSD-2-Clause", "BSD-3-Clause"))
    rows = [(1, TEXTS["BSD-2-Clause"], "a"), (2, rights + three, "a"), (3, rights + re.sub(r"(?m)^\d\.", " *", two), "a"),
            (4, "BSD 3-Clause License\n\n" + rights + three, "a"), (5, three + " More.", "a")]
    got = {r.doc_id: r.text_license for r in scan_licenses(documents(spark, rows), known_licenses(spark)).collect()}
    assert got == {1: "BSD-2-Clause", 2: "BSD-3-Clause", 3: "BSD-2-Clause", 4: "BSD-3-Clause", 5: None}


def test_model_path_is_a_parameter():
    folder = os.environ["TOKENIZER_DIR"]
    assert read_model(folder) == read_model(os.path.join(folder, "piece_bpe_32k.model"))
