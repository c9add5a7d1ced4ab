"""Made-up orders and typing errors against plain loops over all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from stockaudit.operators.catalogue import misspelt_descriptions, products_bought_together
from stockaudit.session import materialize


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def suggestion(description: str, lines: Counter) -> str | None:
    words, found = description.lower().split(), []
    for other in lines:
        theirs = other.lower().split()
        if lines[other] <= lines[description] or len(theirs) != len(words):
            continue
        places = [i for i, w in enumerate(words) if w != theirs[i]]
        if len(places) != 1:
            continue
        word = words[places[0]]
        alone = not any(word in d.lower().split() for d in lines if d != description)
        if alone and len(word) >= 5 and not any(c.isdigit() for c in word) and edits(word, theirs[places[0]]) <= 2:
            found.append((-lines[other], other))
    return min(found)[1] if found else None


def test_misspelt_descriptions(spark):
    rng = random.Random(3)
    lines = Counter({"Ceramic Mug": 9, "Ceramc Mug": 2, "Set Of 3": 5, "Set Of 6": 4, "White Mug": 6, "While Mug": 2,
                     "While Away": 1, "CANDLE": 7, "Candel": 1, "Cnadle": 7, "Mug Mug Ceramic": 8, "Mug Mug Ceramicss": 1,
                     "Tray24 Red": 3, "Tray25 Red": 1, "Été Doré": 4, "Été Dorées": 1, "x" * 3000: 2, "x" * 2999 + "y": 1})
    for _ in range(150):
        word = list(rng.choice(["lantern", "basket", "cushion"]))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(word))
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "n", "tt"])
        lines["".join(word).title() + rng.choice(["", " Red", " Blue"])] += rng.randint(1, 4)
    sales = spark.createDataFrame([(d,) for d, n in lines.items() for _ in range(n)], "description string")
    found = {r.description: (r.lines, r.suggestion) for r in misspelt_descriptions(sales).collect()}
    assert found == {d: (n, suggestion(d, lines)) for d, n in lines.items()}
    assert found["Ceramc Mug"][1] == "Ceramic Mug" and found["While Mug"][1] is None and found["Set Of 6"][1] is None


@pytest.mark.parametrize("percent", [1, 20])
def test_products_bought_together(spark, percent):
    rng = random.Random(4)
    rows = [(str(rng.randint(1, 130)), rng.choice(["A", "B", "b", "C", "D", "NAN", f"X{rng.randint(0, 60)}"]),
             rng.choice([1.0, 2.0, -1.0, 0.0, None])) for _ in range(900)]
    orders: dict[str, set[str]] = {}
    for invoice, sku, quantity in rows:
        if sku != "NAN" and (quantity or 0) > 0:
            orders.setdefault(invoice, set()).add(sku)
    single = Counter(s for held in orders.values() for s in held)
    pairs = Counter(p for held in orders.values() for p in combinations(sorted(held), 2))
    expected = {(a, b): (n, single[a], single[b], pytest.approx(n * len(orders) / (single[a] * single[b])))
                for (a, b), n in pairs.items() if 100 * n >= percent * len(orders)}
    found = products_bought_together(spark.createDataFrame(rows, "invoice_no string, sku string, quantity double"), percent)
    assert {(r.sku_a, r.sku_b): (r.orders, r.orders_a, r.orders_b, r.lift) for r in found.collect()} == expected
    assert products_bought_together(spark.createDataFrame(
        [], "invoice_no string, sku string, quantity double")).count() == 0


def test_staged_tables_stay_readable_and_leave_settings_alone(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    counted = spark.range(100).groupBy("id").count()
    kept = materialize(counted)
    assert kept.count() == kept.count() == counted.count() == 100 and spark.conf.get(name) == before
