import math
import random
import re
from collections import Counter

import numpy as np

from rivulet.llm import lexical_search
from rivulet.llm.lexical_search import Items, product, search, search_benchmark
from rivulet.llm.tables import table

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute(docs, items, k=10):
    """Every item against every document, term by term in whole numbers."""
    bags = [(d, Counter(TERM.findall((t or "").translate(LOWER)))) for d, t in docs]
    filled, total = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    out = []
    for item, text in items:
        wanted = Counter(TERM.findall((text or "").translate(LOWER)))
        scores = []
        for doc, bag in bags:
            m = 100 - 75 + 75 * sum(bag.values()) * filled // max(total, 1)
            score = sum(
                n * math.floor(1000 * math.log((2 * filled + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m))
                for w, n in wanted.items()
                if w in bag
            )
            scores.append((-score, doc is None, doc))
        best = sorted((s for s in scores if s[0] < 0), key=lambda s: (s[0], s[1], s[2] or 0))[:k]
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(best, 1)]
    return sorted(out, key=str)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_equals_brute_force_over_the_tables(spark, tables_root):
    folder = str(tables_root / "sf0.001")
    docs = [tuple(r) for r in table(spark, folder, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in table(spark, folder, "benchmark").select("item_id", "text").collect()]
    assert rows(search_benchmark(spark, folder)) == brute(docs, items)


def test_ties_repeats_and_odd_rows(spark, monkeypatch):
    """Made-up texts of few words, so that many scores are equal; some rows lack a text or an id."""
    for name, value in (("TILE_DOCS", 7), ("TILE_COLUMNS", 3), ("ITEMS_AT_ONCE", 4)):
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(5)
    words = ["Ab", "ab", "É", "é", "x9", "漢字", "_", "c-d", "\x7f", "\n"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    docs = [(k, text(rng.randint(0, 6))) for k in range(120)]
    docs += [(None, "ab é x9"), (200, None), (201, "ab " * 30_000), (202, "ab é x9"), (3000, "")]
    items = [(k, text(4)) for k in range(9)] + [(20, "ab " * 500 + "é"), (21, None), (22, "unknown"), (None, "x9 x9 d")]
    d = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("text", "item")
    i = spark.createDataFrame(items + items[:3], "item_id long, text string").withColumnRenamed("text", "id")
    got = search(d.repartition(3), i, text_col="item", item_text_col="id")
    assert rows(got) == brute(docs, items)
    assert rows(search(d, i.limit(0), text_col="item", item_text_col="id")) == []
    assert rows(search(d.limit(0), i, text_col="item", item_text_col="id")) == []


def test_texts_of_one_item_are_added(spark):
    docs = [(1, "red green"), (2, "blue"), (3, "other words here"), (4, "still others")]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    i = spark.createDataFrame([(7, "red"), (7, "blue blue")], "item_id long, text string")
    assert rows(search(d, i)) == brute(docs, [(7, "red blue blue")])


def test_products_are_exact_for_large_weights():
    rng = np.random.default_rng(2)
    terms, n = 5000, 3
    items = Items([0], [""] * terms, np.zeros(terms, np.int64), np.arange(terms), None)
    values = rng.integers(2**39, 2**40, terms)
    owner, term = np.repeat(np.arange(n), terms), np.tile(np.arange(terms), n)
    impact = rng.integers(1, 500, n * terms)
    want = [sum(int(v) * int(x) for v, x in zip(values, impact[k * terms :])) for k in range(n)]
    assert product(items, values, term, owner, impact, n).tolist() == [want]
