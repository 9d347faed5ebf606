import random
from itertools import combinations

from rivulet.llm import near_duplicates as module
from rivulet.llm.components import connected_components
from rivulet.llm.near_duplicates import near_duplicates


def brute(rows, n, percent):
    """Sets and smallest reachable ids by comparing all pairs."""
    sets = {}
    for i, t in rows:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()
    root = {i: i for i in sets}
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def made_up_texts():
    """Random made-up words: a base text, chains of edits away from it, copies and odd rows."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(900)]
    rows, i = [], 10
    for _ in range(6):
        text = rng.choices(words, k=120)
        for _ in range(12):
            rows.append((i, " ".join(text)))
            i += rng.randint(1, 3)
            if rng.random() < 0.8:
                text = list(text)
                for _ in range(rng.randint(1, 4)):
                    text[rng.randrange(len(text))] = rng.choice(words)
    rng.shuffle(rows)
    odd = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "one\ttwo\x0b"), (8, "a b c " * 3000)]
    return rows + odd + [(900, "a b c " * 2999), (901, "é É x"), (902, "é é x")]


def test_matches_comparing_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = near_duplicates(docs, shingle=3, threshold="0.85").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute(rows, 3, 85)
    assert len(got) == len(rows)


def test_clusters_of_many_parts_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(module, "PART_SHINGLES", 300)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs, shingle=3, threshold="0.85").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute(rows, 3, 85)


def test_repeated_and_missing_ids(spark):
    text = "some made up words that repeat"
    docs = spark.createDataFrame([(2, text), (2, text), (1, text), (None, text), (3, "other")], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(docs).select("doc_id", "component_id", "kept").collect()), key=repr)
    assert got == [(1, 1, True), (2, 1, False), (2, 1, False), (3, 3, True), (None, None, True)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(100, 90), (90, 95)], "a long, b long")
    got = dict(map(tuple, connected_components(edges).collect()))
    assert got == {k: 1 for k in range(1, 41)} | {90: 90, 95: 90, 100: 90}


def test_a_large_group_needs_about_one_edge_a_node(spark):
    """Made-up buckets: 300 nodes that share each of 20 smallest ones, and a pair of their own."""
    pairs = [(a, n) for n in range(100, 400) for a in range(20)] + [(500, 501)]
    edges = module._thinned(spark.createDataFrame(pairs, "first long, node long"))
    assert edges.count() == 300 + 19 + 1
    assert dict(map(tuple, connected_components(edges).collect())) == {
        **dict.fromkeys([*range(20), *range(100, 400)], 0), 500: 500, 501: 500
    }
