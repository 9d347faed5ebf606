import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rivulet.llm import prefix_trie as module
from rivulet.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, key string"


def brute(conversations):
    """Every opening of every conversation in a dictionary, subtrees added up from the deepest."""
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in below[node]) if below[node] else 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in below[node])
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    rows = (
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(below[n]), leaves[n], saved[n], digest(ends[n]))
        for n, m in members.items()
    )
    return sorted(rows, key=str)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("band", [2, 3, 16])
def test_equals_brute_force(spark, band, monkeypatch):
    """Made-up chats of few different turns, one of them long; a third of them are the same."""
    monkeypatch.setattr(module, "IDS_AT_ONCE", 7)
    rng = random.Random(band)
    turn = lambda: (rng.choice(["user", "", "é"]), rng.choice(["hi", "hello", "", "漢字"]))
    chats = {c: [turn() for _ in range(rng.randint(1, 9))] for c in range(100)}
    chats |= {c: [("user", "hi"), ("user", "hello")] for c in range(100, 150)}
    chats[7] = [("user", "hi")] * 70
    chats[-8] = [("user", "hi")] * 40 + [("user", "bye")]
    data = [(c, k, r or None, t or None, "x") for c, turns in chats.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(data)
    ids = spark.createDataFrame([(c,) for c in (*chats, 1000, 1001)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(data, TURNS).repartition(3), ids, band=band)
    assert rows(got) == brute(chats | {1000: [], 1001: []})


def test_odd_rows(spark):
    none = spark.createDataFrame([], TURNS)
    assert rows(prefix_trie(none)) == []
    one = spark.createDataFrame([(5,), (None,)], "conv_id long")
    assert rows(prefix_trie(none, one)) == brute({5: []})
    odd = [(None, 1, "user", "x", ""), (1, 2, "b", "second", ""), (1, None, "a", "first", ""), (2, 1, "a", "first", "")]
    assert rows(prefix_trie(spark.createDataFrame(odd, TURNS))) == brute({1: [("a", "first"), ("b", "second")], 2: [("a", "first")]})
    twice = spark.createDataFrame([(c, 1, r, "same", "") for c in (1, 2) for r in "aba"], TURNS)
    assert prefix_trie(twice).agg(F.sum("n_convs"), F.max("depth")).first() == (8, 3)
    long = spark.createDataFrame([(1, 1, "a", "é" * 1_000_000, ""), (2, 1, "a", "é" * 1_000_000, "")], TURNS)
    assert prefix_trie(long).where("depth = 1").first().saved_tokens == 1_000_000
