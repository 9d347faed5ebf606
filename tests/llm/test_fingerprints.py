import random
from collections import Counter
from math import log2

import numpy as np

from rivulet.llm.fingerprints import STEPS, entropies, entropy_ranks, fingerprint, likeness


def test_sliding_entropy():
    data = bytes(random.Random(1).choices(b"abcdefgh  the", k=400)) + b"=" * 100 + bytes(range(200))
    got = entropies(np.frombuffer(data, np.uint8))
    for k, step in enumerate(got):
        exact = -sum(n / 64 * log2(n / 64) for n in Counter(data[k : k + 64]).values())
        assert abs(step - exact / 6 * STEPS) < 1.1
    assert len(got) == len(data) - 63


def test_likeness_of_edited_texts(spark):
    """Made-up prose, the same with a third replaced, and odd rows."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(100, 3000))) for _ in range(40)]
    rows = [(t, t[: len(t) * 2 // 3] + (texts[k - 1] * 30)[: len(t) // 3], texts[k - 1]) for k, t in enumerate(texts)]
    rows += [(None, "", "x"), ("short", "short", "other"), ("é" * 40, "é" * 40, ""), ("=" * 9000, "=" * 9000, texts[0])]
    docs = spark.createDataFrame(rows, "a string, b string, c string")
    ranks = entropy_ranks(docs, "a")
    marks = docs.select(*(fingerprint(c, ranks).alias(c) for c in "abc"))
    got = marks.select(likeness("a", "b").alias("near"), likeness("a", "c").alias("far"), likeness("a", "a").alias("same")).collect()
    assert all(0.45 < r.near < 0.9 and r.far < 0.2 and r.same == 1 for r in got[:40])
    assert [r.near for r in got[40:]] == [1] * 4 and [r.far for r in got[40:43]] == [0] * 3


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(fingerprint("text", entropy_ranks(empty))).count() == 0
