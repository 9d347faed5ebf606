import random
from collections import Counter

import numpy as np

from rivulet.llm import repeated_passages
from rivulet.llm.repeated_passages import pack_cells, remove_repeats, unpack_cells


def brute(texts, n):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[k : k + n]) for w in words for k in range(len(w) - n + 1))
    out = []
    for w in words:
        gone = set()
        for k in range(len(w) - n + 1):
            if seen[tuple(w[k : k + n])] > 1:
                gone.update(range(k, k + n))
        out.append((len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return out


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)] + ["é", "W1"]
    passage = rng.choices(words, k=60)
    texts = []
    for k in range(60):
        text = rng.choices(words, k=rng.randint(0, 150))
        at = rng.randint(0, len(text))
        if k % 3 == 0:
            text[at:at] = passage[: rng.choice([34, 35, 36, 60])]
        texts.append(rng.choice([" ", "\n", " \t"]).join(text))
    return texts + texts[:3] + [None, "", "  ", "a b " * 2000, "x\x1fy \x85 z"]


def test_matches_counting_all_windows(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(repeated_passages, "SHARD_WINDOWS", 2000)
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, k % 5) for k, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = remove_repeats(docs).select("row.doc_id", "row.text", "row.n_words", "n_words", "n_removed", "kept_text").collect()
    assert len(got) == len(texts)
    expected = brute(texts, 35)
    for r in got:
        assert (r[1], r[2]) == (texts[r.doc_id], r.doc_id % 5)
        assert tuple(r)[3:] == expected[r.doc_id]


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(map(str, range(35)))
    got = remove_repeats(spark.createDataFrame([(None, text), (None, text), (1, text + " end")], schema))
    assert sorted(map(tuple, got.select("n_removed", "kept_text").collect())) == [(35, ""), (35, ""), (35, "end")]


def test_packed_cells_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 500, 4096, 4097, 60_000):
        cells = np.unique(rng.integers(0, 1 << 24, n, dtype=np.uint64))
        assert (unpack_cells(pack_cells(cells), len(cells)) == cells).all()
