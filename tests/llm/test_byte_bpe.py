import os
import random
import time
import tracemalloc

import pytest
import tiktoken

from rivulet.llm.byte_bpe import PATTERN, Encoder, read_ranks, text_of, tokens


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def ranks(request):
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def test_agrees_with_a_merging_encoder(ranks):
    direct = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    parts = ["a", "b", "the", "ing", " ", "\n", "é", "ß", "漢", "🙂", "'s", "0", "12", "!!", "=", "\x00", "‍", "tion"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(3000)]
    texts += ["a" * 5000, " " * 3000, "ab" * 4000, "=" * 1000, "<|endoftext|>"]
    encoder = Encoder(ranks)
    for text in texts:
        ids = encoder.encode(text)
        assert ids == direct.encode_ordinary(text)
        assert "".join(encoder.decode(ids)) == text


def test_characters_come_whole(ranks):
    encoder = Encoder(ranks)
    single = [ranks[bytes([b])] for b in "é🙂".encode()]
    assert "".join(encoder.decode(single)) == "é🙂"
    assert "".join(encoder.decode(single[:-1])) == "é�"


def test_columns(spark, ranks):
    texts = ["One text.", None, "", "One text."]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").select("text", tokens("text", ranks).alias("ids"))
    got = docs.select("text", text_of("ids", ranks).alias("back")).collect()
    assert sorted((r.text or "", r.back) for r in got) == [("", ""), ("", ""), ("One text.", "One text."), ("One text.", "One text.")]


def test_pairs_stay_apart_as_merging_leaves_them(ranks):
    transducer = Encoder(ranks).transducer
    rng = random.Random(4)
    repeats = [c * n for c in (b"a", b" ", b"=", b"0") for n in range(1, 9) if c * n in ranks]
    pool = [t for t in ranks if len(t) <= 4] + repeats * 100
    for a, b in (rng.choices(pool, k=2) for _ in range(20_000)):
        if transducer.parts_of(ranks[a]):
            merged = transducer.merge(a + b, len(ranks))
            assert transducer.may_follow(ranks[a], ranks[b]) == (merged == [ranks[a], ranks[b]]), (a, b)


def test_empty_table(spark, ranks):
    assert spark.createDataFrame([], "text string").select(tokens("text", ranks)).collect() == []


def test_rare_words_take_little_memory(ranks):
    """Made-up words, each met once."""
    direct = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshrdlu", k=9)) for _ in range(15_000)]
    transducer = Encoder(ranks).transducer
    transducer.encode(b"grown first")
    tracemalloc.start()
    try:
        got = [list(transducer.encode(w.encode())) for w in words][-200:]
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert held < 20_000_000
    assert got == [direct.encode_ordinary(w) for w in words[-200:]]


def test_new_words_are_encoded_together(ranks):
    """Made-up words; together they take far less time than one by one."""
    direct = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    words = ["".join(rng.choices("etaoinshrdlué漢", k=rng.randint(1, 14))) for _ in range(30_000)]
    words += ["a" * 63, "a" * 64, "a" * 65, "é" * 500]
    pieces, seconds = [w.encode() for w in words], []
    transducer = Encoder(ranks).transducer
    for encode in (transducer.encode_all, lambda all_: [transducer.encode(p).tobytes() for p in all_]):
        encode(pieces)
        start = time.process_time()
        got = encode(pieces)
        seconds.append(time.process_time() - start)
        assert [memoryview(g).cast("i").tolist() for g in got] == [direct.encode_ordinary(w) for w in words]
    assert seconds[0] < 0.7 * seconds[1]
