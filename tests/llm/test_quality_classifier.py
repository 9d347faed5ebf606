import random

import zstandard
from pyspark.sql import functions as F

from rivulet.llm.quality_classifier import BLOCK_BYTES, LEVEL, classify_quality, fit, quality_score, sample, size_difference
from rivulet.llm.tables import table


def test_separates_texts_not_seen(spark, tables_root):
    folder = str(tables_root / "sf0.1")
    scored = classify_quality(spark, folder)
    labels = table(spark, folder, "labels").where("quality is not null").select("doc_id", "quality")
    got = scored.where("held_out").join(labels, "doc_id").toPandas()
    good, bad = got[got.quality == 1].score, got[got.quality == 0].score
    ranks = got.score.rank()
    area = (ranks[got.quality == 1].mean() - (len(good) + 1) / 2) / len(bad)
    assert area > 0.97 and got.score.between(0, 1).all()
    assert (got.predicted == got.quality).mean() > 0.95
    assert abs(got.score.mean() - got.quality.mean()) < 0.05


def test_sizes_are_those_of_whole_texts(spark):
    rng = random.Random(3)
    words = ["alpha", "beta", "gamma", "delta", "é", "12"]
    make = lambda n: " ".join(rng.choices(words, k=n))
    good, bad = make(300).encode(), b"#!? " * 200
    texts = [make(5), make(5000), "#!? " * 3000, "", None]

    def size(data, content):
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        one = zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)
        return sum(len(one.compress(data[k : k + BLOCK_BYTES])) for k in range(0, len(data), BLOCK_BYTES))

    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    got = {r.k: r.x for r in rows.select("k", size_difference("text", good, bad).alias("x")).collect()}
    for k, text in enumerate(texts):
        a, b = (size((text or "").encode(), c) for c in (good, bad))
        assert got[k] == (b - a) / max(a + b, 1)


def made_up_examples():
    """Made-up texts: plain sentences are good, runs of signs are bad."""
    rng = random.Random(1)
    plain = [" ".join(rng.choices(["the", "cat", "sat", "on", "a", "mat", "today"], k=40)) for _ in range(40)]
    signs = ["".join(rng.choices(["#! ", "$$ ", "%% ", "&* "], k=60)) for _ in range(40)]
    return [(t, True, 1.0) for t in plain] + [(t, False, 1.0) for t in signs]


EXAMPLES = "text string, good boolean, weight double"


def test_copies_count_once(spark):
    rows = made_up_examples()
    once = fit(spark.createDataFrame(rows, EXAMPLES))
    assert once == fit(spark.createDataFrame(rows + rows[:3] * 50, EXAMPLES))
    texts = spark.createDataFrame([("the cat sat on the mat",), ("$$ %% #! $$ &* #!",)], "text string")
    plain, signs = (r.s for r in texts.select(quality_score("text", once).alias("s")).collect())
    assert plain > 0.5 > signs


def test_odd_rows(spark):
    odd = [(None, True, 1.0), ("", False, 1.0)]
    texts = spark.createDataFrame([("a b",), ("",), (None,), ("word " * 100_000,)], "text string")
    for rows, low, high in (([], 0.5, 0.5), (odd, 0.5, 0.5), (odd + made_up_examples()[:40], 0.9, 1)):
        model = fit(spark.createDataFrame(rows, EXAMPLES))
        scores = [r.s for r in texts.select(quality_score("text", model).alias("s")).collect()]
        assert len(scores) == 4 and all(low <= s <= high for s in scores)
    labels = [(k, k % 10 > 0, "x") for k in range(5000)] + [(None, True, "x"), (1, None, "x")]
    labels = spark.createDataFrame(labels, "id long, label boolean, good string")
    chosen = sample(labels.withColumn("label", F.col("label").cast("int")), "id", "label", 400).toPandas()
    assert 340 < chosen.good.sum() < 460 and 340 < (~chosen.good).sum() < 460
    assert abs(chosen.weight.sum() - 5000) < 600
