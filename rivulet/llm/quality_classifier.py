"""A quality classifier that compares how well two dictionaries compress a text.

One zstandard dictionary holds openings of texts labelled good, the other of texts labelled bad. A
text that shares its phrases and habits with the good ones becomes smaller with their dictionary.
The difference of the two sizes, as a share of their sum, is turned into the probability of a good
label by a logistic curve, fitted on labelled texts that the dictionaries do not hold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import table, written
from rivulet.llm.words import chunks
from rivulet.llm.worker import kept

#: About so many rows of each label are used for fitting, chosen by the hash of their id.
PER_LABEL = 5000
DICTIONARY_BYTES = 1_000_000
#: Texts are compressed in blocks, so that the dictionaries matter throughout a long one.
BLOCK_BYTES = 4096
LEVEL = 15
GOOD_FROM = 0.3


@dataclass
class Model:
    """Both dictionaries and the curve from a size difference to a probability."""

    good: bytes
    bad: bytes
    slope: float
    bias: float


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    plain = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}
    if len(content) < 8:  # too short for a dictionary
        return zstandard.ZstdCompressor(level=LEVEL, **plain)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, **plain)


def size_difference(text: Column | str, good: bytes, bad: bytes) -> Column:
    """From -1 to 1, how much smaller each whole text gets with ``good`` than with ``bad``.

    0 for a null or empty text.
    """
    key = ("quality_dictionaries", hash((good, bad)))

    def compare(texts: pa.Array) -> pa.Array:
        with_good, with_bad = kept(key, lambda: (_compressor(good), _compressor(bad)))
        out = []
        for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            for data in part["text"].cast(pa.binary()).to_pylist():
                blocks = [data[k : k + BLOCK_BYTES] for k in range(0, len(data or b""), BLOCK_BYTES)]
                a = sum(len(with_good.compress(b)) for b in blocks)
                b = sum(len(with_bad.compress(b)) for b in blocks)
                out.append((b - a) / max(a + b, 1))
        return pa.array(out, pa.float64())

    compare.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compare, "double")(text)


def logistic_curve(x: np.ndarray, positive: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and bias of a weighted logistic regression on one number, by Newton's method.

    A small penalty on the slope keeps it finite where the two labels do not overlap.
    """
    scale = float(np.std(x)) or 1.0
    features = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (weight * (p - positive)) + [0.1 * w[0], 1e-6 * w[1]]
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + np.diag([0.1, 1e-6])
        w -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(w[0] / scale), float(w[1])


def sample(labels: DataFrame, id_col: str, label_col: str, per_label: int = PER_LABEL) -> DataFrame:
    """``(id, good, weight)`` for about ``per_label`` rows of each label, chosen by their id's hash.

    ``good`` is whether the label is 1. ``weight`` is the number of rows that a chosen one stands
    for. Rows without an id or a label are left out.
    """
    rows = labels.select(F.col(id_col).alias(id_col), (F.col(label_col) == 1).alias("good")).dropna()
    sizes = {r.good: r["count"] for r in rows.groupBy("good").count().collect()}
    share = {good: min(1.0, per_label / sizes.get(good, 1)) for good in (True, False)}
    own = F.when(F.col("good"), share[True]).otherwise(share[False])
    chosen = F.pmod(F.xxhash64(id_col, F.lit(7)), F.lit(1_000_000)) < own * 1_000_000
    return rows.where(chosen).withColumn("weight", 1 / own)


def fit(examples: DataFrame, text_col: str = "text", dictionary_bytes: int = DICTIONARY_BYTES) -> Model:
    """Fit on labelled texts: ``examples`` has ``good`` and ``weight`` as in :func:`sample`.

    Copies of a text count once; null and empty texts are left out. Three quarters of the texts
    give their opening to a dictionary, the others fit the curve. If a label has no texts,
    every text gets the share of good ones (one half without any).
    """
    rows = examples.select(F.col(text_col).alias("text"), "good", "weight").where("length(text) > 0")
    rows = written(rows.withColumn("key", F.xxhash64("text")).dropDuplicates(["key", "good"]), "labelled-texts")
    for_curve = F.pmod(F.shiftright("key", 20), F.lit(4)) == 0
    words = rows.where(~for_curve)
    sizes = {r.good: r["count"] for r in words.groupBy("good").count().collect()}
    content = {True: b"", False: b""}
    if len(sizes) == 2:
        length = F.when(F.col("good"), dictionary_bytes // sizes[True]).otherwise(dictionary_bytes // sizes[False])
        length = F.greatest(length, F.lit(16))
        excerpt = F.substr("text", F.lit(1), length.cast("int"))
        found = sorted(map(tuple, words.select("good", "key", excerpt.alias("text")).collect()))
        content = {good: "\n".join(t for g, _, t in found if g == good).encode()[-dictionary_bytes:] for good in content}
    x = size_difference("text", content[True], content[False])
    points = sorted(map(tuple, rows.where(for_curve).select(x.alias("x"), "good", "weight").collect()))
    if not points:
        return Model(content[True], content[False], 0.0, 0.0)
    slope, bias = logistic_curve(*np.array(points, float).T)
    return Model(content[True], content[False], slope, bias)


def quality_score(text: Column | str, model: Model) -> Column:
    """The probability (0 to 1) of a good label for each whole text; a null text counts as empty."""
    return 1 / (1 + F.exp(-(size_difference(text, model.good, model.bad) * model.slope + model.bias)))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, by a model that has not seen the labels of a fifth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, folder, "documents").select("doc_id", "text")
    chosen = sample(table(spark, folder, "labels").where(~held_out), "doc_id", "quality")
    model = fit(docs.join(F.broadcast(chosen), "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
