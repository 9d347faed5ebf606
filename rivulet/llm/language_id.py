"""Language identification in two steps: the family first, then the language within it.

Texts become vectors of hashed two- and three-byte sequences. A linear support vector machine for
each family separates it from the others; within a family, one machine for each pair of languages
votes. Only the fitting uses labels, on a sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import table
from rivulet.llm.words import chunks

#: Language codes by family. A code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb yi",
    "romance": "fr es pt it ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "indo-aryan": "hi bn ur pa mr gu ne si",
    "turkic": "tr az kk uz ky tk tt",
    "uralic": "fi et hu",
    "semitic": "ar he mt am",
    "sinitic": "zh yue wuu",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
FEATURES = 4096
#: About so many different texts of each language are used for fitting, chosen by their hash.
PER_LANGUAGE = 400
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def vectors(texts: list[str]) -> np.ndarray:
    """Unit vectors of hashed byte pairs and triples; white space counts as one blank."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for k, text in enumerate(texts):
        data = f" {' '.join(text.lower().split())} ".encode("utf-8", "replace")
        x = np.frombuffer(data, np.uint8).astype(np.uint32)
        pairs = x[:-1] * np.uint32(0x9E3779B1) + x[1:] * np.uint32(0x85EBCA6B)
        triples = pairs[:-1] + x[2:] * np.uint32(0xC2B2AE35) + np.uint32(0x27D4EB2F)
        for h in (pairs, triples):
            out[k] += np.bincount((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20), minlength=FEATURES)
    out = np.sqrt(out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_machine(x: np.ndarray, positive: np.ndarray, steps: int = 300, weight: float = 1e-3) -> np.ndarray:
    """Weights (and a last one for the bias) of a linear support vector machine, by subgradient
    steps over the whole sample. Both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    w, mean = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for k in range(1, steps + 1):
        wrong = (y * (x @ w) < 1) * share * y
        w = (1 - 1 / (k + 1)) * w + (wrong @ x) / (weight * (k + 1))
        mean += w * k
    return (mean * 2 / (steps * (steps + 1))).astype(np.float32)


@dataclass
class Model:
    families: list[str]
    members: dict[str, list[str]]
    machines: np.ndarray
    pairs: list[tuple[str, str]]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and a confidence from 0 to 1."""
        known = [bool(t and LETTER.search(t)) and bool(self.families) for t in texts]
        x = vectors([t for t, k in zip(texts, known) if k])
        margins = x @ self.machines[:, :-1].T + self.machines[:, -1] if len(self.machines) else np.zeros((len(x), 0))
        rows = iter(margins)
        found = [self._decide(next(rows)) if k else (UNKNOWN, 0.0) for k in known]
        return [f[0] for f in found], [f[1] for f in found]

    def _decide(self, margins: np.ndarray) -> tuple[str, float]:
        several = len(self.families) > 1
        best = int(np.argmax(margins[: len(self.families)])) if several else 0
        sure = [margins[best]] if several else []
        languages = self.members[self.families[best]]
        votes = dict.fromkeys(languages, (0, 0.0))
        start = len(self.families) if several else 0
        duels = {}
        for (a, b), m in zip(self.pairs, margins[start:]):
            if a in votes:
                winner = a if m >= 0 else b
                votes[winner] = (votes[winner][0] + 1, votes[winner][1] + abs(float(m)))
                duels[a, b] = abs(float(m))
        language = max(languages, key=lambda x: (*votes[x], x))
        sure += [m for pair, m in duels.items() if language in pair]
        return language, float(1 / (1 + np.exp(-2 * min(sure, default=5.0))))


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = PER_LANGUAGE) -> Model:
    """Fit on about ``per_language`` different texts of each language in ``docs``.

    Copies of a text count once. Texts without a language or without letters are left out. With no text left, the model
    predicts ``und`` only.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where("lang is not null and text rlike '\\\\p{L}'")
    rows = rows.withColumn("key", F.xxhash64("text", F.lit(1)))
    sizes = {r.lang: r.n for r in rows.select("lang", "key").distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Model([], {}, np.zeros((0, FEATURES + 1)), [])
    share = F.create_map(*(F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, per_language / n))))
    chosen = rows.where(F.pmod("key", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).dropDuplicates(["lang", "key"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                x = vectors(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["lang"], pa.array([v.tobytes() for v in x], pa.binary())], ["lang", "x"])

    sample = sorted(map(tuple, chosen.mapInArrow(encode, "lang string, x binary").collect()))
    langs = np.array([r[0] for r in sample], object)
    x = np.array([np.frombuffer(r[1], np.float32) for r in sample]).reshape(-1, FEATURES)
    members: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        members.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    families, pairs, machines = sorted(members), [], []
    if len(families) > 1:
        machines = [fit_machine(x, np.isin(langs, members[f])) for f in families]
    for own in members.values():
        for a, b in combinations(own, 2):
            both = np.isin(langs, [a, b])
            pairs.append((a, b))
            machines.append(fit_machine(x[both], langs[both] == a))
    return Model(families, members, np.array(machines).reshape(-1, FEATURES + 1), pairs)


def language(text: Column | str, model: Model) -> Column:
    """A struct ``(lang, score)`` for each text; ``und`` with score 0 if it has no letter."""

    def predict(texts: pa.Array) -> pa.Array:
        langs: list[str] = []
        scores: list[float] = []
        for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            found = model.predict(part["text"].to_pylist())
            langs += found[0]
            scores += found[1]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(predict, "struct<lang: string, score: double>")(text)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen a third of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language("text", model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"))
