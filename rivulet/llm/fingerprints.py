"""Document fingerprints from a text's most improbable features.

A feature is a window of 64 bytes, ranked by how rare its entropy is among all windows of a
corpus. A feature that has the best rank in at least ``POPULAR`` of the 64-feature stretches that
begin at or before it is selected and inserted into a Bloom filter; when a filter holds
``PER_FILTER`` features, the next one is chained to it. Two fingerprints are compared by the bits
their filters share beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import chunks

FEATURE = 64
POPULAR = 16
PER_FILTER = 160
FILTER_BYTES = 256
#: Entropy from 0 to 6 bits in so many steps; features under the least one, such as rulers and
#: padding, say little about a text and are ranked last.
STEPS, LEAST_STEP = 600, 150
CHUNK = 1 << 20

_SUM = np.array([0.0, *(n * np.log2(n) for n in range(1, FEATURE + 1))])
_SUM = np.round(_SUM * 2**16).astype(np.int64)
_RISE = np.diff(_SUM)


def entropies(data: np.ndarray) -> np.ndarray:
    """The step of the Shannon entropy of each window of ``FEATURE`` bytes.

    Sliding a window by one byte changes the count of two byte values only. Those counts are the
    matches of a byte with the 63 bytes before or after it.
    """
    if len(data) < FEATURE:
        return np.empty(0, np.int64)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, FEATURE):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    first = _SUM[np.bincount(data[:FEATURE], minlength=1)].sum()
    change = _RISE[before[FEATURE:]] - _RISE[after[: len(data) - FEATURE]]
    sums = first + np.concatenate([[0], np.cumsum(change)])
    return ((6 * FEATURE * 2**16 - sums) * STEPS) // (6 * FEATURE * 2**16 + 1)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, their offsets, and which windows lie within one text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    whole = np.ones(max(0, len(data) - FEATURE + 1), bool)
    for end in offsets[1:-1]:
        whole[max(0, end - FEATURE + 1) : end] = False
    return data, offsets, whole


def entropy_ranks(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """The rank of each entropy step, rarest first, counted over all windows of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(STEPS, np.int64)
        for batch in batches:
            for part in chunks(batch, "text", CHUNK):
                data, _, whole = _joined([t or b"" for t in part["text"].cast(pa.binary()).to_pylist()])
                seen += np.bincount(entropies(data)[whole], minlength=STEPS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(STEPS)), pa.array(seen)], ["step", "n"])

    counted = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "step long, n long")
    seen = np.zeros(STEPS, np.int64)
    for step, n in counted.groupBy("step").agg(F.sum("n")).collect():
        seen[step] = n
    seen[:LEAST_STEP] = np.iinfo(np.int64).max
    ranks = np.empty(STEPS, np.int64)
    ranks[np.argsort(seen, kind="stable")] = np.arange(STEPS)
    return ranks


def digests(texts: list[bytes], ranks: np.ndarray) -> list[str]:
    data, offsets, whole = _joined(texts)
    size = len(whole)
    chosen = np.empty(0, np.int64)
    if size:
        none = np.int64(STEPS) << 40
        best = np.where(whole, ranks[entropies(data)] << 40, none) | np.arange(size)
        best = np.concatenate([best, np.full(FEATURE - 1, none)])
        for reach in (1, 2, 4, 8, 16, 32):
            best = np.minimum(best[:-reach], best[reach:])
        winners = best[whole] & ((1 << 40) - 1)
        chosen = np.flatnonzero(np.bincount(winners, minlength=size) >= POPULAR)
    ends = np.searchsorted(chosen, offsets)
    out = []
    for text, start, a, b in zip(texts, offsets, ends[:-1], ends[1:]):
        if not text:
            out.append("")
            continue
        places = (chosen[a:b] - start).tolist()
        hashes = [xxhash.xxh3_64_intdigest(text[p : p + FEATURE]) for p in places] or [xxhash.xxh3_64_intdigest(text)]
        h = np.array(hashes, np.uint64)
        filters = np.zeros((-(-len(h) // PER_FILTER), 8 * FILTER_BYTES), np.uint8)
        for k in range(5):
            bits = (h >> np.uint64(11 * k)) % np.uint64(8 * FILTER_BYTES)
            filters[np.arange(len(h)) // PER_FILTER, bits.astype(np.int64)] = 1
        out.append(base64.b64encode(np.packbits(filters).tobytes()).decode())
    return out


def overlap(a: str, b: str) -> float:
    """The best match in the longer chain of each filter in the shorter one, weighted by its bits."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    one, two = sorted((np.frombuffer(base64.b64decode(x), np.uint8).reshape(-1, FILTER_BYTES) for x in (a, b)), key=len)
    held = np.bitwise_count(two).sum(axis=1, dtype=np.int64)
    scores, sizes = [], np.bitwise_count(one).sum(axis=1, dtype=np.int64)
    for own, n in zip(one, sizes):
        common = np.bitwise_count(own & two).sum(axis=1, dtype=np.int64)
        chance = n * held / (8 * FILTER_BYTES)
        scores.append(((common - chance) / np.maximum(np.minimum(n, held) - chance, 1)).max())
    return float(np.clip(np.average(scores, weights=sizes), 0, 1))


def fingerprint(text: Column | str, ranks: np.ndarray) -> Column:
    """A text fingerprint under ``ranks`` (of ``entropy_ranks``).

    Equal texts have equal fingerprints. A text too short for any selected feature counts as one
    feature. A null or empty text has an empty fingerprint.
    """

    def digest(texts: pa.Array) -> pa.Array:
        out: list[str] = []
        for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", CHUNK):
            out += digests([t or b"" for t in part["text"].cast(pa.binary()).to_pylist()], ranks)
        return pa.array(out, pa.string())

    digest.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(digest, "string")(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two fingerprints are, from 0 to 1; null if either is null."""

    def compare(one: pa.Array, two: pa.Array) -> pa.Array:
        pairs = zip(one.to_pylist(), two.to_pylist())
        return pa.array([None if x is None or y is None else overlap(x, y) for x, y in pairs], pa.float64())

    compare.__annotations__ = {"one": pa.Array, "two": pa.Array, "return": pa.Array}
    return F.arrow_udf(compare, "double")(a, b)
