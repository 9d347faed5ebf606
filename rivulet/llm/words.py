"""Words of texts as 64-bit hashes, for operators that compare runs of words.

A word is a maximal run of bytes other than the six ASCII white-space characters
(``[^\\x20\\x09-\\x0D]+``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20
#: For work that holds many numbers for each word.
SMALL_CHUNK_BYTES = 1 << 20


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``limit`` bytes of text each (one row at least)."""
    if not batch.num_rows:
        return
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def hashed_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, hashes)``: text ``i`` has the words ``hashes[offsets[i]:offsets[i + 1]]``.

    ``lower`` folds A-Z only. A null text has no words. Equal words have equal hashes in every
    process.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.cast(pa.binary()).to_pylist()
    codes = np.asarray(words.indices)
    table = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    present = np.fromiter(map(bool, distinct), bool, len(distinct))[codes]
    counts = np.concatenate([[0], np.cumsum(present)])
    return counts[offsets - offsets[0]], table[codes[present]]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit permutation of ``x`` for each ``seed``."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words (empty if there are fewer)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out *= np.uint64(0x9FB21C651E98DF25)
        out += words[k : k + count]
    return mix(out, n)
