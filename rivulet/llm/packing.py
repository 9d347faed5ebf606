"""Packing documents into training sequences along a space-filling curve.

Each document's tokens are hashed to fixed random directions; their mean is a point in a few
dimensions. Sorted by the Hilbert index of that point, similar documents stand near each other,
and sequences are cut from the sorted stream, so that a sequence holds related documents. Every
range of the curve is packed by itself. Its last tokens, fewer than a full sequence, go into
sequences whose lengths are powers of two, so that nothing is padded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import table, written
from rivulet.llm.words import chunks
from rivulet.llm.worker import kept

DIMENSIONS, BITS = 3, 16
SEQUENCE = 4096
END_OF_DOCUMENT = 2
KEPT_WORDS = 1_000_000
#: New words are encoded in joined texts, which costs less than encoding each by itself.
JOINED_WORDS, GROUPS_AT_ONCE, BETWEEN = 200, 50, b"\x01"

PIECES = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokens:
    """Token ids of texts by a tokenizer that never joins characters across white space and that ignores
    the case of A-Z, so that each word is encoded once and then looked up."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        (self.between,) = self.tokenizer.encode(BETWEEN.decode(), add_special_tokens=False).ids
        self.words: dict[bytes, bytes] = {}
        directions = np.random.default_rng(11).standard_normal((self.tokenizer.get_vocab_size(), DIMENSIONS))
        self.directions = directions.astype(np.float32)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        parts = [t.lower().split() for t in texts]
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        new = [w for w in set().union(*parts) if w not in self.words]
        plain = [w for w in new if BETWEEN not in w]
        groups = [[w] for w in new if BETWEEN in w]
        groups += [plain[k : k + JOINED_WORDS] for k in range(0, len(plain), JOINED_WORDS)]
        for start in range(0, len(groups), GROUPS_AT_ONCE):
            self._add(groups[start : start + GROUPS_AT_ONCE])
        return [np.frombuffer(b"".join(map(self.words.__getitem__, p)), self.dtype) for p in parts]

    def _add(self, groups: list[list[bytes]]) -> None:
        """Encode each group of words as one text and cut its ids at the marks between them."""
        texts = [(b" " + BETWEEN + b" ").join(g).decode() for g in groups]
        width = self.dtype.itemsize
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, self.dtype)
            marks = (np.flatnonzero(ids == self.between) * width).tolist() if len(group) > 1 else []
            data = ids.tobytes()
            cuts = zip([0, *(m + width for m in marks)], [*marks, len(data)])
            self.words.update(zip(group, (data[a:b] for a, b in cuts)))


def hilbert(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The position of each row of ``points`` (whole numbers under 2^bits) on a Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for axis in x:
            swap = np.where(axis & q, 0, (x[0] ^ axis) & (q - 1))
            flip = np.where(axis & q, q - 1, 0)
            axis ^= swap
            x[0] ^= swap ^ flip
        q >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def _tokenize(definition: str, end: int):
    key = ("word_tokens", hash(definition))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = kept(key, lambda: WordTokens(definition))
        for batch in batches:
            for part in chunks(batch, "text"):
                found = coder.encode([t or b"" for t in part["text"].cast(pa.binary()).to_pylist()])
                means = np.array([coder.directions[ids].mean(axis=0) if len(ids) else np.zeros(DIMENSIONS) for ids in found])
                points = (np.tanh(4 * means) + 1) / 2 * (2**BITS - 1)
                last = np.array([end], coder.dtype).tobytes()
                ids = pa.array([f.tobytes() + last for f in found], pa.binary())
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(hilbert(points)), ids], ["id", "curve", "ids"])

    return run


def cut(lengths: list[int], sizes: Iterator[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Lay runs of ``lengths`` one after another into sequences of ``sizes``.

    Yields ``(run, start, length, sequence, offset)`` for each piece.
    """
    sequence, size, offset = 0, next(sizes), 0
    for run, left in enumerate(lengths):
        start = 0
        while start < left:
            if offset == size:
                sequence, size, offset = sequence + 1, next(sizes), 0
            take = min(left - start, size - offset)
            yield run, start, take, sequence, offset
            start, offset = start + take, offset + take


def sequence_sizes(total: int, full: int) -> Iterator[int]:
    """Full sequences, then powers of two for the rest."""
    for _ in range(total // full):
        yield full
    rest = total % full
    for bit in range(full.bit_length(), -1, -1):
        if rest >> bit & 1:
            yield 1 << bit


def _pack(width: int, full: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``held``: pieces ``(id, start, ids, doc_tokens)`` that do not fill a sequence yet."""
        first = TaskContext.get().partitionId() << 32
        held: list[tuple[int, int, np.ndarray, int]] = []

        def lay(pieces: list, total: int) -> pa.RecordBatch:
            nonlocal first
            rows = []
            for k, start, length, sequence, offset in cut([len(p[2]) for p in pieces], sequence_sizes(total, full)):
                doc, begin, ids, n = pieces[k]
                data = ids[start : start + length].astype("<u4").tobytes()
                rows.append((doc, begin + start, length, data, n, first + sequence, offset))
            first = rows[-1][5] + 1
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for part in chunks(batch, "ids"):
                for doc, data in zip(part["id"].to_pylist(), part["ids"].to_pylist()):
                    ids = np.frombuffer(data, f"<u{width}")
                    held.append((doc, 0, ids, len(ids)))
                total = sum(len(p[2]) for p in held)
                ready, spare = [], total % full
                while spare:
                    doc, begin, ids, n = held.pop()
                    stay = min(spare, len(ids))
                    ready.append((doc, begin + len(ids) - stay, ids[len(ids) - stay :], n))
                    if stay < len(ids):
                        held.append((doc, begin, ids[: len(ids) - stay], n))
                    spare -= stay
                if held:
                    yield lay(held, total - total % full)
                held = ready[::-1]
        if held:
            yield lay(held, sum(len(p[2]) for p in held))

    return run


def pack(
    docs: DataFrame,
    definition: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence: int = SEQUENCE,
    end: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Pieces of documents in sequences of ``sequence`` tokens (a power of two).

    ``definition`` is a ``tokenizers`` file's text. Each document's ids end with ``end``; a null
    or empty text has only that one. ``start`` counts the document's ids before the piece,
    ``offset`` the sequence's; ``ids`` are little-endian unsigned 32-bit numbers. Rows without an
    id are packed like any other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    coded = written(rows.mapInArrow(_tokenize(definition, end), "id long, curve long, ids binary"), "tokens")
    tie = F.xxhash64("id")  # copies share a point on the curve; this lets ranges divide them
    ranged = coded.repartitionByRange("curve", tie).sortWithinPartitions("curve", tie)
    width = 2 if tokenizers.Tokenizer.from_str(definition).get_vocab_size() <= 2**16 else 4
    packed = ranged.select("id", "ids").mapInArrow(_pack(width, sequence), PIECES)
    return packed.withColumnRenamed("id", id_col)


def read_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's text; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in sequences of 4096 tokens, its ids as a checksum."""
    packed = pack(table(spark, folder, "documents"), read_definition())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
