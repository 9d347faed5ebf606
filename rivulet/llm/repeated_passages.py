"""Removal of word passages that occur more than once in a corpus.

A window is ``window`` consecutive words of one document. A word goes if any window over it has
a word sequence that also starts somewhere else, in the same document or another. The windows of
a corpus are too many to shuffle, so counting takes two passes:

1. Documents are dealt into blocks of bounded size. Each block counts its windows in a count-min
   sketch of ``DEPTH`` rows, whose cells are divided into shards. The shards merge the sketches of
   all blocks and tell each block which of its cells hold two or more windows. A sketch can only
   overestimate, so every repeated window is among those that all rows report.
2. Only those windows are grouped by their 64-bit hashes, shard by shard, and each block learns
   which of its windows are truly repeated.

A block sends each distinct window once, so a passage in a third of all documents costs one entry
a block. The number of blocks and shards follows the size of the corpus. Documents are shuffled
once; all passes read the same shuffled blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import table
from rivulet.llm.words import hashed_words, mix, runs

DEPTH = 2
CELL_BITS = 24
BLOCK_BYTES = 8 << 20
#: A shard's sketch row has 16 cells for each window.
SHARD_WINDOWS = 1 << 20

VOTES = "shard long, row int, block long, n long, cells binary, twice binary"
ANSWERS = "block long, row int, shard long, repeated binary"


def pack_cells(cells: np.ndarray) -> bytes:
    """Sorted distinct cell numbers in about 12 bits each: low bits as they are, high bits as a
    bitmap with one set bit a cell."""
    low = np.uint8 if len(cells) > 4096 else np.uint16
    bits = 8 * np.dtype(low).itemsize
    high = np.zeros((1 << (CELL_BITS - bits)) + len(cells), np.uint8)
    high[(cells >> np.uint64(bits)).astype(np.int64) + np.arange(len(cells))] = 1
    return cells.astype(low).tobytes() + np.packbits(high).tobytes()


def unpack_cells(data: bytes, n: int) -> np.ndarray:
    low = np.uint8 if n > 4096 else np.uint16
    size = np.dtype(low).itemsize
    high = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, offset=n * size))) - np.arange(n)
    return (high.astype(np.uint64) << np.uint64(8 * size)) | np.frombuffer(data, low, n).astype(np.uint64)


class Windows:
    """The windows of one block's documents: hashes of the distinct ones, and where each lies."""

    def __init__(self, texts: pa.ChunkedArray, window: int, shards: int):
        self.window, self.shards = window, shards
        self.offsets, words = hashed_words(pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string()))
        whole = np.ones(max(0, len(words) - window + 1), bool)
        for end in self.offsets[1:-1]:
            whole[max(0, end - window + 1) : end] = False
        self.starts = np.flatnonzero(whole)
        self.distinct, self.which, counts = np.unique(
            runs(words, window)[whole], return_inverse=True, return_counts=True
        )
        self.twice = counts > 1
        self.asked = np.arange(len(self.distinct))

    def places(self, row: int) -> np.ndarray:
        """Shard and cell of each window still asked about; ``row`` DEPTH is the exact count."""
        h = self.distinct[self.asked]
        if row == DEPTH:
            return h
        h = mix(h, row + 1)
        shard = (h >> np.uint64(CELL_BITS)) % np.uint64(self.shards)
        return (shard << np.uint64(CELL_BITS)) | (h & np.uint64((1 << CELL_BITS) - 1))

    def by_shard(self, row: int):
        """``(shard, places, twice, which)`` for each shard: sorted distinct places, whether two
        windows or more lie there, and the place of each window."""
        places, which, counts = np.unique(self.places(row), return_inverse=True, return_counts=True)
        twice = counts > 1
        twice[which[self.twice[self.asked]]] = True
        if row == DEPTH:
            shard = (places >> np.uint64(32)) % np.uint64(self.shards)
            order = np.argsort(shard, kind="stable")
        else:
            shard, order = places >> np.uint64(CELL_BITS), np.arange(len(places))
        ends = np.searchsorted(shard[order], np.arange(self.shards + 1))
        return places, twice, which, order, ends

    def votes(self, block: int, rows: range) -> pa.Table:
        out = []
        for row in rows:
            places, twice, _, order, ends = self.by_shard(row)
            for shard in np.flatnonzero(np.diff(ends)):
                own = order[ends[shard] : ends[shard + 1]]
                cells = places[own]
                data = cells.tobytes() if row == DEPTH else pack_cells(cells & np.uint64((1 << CELL_BITS) - 1))
                out.append((int(shard), row, block, len(own), data, np.packbits(twice[own]).tobytes()))
        columns = list(zip(*out)) or [[]] * 6
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["shard", "row", "block", "n", "cells", "twice"])

    def keep_repeated(self, answers: pa.Table, rows: range) -> None:
        """Ask no more about windows that a row of counts has seen once."""
        told = {(a["row"], a["shard"]): a["repeated"] for a in answers.to_pylist()}
        left = np.ones(len(self.asked), bool)
        for row in rows:
            places, _, which, order, ends = self.by_shard(row)
            repeated = np.zeros(len(places), bool)
            for shard in np.flatnonzero(np.diff(ends)):
                own = order[ends[shard] : ends[shard + 1]]
                repeated[own] = np.unpackbits(np.frombuffer(told[row, int(shard)], np.uint8), count=len(own))
            left &= repeated[which]
        self.asked = self.asked[left]

    def covered(self) -> np.ndarray:
        """For each word, whether a window still asked about lies over it."""
        repeated = np.zeros(len(self.distinct), bool)
        repeated[self.asked] = True
        starts = self.starts[repeated[self.which]]
        step = np.zeros(int(self.offsets[-1]) + 1, np.int64)
        np.add.at(step, starts, 1)
        np.add.at(step, starts + self.window, -1)
        return np.cumsum(step)[:-1] > 0


def merge(key: tuple, votes: pa.Table) -> pa.Table:
    """Add up one shard's counts of all blocks and answer each block, cell by cell."""
    row = key[1].as_py()
    counts = votes["n"].to_pylist()
    cells = [
        np.frombuffer(c, np.uint64) if row == DEPTH else unpack_cells(c, n)
        for c, n in zip(votes["cells"].to_pylist(), counts)
    ]
    twice = [np.unpackbits(np.frombuffer(t, np.uint8), count=n) for t, n in zip(votes["twice"].to_pylist(), counts)]
    _, which = np.unique(np.concatenate(cells), return_inverse=True)
    repeated = np.bincount(which, weights=np.concatenate(twice) + 1) > 1
    answers = [np.packbits(repeated[w]).tobytes() for w in np.split(which, np.cumsum(counts)[:-1])]
    return pa.table(
        [votes["block"], pa.array([row] * len(counts), pa.int32()), votes["shard"], pa.array(answers, pa.binary())],
        ["block", "row", "shard", "repeated"],
    )


def remove_repeats(docs: DataFrame, text_col: str = "text", window: int = 35) -> DataFrame:
    """``(row, n_words, n_removed, kept_text)`` for each row of ``docs``.

    ``row`` is the input row as a struct, so no column name can clash. ``kept_text`` joins the
    words that stay with single spaces. A null text has no words and an empty ``kept_text``.
    Rows that repeat a whole document of ``window`` words or more all lose its words.
    """
    size = docs.agg(F.sum(F.octet_length(text_col)), F.count("*")).first()
    blocks = max(1, -(-(size[0] or 0) // BLOCK_BYTES))
    shards = max(1, -(-(size[0] or 0) // (6 * SHARD_WINDOWS)))
    text = F.coalesce(F.col(text_col), F.lit(""))
    first = docs.columns[0]
    dealt = docs.select(
        F.pmod(F.xxhash64(F.col(first).cast("string"), text), F.lit(blocks)).alias("block"), text.alias("text"), F.struct("*").alias("row")
    ).repartition(blocks, "block")
    sketch, exact = range(DEPTH), range(DEPTH, DEPTH + 1)

    def count(key: tuple, part: pa.Table) -> pa.Table:
        return Windows(part["text"], window, shards).votes(key[0].as_py(), sketch)

    def recount(key: tuple, part: pa.Table, answers: pa.Table) -> pa.Table:
        own = Windows(part["text"], window, shards)
        own.keep_repeated(answers, sketch)
        return own.votes(key[0].as_py(), exact)

    def clean(key: tuple, part: pa.Table, answers: pa.Table) -> pa.Table:
        own = Windows(part["text"], window, shards)
        own.keep_repeated(answers, sketch)
        own.keep_repeated(answers, exact)
        gone = own.covered()
        removed, kept = [], []
        for text, a, b in zip(part["text"].cast(pa.binary()).to_pylist(), own.offsets[:-1], own.offsets[1:]):
            words, out = text.split(), gone[a:b]
            removed.append(int(out.sum()))
            kept.append(b" ".join([w for w, g in zip(words, out.tolist()) if not g] if removed[-1] else words))
        return pa.table(
            [part["row"], pa.array(np.diff(own.offsets)), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["row", "n_words", "n_removed", "kept_text"],
        )

    by_block = dealt.groupBy("block")
    estimates = by_block.applyInArrow(count, VOTES).groupBy("shard", "row").applyInArrow(merge, ANSWERS)
    counts = (
        by_block.cogroup(estimates.groupBy("block")).applyInArrow(recount, VOTES).groupBy("shard", "row").applyInArrow(merge, ANSWERS)
    )
    out = f"row {dealt.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return by_block.cogroup(estimates.union(counts).groupBy("block")).applyInArrow(clean, out)


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words left after removing runs of 35 words that occur elsewhere too."""
    cleaned = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
