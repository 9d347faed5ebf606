"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A document's set holds its distinct runs of ``shingle`` words (A-Z folded to lower case); a
document with fewer words has its whole word sequence as its only run. Two documents are linked
if the Jaccard similarity of their sets reaches the threshold.

1. One pass hashes each set into ``SLOTS`` coordinates. In each round every element is placed
   into one hashed bin and the bins keep the smallest value; later rounds only fill bins that
   are still empty, and the last rounds aim at one bin each, so every coordinate gets a value.
2. Documents with equal sets become one node. Nodes that agree on one of ``BANDS`` groups of
   coordinates share a bucket; a pair at similarity 0.85 misses all of them with probability
   2e-8, at 0.8 with 3e-6.
3. Nodes that buckets connect form a cluster. Each cluster is compared in memory, in parts of
   bounded size: every node meets only those that are not yet in its component. Members that
   have no link meet all others. Sketches rule out unlike pairs; full texts decide the rest.
   Only the components leave a task, never pairs. A cluster of several parts compares every two
   parts, so its nodes are sent once for each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.tables import table, written
from rivulet.llm.words import SMALL_CHUNK_BYTES, chunks, hashed_words, mix, runs

BANDS, ROWS = 24, 4
SLOTS = BANDS * ROWS
#: A pair at the threshold agrees on fewer sketch coordinates than this allows once in 10^9.
SKETCH_MARGIN = 0.25
#: Shingles of the nodes that are compared as one part of a cluster.
PART_SHINGLES = 2_000_000

SETS = "id long, text_key binary, n_shingles long, set_key binary, bands array<long>, sketch array<tinyint>"


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words; the whole text if it is shorter."""
    return np.unique(runs(words, min(n, len(words)))) if len(words) else np.empty(0, np.uint64)


def fill_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SLOTS`` values for each (non-empty) set."""
    out = np.full((len(sets), SLOTS), 2**64 - 1, np.uint64)
    items = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for i in range(2 * SLOTS):
        h = mix(items, i + 1)
        place = (h >> np.uint64(40)) % np.uint64(SLOTS) if i < SLOTS else np.uint64(i - SLOTS)
        value = (h & np.uint64(2**40 - 1)) | np.uint64(i << 40)
        np.minimum.at(out.ravel(), owner * SLOTS + place.astype(np.int64), value)
        open_sets = (out == 2**64 - 1).any(axis=1)
        if not open_sets.any():
            break
        left = open_sets[owner]
        items, owner = items[left], owner[left]
    return out


def _sketch(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text", SMALL_CHUNK_BYTES):
                offsets, words = hashed_words(part["text"], lower=True)
                sets = [shingle_set(words[a:b], n) for a, b in zip(offsets[:-1], offsets[1:])]
                full = np.array([len(s) > 0 for s in sets])
                bands: np.ndarray = np.zeros((len(sets), BANDS), np.uint64)
                low: np.ndarray = np.zeros((len(sets), SLOTS), np.int8)
                if full.any():
                    slots = fill_sketches([s for s in sets if len(s)])
                    for r in range(ROWS):
                        bands[full] = mix(bands[full] + slots[:, r::ROWS], r)
                    bands[full] = mix(bands[full] + np.arange(BANDS, dtype=np.uint64), ROWS)
                    low[full] = (slots & np.uint64(255)).astype(np.uint8).view(np.int8)
                keys = [mix(s, 1).sum().tobytes() + mix(s, 2).sum().tobytes() if len(s) else None for s in sets]
                ends = np.arange(len(sets) + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"],
                        part["text_key"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.ListArray.from_arrays(ends * BANDS, bands.ravel().view(np.int64)),
                        pa.ListArray.from_arrays(ends * SLOTS, low.ravel()),
                    ],
                    ["id", "text_key", "n_shingles", "set_key", "bands", "sketch"],
                )

    return run


class Cluster:
    """Full shingle sets of some nodes, joined into components as links are found."""

    def __init__(self, nodes: pa.Table, shingle: int):
        offsets, words = hashed_words(nodes["text"].combine_chunks(), lower=True)
        sets = [shingle_set(words[a:b], shingle) for a, b in zip(offsets[:-1], offsets[1:])]
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        distinct, self.items = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(distinct), bool)
        self.sketches = nodes["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, SLOTS)
        self.parts = nodes["part"].to_numpy()
        self.component = np.arange(len(sets))

    def common(self, x: int, others: np.ndarray) -> np.ndarray:
        """Size of the intersection of the set of ``x`` with each other set."""
        own = self.items[self.starts[x] : self.starts[x] + self.sizes[x]]
        self.marked[own] = True
        sizes = self.sizes[others]
        first = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.starts[others] - first, sizes)
        found = np.add.reduceat(self.marked[self.items[places]], first, dtype=np.int64)
        self.marked[own] = False
        return found

    def join_links(self, threshold: Fraction, across: bool) -> None:
        """Compare each pair of nodes once, unless links found before already connect them.

        ``across`` leaves out pairs within one part.
        """
        up, down = threshold.numerator, threshold.denominator
        for x in range(len(self.sizes) - 1):
            left = self.component[x + 1 :] != self.component[x]
            if across:
                left &= self.parts[x + 1 :] != self.parts[x]
            others = x + 1 + np.flatnonzero(left)
            sizes = self.sizes[others]
            others = others[np.minimum(sizes, self.sizes[x]) * down >= np.maximum(sizes, self.sizes[x]) * up]
            agree = (self.sketches[others] == self.sketches[x]).sum(axis=1)
            others = others[agree >= SLOTS * (float(threshold) - SKETCH_MARGIN)]
            if len(others):
                common = self.common(x, others)
                linked = others[common * down >= (self.sizes[others] + self.sizes[x] - common) * up]
                self.component[np.isin(self.component, self.component[linked])] = self.component[x]


def _compare(shingle: int, threshold: Fraction):
    def run(key: tuple, nodes: pa.Table) -> pa.Table:
        cluster = Cluster(nodes, shingle)
        cluster.join_links(threshold, across=key[1] != key[2])
        ids = nodes["id"].to_numpy()
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, cluster.component, ids)
        root = smallest[cluster.component]
        return pa.table({"a": root[root != ids], "b": ids[root != ids]})

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, threshold: str = "0.8"
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    ``component_id`` is the smallest id that links lead to, itself included; ``kept`` is true
    for the row that has that id. Documents without words (null, empty or blank text) are linked
    with nothing. Rows that repeat an id count as one document. A row without an id has a null
    component and is kept. The input's other columns are not read.
    """
    share = Fraction(threshold)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = rows.withColumn("text_key", F.unhex(F.md5("text")))
    sets = written(texts.mapInArrow(_sketch(shingle), SETS), "sets")
    nodes = written(
        sets.where("set_key is not null and id is not null")
        .groupBy("set_key")
        .agg(F.min(F.struct("id", "text_key", "n_shingles", "bands", "sketch")).alias("n"))
        .select("set_key", F.col("n.id").alias("node"), "n.text_key", "n.n_shingles", "n.bands", "n.sketch"),
        "nodes",
    )
    roots = _linked(nodes, texts, shingle, share)
    named = nodes.join(roots, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    own = F.coalesce("component_id", "id")
    return sets.join(named, "set_key", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), own).alias("component_id"),
        F.coalesce(F.col("id") == own, F.lit(True)).alias("kept"),
    )


def _thinned(near: DataFrame) -> DataFrame:
    """Far fewer edges ``(first, node)`` that connect the same nodes.

    Each node keeps the edge to its smallest neighbour, which takes over the others. Members of a large
    group have the same few neighbours, so most of those edges are equal.
    """
    least = near.groupBy("node").agg(F.min("first").alias("least"))
    moved = near.join(least, "node").where("first != least").select(F.col("least").alias("first"), F.col("first").alias("node"))
    return least.select(F.col("least").alias("first"), "node").union(moved).distinct()


def _linked(nodes: DataFrame, texts: DataFrame, shingle: int, share: Fraction) -> DataFrame:
    """``(node, component)`` of the nodes that have a link."""
    spread = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    near = spread.join(shared.where("first != last"), "bucket").where("node != first").select("first", "node")
    clusters = connected_components(_thinned(near.distinct())).withColumnRenamed("component", "cluster")

    members = written(nodes.join(clusters, "node"), "members")
    parts = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts"))
    dealt = members.join(parts, "cluster").select(
        F.col("node").alias("id"), "text_key", "sketch", "cluster", "parts",
        F.pmod(F.xxhash64("node"), "parts").alias("part"),
    )
    # A row given twice has one id and text; it is compared once.
    found = texts.join(dealt, ["id", "text_key"]).dropDuplicates(["id", "text_key"])
    met = found.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    links = met.groupBy("cluster", F.least("part", "other"), F.greatest("part", "other")).applyInArrow(
        _compare(shingle, share), "a long, b long"
    )
    return connected_components(written(links, "links"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs are at least 85 % alike."""
    return near_duplicates(table(spark, folder, "documents"), shingle=3, threshold="0.85")
