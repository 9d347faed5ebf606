"""Ranked lexical search of a whole corpus for a stated set of items, as matrix products.

Documents are reduced to the terms that some item has. A tile of documents becomes a dense matrix of
impacts (what each term adds to a document's score before its weight), the items a matrix of term
weights; one product in double precision gives the scores of all items in all documents of the tile.
All factors are whole numbers, and the columns come in tiles whose sums stay below 2^53, so that the
products are exact. Each task keeps the best documents of every item, and the tasks' lists are
merged.

The score of a document adds up, over the item's terms with repeats, the term's weight
``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` times its impact ``10^9 * tf div (1000 * tf + 8 * m)``,
where ``m = 25 + (75 * n * N) div L``: N documents with terms, L terms in all, df documents with
the term, n terms in the document and tf of them this one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import table, written
from rivulet.llm.words import chunks

#: Byte by byte: A-Z become lower case, and all other ASCII characters but digits and a-z end a term.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
BEST = 10
#: Documents in a tile, columns in a tile, and items whose text is held at once.
TILE_DOCS, TILE_COLUMNS, ITEMS_AT_ONCE = 1024, 2048, 2000
#: A column tile's sums stay below 2^53: TILE_COLUMNS * 2^LOW_BITS * 10^6, the bound of an impact.
LOW_BITS = 22


def terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """``(owner, terms)``: term ``i`` belongs to text ``owner[i]``. A null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = pa.concat_arrays([texts])  # without an offset into a longer array
    _, ends, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(TERM_BYTES))
    clean = pa.Array.from_buffers(pa.large_string(), len(texts), [None, ends, plain])
    lists = pc.ascii_split_whitespace(clean)
    words = lists.flatten()
    owner = np.repeat(np.arange(len(texts)), np.diff(np.asarray(lists.offsets)))
    filled = pc.not_equal(words, "")
    return owner[filled.to_numpy(zero_copy_only=False)], words.filter(filled).dictionary_encode()


@dataclass
class Items:
    """A block of items: ``item[i]`` has the term ``term[i]`` ``counts[i]`` times, ordered by term."""

    ids: list
    vocabulary: list[str]
    item: np.ndarray
    term: np.ndarray
    counts: np.ndarray


def item_block(rows: list[tuple]) -> Items:
    """Items from ``(id, text)`` rows. Equal rows count once; other texts of an id are one item."""
    rows = sorted(set(rows), key=lambda r: (r[0] is None, r[0], r[1] or ""))
    ids = list(dict.fromkeys(r[0] for r in rows))
    place = {i: k for k, i in enumerate(ids)}
    owner, words = terms(pa.array([r[1] for r in rows], pa.string()))
    vocabulary = words.dictionary.to_pylist()
    item = np.array([place[r[0]] for r in rows], np.int64)[owner]
    cells, counts = np.unique(np.asarray(words.indices) * len(ids) + item, return_counts=True)
    term, item = np.divmod(cells, max(len(ids), 1))
    return Items(ids, vocabulary, item, term, counts)


def _count_terms(vocabulary: list[str]):
    """Per document, its number of terms and the places and counts of those in ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(vocabulary, pa.large_string())
        for batch in batches:
            for part in chunks(batch, "text"):
                owner, words = terms(part["text"])
                places = pc.fill_null(pc.index_in(words.dictionary, wanted), -1).to_numpy()[np.asarray(words.indices)]
                known = places >= 0
                cells, counts = np.unique(owner[known] * len(wanted) + places[known], return_counts=True)
                text, term = np.divmod(cells, max(len(wanted), 1))
                ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (term.astype(np.int32), counts.astype(np.int64))]
                n = pa.array(np.bincount(owner, minlength=part.num_rows))
                yield pa.RecordBatch.from_arrays([part["id"], n, *lists], ["id", "n", "terms", "counts"])

    return run


def best_of(scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest positive scores; equal ones by ascending id, those without last."""
    found = np.flatnonzero(scores > 0)
    if len(found) > k:
        least = np.partition(scores[found], len(found) - k)[len(found) - k]
        found = found[scores[found] >= least]
    return found[np.lexsort((ids[found], unnamed[found], -scores[found]))][:k]


def product(items: Items, values: np.ndarray, term: np.ndarray, owner: np.ndarray, impact: np.ndarray, n: int) -> np.ndarray:
    """Scores of all items (rows) in ``n`` documents (columns).

    ``values`` are the items' weights, ordered by term like their other fields. Document
    ``owner[i]`` has the impact ``impact[i]`` for ``term[i]``. Of a weight over 22 bits, the higher bits
    are multiplied by themselves.
    """
    scores = np.zeros((len(items.ids), n), np.int64)
    for start in range(0, len(items.vocabulary), TILE_COLUMNS):
        size = min(TILE_COLUMNS, len(items.vocabulary) - start)
        own = (term >= start) & (term < start + size)
        impacts = np.zeros((size, n))
        impacts[term[own] - start, owner[own]] = impact[own]
        a, b = np.searchsorted(items.term, [start, start + size])
        for shift, part in ((0, values[a:b] & (1 << LOW_BITS) - 1), (LOW_BITS, values[a:b] >> LOW_BITS)):
            if part.any():
                weights = np.zeros((len(items.ids), size))
                weights[items.item[a:b], items.term[a:b] - start] = part
                scores += (weights @ impacts).astype(np.int64) << shift
    return scores


def _search(items: Items, values: np.ndarray, documents: int, all_terms: int, k: int):
    n_items = len(items.ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty((3, 0), np.int64)] * n_items
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                part = batch.slice(start, TILE_DOCS)
                m = np.array([25 + 75 * n * documents // max(all_terms, 1) for n in part["n"].to_pylist()], np.int64)
                owner = np.repeat(np.arange(part.num_rows), pc.list_value_length(part["terms"]).to_numpy())
                term = part["terms"].flatten().to_numpy()
                tf = part["counts"].flatten().to_numpy()
                impact = 1_000_000_000 * tf // (1000 * tf + 8 * m[owner])
                scores = product(items, values, term, owner, impact, part.num_rows)
                ids = pc.fill_null(part["id"], 0).to_numpy()
                unnamed = pc.is_null(part["id"]).to_numpy(zero_copy_only=False).astype(np.int64)
                for item in range(n_items):
                    top = best_of(scores[item], ids, unnamed, k)
                    if len(top):
                        both = np.hstack([best[item], [scores[item, top], ids[top], unnamed[top]]])
                        best[item] = both[:, best_of(*both, k)]
        found = np.hstack(best) if best else np.empty((3, 0), np.int64)
        item = np.repeat(np.arange(n_items), [b.shape[1] for b in best])
        ids = pa.array(found[1], mask=found[2] > 0)
        yield pa.RecordBatch.from_arrays([pa.array(item), ids, pa.array(found[0])], ["item", "id", "score"])

    return run


def search(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    k: int = BEST,
) -> DataFrame:
    """``(item_col, rank, id_col, score)``: the ``k`` best documents of each item.

    Only scores above 0 count; equal ones are ranked by ascending id. Items go through the
    corpus in blocks of bounded number. Rows that share an item's id are one item with the terms of
    all their different texts. Null texts and items without known terms find nothing. Documents
    without an id are found too and stand last among equal scores.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    blocks = max(1, -(-asked.select("item").distinct().count() // ITEMS_AT_ONCE))
    out = spark.createDataFrame([], f"`{item_col}` long, rank int, `{id_col}` long, score long")
    for block in range(blocks):
        own = F.pmod(F.xxhash64("item"), F.lit(blocks)) == block
        some = item_block([tuple(r) for r in asked.where(own).distinct().collect()])
        counted = rows.mapInArrow(_count_terms(some.vocabulary), "id long, n long, terms array<int>, counts array<long>")
        counted = written(counted, "item-terms")
        sums = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
        df = np.zeros(len(some.vocabulary), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * sums.documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
        run = _search(some, some.counts * weights[some.term], sums.documents, sums.terms or 0, k)
        best = counted.mapInArrow(run, "item long, id long, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(some.ids)), f"item long, `{item_col}` long")
        named = ranked.join(F.broadcast(names), "item")
        out = out.union(named.select(item_col, "rank", F.col("id").alias(id_col), "score"))
    return out


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
