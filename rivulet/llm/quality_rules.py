"""Quality rules: how far a document's make-up lies from that of its language.

Two histograms describe a text: its characters by class, and its most common words. Each is
compared with the same histogram of all texts of the language by Jensen-Shannon distance (0 to
1). Junk such as symbol-laden, upper-case or tabular text lies far from every language. A text
too short for a histogram to mean anything is not judged by it.

The references are counted over all documents. They are small: a few numbers and ``COMMON`` words
for each language that has at least ``LEAST_WORDS`` words, however small its share of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import table, written
from rivulet.llm.words import SMALL_CHUNK_BYTES, chunks, hashed_words, runs

#: Character classes over UTF-8 bytes; what belongs to none of them (accents, other scripts) is
#: the last class.
CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\n\x0b\x0c\r",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
]
SYMBOLS = b"#*$%&|<>"
SPACES = CLASSES[3]
COMMON = 40
#: Words that a language needs for a reference, and a word's least share of them to be a common one.
LEAST_WORDS = 5000
LEAST_SHARE = 0.001

#: Limits of the base rules and of the two distances, and the words or characters below which a
#: distance is not judged.
MIN_WORDS = 50
MAX_CHAR_DISTANCE, MIN_CHARS = 0.25, 200
MAX_WORD_DISTANCE, MIN_COMMON_WORDS = 0.45, 80

SCORES = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,"
    " char_distance: double, word_distance: double, base_failed: boolean, kept: boolean>"
)


@dataclass
class References:
    """Histograms of each language, as shares of its characters and words.

    Word columns are the places in ``common`` (sorted hashes) and a last one for all other words.
    Most are empty for most languages, so only the filled ones are kept: ``words[i]`` belongs to
    ``cells[i]``, which is the language's number times the number of columns, plus the column.
    """

    languages: list[str]
    common: np.ndarray
    chars: np.ndarray
    cells: np.ndarray
    words: np.ndarray

    def char_shares(self, language: np.ndarray | int, column: np.ndarray) -> np.ndarray:
        return self.chars[language, column]

    def word_shares(self, language: np.ndarray | int, column: np.ndarray) -> np.ndarray:
        cell = language * (len(self.common) + 1) + column
        at = np.minimum(np.searchsorted(self.cells, cell), len(self.cells) - 1)
        return np.where(self.cells[at] == cell, self.words[at], 0.0)


def class_counts(text: bytes) -> list[int]:
    counts = [len(text) - len(text.translate(None, c)) for c in CLASSES]
    return [*counts, len(text) - sum(counts)]


def _words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Per chunk and language, the hashes of all its words and its texts."""
    for batch in batches:
        for part in chunks(batch, "text"):
            offsets, words = hashed_words(part["text"])
            owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            texts = part["text"].cast(pa.binary()).to_pylist()
            langs = np.array(part["lang"].to_pylist(), object)
            for lang in set(langs) - {None}:
                own = langs == lang
                yield lang, words[own[owner]], [t or b"" for t, o in zip(texts, own) if o]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and chunk: counts of the character classes, of all words, and of its likely words.

    A word is likely where it has at least half of LEAST_SHARE of the chunk's words.
    """
    for lang, words, texts in _words_by_language(batches):
        keys, counts = np.unique(words, return_counts=True)
        likely = counts >= LEAST_SHARE / 2 * len(words)
        keys, counts = keys[likely], counts[likely]
        chars = np.sum([class_counts(t) for t in texts], axis=0)
        yield pa.RecordBatch.from_arrays(
            [
                pa.repeat(pa.scalar(lang, pa.string()), len(keys) + len(chars) + 1),
                pa.array(np.repeat(["word", "char", "all"], [len(keys), len(chars), 1])),
                pa.array(np.concatenate([keys.view(np.int64), np.arange(len(chars)), [0]])),
                pa.array(np.concatenate([counts, chars, [len(words)]]).astype(np.int64)),
            ],
            ["lang", "kind", "key", "n"],
        )


def _count_words(wanted: dict[str, np.ndarray]):
    """Per task, how often each language has the words in ``wanted`` (sorted hashes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {lang: np.zeros(len(keys), np.int64) for lang, keys in wanted.items()}
        for lang, words, _ in _words_by_language(batches):
            if lang in wanted:
                keys = wanted[lang]
                places = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
                counts[lang] += np.bincount(places[keys[places] == words], minlength=len(keys))
        for lang, n in counts.items():
            columns = [pa.repeat(pa.scalar(lang, pa.string()), len(n)), pa.array(wanted[lang].view(np.int64)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "key", "n"])

    return run


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> References:
    """Histograms of every language in ``docs``; texts without a language are left out.

    Common words are found in two passes. A word with LEAST_SHARE of a language's words gathers at
    least half of that in the chunks where it is likely, so the first pass names all of them, and at most
    2 / LEAST_SHARE words a language. The second pass counts exactly those.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sums = texts.mapInArrow(_summaries, "lang string, kind string, key long, n long").groupBy("lang", "kind", "key")
    sums = written(sums.agg(F.sum("n").alias("n")), "language-sums")
    total = sums.where("kind = 'all'").select("lang", F.col("n").alias("total")).where(F.col("total") >= LEAST_WORDS)
    found = sums.join(F.broadcast(total), "lang")
    found = found.where((F.col("kind") != "word") | (F.col("n") >= LEAST_SHARE / 2 * F.col("total"))).toPandas()
    totals = dict(zip(found.lang, found.total))
    likely = found[found.kind == "word"].groupby("lang").key
    wanted = {lang: np.sort(keys.to_numpy(np.int64).view(np.uint64)) for lang, keys in likely}
    counted = texts.mapInArrow(_count_words(wanted), "lang string, key long, n long").groupBy("lang", "key")
    words = counted.agg(F.sum("n").alias("n")).toPandas()
    words = words.assign(kind="word", total=words.lang.map(totals))
    words = words[words.n >= LEAST_SHARE * words.total]
    rows = pd.concat([found[found.kind == "char"], words]) if len(words) else found[found.kind == "char"].copy()
    languages = sorted(rows.lang.unique())
    rows["place"] = np.searchsorted(languages, rows.lang) if languages else 0
    words, letters = rows[rows.kind == "word"], rows[rows.kind == "char"]
    often = words.sort_values(["n", "key"], ascending=False).groupby("lang").head(COMMON)
    common = np.unique(often.key.to_numpy(np.int64).view(np.uint64))
    chars = np.zeros((len(languages), len(CLASSES) + 1))
    chars[letters.place, letters.key] = letters.n
    words = words[words.key.isin(often.key)]
    column = np.searchsorted(common, words.key.to_numpy(np.int64).view(np.uint64))
    share = (words.n / words.total).to_numpy(float)
    size, every = len(common) + 1, np.arange(len(languages))
    cells = np.concatenate([words.place.to_numpy(np.int64) * size + column, every * size + size - 1])
    shares = np.concatenate([share, 1 - np.bincount(words.place.to_numpy(np.int64), share, len(languages))])
    order = np.argsort(cells)
    return References(languages, common, chars / np.maximum(chars.sum(axis=1, keepdims=True), 1), cells[order], shares[order])


def distance(owner: np.ndarray, p: np.ndarray, q: np.ndarray, n: int) -> np.ndarray:
    """Jensen-Shannon distance of each of ``n`` texts to a reference.

    Text ``owner[i]`` has the share ``p[i]`` in a column where the reference has ``q[i]``. Columns
    that a text lacks are left out; they add the rest of the reference.
    """
    m = (p + q) / 2
    terms = p * np.log2(p / m) + q * np.log2(np.where(q > 0, q, m) / m) - q
    return np.sqrt(np.clip((1 + np.bincount(owner, terms, n)) / 2, 0, 1))


def repeated_words(words: np.ndarray, n: int = 3) -> int:
    """Words that lie in a run of ``n`` words found twice or more."""
    found = runs(words, n)
    _, which, counts = np.unique(found, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    starts = np.flatnonzero(counts[which] > 1)
    for k in range(n):
        covered[starts + k] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(SPACES)]
    return len(lines) - len(set(lines))


def quality(text: Column | str, lang: Column | str, refs: References) -> Column:
    """A struct of counts, distances and the verdict ``kept`` for each text.

    ``base_failed``: under 50 words, or over half of the words lie in repeated three-word runs.
    Otherwise a text is kept unless a distance to its language is over the limit. A text whose
    language is null is held against the nearest one. Where the language has no reference, or none
    exists, only the base rules apply and the distances are 0. A null text counts as empty.
    """
    places = {lang: k for k, lang in enumerate(refs.languages)}

    def score(texts: pa.Array, langs: pa.Array) -> pa.Array:
        parts = []
        batch = pa.RecordBatch.from_arrays([texts, langs], ["text", "lang"])
        for part in chunks(batch, "text", SMALL_CHUNK_BYTES):
            offsets, words = hashed_words(part["text"])
            data = [t or b"" for t in part["text"].cast(pa.binary()).to_pylist()]
            n_words = np.diff(offsets)
            chars = np.array([class_counts(t) for t in data])
            spots = np.searchsorted(refs.common, words)
            spots[refs.common[np.minimum(spots, len(refs.common) - 1)] != words if len(refs.common) else slice(None)] = len(refs.common)
            size = len(refs.common) + 1
            owner = np.repeat(np.arange(len(data)), n_words)
            cells, common = np.unique(owner * size + spots, return_counts=True)
            langs_here = part["lang"].to_pylist()
            known = np.array([places.get(x, -1) for x in langs_here])
            unnamed = np.array([x is None for x in langs_here])
            far = []
            for (text_of, column), counts, shares in (
                (np.nonzero(chars), chars[np.nonzero(chars)], refs.char_shares),
                (np.divmod(cells, size), common, refs.word_shares),
            ):
                p = counts / np.bincount(text_of, counts, len(data))[text_of]
                each = np.zeros(len(data))
                own, open_ = known[text_of] >= 0, unnamed[text_of]
                if (known >= 0).any():
                    q = shares(known[text_of[own]], column[own])
                    each = np.where(known >= 0, distance(text_of[own], p[own], q, len(data)), each)
                if unnamed.any() and places:
                    near = [distance(text_of[open_], p[open_], shares(k, column[open_]), len(data)) for k in places.values()]
                    each = np.where(unnamed, np.min(near, axis=0), each)
                far.append(each)
            repeats = np.array([repeated_words(words[a:b]) for a, b in zip(offsets[:-1], offsets[1:])])
            failed = (n_words < MIN_WORDS) | (100 * repeats > 50 * n_words)
            odd = (far[0] > MAX_CHAR_DISTANCE) & (chars.sum(axis=1) >= MIN_CHARS)
            odd |= (far[1] > MAX_WORD_DISTANCE) & (n_words >= MIN_COMMON_WORDS)
            points = pc.utf8_length(pc.fill_null(part["text"], "")).to_numpy(zero_copy_only=False)
            columns = {
                "n_words": n_words,
                "word_chars": points - chars[:, 3],
                "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in data]),
                "n_dup_lines": np.array([repeated_lines(t) for t in data]),
                "n_repeat_words": repeats,
            }
            arrays = [pa.array(x.astype(np.int64)) for x in columns.values()] + [pa.array(x) for x in (*far, failed, ~failed & ~odd)]
            parts.append(pa.StructArray.from_arrays(arrays, [*columns, "char_distance", "word_distance", "base_failed", "kept"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

    score.__annotations__ = {"texts": pa.Array, "langs": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, SCORES)(text, F.col(lang).cast("string") if isinstance(lang, str) else lang)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the counts behind the quality rules and whether it is kept."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    return docs.select("doc_id", quality("text", "lang", language_references(docs)).alias("q")).select("doc_id", "q.*")
