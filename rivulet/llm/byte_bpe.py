"""Byte-level BPE as a finite-state transducer that is built while it runs.

The merges of a vocabulary decide, for every prefix of a piece of text, which token comes last in
its encoding: the only token that is a suffix of the prefix and may follow the last token of what
stands before it. The transducer reads bytes and writes that last token after each of them. Read
from the end of the piece, the written tokens give its encoding: the last one, then the one
written where that begins, and so on.

A state is the longest run of bytes read last that begins a token. It knows the longest token that
ends there; shorter ones are tried if that one may not follow. Transitions that leave the
vocabulary's tree are made when first needed.

New pieces are encoded many at a time: all of them read their next byte together, so that a step
costs a few operations on arrays.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import table
from rivulet.llm.worker import kept

#: The split pattern that goes with the rank files; each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces, and judged pairs of tokens, that a worker keeps before it starts anew.
KEPT_PIECES = 150_000
KEPT_PAIRS = 150_000
#: Transitions out of the vocabulary's tree that are stored; others are made anew each time.
KEPT_MOVES = 200_000
#: Longer pieces, which few others would keep company to their end, are encoded one by one.
SHORT_PIECE = 64
#: Characters of text whose new pieces are encoded together.
JOINED_CHARACTERS = 500_000
DECODE_TOKENS = 4096
#: Decoded texts held as Python strings at a time; the others of a batch are held as Arrow data.
DECODE_ROWS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, Path(path).read_bytes().splitlines())}


class Recalled:
    """A function of whole numbers, called with arrays. Each result is kept in a table of fixed size, until that of
    another number takes its place."""

    def __init__(self, of: Callable[[int], int], bits: int):
        self.of, self.bits = of, bits
        self.numbers = np.full(1 << bits, np.iinfo(np.int64).min)
        self.results = np.zeros(1 << bits, np.int32)

    def places(self, numbers: np.ndarray) -> np.ndarray:
        return (numbers.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        places = self.places(numbers)
        out = self.results[places]
        missing = np.flatnonzero(self.numbers[places] != numbers)
        if len(missing):
            new, which = np.unique(numbers[missing], return_inverse=True)
            results = np.fromiter(map(self.of, new.tolist()), np.int32, len(new))
            out[missing] = results[which]
            _, first = np.unique(self.places(new), return_index=True)
            places = self.places(new[first])
            self.numbers[places], self.results[places] = new[first], results[first]
        return out


class Transducer:
    """States are nodes of the vocabulary's tree. ``child`` leads from ``256 * node + byte`` down the tree,
    ``moves`` from there to a state elsewhere in it. ``longest[node]`` is the longest token that ends the bytes of
    a node, ``shorter[token]`` the next one that ends those of a token.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {i: t for t, i in ranks.items()}
        self.size = {i: len(t) for t, i in ranks.items()}
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.longest: list[int] = []

    def grow(self) -> None:
        """Build the vocabulary's tree, level by level, as a node needs the one for its bytes without the first.

        Only encoding needs it.
        """
        self.child: dict[int, int] = {}
        self.moves: dict[int, int] = {}
        self.follows: dict[int, bool] = {}
        self.back, self.longest, self.shorter = [0], [-1], {}
        level = [(text, token, 0) for text, token in self.ranks.items()]
        depth = 0
        while level:
            below = []
            for text, token, node in level:
                place = node << 8 | text[depth]
                after = self.child.get(place)
                if after is None:
                    back = self.found(self.back[node], text[depth]) if node else 0
                    after = self.child[place] = len(self.back)
                    self.back.append(back)
                    self.longest.append(self.longest[back])
                if len(text) == depth + 1:
                    self.shorter[token] = self.longest[self.back[after]]
                    self.longest[after] = token
                else:
                    below.append((text, token, after))
            level, depth = below, depth + 1
        self.next_nodes = Recalled(lambda place: self.found(place >> 8, place & 255), bits=18)
        self.fitting = Recalled(lambda pair: self.may_follow(pair >> 32, pair & 0xFFFFFFFF), bits=20)
        self.longest_at = np.array(self.longest, np.int32)
        self.sizes, self.shorter_than = np.zeros((2, max(self.token) + 1), np.int32)
        self.sizes[list(self.size)] = list(self.size.values())
        self.shorter_than[list(self.shorter)] = list(self.shorter.values())

    def found(self, node: int, byte: int) -> int:
        """The node of the longest end of ``node``'s bytes and ``byte`` that is in the tree."""
        while (after := self.child.get(node << 8 | byte)) is None and node:
            node = self.back[node]
        return after or 0

    def merge(self, data: bytes, below: int) -> list[int]:
        """Encode a short byte string by its merges of rank under ``below``, lowest rank first."""
        get = self.ranks.get
        parts = [data[k : k + 1] for k in range(len(data))]
        ranks = [get(a + b, below) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < below:
            k = ranks.index(least)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del ranks[k]
            if k < len(ranks):
                ranks[k] = get(parts[k] + parts[k + 1], below)
            if k:
                ranks[k - 1] = get(parts[k - 1] + parts[k], below)
        return [self.ranks[p] for p in parts]

    def parts_of(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merge into ``token``; itself twice for a single byte, None if none do."""
        if token not in self.parts:
            found = self.merge(self.token[token], token)
            self.parts[token] = (token, token) if len(found) == 1 else tuple(found) if len(found) == 2 else None
        return self.parts[token]

    def may_follow(self, a: int, b: int) -> bool:
        """Whether merging leaves token ``b`` after token ``a`` (-1: at the start) as it is.

        Both are taken apart again, the later merge first. They stay apart if at no time the two parts
        that touch would have merged before one of them merged with its other neighbour. Of equal
        merges, the left one comes first.
        """
        if self.parts_of(b) is None:
            return False
        if a < 0:
            return True
        text, get, none = self.token, self.ranks.get, len(self.ranks)
        until_a = until_b = none
        while True:
            rank = get(text[a] + text[b], none)
            if rank < until_a and rank <= until_b and rank < none:
                return False
            one, two = len(text[a]) == 1, len(text[b]) == 1
            if one and two:
                return True
            if two or not one and a > b:
                until_a, a = a, self.parts_of(a)[1]
            else:
                until_b, b = b, self.parts_of(b)[0]

    def last_tokens(self, piece: bytes) -> array:
        """The last token of the encoding of the first 0, 1, 2 and more bytes (-1: none)."""
        child, moves, follows = self.child.get, self.moves, self.follows
        longest, size = self.longest, self.size
        out, node = array("i", [-1]), 0
        for end, byte in enumerate(piece, 1):
            place = node << 8 | byte
            after = child(place) or moves.get(place)
            if after is None:
                after = self.found(node, byte)
                if len(moves) < KEPT_MOVES:
                    moves[place] = after
            node = after
            token = longest[node]
            while True:
                last = out[end - size[token]]
                pair = last << 32 | token
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self.may_follow(last, token)
                if fits:
                    break
                token = self.shorter[token]
            out.append(token)
        return out

    def encode(self, piece: bytes) -> array:
        """The tokens of one piece; a piece that is itself a token stays whole."""
        if piece in self.ranks:
            return array("i", [self.ranks[piece]])
        if not self.longest:
            self.grow()
        if len(self.follows) > KEPT_PAIRS:
            self.follows.clear()
        last, out, end = self.last_tokens(piece), array("i"), len(piece)
        while end:
            out.append(last[end])
            end -= self.size[out[-1]]
        out.reverse()
        return out

    def encode_all(self, pieces: list[bytes]) -> list[bytes]:
        """The tokens of each piece as 32-bit numbers."""
        out = {p: self.encode(p).tobytes() for p in pieces if len(p) > SHORT_PIECE or p in self.ranks}
        short = [p for p in pieces if p not in out]
        if short:
            out.update(zip(short, self.encode_together(short)))
        return [out[p] for p in pieces]

    def encode_together(self, pieces: list[bytes]) -> Iterator[bytes]:
        """As ``encode``, for pieces that are no tokens. Each has a place before its first byte, for the -1 there."""
        if not self.longest:
            self.grow()
        order = sorted(range(len(pieces)), key=lambda k: -len(pieces[k]))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths + 1) - 1
        data = np.frombuffer(b"\0" + b"\0".join(pieces), np.uint8)
        last = np.full(len(data), -1, np.int32)
        at, lengths = (ends - lengths)[order], lengths[order]
        nodes = np.zeros(len(pieces), np.int64)
        for read in range(1, lengths[0] + 1):
            going = np.searchsorted(-lengths, -read, side="right")
            at = at[:going] + 1
            nodes = self.next_nodes(nodes[:going] << 8 | data[at]).astype(np.int64)
            tokens = self.longest_at[nodes]
            unsettled = np.arange(going)
            while len(unsettled):
                tried = tokens[unsettled]
                before = last[at[unsettled] - self.sizes[tried]].astype(np.int64)
                unsettled = unsettled[self.fitting(before << 32 | tried) == 0]
                tokens[unsettled] = self.shorter_than[tokens[unsettled]]
            last[at] = tokens
        chosen, at = np.zeros(len(data), bool), ends
        while len(at):
            chosen[at] = True
            at = at - self.sizes[last[at]]
            at = at[last[at] >= 0]
        ids = last[chosen].tobytes()
        cuts = (np.cumsum(chosen)[ends] * last.itemsize).tolist()
        return (ids[a:b] for a, b in zip([0, *cuts], cuts))


class Encoder:
    """Texts to token ids and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.transducer = Transducer(ranks)
        self.split = regex.compile(pattern).findall
        self.pieces: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The token ids of each text as 32-bit numbers."""
        known = self.pieces
        parts = [self.split(t) for t in texts]
        new = [p for p in set().union(*parts) if p not in known]
        known.update(zip(new, self.transducer.encode_all([p.encode() for p in new])))
        for p in parts:
            yield b"".join(map(known.__getitem__, p))
        if len(known) > KEPT_PIECES:
            known.clear()

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(b"".join(self.ids([text])), np.int32).tolist()

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text as it becomes whole: a character whose bytes lie in several tokens comes with the
        last of them. Bytes that are no UTF-8 become U+FFFD."""
        token = self.transducer.token
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        held: list[bytes] = []
        for i in ids:
            held.append(token[i])
            if len(held) == DECODE_TOKENS:
                yield machine.decode(b"".join(held))
                held.clear()
        yield machine.decode(b"".join(held), final=True)


def joined(texts: pa.Array) -> Iterator[list[str]]:
    """The texts, in groups of about ``JOINED_CHARACTERS`` (one text at least)."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= JOINED_CHARACTERS:
            yield group
            group, size = [], 0
    yield group


def tokens(text: Column | str, ranks: dict[bytes, int], pattern: str = PATTERN) -> Column:
    """The token ids of each text; none for a null or empty text."""

    key = ("byte_bpe", hash(frozenset(ranks.items())), pattern)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept(key, lambda: Encoder(ranks, pattern))
        for texts in batches:
            ids, ends = array("i"), array("i", [0])
            for part in joined(texts):
                for found in encoder.ids(part):
                    ids.frombytes(found)
                    ends.append(len(ids))
            numbers = (pa.Array.from_buffers(pa.int32(), len(x), [None, pa.py_buffer(x)]) for x in (ends, ids))
            yield pa.ListArray.from_arrays(*numbers)

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "array<int>")(text)


def text_of(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """The text of token ids; null for null."""

    key = ("byte_bpe", hash(frozenset(ranks.items())), PATTERN)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept(key, lambda: Encoder(ranks))
        whole = lambda r: None if r.values is None else "".join(encoder.decode(r.values.to_numpy().tolist()))
        for rows in batches:
            parts = (rows[k : k + DECODE_ROWS] for k in range(0, len(rows), DECODE_ROWS))
            texts = [pa.array(map(whole, part), pa.string()) for part in parts]
            yield pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "string")(ids)


def round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = table(spark, folder, "documents").select("doc_id", tokens("text", ranks).alias("ids"))
    decoded = text_of("ids", ranks)
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decoded, 256).alias("decoded_sha256"),
    )
