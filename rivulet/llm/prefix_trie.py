"""The prefix trie of conversations: which openings they share, and what storing each once saves.

A node is a distinct sequence of first turns. Its key is a hash that grows turn by turn, so equal
openings meet under one key wherever they lie. Totals over subtrees are added up in bands of
``BAND`` depths: a node sends its own values to its ancestors within its band only, then the totals of
completed band roots go to the band above. The band roots form a trie of their own, ``BAND`` times
less deep, which is added up the same way. So no node is sent to more than ``BAND`` ancestors at
once, and a trie of depth d takes log(d) rounds.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import written

BAND = 16
KEY_BYTES = 16
ROOT = bytes(KEY_BYTES)
#: Ids of one node are joined to texts of about this length before they are hashed.
IDS_AT_ONCE = 50_000
LINKS = "conv long, depth long, key binary, parent binary, chars long, above array<array<binary>>"


def _grow_keys(band: int):
    """From turns in order to trie links: each turn's key, and its ancestors by level.

    ``above[0]`` has up to ``band`` keys of the turns before this one, the nearest first. A turn whose
    depth is a multiple of ``band`` also has ``above[1]``, up to ``band`` keys of ancestors at such depths, and
    so on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, depth, key, recent = None, 0, ROOT, []
        for batch in batches:
            links = []
            for own, turn, chars in zip(*(batch[c].to_pylist() for c in ("conv", "turn", "chars"))):
                if own != conv:
                    conv, depth, key, recent = own, 0, ROOT, [deque([ROOT], band)]
                parent, key, depth = key, hashlib.blake2b(key + turn, digest_size=KEY_BYTES).digest(), depth + 1
                levels, size = 1, band
                while depth % size == 0:
                    levels, size = levels + 1, size * band
                while len(recent) < levels:
                    recent.append(deque([ROOT], band))
                links.append((conv, depth, key, parent, chars, [list(r) for r in recent[:levels]]))
                for r in recent[:levels]:
                    r.appendleft(key)
            if links:
                keys = pa.list_(pa.list_(pa.binary()))
                types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), keys]
                names = ["conv", "depth", "key", "parent", "chars", "above"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*links), types)], names)

    return run


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted ids of one key as comma-joined texts, with the first id of each."""
    held: list[int] = []
    last = None

    def text() -> pa.RecordBatch:
        row = [[last], [held[0]], [",".join(map(str, held))]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, (pa.binary(), pa.int64(), pa.string()))], ["key", "first", "ids"])

    for batch in batches:
        for key, conv in zip(batch["key"].to_pylist(), batch["conv"].to_pylist()):
            if held and (key != last or len(held) == IDS_AT_ONCE):
                yield text()
                held = []
            last = key
            held.append(conv)
    if held:
        yield text()


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash a key over its texts in order; only the hash's state is kept."""
    last, state = None, None

    def digest() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    for batch in batches:
        for key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
            if key == last:
                state.update(b"," + ids.encode())
            else:
                if state:
                    yield digest()
                last, state = key, hashlib.sha256(ids.encode())
    if state:
        yield digest()


def hashed_ends(ends: DataFrame) -> DataFrame:
    """``(key, ends_sha256)`` of ``(key, conv)`` rows: the hash of a key's ids in ascending order.

    A key with very many ids is sorted by many tasks; one task then only hashes their joined texts.
    """
    ranged = ends.select("key", "conv").repartitionByRange("key", "conv").sortWithinPartitions("key", "conv")
    texts = ranged.mapInArrow(_join_ids, "key binary, first long, ids string")
    return texts.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_hash_ids, "key binary, ends_sha256 string")


def subtree_totals(nodes: DataFrame, values: list[str], band: int = BAND, level: int = 0) -> DataFrame:
    """``(key, *values)``: each value added up over the subtree of every node, its top included.

    ``nodes`` has ``key``, ``depth`` and ``above`` as :data:`LINKS` describes them. At ``level`` l it holds
    the nodes whose depth is a multiple of ``band`` to the power l.
    """
    place = F.col("depth") / F.lit(band**level)
    inside = (place % band).cast("int")
    above = F.get("above", F.lit(level))
    sums = [F.sum(v).alias(v) for v in values]

    def send(rows: DataFrame, to: Column) -> DataFrame:
        return rows.select(F.explode(to).alias("key"), *values)

    own = F.concat(F.array("key"), F.coalesce(F.slice(above, F.lit(1), inside), F.array()))
    within = send(nodes, own).groupBy("key").agg(*sums)
    roots = nodes.where((inside == 0) & (F.col("depth") > 0))
    if roots.isEmpty():
        return within
    within = written(within, "band-totals")
    coarse = nodes.where(inside == 0).select("key", "depth", "above").join(within, "key")
    done = written(subtree_totals(coarse, values, band, level + 1), "band-roots")
    passed = roots.select("key", above.alias("ancestors")).join(done, "key")
    return within.union(send(passed, F.col("ancestors"))).groupBy("key").agg(*sums)


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    band: int = BAND,
) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root without turns.

    ``conversations`` may name further conversations, which have no turns. A null role or text is
    empty, a null turn number comes first, and the content decides the order of turns with one number.
    Rows without a conversation id are left out. Without any conversation there is no node.

    ``conv_id`` is the node's smallest member, ``parent_conv_id`` its parent's (null for the root);
    ``n_convs`` counts the members, ``n_children`` the children and ``n_leaves`` the childless nodes below
    or at the node. ``saved_tokens`` adds up over its subtree what storing each last turn once saves, in
    characters. ``ends_sha256`` is the hash of the ids of members that end here.

    One conversation's turns are read in order by one task, which keeps only the latest keys.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"),
        F.col(turn_col).alias("turn_number"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("turn"),
        F.length(text).cast("long").alias("chars"),
    )
    ordered = rows.repartition("conv").sortWithinPartitions("conv", "turn_number", "turn")
    links = ordered.select("conv", "turn", "chars").mapInArrow(_grow_keys(band), LINKS)
    members = rows.select("conv")
    if conversations is not None:
        members = members.union(conversations.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long")))
    root = members.distinct().select(
        "conv", F.lit(0).cast("long"), F.lit(ROOT), F.lit(None).cast("binary"), F.lit(0).cast("long"), F.array().cast("array<array<binary>>")
    )
    links = written(links.union(root), "trie-links")
    ends = links.groupBy("conv").agg(F.max(F.struct("depth", "key"))["key"].alias("key"))
    nodes = links.groupBy("key").agg(
        F.min("conv").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.first("depth").alias("depth"),
        F.first("parent").alias("parent"),
        F.first("chars").alias("chars"),
        F.first("above").alias("above"),
    )
    nodes = written(nodes, "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "key", "left").fillna(0, ["n_children"]), "trie-nodes")
    valued = nodes.select(
        "key", "depth", "above",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    totals = subtree_totals(valued, ["n_leaves", "saved_tokens"], band)
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, "parent", "left")
        .join(totals, "key")
        .join(hashed_ends(ends), "key", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
