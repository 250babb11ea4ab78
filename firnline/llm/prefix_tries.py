"""Tries of conversation prefixes: which conversations begin alike, and what training on each shared turn once would save.

A node is a distinct sequence of first turns; the root is the empty one.
Conversations are reduced to the hashes of their turns, equal ones are merged,
and the rest is sorted and cut into shards of neighbouring paths. Each shard is
packed as a double-array trie: turns have dense numbers, and the child of state
``s`` by turn ``t`` is state ``base[s] + t`` if ``check`` of it is ``s``. Nodes
near the root lie in several shards; their figures add up, and what two
neighbouring shards share is taken off once, so that no shard has to be large.

Turns are told apart by a 64-bit hash of role and text, nodes by one of their
whole path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from firnline.llm.text_arrays import mix
from firnline.storage import checkpoint_dir

SHARD_TURNS = 1 << 19           # most turns in a shard, unless one conversation has more
MEMBER_BITS = 16                # members are joined to text in ranges of so many bits of their id
_ROOT = 0
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved")


def turn_paths(conversations: DataFrame, key: str, turns: str) -> DataFrame:
    """Return each conversation's ``member`` id, the hashes of its turns (``path``) and the bytes of their texts."""
    hashed = F.transform(F.coalesce(turns, F.array()), lambda t: F.xxhash64(
        F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))))
    sizes = F.transform(F.coalesce(turns, F.array()),
                        lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)).cast("bigint"))
    return conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("member"), hashed.alias("path"), sizes.alias("sizes"))


def node_keys(turns: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the key of every prefix that ends at a turn; ``starts`` is each path's first turn, then the end."""
    keys = np.zeros(len(turns), np.uint64)
    lengths = np.diff(starts)
    alive = np.flatnonzero(lengths > 0)
    before, depth = np.full(len(lengths), _ROOT, np.uint64), 0
    while len(alive):
        at = starts[alive] + depth
        before[alive] = mix(before[alive] * np.uint64(0x9E3779B97F4A7C15) + turns[at] + np.uint64(depth + 1))
        keys[at] = before[alive]
        depth += 1
        alive = alive[lengths[alive] > depth]
    return keys


def pack(turns: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack sorted distinct paths of dense turn numbers as a double array.

    Return ``base``, ``check`` and the state of every turn of every path. The
    root is state 0; free slots have a ``check`` of -1.
    """
    lengths = np.diff(starts)
    n_turns = int(turns.max(initial=-1)) + 1
    base, check = np.zeros(len(turns) + n_turns + 1, np.int64), np.full(len(turns) + n_turns + 1, -1, np.int64)
    check[0] = 0
    states = np.zeros(len(turns), np.int64)
    here, alive, depth, free = np.zeros(len(lengths), np.int64), np.flatnonzero(lengths > 0), 0, 1
    while len(alive):
        at = starts[alive] + depth
        parent, turn = here[alive], turns[at]
        # Paths are sorted, so the children of a node follow each other.
        new = np.concatenate([[True], (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1])])
        parents, labels = parent[new], turn[new]
        first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        for begin, end in zip(first.tolist(), [*first[1:].tolist(), len(parents)]):
            children = labels[begin:end]
            low = int(children.min())
            slot = max(free, 1)
            while True:  # the first place where all children fit
                need = slot + int(children.max()) - low + 1
                if need > len(check):
                    grown = max(need, 2 * len(check)) - len(check)
                    base, check = np.pad(base, (0, grown)), np.pad(check, (0, grown), constant_values=-1)
                if (check[slot - low + children] < 0).all():
                    break
                slot += 1
            base[parents[begin]] = slot - low
            check[slot - low + children] = parents[begin]
            while free < len(check) and check[free] >= 0:
                free += 1
        here[alive] = base[parent] + turn
        states[at] = here[alive]
        depth += 1
        alive = alive[lengths[alive] > depth]
    used = int(np.flatnonzero(check >= 0).max()) + 1
    return base[:used], check[:used], states


def find(base: np.ndarray, check: np.ndarray, path: list[int]) -> int:
    """Return the state that a path of dense turn numbers leads to, or -1."""
    state = 0
    for turn in path:
        following = int(base[state]) + turn
        if turn < 0 or not 0 < following < len(check) or check[following] != state:
            return -1
        state = following
    return state


_LONG, _LONGS, _BYTES = T.LongType(), T.ArrayType(T.LongType()), T.BinaryType()
_FIGURES = ("node", "parent", "depth", "first", *_COUNTS)


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


_CHAIN = _struct(keys=_LONGS, sizes=_LONGS)
_SHARD = _struct(part=_LONG, shard=_LONG, turns=_BYTES, base=_BYTES, check=_BYTES,
                 nodes=T.ArrayType(_struct(**dict.fromkeys(_FIGURES, _LONG))), head=_CHAIN, tail=_CHAIN)


def _shard(paths: pa.Table) -> dict:
    """Pack one shard and add up each of its nodes."""
    column = paths.column("path").combine_chunks()
    starts = column.offsets.to_numpy().astype(np.int64)
    hashed = column.values.to_numpy()[starts[0]:starts[-1]].view(np.uint64)
    sizes = paths.column("sizes").combine_chunks()
    sizes = sizes.values.to_numpy()[sizes.offsets[0].as_py():][:len(hashed)]
    starts = starts - starts[0]
    turns, dense = np.unique(hashed, return_inverse=True)
    base, check, states = pack(dense, starts)
    keys = node_keys(hashed, starts)
    members, least = paths.column("n").to_numpy(), paths.column("least").to_numpy()
    path_of = np.repeat(np.arange(len(members)), np.diff(starts))
    depth = np.arange(len(hashed)) - starts[path_of] + 1

    n = len(check)
    node, level, bytes_of = np.full(n, _ROOT, np.uint64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    node[states], level[states], bytes_of[states] = keys, depth, sizes
    convs, first = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    np.add.at(convs, states, members[path_of])
    np.minimum.at(first, states, least[path_of])
    convs[0], first[0] = members.sum(), least.min()
    live = np.flatnonzero(check >= 0)
    children = np.bincount(check[live[live > 0]], minlength=n)
    leaves, saved = (children == 0).astype(np.int64), (convs - 1) * bytes_of
    order = live[np.argsort(-level[live], kind="stable")]
    cuts = np.flatnonzero(np.diff(level[order])) + 1
    for below in np.split(order, cuts):  # the deepest nodes first
        if below[0]:
            np.add.at(leaves, check[below], leaves[below])
            np.add.at(saved, check[below], saved[below])
    rows = zip(*(a.tolist() for a in (
        node[live].view(np.int64), node[check[live]].view(np.int64), level[live], first[live], convs[live],
        children[live], leaves[live], saved[live])))
    def chain(i: int) -> dict:
        span = slice(starts[i], starts[i + 1])
        return {"keys": keys[span].view(np.int64).tolist(), "sizes": sizes[span].tolist()}

    return {"turns": turns.astype("<u8").tobytes(), "base": base.astype("<i8").tobytes(),
            "check": check.astype("<i8").tobytes(), "nodes": [dict(zip(_FIGURES, r)) for r in rows],
            "head": chain(0), "tail": chain(len(members) - 1)}


def build_tries(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Pack the paths of ``turn_paths`` as one row for each shard, in the order of ``part`` and ``shard``.

    A row holds the shard's turn hashes (a turn's dense number is its place
    among them), ``base`` and ``check`` as little-endian 64-bit numbers, the
    figures of its nodes within the shard, and its first and last path.
    """
    checkpoint_dir(paths.sparkSession)
    distinct = paths.groupBy("path").agg(F.min("member").alias("least"), F.count("*").alias("n"),
                                         F.first("sizes").alias("sizes")).checkpoint()
    parts = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, shard, part = [], 0, 0, TaskContext.get().partitionId()

        def emit() -> pa.RecordBatch:
            row = {"part": part, "shard": shard, **_shard(pa.Table.from_batches(waiting))}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        arrow = to_arrow_schema(_SHARD)
        for batch in batches:
            offsets = batch.column(0).offsets.to_numpy()
            start = 0
            while start < batch.num_rows:
                end = int(np.searchsorted(offsets, offsets[start] + shard_turns - held, side="right")) - 1
                end = min(max(end, start + (not waiting)), batch.num_rows)
                if end > start:
                    waiting.append(batch.slice(start, end - start))
                    held += int(offsets[end] - offsets[start])
                start = end
                if start < batch.num_rows:
                    yield emit()
                    waiting, held, shard = [], 0, shard + 1
        if waiting:
            yield emit()

    return (distinct.repartitionByRange(parts, "path").sortWithinPartitions("path")
            .select("path", "sizes", "least", "n").mapInArrow(run, _SHARD))


def _shared(tries: DataFrame) -> DataFrame:
    """What neighbouring shards both counted, to be taken off: one row for each node that they share.

    Only the first and last path of each shard are compared, in order.
    """
    in_part = Window.partitionBy("part").orderBy("shard")
    ends = tries.select("part", "shard", "head", "tail").withColumn("before", F.lag("tail").over(in_part))
    # The last path of the part before: one row for each part.
    last = tries.groupBy("part").agg(F.max_by("tail", "shard").alias("tail"))
    last = last.select("part", F.lag("tail").over(Window.orderBy("part")).alias("_before"))
    pairs = ends.join(last, "part").select("head", F.when(F.col("shard") == 0, F.col("_before"))
                                           .otherwise(F.col("before")).alias("before")).where("before IS NOT NULL")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, before = row["head"]["keys"], row["before"]["keys"]
                same = next((i for i, (a, b) in enumerate(zip(keys, before)) if a != b), min(len(keys), len(before)))
                sizes = np.array([0, *row["head"]["sizes"][:same]], np.int64)
                n = same + 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([_ROOT, *keys[:same]], pa.int64()), pa.array(np.arange(n) < same).cast(pa.int64()),
                    # The path before the cut looked childless, but the path after it goes on from there.
                    pa.array(np.full(n, int(same == len(before)))), pa.array(np.cumsum(sizes[::-1])[::-1])],
                    names=["node", "n_children", "n_leaves", "saved"])

    return pairs.mapInArrow(run, "node bigint, n_children bigint, n_leaves bigint, saved bigint")


def trie_nodes(tries: DataFrame) -> DataFrame:
    """Merge the shards' nodes: one row for each distinct prefix.

    ``first`` is the smallest member, ``n_convs`` the number of members,
    ``n_leaves`` and ``saved`` (bytes of all repeated turns) cover the subtree.
    """
    nodes = tries.select(F.inline("nodes"))
    shared = _shared(tries).select(
        "node", F.lit(None).cast("bigint").alias("parent"), F.lit(None).cast("bigint").alias("depth"),
        F.lit(None).cast("bigint").alias("first"), F.lit(0).cast("bigint").alias("n_convs"),
        (-F.col("n_children")).alias("n_children"), (-F.col("n_leaves")).alias("n_leaves"), "saved")
    return nodes.unionByName(shared).groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("first").alias("first"),
        *[F.sum(c).alias(c) for c in _COUNTS])


def member_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of all conversations that are exactly a node's path: ascending, comma-joined.

    Ids are joined to text in ranges, so that a node with very many members is
    read in few rows and never held whole.
    """
    ranges = paths.select(_node_of("path").alias("node"), F.shiftright("member", MEMBER_BITS).alias("range"), "member")
    joined = ranges.groupBy("node", "range").agg(
        F.array_join(F.sort_array(F.collect_list("member")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            found = []
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if now != node:
                    if digest is not None:
                        found.append((node, digest.hexdigest()))
                    node, digest = now, hashlib.sha256()
                    digest.update(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield _digests(found)
        if digest is not None:
            yield _digests([(node, digest.hexdigest())])

    return (joined.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
            .mapInArrow(run, "node bigint, ends_sha256 string"))


def _digests(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                       pa.array([r[1] for r in rows], pa.string())], names=["node", "ends_sha256"])


@F.pandas_udf(_LONG)
def _node_of(paths: pd.Series) -> pd.Series:
    """The key of the node that each whole path ends at."""
    lengths = np.array([len(p) for p in paths], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    turns = np.concatenate([np.zeros(0, np.int64), *paths]).astype(np.int64).view(np.uint64)
    keys = np.append(node_keys(turns, starts), np.uint64(_ROOT))
    return pd.Series(np.where(lengths > 0, keys[np.maximum(starts[1:] - 1, 0)], np.uint64(_ROOT)).view(np.int64))


def prefix_tree(conversations: DataFrame, *, key: str = "conv_id", turns: str = "turns",
                shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Return every distinct conversation prefix with its figures.

    ``conversations`` has one row each: an integer ``key`` and an array of
    structs with ``role`` and ``text``. Null roles and texts count as empty,
    null arrays as no turns; rows without a key are left out; a key that is
    repeated counts once for each row. Other columns are left out. An empty
    table gives no nodes. Columns: ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` and ``ends_sha256``.
    """
    checkpoint_dir(conversations.sparkSession)
    paths = turn_paths(conversations, key, turns).checkpoint()
    nodes = trie_nodes(build_tries(paths, shard_turns).checkpoint()).checkpoint()
    parents = nodes.select(F.col("node").alias("parent"), F.col("first").alias("parent_conv_id"))
    below = nodes.where("depth > 0").join(parents, "parent")
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    nobody: Column = F.sha2(F.lit(""), 256)
    return below.unionByName(root).join(member_digests(paths), "node", "left").select(
        F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
