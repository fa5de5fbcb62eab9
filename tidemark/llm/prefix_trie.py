"""The trie of conversation prefixes, with counts for each shared beginning.

A node is a distinct sequence of first turns. It counts the conversations that begin
with it, its children, the childless nodes below it, and the bytes that a store saves
by keeping each shared turn once.

How the counts are made:

1. Each prefix gets a digest of 128 bits: the exclusive or of its turns' digests, each
   salted with its place. Equal digests are grouped to the distinct nodes. The smallest
   conversation that begins with a node is its owner.
2. Conversations are dealt into shards. A shard builds a table of its distinct digests
   with a minimal perfect hash, puts the counts of the nodes that its conversations own
   into flat arrays, and adds them up through an array of parent slots, deepest first.
   Every node is owned once, so the sums of all shards give the whole. A beginning that
   very many conversations share has one row from each shard.

A shard holds about ``SHARD_ROWS`` turns, or one longer conversation. Rows without a
conversation ID are left out. Null roles and texts are empty. Turns follow ``turn``,
nulls first; turns of the same number follow a digest of role and text, and repeated
rows are repeated turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.runtime import pin

#: Turns of whole conversations that are counted at once.
SHARD_ROWS = 200_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64 bits over all 64 bits (the finishing step of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class NodeTable:
    """A slot from 0 to n-1 for each of n distinct digests, by a minimal perfect hash.

    Digests that share no place in a bit array get the ranks of their places; the others
    go on to the next, smaller array. Each slot keeps its digest, so that a look-up is
    verified.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray) -> None:
        """``a`` and ``b`` are the halves of the digests (64-bit integers), which may repeat."""
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        first = np.ones(len(a), bool)
        first[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        a, b = a[first], b[first]
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        rest_a, rest_b, filled = a, b, 0
        while len(rest_a):
            place = self._places(rest_a, rest_b, len(self._levels), 2 * len(rest_a))
            alone = np.bincount(place, minlength=2 * len(rest_a)) == 1
            self._levels.append((alone, filled + np.cumsum(alone) - 1))
            filled += int(alone.sum())
            left = ~alone[place]
            rest_a, rest_b = rest_a[left], rest_b[left]
        slots = self._slots(a, b)
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        self.a[slots], self.b[slots] = a, b
        self.slots(a, b)

    @staticmethod
    def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            salted = a.view(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)
            return (_mix(_mix(salted) ^ b.view(np.uint64)) % np.uint64(size)).astype(np.int64)

    def _slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        slots, todo = np.full(len(a), -1), np.arange(len(a))
        for level, (alone, rank) in enumerate(self._levels):
            place = self._places(a[todo], b[todo], level, len(alone))
            hit = alone[place]
            slots[todo[hit]] = rank[place[hit]]
            todo = todo[~hit]
        return slots

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slots of digests of the table."""
        slots = self._slots(a, b)
        if (slots < 0).any() or (self.a[slots] != a).any() or (self.b[slots] != b).any():
            raise ValueError("a digest isn't in the table, or two share a slot")
        return slots


def subtree_sums(paths: pa.Table, owned: pa.Table) -> pa.Table:
    """Sums over the subtrees of all nodes on ``paths``, counting the ``owned`` nodes.

    ``paths`` holds whole conversations from the root on. The result has the nodes that
    have something to count: ``a, b, n_children, n_leaves, saved``.
    """
    def column(table: pa.Table, name: str) -> np.ndarray:
        return table[name].to_numpy()

    nodes = NodeTable(column(paths, "a"), column(paths, "b"))
    slot = nodes.slots(column(paths, "a"), column(paths, "b"))
    n = len(nodes.a)
    depth, parent = np.zeros(n, np.int64), np.zeros(n, np.int64)
    depth[slot] = column(paths, "depth")
    below = column(paths, "depth") > 0
    parent[slot[below]] = nodes.slots(column(paths, "up_a")[below], column(paths, "up_b")[below])

    own = nodes.slots(column(owned, "a"), column(owned, "b"))
    children, leaves, saved = (np.zeros(n, np.int64) for _ in range(3))
    leaves[own], saved[own] = column(owned, "leaf"), column(owned, "saved")
    np.add.at(children, parent[own[depth[own] > 0]], 1)

    deepest = np.argsort(-depth, kind="stable")
    ends = np.flatnonzero(np.diff(depth[deepest])) + 1
    for level in np.split(deepest, ends)[:-1]:
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    some = (children > 0) | (leaves > 0) | (saved > 0)
    return pa.table(
        {"a": nodes.a[some], "b": nodes.b[some], "n_children": children[some], "n_leaves": leaves[some], "saved": saved[some]}
    )


def _count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree sums of rows sorted by conversation, whole conversations at a time."""

    def count(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        owned = rows["saved"].is_valid()
        yield from subtree_sums(rows.filter(pa.compute.invert(owned)), rows.filter(owned)).to_batches()

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < SHARD_ROWS:
            continue
        table = pa.Table.from_batches(held)
        ids = table["conv_id"].to_numpy()
        cut = int(np.searchsorted(ids, ids[-1]))
        if cut:
            yield from count(table.slice(0, cut))
        held = table.slice(cut).to_batches()
        rows -= cut
    if rows:
        yield from count(pa.Table.from_batches(held))


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node of a batch: its conversation IDs as text, joined by commas."""
    for batch in batches:
        a, b, ids = (batch.column(i).to_numpy() for i in range(3))
        if not len(a):
            continue
        starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])]
        columns = [pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "first", "ids"])


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's whole list, from its parts in order; only one part is held."""
    node, digest = None, None

    def done() -> dict:
        return {"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()}

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        found = []
        for a, b, ids in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "ids"))):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    found.append(done())
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist(found, schema)
    if node:
        yield pa.RecordBatch.from_pylist([done()], schema)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every prefix of every conversation, from the empty one on: digest, that of its parent, last turn's bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    marked = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.unhex(F.substring(F.sha2(whole, 256), 1, 32)).alias("mark"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "mark")

    def digest(half: int) -> tuple[Column, Column]:
        own = F.xxhash64(F.lit(half), "depth", "mark")
        prefix = F.bit_xor(own).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return prefix, prefix.bitwiseXOR(own)

    (a, up_a), (b, up_b) = digest(0), digest(1)
    paths = marked.withColumn("depth", F.row_number().over(ordered).cast("long")).select(
        "conv_id", "depth", a.alias("a"), b.alias("b"), up_a.alias("up_a"), up_b.alias("up_b"), "bytes",
        F.lead(F.lit(1)).over(ordered).isNull().alias("last"),
    )
    paths = pin(paths)
    root = ["0L AS depth", "0L AS a", "0L AS b", "0L AS up_a", "0L AS up_b", "0L AS bytes"]
    begun = paths.where("depth = 1")
    found = paths.unionByName(begun.selectExpr("conv_id", *root, "false AS last"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        found = found.unionByName(ids.join(begun, "conv_id", "left_anti").selectExpr("conv_id", *root, "true AS last"))
    return found


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Columns: ``conv_id`` (smallest conversation that begins so), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens``
    (bytes of repeated turns in the subtree) and ``ends_sha256`` (digest of the list of
    conversations that end here). ``conversations`` names those that may have no turns;
    they count at the root. Without any conversation there is no node.
    """
    paths = _paths(turns, conversations)
    nodes = pin(
        paths.groupBy("a", "b").agg(
            F.min("conv_id").alias("conv_id"),
            F.min("depth").alias("depth"),
            F.min("up_a").alias("up_a"),
            F.min("up_b").alias("up_b"),
            F.count("*").alias("n_convs"),
            F.count_if("last").alias("n_ends"),
            F.max("bytes").alias("bytes"),
        )
    )
    own = nodes.selectExpr(
        "conv_id", "a", "b", "depth", "up_a", "up_b",
        "CAST(n_convs = n_ends AS BIGINT) AS leaf", "(n_convs - 1) * bytes AS saved",
    )
    steps = paths.selectExpr("conv_id", "a", "b", "depth", "up_a", "up_b", "CAST(NULL AS BIGINT) AS leaf", "CAST(NULL AS BIGINT) AS saved")
    dealt = steps.unionByName(own).repartition("conv_id").sortWithinPartitions("conv_id")
    parts = dealt.mapInArrow(_count_shards, "a long, b long, n_children long, n_leaves long, saved long")
    sums = parts.groupBy("a", "b").agg(
        F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    )

    ends = pin(paths.where("last").select("a", "b", "conv_id"))
    ends = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    lists = ends.mapInArrow(_lists, "a long, b long, first long, ids string")
    lists = lists.repartition("a", "b").sortWithinPartitions("a", "b", "first")
    digests = lists.mapInArrow(_list_digests, "a long, b long, ends_sha256 string")

    parents = nodes.selectExpr("a AS up_a", "b AS up_b", "depth + 1 AS depth", "conv_id AS parent_conv_id")
    found = nodes.join(sums, ["a", "b"]).join(digests, ["a", "b"], "left").join(parents, ["up_a", "up_b", "depth"], "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
