"""Shards of nearly equal size, with documents of the same text in the same shard.

Groups of equal texts are never split. They are packed by size, largest first, each
into the bin with the least room that still holds it. The bins' capacity is the
smallest that this packing can do with.

Packing goes through groups one after another, so it works on a summary of bounded
size: each group above 1/``GRAIN`` of a shard is an item of its own, and the other
groups are dealt by a hash into ``GRAIN`` parcels for each shard, which are items too.
A corpus of any size is thereby packed as at most ``2 * GRAIN`` items for each shard.

A group larger than an even share gets a shard of its own, and the other shards
share the rest evenly. A null text has no bytes and is grouped with the empty text.
Documents that are equal in ID and text are kept, each with its own slot.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.ordering import with_position
from tidemark.runtime import pin

#: Parcels for each shard, and the largest number of groups for each shard that are packed alone.
GRAIN = 512
#: Attempts at finding the smallest capacity.
TRIES = 12


class Bins:
    """Open bins by the room they have left, in a balanced search tree (a treap)."""

    def __init__(self) -> None:
        self._root: list | None = None
        self._random = random.Random(0)

    def add(self, room: int, number: int) -> None:
        less, more = self._split(self._root, (room, number))
        self._root = self._merge(self._merge(less, [(room, number), self._random.random(), None, None]), more)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Take out the bin with the least room that holds ``size``: its room and number, or None."""
        less, fitting = self._split(self._root, (size, -1))
        if fitting is None:
            self._root = less
            return None
        first = fitting
        while first[2] is not None:
            first = first[2]
        room, number = first[0]
        _, others = self._split(fitting, (room, number + 1))
        self._root = self._merge(less, others)
        return room, number

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        """The parts of a tree below ``key`` and from ``key`` on."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], more = self._split(node[3], key)
            return node, more
        less, node[2] = self._split(node[2], key)
        return less, node

    def _merge(self, less: list | None, more: list | None) -> list | None:
        if less is None or more is None:
            return less or more
        if less[1] > more[1]:
            less[3] = self._merge(less[3], more)
            return less
        more[2] = self._merge(less, more[2])
        return more


def pack(sizes: Iterable[int], capacity: int) -> list[int]:
    """The bin of each item, for ``sizes`` in descending order and bins of ``capacity``."""
    bins, opened, found = Bins(), 0, []
    for size in sizes:
        taken = bins.take_tightest(size)
        if taken is None:
            taken, opened = (capacity, opened), opened + 1
        room, number = taken
        bins.add(room - size, number)
        found.append(number)
    return found


def pack_evenly(sizes: list[int], bins: int) -> list[int]:
    """The bin of each item, for ``sizes`` in descending order and ``bins`` bins filled nearly alike."""
    alone, left = 0, sum(sizes)
    while alone < min(len(sizes), bins - 1) and sizes[alone] * (bins - alone) > left:
        left -= sizes[alone]
        alone += 1
    rest, n = sizes[alone:], bins - alone
    if not rest:
        return list(range(alone))
    # With room for an even share and the largest item, an item always fits into one of the bins.
    low = max(rest[0], -(-left // n))
    high = low + rest[0]
    best = pack(rest, high)
    for _ in range(TRIES):
        if low >= high:
            break
        middle = (low + high) // 2
        found = pack(rest, middle)
        if max(found) < n:
            best, high = found, middle
        else:
            low = middle + 1
    return [*range(alone), *[alone + number for number in best]]


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """The shard of each document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length plus one for a separator, ``slot`` the
    document's place in its shard by ``doc_id``, from 0.
    """
    text = F.coalesce("text", F.lit(""))
    rows = pin(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            # Different texts with the same hash are merely kept together.
            F.xxhash64(text).alias("group"),
        )
    )
    parcels = shards * GRAIN
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    large = F.col("size") * parcels >= total
    item = F.when(large, F.struct(F.lit(True).alias("large"), F.col("group").alias("item"))).otherwise(
        F.struct(F.lit(False).alias("large"), F.pmod("group", F.lit(parcels)).alias("item"))
    )
    items = groups.groupBy(item.alias("i")).agg(F.sum("size").alias("size")).select("i.*", "size").collect()
    items.sort(key=lambda r: (-r["size"], r["large"], r["item"]))
    bins = pack_evenly([r["size"] for r in items], shards)

    def plan(large: bool, name: str) -> DataFrame:
        """Shards of the large groups, or of the parcels: at most ``parcels`` rows."""
        schema = T.StructType([T.StructField(f"{name}_item", T.LongType()), T.StructField(name, T.IntegerType())])
        packed = [(r["item"], b) for r, b in zip(items, bins) if r["large"] == large]
        return F.broadcast(rows.sparkSession.createDataFrame(packed, schema))

    packed = (
        rows.join(plan(True, "alone"), F.col("group") == F.col("alone_item"), "left")
        .join(plan(False, "parcel"), F.pmod("group", F.lit(parcels)) == F.col("parcel_item"), "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("alone", "parcel").alias("shard"))
    )
    order = [F.col("doc_id").asc_nulls_first(), F.col("size"), F.col("text_crc32")]
    placed = with_position(packed, order, ["shard"], "slot")
    return placed.withColumn("slot", F.col("slot") - 1)


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, files: int = 1) -> None:
    """Write the documents to ``<path>/shard=<n>``, in up to ``files`` files for each shard and by slot in each.

    ``assigned`` comes from ``assign_shards``. IDs must be unique. The written columns
    ``shard`` and ``slot`` replace those that ``docs`` has under these names.
    """
    docs = docs.drop("shard", "slot")
    placed = docs.join(assigned.select("doc_id", "shard", "slot"), "doc_id")
    part = F.pmod("slot", F.lit(files))
    placed.repartition("shard", part).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
