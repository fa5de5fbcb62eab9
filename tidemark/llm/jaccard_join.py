"""Documents whose sets of word n-grams are nearly equal, found by a prefix-tree join.

Sets that are equal are collapsed first. Each remaining set takes its leading
n-gram under many global orders; sets that lead with the same n-grams under a
group of orders fall into one cluster. Within a cluster the sets, ordered by how
common their n-grams are, form a prefix tree. One walk over the tree counts the
overlap with all other sets at once: sets that share a path share its counts,
and a set leaves the walk as soon as the n-grams it has missed rule it out.

Sets at the threshold miss a common cluster with a probability below 1e-6.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.joins import spare_shuffle
from tidemark.llm.text import key_groups, mix, row_slices, shingle_sets
from tidemark.runtime import pin

#: n-grams that one task compares at a time; larger clusters are cut into pairs of blocks.
BLOCK_NGRAMS = 1_000_000
#: Texts whose sets are made at a time.
SET_ROWS = 1 << 14
#: Bytes of the table of sets against n-grams that one walk over a tree uses.
TABLE_BYTES = 64_000_000


def _orders(percent: int) -> tuple[int, int]:
    """Orders per key and number of keys, so that a pair at the threshold shares a key all but surely."""
    depth = 8 if percent >= 90 else 5 if percent >= 80 else 3
    return depth, int(np.ceil(np.log(1e-7) / np.log(1 - (percent / 100) ** depth)))


def _sign(n: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    depth, keys = _orders(percent)
    factors = np.random.default_rng(11).integers(0, 1 << 63, depth * keys, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                values, offsets = shingle_sets(rows.column("text"), n)
                sizes = np.diff(offsets)
                some = sizes > 0
                starts = offsets[:-1][some]
                whole = np.zeros((2, len(sizes)), np.uint64)
                leads = np.zeros((len(starts), keys), np.uint64)
                if len(starts):
                    for k in range(2):
                        whole[k, some] = np.add.reduceat(mix(values + np.uint64(k + 1)), starts)
                    spread = mix(values)
                    for i, factor in enumerate(factors):
                        least = np.minimum.reduceat(spread * factor, starts)
                        leads[:, i // depth] = leads[:, i // depth] * np.uint64(31) + mix(least)
                    leads = mix(leads + np.arange(keys, dtype=np.uint64))
                ends = np.concatenate([[0], np.cumsum(some * keys)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc"),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(whole[0].view(np.int64)),
                        pa.array(whole[1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(leads.ravel().view(np.int64))),
                    ],
                    ["doc", "n_shingles", "set_a", "set_b", "keys"],
                )

    return run


def first_of_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each document to the first one with its key; rows are sorted by ``key, doc``."""
    last, first = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, doc = batch.column("key").to_numpy(), batch.column("doc").to_numpy()
        new = np.concatenate([[key[0] != last], key[1:] != key[:-1]])
        run = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
        lead = np.where(run >= 0, doc[run], first if first is not None else doc[0])
        last, first = key[-1], lead[-1]
        kept = lead != doc
        yield pa.RecordBatch.from_arrays([pa.array(doc[kept]), pa.array(lead[kept])], ["doc", "other"])


def _tree(sets: list[np.ndarray]) -> tuple[list[int], np.ndarray]:
    """The sets in the order of a walk over their prefix tree, and the path each shares with the one before."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
    shared = np.zeros(len(sets) + 1, np.int64)
    for k in range(1, len(order)):
        a, b = sets[order[k - 1]], sets[order[k]]
        m = min(len(a), len(b))
        differs = a[:m] != b[:m]
        shared[k] = differs.argmax() if differs.any() else m
    return order, shared


def tree_join(sets: list[np.ndarray], index: np.ndarray, probes: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set of ``index``, the sets of ``probes`` with at least ``percent`` Jaccard similarity, itself included."""
    sizes = np.array([len(s) for s in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    width = int((counts > 1).sum())  # n-grams of one set only can't overlap
    cuts = np.split(rank[codes], np.cumsum(sizes)[:-1])
    paths = [np.sort(c[c < width]) for c in cuts]
    order, shared = _tree([paths[i] for i in index])
    step = max(1, TABLE_BYTES // max(1, width))
    for low in range(0, len(probes), step):
        part = probes[low : low + step]
        size = sizes[part]
        table = np.zeros((width, len(part)), np.uint8)
        for k, p in enumerate(part):
            table[paths[p], k] = 1

        def walk(path: np.ndarray, depth: int, to: int, overlap: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            while depth < to and len(live):
                stop = min(to, depth + 128)
                rows = table[path[depth:stop]]
                overlap = overlap + (rows if len(live) == len(part) else rows[:, live]).sum(axis=0, dtype=np.int64)
                depth = stop
                possible = percent * (depth - overlap) <= (100 - percent) * size[live]
                if not possible.all():
                    overlap, live = overlap[possible], live[possible]
            return overlap, live

        stack = [(0, np.zeros(len(part), np.int64), np.arange(len(part)))]
        for k, i in enumerate(order):
            path = paths[index[i]]
            while stack[-1][0] > shared[k]:
                stack.pop()
            depth, overlap, live = stack[-1]
            if shared[k + 1] > depth:
                overlap, live = walk(path, depth, shared[k + 1], overlap, live)
                depth = shared[k + 1]
                stack.append((depth, overlap, live))
            overlap, live = walk(path, depth, len(path), overlap, live)
            near = 100 * overlap >= percent * (sizes[index[i]] + size[live] - overlap)
            yield index[i], part[live[near]]


def _join_cluster(n: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, "cluster", "block_a", "block_b"):
            docs, first = np.unique(group["doc"].to_numpy(), return_index=True)
            group = group.take(first)
            sets = []
            for rows in group.select(["text"]).combine_chunks().to_batches(max_chunksize=SET_ROWS):
                values, offsets = shingle_sets(rows.column("text"), n)
                sets += np.split(values, offsets[1:-1])
            weights, block = group["weight"].to_numpy(), group["block"].to_numpy()
            same = group["block_a"][0] == group["block_b"][0]
            index = np.flatnonzero(block == group["block_a"][0].as_py())
            probes = index if same else np.flatnonzero(block == group["block_b"][0].as_py())
            if not len(index) or not len(probes):
                continue
            links, label = np.zeros(len(docs), np.int64), np.arange(len(docs))
            for i, near in tree_join(sets, index, probes, percent):
                near = near[near != i]
                links[i] += weights[near].sum()
                if not same:
                    links[near] += weights[i]
                merged = np.unique(label[near])
                merged = merged[merged != label[i]]
                if len(merged):
                    merged = np.append(merged, label[i])
                    label[np.isin(label, merged)] = merged.min()
            some = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[some]), pa.array(docs[label[some]]), pa.array(links[some])], ["doc", "other", "links"]
            )

    return run


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose distinct word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns a row per input row: ``doc_id`` (the ID), ``n_shingles`` (size of its
    set), ``component_id`` (the smallest ID reachable by links, its own included)
    and ``n_links`` (documents linked directly). Words are compared with A-Z as
    a-z. A text of fewer than ``n`` words has its whole sequence as one n-gram.
    Null, empty and blank texts have no n-grams and link with nothing; so do rows
    without an ID, whose ``component_id`` is null. Rows that repeat an ID and a
    text count as copies. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    signed = pin(rows.mapInArrow(_sign(n, percent), "doc long, n_shingles long, set_a long, set_b long, keys array<long>"))

    same = ["n_shingles", "set_a", "set_b"]
    some = signed.where("n_shingles > 0 and doc is not null")
    classes = pin(some.groupBy(*same).agg(F.min(F.struct("doc", "keys")).alias("one"), F.count("*").alias("weight"))
                  .select(*same, "one.doc", "one.keys", "weight"))
    keyed = classes.select("doc", F.explode("keys").alias("key"))
    near = keyed.repartition("key").sortWithinPartitions("key", "doc").mapInArrow(first_of_key, "doc long, other long")
    clusters = connected_components(near).select(F.col("node").alias("doc"), F.col("component").alias("cluster"))

    members = pin(classes.select("doc", "weight", "n_shingles").join(clusters, "doc"))
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_NGRAMS).alias("blocks"))
    placed = (
        members.join(blocks, "cluster")
        .withColumn("block", F.expr("pmod(xxhash64(doc), blocks)"))
        .withColumn("with", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select("doc", "weight", "cluster", "block", F.least("block", "with").alias("block_a"), F.greatest("block", "with").alias("block_b"))
    )
    unit = ["cluster", "block_a", "block_b"]
    links = pin(
        rows.join(spare_shuffle(pin(placed)), "doc").repartition(*unit).sortWithinPartitions(*unit)
        .mapInArrow(_join_cluster(n, percent), "doc long, other long, links long")
    )
    groups = connected_components(links.select("doc", "other"))
    counts = links.groupBy("doc").agg(F.sum("links").alias("links"))
    found = (
        classes.drop("keys")
        .join(groups.select(F.col("node").alias("doc"), "component"), "doc", "left")
        .join(counts, "doc", "left")
        .select(*same, F.coalesce("component", "doc").alias("component"), (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    )
    return signed.drop("keys").join(found, same, "left").select(
        F.col("doc").alias("doc_id"),
        "n_shingles",
        F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id"),
        F.when(F.col("doc").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
    )


def one_row_per_id(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each ID, the one with the smallest text; rows without an ID stay.

    Only rows of repeated IDs are moved.
    """
    again = docs.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("_again")).count().where("count > 1")
    again = pin(again.select("_again"))
    if again.isEmpty():
        return docs
    again = spare_shuffle(again)
    others = docs.join(again, docs[id_column] == again["_again"], "left_anti")
    rows = docs.join(again, docs[id_column] == again["_again"], "left_semi")
    rows = rows.select(F.col(id_column).alias("id"), F.struct(F.col(text_column).isNull(), F.col(text_column)).alias("order"), F.struct(*docs.columns).alias("row"))
    return others.unionByName(rows.groupBy("id").agg(F.min_by("row", "order").alias("row")).select("row.*"))


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **limits: int) -> DataFrame:
    """``docs`` with one document, the one with the smallest ID, of each group of ``similar_documents``."""
    docs = one_row_per_id(docs, id_column, text_column)
    groups = similar_documents(docs, id_column, text_column, **limits)
    copies = spare_shuffle(pin(groups.where("component_id < doc_id").select(F.col("doc_id").alias("_copy"))))
    return docs.join(copies, docs[id_column] == copies["_copy"], "left_anti")
