"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.runtime import pin

_CHUNK = 1 << 20


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches over the links ``a[i]``-``b[i]``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            return label
        label = new


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each run of rows by one link from each node to its group's smallest node."""
    held, rows = [], 0

    def flush() -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        both = np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()])
        nodes, index = np.unique(both, return_inverse=True)
        label = nodes[roots(index[: table.num_rows], index[table.num_rows :], len(nodes))]
        kept = label != nodes
        return pa.RecordBatch.from_arrays([pa.array(nodes[kept]), pa.array(label[kept])], ["a", "b"])

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= _CHUNK:
            yield flush()
            held, rows = [], 0
    if rows:
        yield flush()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of 64-bit IDs).

    ``component`` is the smallest node reachable over the links. Links with a
    null end are ignored, as are repeated ones. Each pass maps every node to its
    smallest neighbour and keeps only links between different images, so the
    graph shrinks until no link is left. Passes take turns between the order of
    the IDs and a hashed order, in which long ascending paths shrink as fast.
    """
    links = links.toDF("a", "b").select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b")
    links = links.mapInArrow(_contract, "a long, b long").distinct()
    links = pin(links.mapInArrow(_contract, "a long, b long"))
    steps = []
    while not links.isEmpty():
        rank = F.xxhash64 if len(steps) % 2 else F.col

        def ranked(c: str, rank=rank) -> Column:
            return F.struct(rank(c).alias("rank"), F.col(c).alias("id"))

        ends = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
        lowest = ends.groupBy("a").agg(F.min(ranked("b")).alias("low"))
        step = pin(lowest.select(F.col("a").alias("node"), F.least("low", ranked("a"))["id"].alias("parent")))
        steps.append(step)
        left = step.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        right = step.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        links = links.join(left, "a").join(right, "b").where("pa != pb")
        links = links.select(F.col("pa").alias("a"), F.col("pb").alias("b"))
        links = pin(links.distinct().mapInArrow(_contract, "a long, b long"))
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        found = found.join(later, "parent", "left").select("node", F.coalesce("next", "parent").alias("parent"))
    lowest = found.groupBy("parent").agg(F.min("node").alias("component"))
    return found.join(lowest, "parent").select("node", "component")
