"""Embeddings with nearly the same direction, found through an inverted multi-index.

The halves of all vectors have a codebook each. A vector lies in the cell of its
nearest code word in both halves. A query visits cells in the order of the least
distance at which they can hold a vector, summed over both halves, and stops where
no further cell can hold a link. That keeps every link. What it finds is
verified by the cosine in double precision.

Neighbouring cells of a label are packed into blocks of about ``BLOCK`` vectors. A
vector is sent to each later block in which it visits a cell, once, however many
cells it visits there. A label of few vectors is one block, and nothing is sent twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, roots
from tidemark.llm.joins import spare_shuffle
from tidemark.llm.text import key_groups
from tidemark.runtime import pin

#: Vectors from which the codebooks are learned at most.
SAMPLE = 10_000
#: Code words for each half: at least, and at most.
CODES = (4, 48)
#: Vectors that are compared with each other at a time; blocks hold up to twice as many.
BLOCK = 4_000


def _unit(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def learn_codes(values: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """Code words of a sample by k-means, neighbours near each other; at most as many as there are different values."""
    values = np.unique(values, axis=0)
    words = np.random.default_rng(5).choice(values, min(codes, len(values)), replace=False)
    for _ in range(rounds):
        near = distances(values, words).argmin(axis=1)
        words = np.stack([values[near == k].mean(axis=0) if (near == k).any() else words[k] for k in range(len(words))])
    words = np.unique(words, axis=0)
    if not words.size:
        return words
    # In the order along the direction in which they differ most.
    _, _, axes = np.linalg.svd(words - words.mean(axis=0), full_matrices=False)
    return words[np.argsort(words @ axes[0], kind="stable")]


def distances(values: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances of all values to all code words."""
    return np.maximum((values**2).sum(1)[:, None] + (words**2).sum(1) - 2 * values @ words.T, 0)


def least_distances(values: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distance from each value to the border of each code word's region; 0 for its own."""
    to = distances(values, words)
    own = to.argmin(axis=1)
    apart = np.sqrt(distances(words, words))[own]
    far = np.where(apart > 0, (to - to.min(axis=1, keepdims=True)) / (2 * np.maximum(apart, 1e-300)), 0)
    return far**2


def visit_cells(first: np.ndarray, second: np.ndarray, limit: float) -> Iterator[tuple[int, int]]:
    """Cells in the order of the sum of their halves' distances, up to ``limit``."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    queue, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while queue:
        total, i, j = heappop(queue)
        if total > limit:
            return
        yield int(a[i]), int(b[j])
        for i2, j2 in ((i + 1, j), (i, j + 1)):
            if i2 < len(a) and j2 < len(b) and (i2, j2) not in seen:
                seen.add((i2, j2))
                heappush(queue, (first[a[i2]] + second[b[j2]], i2, j2))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale vectors to a largest component of 1, so that no square is too large or too small.

    Vectors that are null, empty or zero, or hold a null, NaN or infinite component, become null.
    """
    for batch in batches:
        column = batch.column("vector")
        sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
        values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        row, offsets = np.repeat(np.arange(len(sizes)), sizes), np.concatenate([[0], np.cumsum(sizes)])
        top, some = np.zeros(len(sizes)), sizes > 0
        if len(values):
            # A NaN or an infinity among the components is their largest size, too.
            top[some] = np.maximum.reduceat(np.abs(values), offsets[:-1][some])
        fine = np.isfinite(top) & (top > 0)
        scaled = np.divide(values, top[row], out=np.zeros_like(values), where=fine[row]) + 0.0
        vector = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(scaled))
        vector = pc.if_else(pa.array(fine), vector, pa.scalar(None, vector.type))
        yield pa.RecordBatch.from_arrays([batch.column("vec"), batch.column("label"), vector], ["vec", "label", "vector"])


def _own_cells(values: np.ndarray, books: list[np.ndarray]) -> np.ndarray:
    half = values.shape[1] // 2
    first, second = (distances(part, book).argmin(axis=1) for part, book in zip((values[:, :half], values[:, half:]), books))
    return first * len(books[1]) + second


def _place(books: list[np.ndarray], shares: np.ndarray, limit: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector's own block, and the later blocks in which its query visits a cell.

    ``shares`` has the part of the sample that lies before each cell. A label with
    ``blocks`` blocks is cut where these parts are alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                values = _unit(_matrix(rows.column("vector")))
                half, blocks = values.shape[1] // 2, rows.column("blocks").to_numpy()
                own = (shares[_own_cells(values, books)] * blocks).astype(np.int64)
                visits: list[np.ndarray | list] = [[]] * len(own)
                # Queries from the last block, or of a label with only one, have no later block to visit.
                some = np.flatnonzero(own < blocks - 1)
                first, second = least_distances(values[some, :half], books[0]), least_distances(values[some, half:], books[1])
                for i, a, b in zip(some, first, second, strict=True):
                    cells = [x * len(books[1]) + y for x, y in visit_cells(a, b, limit)]
                    found = np.unique((shares[cells] * blocks[i]).astype(np.int64))
                    visits[i] = found[found > own[i]]
                columns = [rows.column(c) for c in ("label", "vector", "vec", "weight")]
                columns += [pa.array(own), pa.array(visits, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["label", "vector", "vec", "weight", "block", "visits"])

    return run


def _links(near: np.ndarray, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Links between the vectors ``a`` and ``b`` (IDs and weights): their number for each, and a smaller one of its group."""
    i, j = np.nonzero(near)
    nodes, at = np.unique(np.concatenate([a[0][i], b[0][j]]), return_inverse=True)
    label = nodes[roots(at[: len(i)], at[len(i) :], len(nodes))]
    ids, links = np.concatenate([a[0], b[0]]), np.concatenate([near @ b[1], near.T @ a[1]])
    some = links > 0
    columns = [np.concatenate([ids[some], nodes]), np.concatenate([ids[some], label]), np.concatenate([links[some], np.zeros(len(nodes), np.int64)])]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["vec", "other", "links"])


def _verify(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the vectors of each block with each other and with the queries sent to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, values, held = None, np.empty((0, 0)), (np.empty(0, np.int64), np.empty(0, np.int64))
        # Vectors of the block come first, then queries, a bounded number at a time.
        for part in _runs(batches):
            here = tuple(part[c][0].as_py() for c in ("label", "block", "piece"))
            new, rows = _unit(_matrix(part["vector"])), (part["vec"].to_numpy(), part["weight"].to_numpy())
            if key != here:
                key, values, held = here, new[:0], (rows[0][:0], rows[1][:0])
            if len(values):
                yield _links(new @ values.T >= least, rows, held)
            if not part["query"][0].as_py():
                yield _links(np.triu(new @ new.T >= least, 1), rows, rows)
                values, held = np.concatenate([values, new]), tuple(map(np.concatenate, zip(held, rows)))

    return run


def _runs(batches: Iterator[pa.RecordBatch], size: int = 1000) -> Iterator[pa.Table]:
    """Runs of rows of one block and role, of bounded size."""
    for batch in batches:
        for group in key_groups(iter([batch]), "label", "block", "piece", "query"):
            for start in range(0, group.num_rows, size):
                yield group.slice(start, size)


def similar_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", least: float = 0.98) -> DataFrame:
    """Link vectors of equal labels whose cosine is ``least`` or more.

    A row per input row: ``vec_id`` (the ID), ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest ID reachable by links, its own
    included) and ``kept`` (true for that one). Null labels, and vectors that are
    null, empty, zero, or hold a null, NaN or infinite component, link with nothing,
    as do vectors of different lengths. Labels are whole numbers. Equal vectors are
    compared once. Rows without an ID have null as component and aren't kept.
    """
    all_rows = rows.select(
        F.col(id_column).cast("long").alias("vec"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    all_rows = pin(all_rows.mapInArrow(_clean, all_rows.schema))
    usable = all_rows.where("vec is not null and label is not null and vector is not null")
    classes = pin(usable.groupBy("label", "vector").agg(F.min("vec").alias("vec"), F.count("*").alias("weight")))
    found = []
    for size in sorted(r[0] for r in classes.select(F.size("vector")).distinct().collect()):
        same = classes.where(F.size("vector") == size)
        total = same.count()
        sample = same.where(F.expr(f"pmod(xxhash64(vec), {total}) < {SAMPLE}")).select("vector").toArrow()
        sample = _unit(_matrix((sample if sample.num_rows else same.limit(1).select("vector").toArrow())["vector"]))
        codes = int(np.clip(4 * (total / BLOCK) ** 0.5, *CODES))
        books = [learn_codes(sample[:, : size // 2], codes), learn_codes(sample[:, size // 2 :], codes)]
        inside = np.bincount(_own_cells(sample, books), minlength=len(books[0]) * len(books[1]))
        shares = (np.cumsum(inside) - inside) / inside.sum() * (1 - 1e-9)
        labels = same.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        # Unit vectors with a cosine of c are sqrt(2 - 2c) apart; rounding gets some room.
        place = _place(books, shares, 2 - 2 * least + 1e-9)
        placed = pin(
            same.join(spare_shuffle(pin(labels)), "label").mapInArrow(
                place, "label long, vector array<double>, vec long, weight long, block long, visits array<long>"
            )
        )
        # Blocks that hold more than was expected are split, and their queries go to every piece.
        sizes = placed.groupBy("label", "block").agg(F.ceil(F.count("*") / (2 * BLOCK)).alias("pieces"))
        sizes, row = spare_shuffle(pin(sizes)), ["label", "vec", "weight", "vector"]
        own = placed.join(sizes, ["label", "block"]).select(
            *row, "block", "pieces", F.expr("pmod(xxhash64(vec), pieces)").alias("piece"), F.lit(0).alias("query")
        )
        beside = own.where("piece + 1 < pieces").select(
            *row, "block", F.explode(F.expr("sequence(piece + 1, pieces - 1)")).alias("piece"), F.lit(1).alias("query")
        )
        later = placed.select(*row, F.explode("visits").alias("block")).join(sizes, ["label", "block"])
        later = later.select(*row, "block", F.explode(F.expr("sequence(0L, pieces - 1)")).alias("piece"), F.lit(1).alias("query"))
        unit = ["label", "block", "piece"]
        both = own.drop("pieces").unionByName(beside).unionByName(later).repartition(*unit).sortWithinPartitions(*unit, "query")
        found.append(both.mapInArrow(_verify(least), "vec long, other long, links long"))
    if found:
        links = found[0]
        for more in found[1:]:
            links = links.unionByName(more)
        links = pin(links)
    else:
        links = classes.select("vec", F.col("vec").alias("other"), F.lit(0).cast("long").alias("links"))
    components = connected_components(links.select("vec", "other")).select(F.col("node").alias("vec"), "component")
    counts = links.groupBy("vec").agg(F.sum("links").alias("links"))
    classes = classes.join(components, "vec", "left").join(counts, "vec", "left").select(
        "label", "vector", F.coalesce("component", "vec").alias("component"), (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("links")
    )
    member = usable.join(classes, ["label", "vector"]).select("vec", "component", "links").distinct()
    result = all_rows.select("vec").join(member, "vec", "left")
    component = F.coalesce("component", "vec")
    return result.select(
        F.col("vec").alias("vec_id"), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec") == component, F.lit(False)).alias("kept"),
    )
