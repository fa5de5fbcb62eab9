"""Shuffles of many narrow rows, dealt out in blocks.

Rows of a few integers cost more to shuffle and sort one by one than their
values take. So each task gathers many of them and packs those whose keys
belong to the same block into one row, a binary column for each of theirs.
Spark deals out the blocks, and tasks read each one whole.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.text import mix

#: Rows that a task gathers before it packs them, and that it reads of whole blocks at a time.
GATHERED = 1 << 19

Columns = dict[str, np.ndarray]
Batches = Iterator[pa.RecordBatch]


def in_blocks(df: DataFrame, make: Callable[[Batches], Batches], types: dict[str, type], key: str, blocks: int) -> DataFrame:
    """Deal out the rows that ``make`` returns for ``df``: rows with equal ``key`` are in one of ``blocks`` blocks."""

    def run(batches: Batches) -> Batches:
        held, size = [], 0
        for batch in itertools.chain(make(batches), [None]):
            if batch is not None:
                held.append(batch)
                size += batch.num_rows
            if size and (batch is None or size >= GATHERED):
                yield _pack({name: np.concatenate([b.column(name).to_numpy() for b in held]) for name in types}, key, blocks)
                held, size = [], 0

    packed = df.mapInArrow(run, ", ".join(["block int", *(f"{name} binary" for name in types)]))
    return packed.repartition("block").sortWithinPartitions("block")


def _pack(columns: Columns, key: str, blocks: int) -> pa.RecordBatch:
    block = (mix(columns[key].view(np.uint64)) % np.uint64(blocks)).astype(np.min_scalar_type(blocks))
    order = np.argsort(block, kind="stable")
    sizes = np.bincount(block)
    some = np.flatnonzero(sizes)
    edges = np.append(0, np.cumsum(sizes[some]))
    packed = [pa.array(some.astype(np.int32))]
    for values in columns.values():
        offsets = (edges * values.itemsize).astype(np.int32)
        packed.append(pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]))
    return pa.RecordBatch.from_arrays(packed, ["block", *columns])


def _unpack(column: pa.Array, kind: type) -> np.ndarray:
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    first, *_, last = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[first:last].view(kind)


def whole_blocks(batches: Batches, types: dict[str, type], most: int | None = None) -> Iterator[tuple[Columns, bool]]:
    """The rows of whole blocks, many at a time and in no order.

    A block of more than ``most`` rows is not held: its rows come in several
    parts, and the second value is false for each of them.
    """

    def joined(parts: list[Columns]) -> Columns:
        return {name: np.concatenate([part[name] for part in parts]) for name in types}

    whole, block, last, large = [], [], None, False
    n_whole = n_block = 0
    for batch in itertools.chain(batches, [None]):
        of = batch.column("block").to_numpy() if batch is not None else np.full(1, -1)
        edges = [0, *(np.flatnonzero(of[1:] != of[:-1]) + 1).tolist(), len(of)] if len(of) else []
        for start, stop in itertools.pairwise(edges):
            if of[start] != last:
                if large and block:
                    yield joined(block), False
                elif not large:
                    whole += block
                    n_whole += n_block
                if whole and (n_whole >= GATHERED or batch is None):
                    yield joined(whole), True
                    whole, n_whole = [], 0
                block, n_block, last, large = [], 0, of[start], False
            if batch is None:
                break
            rows = batch.slice(start, stop - start)
            block.append({name: _unpack(rows.column(name), kind) for name, kind in types.items()})
            n_block += len(next(iter(block[-1].values())))
            large |= most is not None and n_block > most
            if large and n_block >= min(most, GATHERED):
                yield joined(block), False
                block, n_block = [], 0
