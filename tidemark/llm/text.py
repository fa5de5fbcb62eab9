"""Words and word hashes of whole Arrow string columns, in a few NumPy passes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All of these are single bytes in UTF-8, so the
column's bytes are cut without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
#: Powers kept from one text to the next, 8 MB for each base; a longer text has its own.
KEPT_POWERS = 1 << 20
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of a column: byte spans in ``data``, hashes, and each row's first word (one more at the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the 64-bit range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    known = _powers.setdefault(base, np.ones(1, np.uint64))
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
        if len(known) <= KEPT_POWERS:
            _powers[base] = known
    return known[:n]


def row_slices(
    batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 17, max_rows: int = 1 << 14
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about ``max_bytes`` of ``column``, at least a row each.

    Small runs keep the arrays made from them in the processor's cache.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        stop = min(stop, start + max_rows)
        yield batch.slice(start, stop - start)
        start = stop


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's offset in them; null rows are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, fold_case: bool = True) -> Words:
    """Cut every row into words and hash them; ``fold_case`` treats A-Z as a-z."""
    data, offsets = column_bytes(column)
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~_SEPARATOR[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTES)[data] * powers(_BASE, n), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(_INVERSE, n + 1)[starts]
    return Words(data, starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` consecutive words (across rows too; the caller drops those)."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k : k + size]
    return mix(total)


def long_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Other hashes of the same runs as ``ngrams``, in as many passes for any ``n``."""
    size = max(0, len(hashes) - n + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[n:] - sums[:size]) * powers(_INVERSE, size))


def key_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Whole groups of rows with equal (non-null) integer ``keys`` from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        if held and (values[:, 0] != last).any():
            yield pa.Table.from_batches(held)
            held = []
        start = 0
        for cut in cuts:
            yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
            held, start = [], cut
        held.append(batch.slice(start))
        last = values[:, -1]
    if held:
        yield pa.Table.from_batches(held)


def shingle_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct runs of ``n`` words as sorted 48-bit hashes, and each row's offset in them.

    A row of fewer words has its whole sequence as its only run; a row without words has none.
    Takes at most 65,535 rows, as the row number has 16 bits while the hashes are sorted.
    """
    if len(column) >= 1 << 16:
        raise ValueError(f"{len(column)} rows are too many at a time; the limit is 65,535")
    found = words(column)
    counts = np.diff(found.rows)
    row = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    grams = ngrams(found.hashes, n)
    whole = row[: len(grams)] == row[n - 1 :] if len(grams) else np.zeros(0, bool)
    keys = [(row[: len(grams)][whole] << np.uint64(48)) | (grams[whole] >> np.uint64(16))]
    for k in range(1, n):
        short = np.flatnonzero(counts == k)
        if len(short):
            grams = mix(ngrams(found.hashes, k)[found.rows[short]] + np.uint64(k))
            keys.append((short.astype(np.uint64) << np.uint64(48)) | (grams >> np.uint64(16)))
    values = np.sort(np.concatenate(keys))
    if len(values):
        values = values[np.concatenate([[True], values[1:] != values[:-1]])]
    offsets = np.searchsorted(values, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(48))
    return values & np.uint64((1 << 48) - 1), offsets
