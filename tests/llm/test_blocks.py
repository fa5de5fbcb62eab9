"""Shuffles in blocks: all rows arrive, those of a key together, and large blocks in parts."""

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm.blocks import _pack, whole_blocks

TYPES = {"key": np.int64, "place": np.int32}


@pytest.mark.parametrize("most", [None, 100, 10**6])
@pytest.mark.parametrize("batch_size", [1, 7, 1000])
def test_blocks_are_read_whole_unless_large(batch_size, most):
    rng = np.random.default_rng(4)
    # One key has most of the rows.
    keys = [np.where(rng.random(300) < 0.6, 5, rng.integers(-50, 50, 300)) for _ in range(4)]
    packed = [_pack({"key": key, "place": np.arange(i * 300, i * 300 + 300, dtype=np.int32)}, "key", 16) for i, key in enumerate(keys)]
    table = pa.Table.from_batches(packed).sort_by("block").combine_chunks()
    parts = list(whole_blocks(iter(table.to_batches(batch_size)), TYPES, most))
    rows = [(int(k), int(p)) for columns, _ in parts for k, p in zip(*columns.values(), strict=True)]
    assert sorted(rows, key=lambda r: r[1]) == list(zip(np.concatenate(keys).tolist(), range(1200), strict=True))
    held = [set(columns["key"].tolist()) for columns, whole in parts if whole]
    assert sum(map(len, held)) == len(set().union(*held))
    large = [set(columns["key"].tolist()) for columns, whole in parts if not whole]
    assert bool(large) == (most == 100)
    assert not set().union(*held) & set().union(*large)


def test_no_rows_make_no_blocks():
    assert list(whole_blocks(iter([]), TYPES)) == []
