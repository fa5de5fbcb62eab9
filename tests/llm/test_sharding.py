"""Packing against a plain search of all bins; shards of made-up documents."""

import random
import zlib
from collections import defaultdict

import pytest

from tests.llm.texts import ODD, prose
from tidemark.llm import sharding
from tidemark.llm.sharding import assign_shards, pack, pack_evenly, write_shards


def plain_packing(sizes, capacity):
    rooms, found = [], []
    for size in sizes:
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if not fitting:
            rooms.append(capacity)
            fitting = [(capacity, len(rooms) - 1)]
        number = min(fitting)[1]
        rooms[number] -= size
        found.append(number)
    return found


def test_items_enter_the_tightest_bin():
    rng = random.Random(1)
    for _ in range(60):
        sizes = sorted((rng.randrange(1, rng.choice([5, 40])) for _ in range(rng.randrange(80))), reverse=True)
        assert pack(sizes, 50) == plain_packing(sizes, 50)


@pytest.mark.parametrize("large", [[], [900_000], [900_000, 500_000, 499_999]])
def test_bins_are_filled_alike(large):
    rng = random.Random(2)
    sizes = large + sorted((rng.randrange(1, 900) for _ in range(4000)), reverse=True)
    filled = defaultdict(int)
    for size, number in zip(sizes, pack_evenly(sizes, 8)):
        filled[number] += size
    rest = [filled[b] for b in range(len(large), 8)]
    assert len(filled) == 8 and [filled[b] for b in range(len(large))] == large
    assert max(rest) - min(rest) <= 0.01 * max(rest)
    assert pack_evenly([], 3) == [] and pack_evenly([5], 3) == [0] and pack_evenly([5, 4], 1) == [0, 0]


@pytest.mark.parametrize("grain", [512, 4])
def test_equal_texts_stay_together_in_even_shards(spark, scratch_dir, monkeypatch, grain):
    monkeypatch.setattr(sharding, "GRAIN", grain)
    rng = random.Random(3)
    texts = [" ".join(prose(rng, rng.randrange(1, 60))) for _ in range(1500)] + ODD + ["é" * 9000]
    rows = [(i, rng.choice(texts) if i % 4 else texts[0], 1, "x") for i in range(4000)]
    rows += [(-1, "again", 1, None), (-1, "again", 1, None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, group string").repartition(6)
    found = assign_shards(docs, 5).collect()
    assert len(found) == len(rows)
    text_of, shards, slots, filled = {r[0]: r[1] or "" for r in rows}, {}, defaultdict(list), defaultdict(int)
    for r in found:
        text = text_of[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        assert shards.setdefault(text, r.shard) == r.shard
        slots[r.shard].append(r.slot)
        filled[r.shard] += r.size
    assert sorted(slots) == list(range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # The text of every fourth document is larger than an even share.
    own = shards[texts[0].encode()]
    others = [size for shard, size in filled.items() if shard != own]
    assert max(others) - min(others) <= (0.02 if grain == 512 else 0.4) * max(others)
    if grain == 512:
        known = docs.where("doc_id >= 0")
        write_shards(known, assign_shards(known, 5), f"{scratch_dir}/shards", files=2)
        written = spark.read.parquet(f"{scratch_dir}/shards")
        assert {(r.doc_id, r.text) for r in written.collect()} == {r[:2] for r in rows[:4000]}
        assert written.select("shard", "slot").distinct().count() == 4000


def test_no_documents(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 16).collect() == []
