"""Apportionment against handing out seats one by one; targets and takings of a mix."""

import random
from collections import Counter

import pytest

from tidemark.llm import mixing
from tidemark.llm.mixing import apportion, mix_sources, mixed_documents


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(4)
    rows, expected = [], {}
    for group in range(30):
        votes = [rng.choice([0, 1, 2.5, rng.randrange(1, 50), rng.randrange(1, 9000)]) for _ in range(rng.randrange(1, 12))]
        seats, won = rng.randrange(0, 60), Counter()
        for _ in range(seats if sum(votes) else 0):
            won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
        for i, v in enumerate(votes):
            rows.append((group, i, float(v), seats))
            expected[group, i] = won[i]
    units = spark.createDataFrame(rows, "g int, i int, votes double, seats long")
    assert {(r.g, r.i): r.won for r in apportion(units, ["g"], "i").collect()} == expected


def targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        shares = {s: left * weight[s] / sum(weight[x] for x in names if x not in full) for s in names if s not in full}
        over = {s for s, share in shares.items() if share > 2 * sizes[s]}
        if not over:
            return shares | {s: 2 * sizes[s] for s in full}
        full |= over


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD", 40)
    rng = random.Random(9)
    names = ["a", "b", "B", "é", "", None, "z"]
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 60, 400])), rng.choice(names[: 2 + i % 6]), 7) for i in range(900)] + [(None, None, "z", 7), (5000, "x " * 9000, "b", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mix_sources(docs).collect()
    sizes, taken = Counter(), Counter()
    for row in found:
        assert row.mix.size == len((row.text or "").split()) and 0 <= row.mix.taken <= 2 * row.mix.size
        sizes[row.source] += row.mix.size
        taken[row.source] += row.mix.taken
    assert len(found) == len(rows)
    for row in found:
        assert row.mix.source_size == sizes[row.source]
        assert row.mix.target == pytest.approx(targets(sizes)[row.source])
        assert abs(taken[row.source] - row.mix.target) <= 200 + 0.01 * row.mix.target
    again = {r.doc_id: r.mix.taken for r in mix_sources(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.mix.taken for r in found}
    copies = Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert mixed_documents(docs).columns == docs.columns and max(copies.values()) == 2
    assert mix_sources(docs.limit(0)).collect() == []
