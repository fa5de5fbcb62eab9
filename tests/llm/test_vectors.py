"""Similar vectors against comparing all pairs."""

import numpy as np
import pytest

from tidemark.llm import vectors
from tidemark.llm.vectors import similar_vectors


def expected(rows, least=0.98):
    fine = {i: np.array(v, float) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: x for i, _, x in rows}
    links = {i: set() for i, _, _ in rows}
    for i, a in fine.items():
        for j, b in fine.items():
            if i != j and label[i] == label[j] and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                links[i].add(j)
    result = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        result[i] = (len(links[i]), min(seen), min(seen) == i)
    return result


@pytest.mark.parametrize("block", [4000, 7])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(3)
    values = [[], None, [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf"), *[0.0] * 7], [3.0], [1.0], [1e-30] * 8, [1e30] * 8, [-1.0] * 8, [0.0, 1.0, 2.0]]
    for _ in range(40):
        base = rng.normal(size=8)
        values += [(base * s).tolist() for s in (1.0, 1.0, 2.0)]
        values += [(base + rng.normal(size=8) * 0.12 * np.linalg.norm(base) / 8**0.5).tolist() for _ in range(rng.integers(0, 9))]
    rows = [(i, v, None if i % 31 == 30 else int(rng.integers(0, 2))) for i, v in enumerate(values)]
    data = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, cell int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(data).collect()}
    assert found == expected(rows)
    if block == 7:
        assert similar_vectors(data.limit(0)).collect() == []
