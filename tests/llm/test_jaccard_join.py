"""The n-gram join against a comparison of all pairs."""

import random

import pyarrow as pa
import pytest

from tests.llm.texts import ODD, changed, prose, words
from tidemark.llm import jaccard_join
from tidemark.llm.jaccard_join import similar_documents
from tidemark.llm.text import shingle_sets


def shingles(text, n):
    found = words(text)
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def expected(rows, n, percent):
    sets = {doc: shingles(text, n) for doc, text in rows}
    links = {d: {e for e in sets if e != d and sets[d] and 100 * len(sets[d] & sets[e]) >= percent * len(sets[d] | sets[e])} for d in sets}
    result = {}
    for doc in sets:
        seen, todo = {doc}, [doc]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        result[doc] = (len(sets[doc]), min(seen), len(links[doc]))
    return result


def corpus():
    rng = random.Random(3)
    texts = list(ODD)
    for size in (3, 9, 30, 80, 300):
        for _ in range(6):
            base = prose(rng, size)
            texts += [" ".join(base)] * rng.randrange(1, 4)
            texts += [" ".join(changed(rng, base, rng.randrange(1, 2 + size // 25))) for _ in range(rng.randrange(8))]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("n", "percent", "block"), [(3, 90, 1_000_000), (5, 80, 1_000_000), (3, 90, 200)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_NGRAMS", block)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(docs, n=n, percent=percent).collect()}
    assert got == expected(rows, n, percent)


def test_rows_without_id_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, key string, cluster int"
    docs = spark.createDataFrame([(None, "a b c", "k", 1), (2, "a b c", "k", 1), (2, "a b c", None, 1)], schema)
    got = sorted(((r.doc_id or 0), r.component_id, r.n_links) for r in similar_documents(docs).collect())
    assert got == [(0, None, 0), (2, 2, 1), (2, 2, 1)]
    assert similar_documents(docs.limit(0)).collect() == []


def test_clusters_of_very_many_short_texts_keep_their_links():
    size, near = 70_000, 65_541
    texts = [f"a{i} b{i}" for i in range(size)]
    texts[0], texts[near] = "a b c d e f", "a b c d e f g"
    columns = {"doc": range(size), "text": texts, "weight": [1] * size, "cluster": [0] * size, "block": [0] + [1] * (size - 1), "block_a": [0] * size, "block_b": [1] * size}
    batches = pa.table({name: list(values) for name, values in columns.items()}).to_batches()
    found = [row for batch in jaccard_join._join_cluster(1, 80)(iter(batches)) for row in batch.to_pylist()]
    assert found == [{"doc": 0, "other": 0, "links": 1}, {"doc": near, "other": 0, "links": 1}]
    with pytest.raises(ValueError, match="too many"):
        shingle_sets(pa.array(texts), 1)
