"""Text likelihoods: the word model against plain Python, the lattice model by its sums and on held-out texts."""

import itertools
import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import ODD, words
from tidemark.llm import likelihood
from tidemark.llm.likelihood import expected_counts, text_likelihoods
from tidemark.llm.pieces import BYTE_PENALTY, lattice, load_pieces


@pytest.fixture(scope="module")
def model():
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


@pytest.mark.parametrize("frequent", [1_000_000, 3])
def test_scores(spark, model, monkeypatch, frequent):
    monkeypatch.setattr(likelihood, "FREQUENT", frequent)
    rng = random.Random(1)
    texts = [*ODD, *(" ".join(rng.choice(["The", "the", "house", "Thing", "other", "is", "a", f"un{rng.randrange(50)}"]) for _ in range(rng.randrange(40))) for _ in range(150)), "qzx vvkj xqq", "there these"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = {r.doc_id: r for r in text_likelihoods(docs, model, F.col("doc_id") % 5 != 1).collect()}
    tokens = {i: [*words(t), None] for i, t, _ in rows}
    counts = Counter(t for i, text in tokens.items() if i % 5 != 1 for t in text)
    total, kinds = sum(counts.values()), len(counts)
    for i, text in tokens.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 1, len(text), sum(counts[t] > 0 for t in text), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in text))
        assert r.score < 0
    strange, usual = found[len(rows) - 2], found[len(rows) - 1]
    assert usual.score / usual.n_tokens > strange.score / strange.n_tokens
    assert text_likelihoods(docs.limit(0), model, F.lit(True)).collect() == []


def test_expected_counts_sum_over_all_cuts(model):
    pieces = load_pieces(model)
    text = b" there"
    graph = lattice(pieces, np.frombuffer(text, np.uint8), np.array([0]), np.array([len(text)]))
    weight = {pieces.data[pieces.offsets[i] : pieces.offsets[i + 1]].tobytes(): (i, w) for i, w in zip(pieces.ids, pieces.weights, strict=True)}
    expected, total = Counter(), 0.0
    for k in range(len(text)):
        for inner in itertools.combinations(range(1, len(text)), k):
            parts = [text[a:b] for a, b in itertools.pairwise([0, *inner, len(text)])]
            if all(p in weight for p in parts):
                p = math.exp(sum(weight[x][1] for x in parts))
                total += p
                for x in parts:
                    expected[weight[x][0]] += p
    found = expected_counts(graph, np.array([3]), len(pieces.offsets) - 1)
    for i, p in expected.items():
        assert found[i] == pytest.approx(3 * p / total, rel=1e-6)


def cuts(word, options):
    """Every way to cut a word into pieces, as lists of piece IDs."""
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        for piece in options.get(word[:n], []):
            for rest in cuts(word[n:], options):
                yield [piece, *rest]


def test_lattice_scores_equal_sums_over_all_cuts(spark, model):
    pieces = load_pieces(model)
    size = len(pieces.offsets) - 1
    options, logs = {}, np.zeros(size)
    for i in pieces.ids:
        options.setdefault(pieces.data[pieces.offsets[i] : pieces.offsets[i + 1]].tobytes(), []).append(int(i))
    for b, i in enumerate(pieces.byte_ids):
        options.setdefault(bytes([b]), []).append(int(i))
    logs[pieces.ids], logs[pieces.byte_ids] = pieces.weights, pieces.weights.min() + BYTE_PENALTY
    texts = ["the cat", "The hat the", "a \u16a0 cat", "", None, "\u16a0a hats"]
    learned = [f" {w}".encode().lower() for t in texts[:5] for w in words(t)]

    def paths(word):
        found = list(cuts(word, options))
        return found, np.array([logs[path].sum() for path in found])

    for _ in range(likelihood.PASSES):
        total = np.full(size, likelihood.SMOOTHING)
        for word in learned:
            found, weights = paths(word)
            for path, share in zip(found, np.exp(weights - np.logaddexp.reduce(weights)), strict=True):
                np.add.at(total, path, share)
        whole = total.sum() + 5 + likelihood.SMOOTHING
        logs = np.log(total / whole)
    end = math.log((5 + likelihood.SMOOTHING) / whole)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in text_likelihoods(docs, model, F.col("doc_id") < 5).collect():
        expected = end + sum(np.logaddexp.reduce(paths(f" {w}".encode().lower())[1]) for w in words(texts[r.doc_id]))
        assert r.score == pytest.approx(expected / math.log(10), rel=1e-6)


def test_more_passes_score_held_out_texts_higher(spark, model, monkeypatch):
    rng = random.Random(5)
    stems = ["walk", "talk", "jump", "climb", "paint", "garden", "\u16a0\u16a2"]
    texts = [" ".join(rng.choice(stems) + rng.choice(["", "s", "ed", "ing", "er"]) for _ in range(30)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = []
    for passes in (1, 3):
        monkeypatch.setattr(likelihood, "PASSES", passes)
        found = text_likelihoods(docs, model, F.col("doc_id") % 5 != 1)
        scores.append(found.where("held_out").agg(F.sum("score")).first()[0])
    assert scores[0] < scores[1]
