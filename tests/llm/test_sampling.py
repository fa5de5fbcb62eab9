"""Sampled segmentations: exact round trips, reruns, and shares of each cut."""

import itertools
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tests.llm.texts import ODD
from tidemark.llm.pieces import lattice, load_pieces
from tidemark.llm.sampling import Known, decode_segmentations, sample_pieces, sample_segmentations


@pytest.fixture(scope="module")
def model():
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


TEXTS = [*ODD, "  two  spaces ", "tab\tand\nline\r\n", "▁ own mark", "a" * 3000, "The quick brown fox, " * 50, "\x00", "naïve Übergrößen"]


def test_round_trip_through_spark(spark, model):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pieces string")
    encoded = sample_segmentations(docs, model)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = decode_segmentations(encoded, model).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        assert row.decoded == (TEXTS[row.doc_id] or "")
        assert processor.decode(row.pieces) == row.decoded
    assert {r.doc_id: r.pieces for r in encoded.collect()} == {r.doc_id: r.pieces for r in sample_segmentations(docs.repartition(5), model).collect()}
    assert {r.doc_id: r.pieces for r in encoded.collect()} != {r.doc_id: r.pieces for r in sample_segmentations(docs, model, seed=2).collect()}
    assert decode_segmentations(sample_segmentations(docs.limit(0), model), model).collect() == []


def test_cuts_are_drawn_by_weight(model):
    pieces = load_pieces(model)
    text = " thers"
    weight = {pieces.data[a:b].tobytes(): w for a, b, w in zip(pieces.offsets[pieces.ids], pieces.offsets[pieces.ids + 1], pieces.weights, strict=True)}
    cuts = {}
    for k in range(len(text)):
        for inner in itertools.combinations(range(1, len(text)), k):
            parts = [text[a:b].encode() for a, b in itertools.pairwise([0, *inner, len(text)])]
            if all(p in weight for p in parts):
                cuts[tuple(parts)] = np.exp(sum(weight[p] for p in parts))
    data = np.frombuffer(text.encode(), np.uint8)
    graph = lattice(pieces, data, np.array([0]), np.array([len(text)]))
    assert np.exp(graph.total[graph.last[0]]) == pytest.approx(sum(cuts.values()))
    n = 40_000
    ids, offsets = sample_pieces(Known(pieces), pa.array(["thers"] * n), np.arange(n, dtype=np.uint64))
    drawn = Counter(tuple(pieces.data[pieces.offsets[i] : pieces.offsets[i + 1]].tobytes() for i in ids[a:b]) for a, b in itertools.pairwise(offsets))
    assert set(drawn) <= set(cuts)
    for cut, w in cuts.items():
        assert drawn[cut] / n == pytest.approx(w / sum(cuts.values()), abs=0.012)
