"""Probability of texts under a subword lattice model and a plain word model.

The lattice model gives a word the probability of all ways to cut it into pieces of
an existing SentencePiece vocabulary. The vocabulary's own scores are the first
weights; a few passes over the training words replace them by expected counts. All
distinct words of the corpus are scored once, in a table. Texts take frequent words
from a copy of bounded size in each task, and all others by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.pieces import Lattice, Pieces, lattice, load_pieces
from tidemark.llm.text import row_slices, words
from tidemark.runtime import pin

#: Words that each task holds in memory at most, 24 bytes each.
FREQUENT = 1_000_000
#: Words that are counted in memory before their counts are passed on.
BUFFER = 1_500_000
#: Added to each piece's expected count.
SMOOTHING = 0.1
#: Times the expected counts are taken over the table of distinct words.
PASSES = 3


class Weights(NamedTuple):
    """Log weights of the pieces, in the order of their hashes, of the 256 single bytes and of a text's end."""

    pieces: np.ndarray
    bytes: np.ndarray
    end: float


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words with their counts in training texts, for runs of about ``BUFFER`` words."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    size = 0

    def flush() -> pa.RecordBatch:
        hashes, counts, texts = (np.concatenate(c) for c in zip(*held, strict=True))
        found, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        total = np.bincount(at, counts).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(total), pa.array(texts[first], pa.binary())], ["word", "n", "text"])

    for batch in batches:
        for rows in row_slices(batch, "text"):
            text = words(rows.column("text"))
            learn = np.repeat(rows.column("learn").to_numpy(zero_copy_only=False), np.diff(text.rows))
            found, first, at = np.unique(text.hashes, return_index=True, return_inverse=True)
            data = text.data.tobytes()
            spans = zip(text.starts[first].tolist(), text.ends[first].tolist(), strict=True)
            texts = np.empty(len(found), object)
            texts[:] = [data[a:b].lower() for a, b in spans]
            held.append((found, np.bincount(at, learn, len(found)), texts))
            size += len(found)
            if size >= BUFFER:
                yield flush()
                held, size = [], 0
    if held:
        yield flush()


def _graphs(pieces: Pieces, batches: Iterator[pa.RecordBatch], weights: Weights | None) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    for batch in batches:
        for rows in row_slices(batch, "text"):
            texts = [b" " + t for t in rows.column("text").to_pylist()]
            ends = np.cumsum([len(t) for t in texts])
            starts = np.concatenate([[0], ends[:-1]])
            own = (weights.pieces, weights.bytes) if weights else ()
            yield rows, lattice(pieces, np.frombuffer(b"".join(texts), np.uint8), starts, ends, *own)


def expected_counts(graph: Lattice, counts: np.ndarray, size: int) -> np.ndarray:
    """How often each piece ID is expected in words that occur ``counts`` times."""
    share = np.diff(graph.share, prepend=0.0)
    first = graph.first[:-1][np.diff(graph.first) > 0]
    share[first] = graph.share[first]
    to = np.repeat(np.arange(len(graph.total)), np.diff(graph.first))
    start = np.searchsorted(graph.last, to)
    left = graph.last[start] - to
    order = np.argsort(left, kind="stable")
    cuts = np.searchsorted(left[order], np.arange((left.max() if len(left) else 0) + 2))
    flow = np.zeros(len(graph.total))
    flow[graph.last] = counts
    # From the words' ends back, what flows into a node is divided among its edges.
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        edge = order[a:b]
        np.add.at(flow, to[edge] - graph.length[edge], flow[to[edge]] * share[edge])
    return np.bincount(graph.piece, flow[to] * share, size)


def _count_pieces(pieces: Pieces, weights: Weights | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    size = len(pieces.offsets) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for rows, graph in _graphs(pieces, batches, weights):
            total += expected_counts(graph, rows.column("n").to_numpy(), size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["piece", "n"])

    return run


def fit_weights(counts: DataFrame, pieces: Pieces, ends: int) -> Weights:
    """Weights by expected counts in the words of ``word, n, text``, counted ``PASSES`` times, each time with the weights found before."""
    learned, weights = counts.where("n > 0"), None
    for _ in range(PASSES):
        # One row for each piece of the vocabulary at most.
        found = learned.mapInArrow(_count_pieces(pieces, weights), "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        total = np.full(len(pieces.offsets) - 1, SMOOTHING)
        total[found["piece"].to_numpy()] += found["n"].to_numpy()
        log_total = np.log(total.sum() + ends + SMOOTHING)
        logs = np.log(total) - log_total
        weights = Weights(logs[pieces.ids], logs[pieces.byte_ids], float(np.log(ends + SMOOTHING) - log_total))
    return weights


def _score_texts(known: np.ndarray, counts: np.ndarray, scores: np.ndarray, rate: Callable[[np.ndarray], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                text = words(rows.column("text"))
                row = np.repeat(np.arange(rows.num_rows), np.diff(text.rows))
                at = np.minimum(np.searchsorted(known, text.hashes), max(0, len(known) - 1))
                met = known[at] == text.hashes if len(known) else np.zeros(len(row), bool)
                n, inside = counts[at[met]], row[met]
                rest = ~met
                offsets = np.concatenate([[0], np.cumsum(np.bincount(row[rest], minlength=rows.num_rows))]).astype(np.int32)
                columns = [
                    rows.column("doc_id"), rows.column("learn"), pa.array(np.diff(text.rows)),
                    pa.array(np.bincount(inside, n > 0, rows.num_rows).astype(np.int64)),
                    pa.array(np.bincount(inside, rate(n), rows.num_rows), pa.float64()),
                    pa.array(np.bincount(inside, scores[at[met]], rows.num_rows), pa.float64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(text.hashes[rest].view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "learn", "n_words", "n_known", "base", "score", "rare"])

    return run


def text_likelihoods(docs: DataFrame, model: bytes, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text, learned from the rows for which ``learn`` is true.

    Texts are words, with A-Z as a-z, and an end. Returns for each row ``doc_id`` and
    ``held_out`` (not learned from); ``n_tokens``, its words and end; ``n_known``, those
    found in the training texts; ``train_tokens``; ``base_score`` by word counts with
    0.5 added to each; and ``score`` by the lattice model. Null and empty texts are
    an end alone. ``model`` is a serialized SentencePiece model with byte fallback.
    """
    pieces = load_pieces(model)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_column).alias("text"))
    ends = rows.where("learn").select("doc_id").count()
    counted = rows.select("learn", "text").mapInArrow(_count_words, "word long, n long, text binary")
    counts = pin(counted.groupBy("word").agg(F.sum("n").alias("n"), F.first("text").alias("text")))
    weights = fit_weights(counts, pieces, ends)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, graph in _graphs(pieces, batches, weights):
            total = pa.array(graph.total[graph.last] / np.log(10))
            yield pa.RecordBatch.from_arrays([part.column("word"), part.column("n"), total], ["word", "n", "score"])

    table = pin(counts.mapInArrow(score, "word long, n long, score double"))
    total = table.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("kinds")).first()
    tokens, kinds = total.n + ends, total.kinds + (ends > 0)
    whole = tokens + 0.5 * (kinds + 1)

    def rate(n: np.ndarray) -> np.ndarray:
        return np.log10((n + 0.5) / whole)

    # The lowest count from which on no more than FREQUENT words are left.
    least, held = None, 0
    for r in table.where("n > 0").groupBy(F.least("n", F.lit(FREQUENT)).alias("n")).count().orderBy(F.desc("n")).toLocalIterator():
        held += r["count"]
        if held > FREQUENT:
            break
        least = r["n"]
    common = table.where(F.col("n") >= least).toArrow() if least else table.limit(0).toArrow()
    known = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    shared = known[order], common["n"].to_numpy()[order], common["score"].to_numpy()[order]
    scored = pin(
        rows.mapInArrow(
            _score_texts(*shared, rate),
            f"doc_id {dict(rows.dtypes)['doc_id']}, learn boolean, n_words long, n_known long, base double, score double, rare array<long>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    base = F.log10((F.col("n") + 0.5) / F.lit(whole))
    rare = scored.select("row", F.explode("rare").alias("word")).join(table, "word").groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("more"), F.sum(base).alias("more_base"), F.sum("score").alias("more_score")
    )

    def plus(column: str, more: str) -> Column:
        return F.col(column) + F.coalesce(more, F.lit(0))

    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", (~F.col("learn")).alias("held_out"), (F.col("n_words") + 1).alias("n_tokens"),
        (plus("n_known", "more") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (plus("base", "more_base") + float(rate(np.array(ends)))).alias("base_score"), (plus("score", "more_score") + float(weights.end / np.log(10))).alias("score"),
    )
