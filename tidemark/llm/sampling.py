"""Sample SentencePiece segmentations of texts, and decode them without loss.

A text is cut into words, each with the spaces before it; no piece of a model
crosses these cuts. For every distinct word of a run of texts the piece lattice
is filtered forward once. Each occurrence then draws its own cut, going back from
its last piece. The draws depend on the row's key, the word's place and the seed
alone, so a rerun gives the same segmentation on any cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import free_name
from tidemark.llm.pieces import Pieces, byte_sums, lattice, load_pieces, span_hashes
from tidemark.llm.text import column_bytes, mix, row_slices

#: Distinct words whose lattices a task keeps, about 100 MB.
WORDS = 200_000
_SPACE = 32


class Edges(NamedTuple):
    """What a lattice needs to draw cuts: edges ``first[n]`` to ``first[n + 1]`` end at node ``n``."""

    first: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    share: np.ndarray


class Known:
    """Lattices of the first ``WORDS`` distinct words that a task meets, kept for the texts that follow."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.words = np.zeros(0, np.uint64)
        self.last = np.zeros(0, np.int64)
        self.edges = Edges(np.zeros(1, np.int32), np.zeros(0, np.int16), np.zeros(0, np.int32), np.zeros(0, np.float32))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is known, and its last node if so."""
        if not len(self.words):
            return np.zeros(len(words), bool), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return self.words[at] == words, self.last[at]

    def add(self, words: np.ndarray, last: np.ndarray, edges: Edges) -> None:
        if len(self.words) >= WORDS:
            return
        old = self.edges
        last = last + len(old.first) - 1
        first = np.concatenate([old.first[:-1], edges.first + old.first[-1]])
        self.edges = Edges(first, *(np.concatenate(pair) for pair in zip(old[1:], edges[1:], strict=True)))
        words, last = np.concatenate([self.words, words]), np.concatenate([self.last, last])
        order = np.argsort(words)
        self.words, self.last = words[order], last[order]


def _draw(edges: Edges, node: np.ndarray, left: np.ndarray, draw: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut words of ``left`` bytes that end at ``node``, from the last piece on; yields places and pieces."""
    live = np.arange(len(node))
    while len(live):
        draw = mix(draw + np.uint64(1))
        edge, last = edges.first[node], edges.first[node + 1] - 1
        level = (draw >> np.uint64(11)) * 2.0**-53 * edges.share[last]
        low = np.flatnonzero((edges.share[edge] <= level) & (edge < last))
        while len(low):
            edge[low] += 1
            low = low[(edges.share[edge[low]] <= level[low]) & (edge[low] < last[low])]
        yield live, edges.piece[edge]
        length = edges.length[edge]
        left, node = left - length, node - length
        more = left > 0
        live, left, node, draw = live[more], left[more], node[more], draw[more]


def sample_pieces(known: Known, column: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece IDs of all rows and each row's offset in them; ``keys`` are the rows' 64-bit random keys."""
    texts, offsets = column_bytes(column)
    # As the models do, put a space before each text that isn't empty.
    filled = np.diff(offsets) > 0
    data = np.insert(texts, offsets[:-1][filled], _SPACE)
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    space = data == _SPACE
    new = space & ~np.concatenate([[False], space[:-1]])
    new[offsets[:-1][filled]] = True
    starts = np.flatnonzero(new)
    ends = np.concatenate([starts[1:], [len(data)]])
    hashes = span_hashes(byte_sums(data), starts, ends)
    row = np.searchsorted(offsets, starts, side="right") - 1
    place = np.arange(len(starts)) - np.searchsorted(starts, offsets[:-1])[row]
    draw = mix(keys[row] + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    met, last = known.find(hashes)
    old, rest = np.flatnonzero(met), np.flatnonzero(~met)
    steps = [(old[who], k, piece) for k, (who, piece) in enumerate(_draw(known.edges, last[old], (ends - starts)[old], draw[old]))]
    if len(rest):
        words, sample, word = np.unique(hashes[rest], return_index=True, return_inverse=True)
        graph = lattice(known.pieces, data, starts[rest[sample]], ends[rest[sample]])
        edges = Edges(graph.first.astype(np.int32), graph.length.astype(np.int16), graph.piece.astype(np.int32), graph.share.astype(np.float32))
        steps += [(rest[who], k, piece) for k, (who, piece) in enumerate(_draw(edges, graph.last[word], (ends - starts)[rest], draw[rest]))]
        known.add(words, graph.last, edges)
    count = np.zeros(len(starts), np.int64)
    for who, k, _ in steps:
        count[who] = k + 1
    stops = np.cumsum(count)
    ids = np.zeros(stops[-1], np.int32)
    for who, k, piece in steps:
        ids[stops[who] - 1 - k] = piece
    return ids, np.concatenate([[0], stops])[np.searchsorted(starts, offsets)]


def join_pieces(pieces: Pieces, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The text of each row of piece IDs."""
    starts, lengths = pieces.offsets[ids], pieces.offsets[ids + 1] - pieces.offsets[ids]
    ends = np.cumsum(lengths)
    data = pieces.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)].tobytes()
    cuts = np.concatenate([[0], ends])[offsets]
    return [data[a + 1 : b].decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _encode(model: bytes, sharpness: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept for this task only: idle workers live on and would hold the memory.
        known = Known(load_pieces(model, sharpness))
        for batch in batches:
            for rows in row_slices(batch, batch.schema.names[-1]):
                ids, offsets = sample_pieces(known, rows.column(len(rows.schema.names) - 1), rows.column(len(rows.schema.names) - 2).to_numpy().view(np.uint64))
                names = rows.schema.names[:-2]
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in names), lists], [*names, "pieces"])

    return run


def _decode(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                lists = rows.column("pieces")
                ids, offsets = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0))])
                texts = pa.array(join_pieces(pieces, ids, offsets), pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, "decoded"])

    return run


def _schema(df: DataFrame, more: str) -> str:
    return ", ".join([*(f"`{n}` {t}" for n, t in df.dtypes), more])


def sample_segmentations(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text", seed: int = 1, sharpness: float = 1.0) -> DataFrame:
    """Replace the text of every row by ``pieces``, the IDs of a sampled segmentation.

    ``model`` is a serialized SentencePiece model with byte fallback. Rows that
    repeat an ID and a text get the same segmentation. Null and empty texts have
    no pieces. An own column named ``pieces`` is replaced.
    """
    others = [c for c in docs.columns if c not in (text_column, "pieces")]
    key = F.xxhash64(F.lit(seed), F.col(id_column)).alias(free_name(docs, "_key"))
    rows = docs.select(*others, key, F.col(text_column).alias(free_name(docs, "_text")))
    return rows.mapInArrow(_encode(model, sharpness), _schema(docs.select(*others), "pieces array<int>"))


def decode_segmentations(rows: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` stands for; no or null pieces give an empty text."""
    rows = rows.drop("decoded")
    return rows.mapInArrow(_decode(model), _schema(rows, "decoded string"))
