"""The pieces of a SentencePiece model, and all ways to cut words into them.

A lattice has a node before and after each byte of a word and an edge for each
piece that fits there. Forward filtering sums the weights of all cuts that lead to
a node. From these sums follow both the likelihood of a word over all of its cuts
and, going back from its end, a random cut by weight.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import sentencepiece

from tidemark.llm.text import _BASE, _BYTES, _INVERSE, mix, powers

#: Added to the log weight of single bytes, which stand for characters without a piece.
BYTE_PENALTY = -30.0


class Pieces(NamedTuple):
    """The pieces by hash: their hashes in order, IDs, lengths and log weights; and each ID's bytes."""

    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    lengths: list[int]
    data: np.ndarray
    offsets: np.ndarray
    byte_ids: np.ndarray


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` makes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def load_pieces(model: bytes, sharpness: float = 1.0) -> Pieces:
    """The pieces of a serialized model with byte fallback.

    Unigram models score pieces by log probability. The scores of BPE models are
    ranks; the weight of rank r is taken as 1 / (r + 2.7), as word frequencies fall.
    ``sharpness`` multiplies the log weights: higher values sample likely cuts more often.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    count = processor.get_piece_size()
    scores = np.array([processor.get_score(i) for i in range(count)])
    if (scores == np.round(scores)).all():
        scores = -np.log(2.7 - scores)
    scores *= sharpness
    texts, byte_ids, plain = [], np.zeros(256, np.int64), []
    for i in range(count):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            texts.append(bytes([int(piece[3:5], 16)]))
            byte_ids[texts[-1][0]] = i
        elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.replace("▁", " ").encode())
            plain.append(i)
    plain = np.array(plain)
    normal = np.logaddexp.reduce(scores[plain])
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashes = span_hashes(byte_sums(data), offsets[plain], offsets[plain + 1])
    order = np.argsort(hashes)
    lengths = sorted({len(texts[i]) for i in plain})
    return Pieces(hashes[order], plain[order], (scores[plain] - normal)[order], lengths, data, offsets, byte_ids)


class Lattice(NamedTuple):
    """Edges of some words' lattices, sorted by the node where they end.

    ``last`` has each word's last node; ``total`` the log weight of all cuts up to
    each node; edge ``first[n]`` to ``first[n + 1]`` end at node ``n``; ``share`` is the
    running share of an edge among those of its node.
    """

    last: np.ndarray
    total: np.ndarray
    first: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    share: np.ndarray


def lattice(
    pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray | None = None, byte_weights: np.ndarray | None = None
) -> Lattice:
    """The lattices of the words at the given spans of ``data``.

    ``weights`` replaces the log weights of the pieces, in the order of ``pieces.hashes``,
    and ``byte_weights`` those of the 256 single bytes.
    """
    weights = pieces.weights if weights is None else weights
    byte_weights = np.full(256, weights.min() + BYTE_PENALTY) if byte_weights is None else byte_weights
    lengths = ends - starts
    # The words' bytes one after another, each word with one more node than bytes.
    begin = np.concatenate([[0], np.cumsum(lengths)])
    offset = np.repeat(starts - begin[:-1], lengths)
    text = data[np.arange(begin[-1]) + offset]
    place = np.arange(begin[-1]) - np.repeat(begin[:-1], lengths) + 1
    node = np.arange(begin[-1]) + np.repeat(np.arange(len(starts)), lengths) + 1
    sums, inverse = byte_sums(text), powers(_INVERSE, len(text) + 1)
    found = [(node, np.ones(len(node), np.int64), pieces.byte_ids[text], byte_weights[text], place)]
    for length in pieces.lengths:
        at = np.flatnonzero(place >= length)
        if not len(at):
            break
        hashes = mix((sums[at + 1] - sums[at + 1 - length]) * inverse[at + 1 - length])
        hit = np.minimum(np.searchsorted(pieces.hashes, hashes), len(pieces.hashes) - 1)
        good = pieces.hashes[hit] == hashes
        at, hit = at[good], hit[good]
        found.append((node[at], np.full(len(at), length), pieces.ids[hit], weights[hit], place[at]))
    to, length, piece, weight, depth = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((to, depth))
    to, length, weight, depth = to[order], length[order], weight[order], depth[order]
    total = np.zeros(begin[-1] + len(starts))
    cuts = np.searchsorted(depth, np.arange(1, (lengths.max() if len(lengths) else 0) + 2))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        nodes = to[a:b]
        new = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
        total[nodes[new]] = np.logaddexp.reduceat(total[nodes - length[a:b]] + weight[a:b], new)
    share = np.exp(total[to - length] + weight - total[to])
    back = np.argsort(to, kind="stable")
    share = np.cumsum(share[back])
    first = np.searchsorted(to[back], np.arange(len(total) + 1))
    share -= np.concatenate([[0.0], share])[first[to[back]]]
    return Lattice(begin[1:] + np.arange(len(starts)), total, first, length[back], piece[order][back], share)
