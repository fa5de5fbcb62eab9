"""Token IDs of documents in files from which any token can be read by its position.

A segment holds the IDs of some documents as directly addressable codes. An ID is
split into chunks of eight bits. The first level has the lowest chunk of every
ID; a bitmap marks the IDs that go on, whose next chunks form the next level. A
directory of running counts over the bitmap leads from a position in one level
to its position in the next, so a token is found without decoding others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.text import Words, row_slices, words

#: Bits of the bitmap for each entry of its directory of running counts.
STRIDE = 512
#: Distinct words whose IDs a process keeps before it starts afresh.
WORDS = 1_000_000
#: Places in the table of words met last, a power of two.
RECENT = 1 << 18


def pack(ids: np.ndarray) -> bytes:
    """Token IDs below 2**32 as one segment."""
    parts, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(more, np.arange(0, len(more), STRIDE), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
        ranks = np.cumsum(ones, dtype=np.uint32) - ones
        parts.append(np.array([len(rest)], "<u4").tobytes() + ranks.astype("<u4").tobytes() + bits.tobytes() + (rest & 255).astype(np.uint8).tobytes())
        if not more.any():
            return b"".join(parts)
        rest = rest[more] >> 8


class Segment:
    """A packed segment; its parts are views of ``data``."""

    def __init__(self, data: bytes) -> None:
        self.levels, at = [], 0
        while at < len(data):
            n = int(np.frombuffer(data, "<u4", 1, at)[0])
            ranks = np.frombuffer(data, "<u4", -(-n // STRIDE), at + 4)
            at += 4 + ranks.nbytes
            bits = np.frombuffer(data, np.uint8, -(-n // 8), at)
            chunks = np.frombuffer(data, np.uint8, n, at + len(bits))
            at += len(bits) + n
            self.levels.append((ranks, bits, chunks))

    def __len__(self) -> int:
        return len(self.levels[0][2])

    def __getitem__(self, place: int) -> int:
        """The token at ``place``, read from one chunk per level."""
        value = 0
        for level, (ranks, bits, chunks) in enumerate(self.levels):
            value |= int(chunks[place]) << (8 * level)
            if not bits[place // 8] >> (place % 8) & 1:
                break
            start = place - place % STRIDE
            before = np.unpackbits(bits[start // 8 : place // 8 + 1], bitorder="little")[: place - start]
            place = int(ranks[place // STRIDE]) + int(before.sum())
        return value

    def tokens(self) -> np.ndarray:
        """All tokens of the segment."""
        values, where = np.zeros(len(self), np.uint32), np.arange(len(self))
        for level, (_, bits, chunks) in enumerate(self.levels):
            values[where] |= chunks.astype(np.uint32) << np.uint32(8 * level)
            where = where[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)]
        return values


def _with_room(array: np.ndarray, size: int) -> np.ndarray:
    """``array``, doubled until it holds ``size`` values."""
    while len(array) < size:
        array = np.concatenate([array, np.zeros_like(array)])
    return array


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    It fits tokenizers that never join characters on both sides of white space.
    Texts that may hold one of the tokenizer's special tokens are encoded as a whole.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(map(re.escape, special))
        self.clear()

    def clear(self) -> None:
        self.slots: dict[int, int] = {}
        self.first, self.ids = np.zeros(1 << 12, np.int64), np.zeros(1 << 14, np.uint32)
        # The word last met at each place, and its slot: most words are found here.
        self.recent, self.recent_slot = np.zeros(RECENT, np.uint64), np.full(RECENT, -1, np.int32)

    def _learn(self, hashes: list[int], texts: list[str]) -> None:
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        stops = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        slot, used = len(self.slots), int(self.first[len(self.slots)])
        self.first = _with_room(self.first, slot + len(found) + 1)
        self.first[slot + 1 : slot + len(found) + 1] = used + stops
        self.ids = _with_room(self.ids, used + int(stops[-1]))
        self.ids[used : used + stops[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, stops[-1])
        self.slots.update(zip(hashes, range(slot, slot + len(found)), strict=True))

    def _find(self, text: Words) -> np.ndarray:
        """The slot of every word, learning those that are new."""
        place = (text.hashes & np.uint64(RECENT - 1)).astype(np.int64)
        slot = np.where(self.recent[place] == text.hashes, self.recent_slot[place], -1).astype(np.int64)
        missed = np.flatnonzero(slot < 0)
        if not len(missed):
            return slot
        distinct, sample, word = np.unique(text.hashes[missed], return_index=True, return_inverse=True)
        if len(self.slots) + len(distinct) > WORDS:
            self.clear()
            return self._find(text)
        known = np.fromiter(map(self.slots.get, distinct.tolist(), repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(known < 0)
        if len(new):
            known[new] = np.arange(len(self.slots), len(self.slots) + len(new))
            at = missed[sample[new]]
            data = text.data.tobytes()
            self._learn(distinct[new].tolist(), [data[a:b].decode() for a, b in zip(text.starts[at].tolist(), text.ends[at].tolist(), strict=True)])
        slot[missed] = known[word]
        self.recent[place[missed]], self.recent_slot[place[missed]] = text.hashes[missed], slot[missed]
        return slot

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """IDs of all rows, each followed by ``end_id``, and each row's offset in them."""
        whole = np.zeros(len(column), bool)
        if self.special:
            whole = pc.fill_null(pc.match_substring_regex(column, self.special, ignore_case=True), False).to_numpy(zero_copy_only=False)
        text = words(pc.if_else(pa.array(whole), "", column) if whole.any() else column, fold_case=False)
        slot = self._find(text)
        lengths = self.first[slot + 1] - self.first[slot]
        row = np.repeat(np.arange(len(column)), np.diff(text.rows))
        stops = np.cumsum(lengths)
        source = np.arange(stops[-1] if len(stops) else 0) + np.repeat(self.first[slot] - (stops - lengths), lengths)
        ids = np.full(len(source) + len(column), end_id, np.uint32)
        ids[np.arange(len(source)) + np.repeat(row, lengths)] = self.ids[source]
        offsets = np.concatenate([[0], stops])[text.rows] + np.arange(len(column) + 1)
        if not whole.any():
            return ids, offsets
        parts = np.split(ids, offsets[1:-1])
        for k in np.flatnonzero(whole):
            parts[k] = np.array([*self.tokenizer.encode(column[k].as_py(), add_special_tokens=False).ids, end_id], np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum(list(map(len, parts)))])


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """Kept from task to task: most of the time goes into words that are met for the first time."""
    return WordEncoder(tokenizer)


def _segments(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for rows in row_slices(batch, "text", 1 << 19):
                ids, offsets = encoder.encode(rows.column("text"), end_id)
                ends = pa.array([0, rows.num_rows], pa.int32())
                columns = [
                    pa.ListArray.from_arrays(ends, rows.column("doc_id")),
                    pa.ListArray.from_arrays(ends, pa.array(np.diff(offsets))),
                    pa.array([len(ids)], pa.int64()),
                    pa.array([pack(ids)]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_ids", "lengths", "n_tokens", "data"])

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode all texts and write their IDs to ``path`` in ascending order of the documents' IDs.

    ``tokenizer`` is the JSON text of a tokenizer that cuts at white space. Each
    document ends with ``end_id``; null and empty texts have nothing else.
    Documents without an ID come first. Each row of the files is a segment with
    its documents, their lengths and the packed IDs.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    segments = rows.mapInArrow(_segments(tokenizer, end_id), "doc_ids array<long>, lengths array<long>, n_tokens long, data binary")
    segments.select(F.monotonically_increasing_id().alias("segment"), "*").write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment, doc_ids, lengths, data in zip(*(batch.column(c) for c in ("segment", "doc_ids", "lengths", "data")), strict=True):
            ids, lengths = Segment(data.as_py()).tokens().astype("<u4"), lengths.values.to_numpy()
            ends = np.cumsum(lengths)
            sums = [crc32(ids[a:b]) for a, b in zip(ends - lengths, ends, strict=True)]
            columns = [pa.array(np.full(len(ends), segment.as_py())), doc_ids.values, pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["segment", "doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id, start, n_tokens, ids_crc32`` for each document.

    ``start`` counts the tokens of all documents before it; ``ids_crc32`` is the
    checksum of its IDs as little-endian 32-bit integers.
    """
    segments = spark.read.parquet(path)
    # The upper bits of a segment's number are its partition: sum within partitions, then over them.
    sizes = segments.select("segment", "n_tokens", F.shiftright("segment", 33).alias("part"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("base"))
    inside = F.coalesce(F.sum("n_tokens").over(before.partitionBy("part").orderBy("segment")), F.lit(0))
    starts = sizes.withColumn("inside", inside).join(parts, "part").select("segment", (F.col("base") + F.col("inside")).alias("base"))
    rows = segments.select("segment", "doc_ids", "lengths", "data").mapInArrow(_documents, "segment long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(starts, "segment").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")
