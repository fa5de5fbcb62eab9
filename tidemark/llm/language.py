"""Language identification by character trigram models.

Each language has an interpolated Kneser-Ney model of its letters, learned from a
sample of labelled documents. The models of all languages share sorted arrays of
trigrams, pairs and letters. A text gets the language with the lowest cross-entropy
per character. How far texts of a language usually are from its model is measured
on the sample; a text beyond that is marked as unlike all languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import free_name, spare_shuffle
from tidemark.llm.text import row_slices
from tidemark.runtime import pin

#: Labelled documents of each language that its model is learned from at most.
SAMPLE = 2_500
DISCOUNT = 0.75
#: Standard deviations above its language's mean at which a text's cross-entropy is unusual.
TOLERANCE = 5.0
UNKNOWN = "und"
_BITS = np.uint64(21)


class Models(NamedTuple):
    """Log probabilities by language (columns): of known trigrams, and what lower orders take over."""

    names: list[str]
    trigrams: np.ndarray
    log_trigrams: np.ndarray
    contexts: np.ndarray
    log_contexts: np.ndarray
    pairs: np.ndarray
    log_pairs: np.ndarray
    letters: np.ndarray
    log_letters: np.ndarray
    limits: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def character_trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigrams of lower-cased letters, with runs of all else as one space; each row's offset in them; rows with a letter."""
    column = pc.utf8_lower(pc.fill_null(column, ""))
    lengths = pc.utf8_length(column).to_numpy()
    codes = np.frombuffer("".join(column.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(column)), lengths)
    letter = _letters()[codes]
    new = np.concatenate([[True], row[1:] != row[:-1]]) if len(row) else np.zeros(0, bool)
    kept = letter | new
    kept[1:] |= letter[:-1]
    codes, row = np.where(letter, codes, 32)[kept].astype(np.uint64), row[kept]
    # Each row begins after two spaces.
    two = np.concatenate([np.full(2, 32, np.uint64), codes])
    rows = np.concatenate([[-1, -1], row])
    before = np.where(rows[1:-1] == row, two[1:-1], np.uint64(32))
    first = np.where(rows[:-2] == row, two[:-2], np.uint64(32))
    has = np.zeros(len(column), bool)
    has[row[codes != 32]] = True
    return (first << _BITS << _BITS) | (before << _BITS) | codes, np.searchsorted(row, np.arange(len(column) + 1)), has


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_slices(batch, "text"):
            keys, offsets, _ = character_trigrams(rows.column("text"))
            names = rows.column("lang").dictionary_encode()
            lang = np.repeat(names.indices.to_numpy(), np.diff(offsets)).astype(np.uint64)
            for i, name in enumerate(names.dictionary.to_pylist()):
                found, counts = np.unique(keys[lang == i], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(counts)], ["lang", "key", "n"])


def _table(keys: np.ndarray, lang: np.ndarray, values: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``values`` by sorted key (rows) and language (columns)."""
    found, at = np.unique(keys, return_inverse=True)
    table = np.zeros((len(found), languages))
    np.add.at(table, (at, lang), values)
    return found, table


def _lower(keys: np.ndarray, bits: int) -> np.ndarray:
    return keys & np.uint64((1 << bits) - 1)


def fit(names: list[str], keys: np.ndarray, lang: np.ndarray, counts: np.ndarray) -> Models:
    """Interpolated Kneser-Ney models from trigram counts; ``lang`` indexes ``names``."""
    n = len(names)
    trigrams, tri = _table(keys, lang, counts, n)
    seen = (tri > 0).astype(float)

    def discounted(keys: np.ndarray, table: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Discounted shares of each key in its context, the contexts, and the weight each leaves to lower orders."""
        contexts, at = np.unique(context, return_inverse=True)
        total, kinds = np.zeros((len(contexts), n)), np.zeros((len(contexts), n))
        np.add.at(total, at, table)
        np.add.at(kinds, at, table > 0)
        rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        return np.maximum(table - DISCOUNT, 0) / np.maximum(total, 1)[at], contexts, rest, at

    # Lower orders count the different characters that a pair or letter follows, not its occurrences.
    pairs, at = np.unique(_lower(trigrams, 42), return_inverse=True)
    pair = np.zeros((len(pairs), n))
    np.add.at(pair, at, seen)
    letters, in_letter = np.unique(_lower(pairs, 21), return_inverse=True)
    letter = np.zeros((len(letters), n))
    np.add.at(letter, in_letter, pair > 0)
    floor = 1.0 / (len(letters) + 1)
    p_letter = (np.maximum(letter - DISCOUNT, 0) + DISCOUNT * (letter > 0).sum(0) * floor) / np.maximum(letter.sum(0), 1)
    p_pair, firsts, rest_pair, first = discounted(pairs, pair, pairs >> _BITS)
    p_pair += rest_pair[first] * p_letter[in_letter]
    p_tri, contexts, rest_tri, context = discounted(trigrams, tri, trigrams >> _BITS)
    p_tri += rest_tri[context] * p_pair[at]
    # The weights that single letters leave are looked up like pairs: with no letter after them.
    all_pairs = np.concatenate([pairs, (firsts << _BITS) | np.uint64((1 << 21) - 1)])
    log_pairs = np.log(np.concatenate([p_pair, rest_pair]))
    order = np.argsort(all_pairs)
    letters = np.concatenate([letters, [np.uint64((1 << 21) - 1)]])
    unseen = DISCOUNT * (letter > 0).sum(0) * floor / np.maximum(letter.sum(0), 1)
    log_letters = np.log(np.concatenate([p_letter, unseen[None]]))
    limits = np.full(n, np.inf)
    return Models(names, trigrams, np.log(p_tri), contexts, np.log(rest_tri), all_pairs[order], log_pairs[order], letters, log_letters, limits)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def log_probabilities(models: Models, keys: np.ndarray) -> np.ndarray:
    """Log probability of the last character of each trigram after the two before, by language."""
    at, known = _find(models.trigrams, keys)
    result = models.log_trigrams[at]
    new = np.flatnonzero(~known)
    if len(new):
        rare = keys[new]
        at, known = _find(models.contexts, rare >> _BITS)
        value = np.where(known[:, None], models.log_contexts[at], 0.0)
        at, known = _find(models.pairs, _lower(rare, 42))
        rest, met = _find(models.pairs, _lower(rare, 42) | np.uint64((1 << 21) - 1))
        letter, seen = _find(models.letters, _lower(rare, 21))
        letter = models.log_letters[np.where(seen, letter, len(models.letters) - 1)]
        result[new] = value + np.where(known[:, None], models.log_pairs[at], np.where(met[:, None], models.log_pairs[rest], 0.0) + letter)
    return result


def cross_entropies(models: Models, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per character of each row under each language's model, and which rows have a letter."""
    keys, offsets, has = character_trigrams(column)
    sums = np.zeros((len(column), len(models.names)))
    some = np.flatnonzero(np.diff(offsets))
    if len(some):
        sums[some] = np.add.reduceat(log_probabilities(models, keys), offsets[some], axis=0)
    return -sums / np.maximum(np.diff(offsets), 1)[:, None], has


def train(docs: DataFrame, learn: Column | None = None, text_column: str = "text", lang_column: str = "lang", id_column: str = "doc_id") -> Models | None:
    """Learn a model of every language that documents name, from up to ``SAMPLE`` of its documents, drawn by a hash of their ID.

    ``learn`` says which documents may be used. Languages whose documents have no
    letter have no model. Returns None if there are no others.
    """
    rows = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    rows = rows if learn is None else rows.where(learn)
    rows = rows.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    sizes = spare_shuffle(pin(rows.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("_size"))))
    drawn = rows.join(sizes, F.col("lang") == F.col("_lang")).where(F.expr(f"pmod(xxhash64(id), _size) < {SAMPLE}"))
    drawn = drawn.select("lang", "text").persist()
    counts = drawn.mapInArrow(_count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow()
    letter = _lower(counts["key"].to_numpy().view(np.uint64), 21) != 32
    names = sorted(counts["lang"].filter(pa.array(letter)).unique().to_pylist())
    if not names:
        drawn.unpersist()
        return None
    counts = counts.filter(pc.is_in(counts["lang"], pa.array(names, counts["lang"].type)))
    drawn = drawn.where(F.col("lang").isin(names))
    index = {name: i for i, name in enumerate(names)}
    lang = np.array([index[x] for x in counts["lang"].to_pylist()], np.int64)
    models = fit(names, counts["key"].to_numpy().view(np.uint64), lang, counts["n"].to_numpy())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                found, has = cross_entropies(models, part.column("text"))
                own = np.array([index[x] for x in part.column("lang").to_pylist()])
                own = pa.array(found[np.arange(len(own)), own], mask=~has)
                yield pa.RecordBatch.from_arrays([part.column("lang"), own], ["lang", "h"])

    usual = {r["lang"]: r for r in drawn.mapInArrow(measure, "lang string, h double").groupBy("lang").agg(F.mean("h").alias("mean"), F.stddev_pop("h").alias("sd")).collect()}
    drawn.unpersist()
    limits = [(usual[x]["mean"] or 0.0) + TOLERANCE * max(usual[x]["sd"] or 0.0, 0.05) for x in names]
    return models._replace(limits=np.array(limits))


def identify(docs: DataFrame, models: Models | None, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``unusual`` to every row, from its text alone.

    ``score`` (0 to 1) is the share of the chosen language among all, by the
    likelihood of ten characters. ``unusual`` is true if the text is further from
    the chosen model than texts of that language are. Null texts and those without
    a letter, and all texts if there is no model, get ``und`` with score 0 and count
    as unusual. Own columns with these names are replaced.
    """
    added = ("lang_pred", "score", "unusual")
    kept, own_text = [c for c in docs.columns if c not in added], free_name(docs, "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, own_text):
                names, score, unusual = [UNKNOWN] * rows.num_rows, np.zeros(rows.num_rows), np.ones(rows.num_rows, bool)
                if models is not None:
                    found, has = cross_entropies(models, rows.column(own_text))
                    best = found.argmin(axis=1)
                    least = found[np.arange(len(best)), best]
                    names = [models.names[b] if h else UNKNOWN for b, h in zip(best, has, strict=True)]
                    score = np.where(has, 1 / np.exp(10 * (least[:, None] - found)).sum(axis=1), 0.0)
                    unusual = ~has | (least > models.limits[best])
                columns = [rows.column(c) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(names), pa.array(score), pa.array(unusual)], [*kept, *added])

    schema = ", ".join([*(f"`{n}` {t}" for n, t in docs.select(*kept).dtypes), "lang_pred string, score double, unusual boolean"])
    return docs.select(*kept, F.col(text_column).alias(own_text)).mapInArrow(run, schema)
