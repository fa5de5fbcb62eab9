"""Quality rules for documents, as DataFrame expressions.

Two plain rules find short texts and texts that repeat themselves. A third
compares a text with every language of the corpus: the shares of its character
classes and of the language's most common words, each by Jensen-Shannon
distance. A text that is far from all languages is junk, and so is one that
lacks the common words of them all. Texts too short for stable shares, and those
in a script that no known language uses, are judged by the plain rules alone.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.joins import free_name, spare_shuffle
from tidemark.runtime import pin

#: White space that parts words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\f\r"
#: Character classes counted in words. Characters outside ASCII and all others are two more.
CLASSES = ("aeiou", "0123456789", ".,;:!?'\"()-", "#*$%&|<>")
SYMBOLS = CLASSES.index("#*$%&|<>")
#: Most common words of each language that are compared.
COMMON_WORDS = 12
#: Documents of each language from which its reference is learned at most.
SAMPLE = 5_000
#: Words outside the common ones added to each language, so that the chance words of a small one weigh little.
OTHER_WORDS = 200
#: Scripts by the first word of their characters' Unicode names.
SCRIPTS = {"CJK": "Han"} | {
    name.upper(): name
    for name in (
        "Latin Cyrillic Greek Arabic Hebrew Hiragana Katakana Hangul Thai Lao Khmer Myanmar Tibetan Devanagari Bengali Gurmukhi "
        "Gujarati Oriya Tamil Telugu Kannada Malayalam Sinhala Georgian Armenian Ethiopic Mongolian"
    ).split()
}
#: Texts of fewer words aren't compared with the languages.
MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.33
MAX_WORD_DISTANCE = 0.43
#: Least share of a language's common words in a text, as a part of their share in the language. A text
#: without any is nearer to the language than clean texts may be, so the distance alone can't tell.
MIN_COMMON = 0.1
#: Common words that a text of its length must be expected to hold before their lack counts.
MIN_EXPECTED = 8
#: Share of a language that its common words must hold before their lack counts.
MIN_USUAL = 0.1


class Language(NamedTuple):
    """Shares of the character classes and of the most common words in a language; other characters and words are the rest."""

    name: str
    classes: list[float]
    words: dict[str, float]


def split_words(text: Column) -> Column:
    """The words of a text; none if it is null."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def class_counts(text: Column) -> list[Column]:
    """Characters of each class in a text without white space, and those outside ASCII."""
    found = [F.char_length(text) - F.char_length(F.translate(text, members, "")) for members in CLASSES]
    # An ASCII character takes one byte, any other at least one more.
    return [*found, F.octet_length(text) - F.char_length(text)]


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once even where it is used for each element of an array."""
    return F.transform(F.array(value), use)[0]


def fit_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> list[Language]:
    """Learn each language's reference from up to ``SAMPLE`` documents that name it, drawn by a hash of their ID.

    Languages with fewer than ``MIN_WORDS`` words have none, and no text long enough to need one.
    """
    named = docs.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where("lang IS NOT NULL")
    sizes = spare_shuffle(pin(named.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("_size"))))
    drawn = named.join(sizes, F.col("lang") == F.col("_lang")).where(F.expr(f"pmod(xxhash64(id), _size) < {SAMPLE}"))
    counts = drawn.select("lang", F.explode(split_words(F.col("text"))).alias("word"))
    counts = pin(counts.groupBy("lang", "word").agg(F.count("*").alias("n")))
    letters = [*class_counts(F.col("word")), F.char_length("word")]
    sums = [F.sum(F.col("n") * c).alias(f"c{i}") for i, c in enumerate(letters)]
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"), *sums)
    kept = totals.where(F.col("total") >= MIN_WORDS).collect()
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    ranked = counts.where(F.col("lang").isin([r.lang for r in kept])).withColumn("rank", F.row_number().over(order))
    common = ranked.where(F.col("rank") <= COMMON_WORDS).collect() if kept else []
    languages = []
    for row in sorted(kept, key=lambda r: r.lang):
        classes = [row[f"c{i}"] for i in range(len(CLASSES) + 1)]
        words = {r.word: r.n / (row.total + OTHER_WORDS) for r in common if r.lang == row.lang}
        languages.append(Language(row.lang, [c / row[f"c{len(classes)}"] for c in classes], words))
    return languages


def known_scripts(languages: list[Language]) -> list[str]:
    """Scripts with a tenth or more of the letters in the common words of a language."""
    known = set()
    for language in languages:
        found: dict[str, float] = {}
        for word, share in language.words.items():
            for letter in filter(str.isalpha, word):
                script = SCRIPTS.get(unicodedata.name(letter, "-").split()[0], "")
                found[script] = found.get(script, 0.0) + share
        known |= {script for script, share in found.items() if script and 10 * share >= sum(found.values())}
    return sorted(known)


def in_other_script(joined: Column, outside: Column, chars: Column, scripts: list[str]) -> Column:
    """Whether most characters of a text are letters of none of the ``scripts``; ``outside`` are those outside ASCII."""
    own = "".join(rf"\p{{Is{script}}}" for script in scripts)
    letters = F.char_length(F.regexp_replace(joined, rf"[^\p{{L}}\p{{M}}]|[\p{{IsCommon}}\p{{IsInherited}}{own}]", ""))
    # Without letters outside ASCII a text has no script but Latin.
    possible = 2 * outside > chars if "Latin" in scripts else F.lit(True)
    return F.when(possible, 2 * letters > chars).otherwise(False)


def _term(p: Column, q: Column | float) -> Column:
    """What one bin with the shares ``p`` and ``q`` adds to the Jensen-Shannon divergence."""
    q = F.lit(q) if isinstance(q, float) else q
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return (part(p) + part(q)) / 2


def _root(divergence: Column) -> Column:
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def class_distance(shares: list[Column], language: Language) -> Column:
    """Jensen-Shannon distance between a text's character classes, and all other characters, and a language's."""
    rest = F.greatest(1 - sum(shares[1:], shares[0]), F.lit(0.0))
    terms = [_term(p, float(q)) for p, q in zip(shares, language.classes, strict=True)]
    return _root(sum(terms, _term(rest, max(0.0, 1 - math.fsum(language.classes)))))


def word_distance(shares: dict[str, Column], language: Language) -> Column:
    """Jensen-Shannon distance between a text's shares of a language's common words, and of all other words, and the language's."""
    own = {word: shares[word] for word in language.words}
    terms = [_term(p, language.words[word]) for word, p in own.items()]
    rest = F.greatest(1 - sum(own.values(), F.lit(0.0)), F.lit(0.0))
    return _root(sum(terms, _term(rest, max(0.0, 1 - math.fsum(language.words.values())))))


def lacks_common(shares: dict[str, Column], n_words: Column, language: Language) -> Column:
    """Whether a text holds far fewer of a language's common words than one of its length should."""
    usual = math.fsum(language.words.values())
    if usual < MIN_USUAL:
        return F.lit(False)
    return (n_words * usual >= MIN_EXPECTED) & (sum((shares[word] for word in language.words), F.lit(0.0)) < MIN_COMMON * usual)


def repeated_words(words: Column, window: int = 8) -> Column:
    """Words that lie in a run of ``window`` words (a power of two) found twice or more in the text, the first included."""

    def pairs(step: int) -> Callable[[Column], Column]:
        return lambda found: F.transform(found, lambda x, i: F.xxhash64(x, F.get(found, i + step)))

    # Hashes of runs of 2, 4 and 8 words, each made of two shorter ones.
    runs, size = F.transform(words, lambda w: F.xxhash64(w)), 1
    while size < window:
        runs, size = _bind(runs, pairs(size)), 2 * size
    runs = F.slice(runs, F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(0)))

    def covered(ordered: Column) -> Column:
        def same(i: Column | int, j: Column) -> Column:
            return F.coalesce(F.get(ordered, i)["run"] == F.get(ordered, j)["run"], F.lit(False))

        again = F.transform(ordered, lambda x, i: F.when(((i > 0) & same(i, i - 1)) | same(i, i + 1), x["at"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))

        def add(total: Column, at: Column) -> Column:
            return F.struct((total["n"] + F.least(F.lit(window), at - total["last"])).alias("n"), at.alias("last"))

        return F.aggregate(F.array_sort(F.array_compact(again)), start, add, lambda total: total["n"])

    def count(found: Column) -> Column:
        placed = F.transform(found, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        repeats = _bind(F.sort_array(placed), covered)
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(repeats)

    return F.when(F.size(words) > window, _bind(runs, count)).otherwise(0)


def judge(docs: DataFrame, languages: list[Language], text_column: str = "text") -> DataFrame:
    """Add the measures and verdicts of the quality rules to every row as the struct ``quality``.

    Fields: ``n_words``; ``word_chars``, characters in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier one; ``n_repeat_words``, words in runs of eight that the text repeats;
    ``base_failed``, true below 20 words or if over 30% of the words are repeated;
    ``language``, the nearest one, with ``class_distance`` and ``word_distance`` to
    it, and ``lacks_common``, whether its common words are missing (null for texts of
    under ``MIN_WORDS`` words, in a script of no reference, or without references);
    ``kept``. Null and empty texts have no words and fail. An own column named
    ``quality`` is replaced.
    """
    prefix = "_"
    while any(c.startswith(prefix) for c in docs.columns):
        prefix += "_"
    words, joined, n = F.col(f"{prefix}words"), F.col(f"{prefix}joined"), F.col(f"{prefix}n")
    lines = F.filter(F.split(F.coalesce(F.col(text_column), F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Each step names what the next one uses more than once, so that nothing is computed twice.
    rows = docs.withColumn(f"{prefix}words", split_words(F.col(text_column)))
    rows = rows.withColumns({f"{prefix}joined": F.array_join(words, ""), f"{prefix}n": F.size(words), f"{prefix}lines": lines, f"{prefix}repeats": repeated_words(words)})
    counts = {f"{prefix}c{i}": c for i, c in enumerate(class_counts(joined))}
    rows = rows.withColumns(counts | {f"{prefix}chars": F.char_length(joined)})
    near = F.lit(None).cast("struct<distance:double,of:struct<lacks_common:boolean,class_distance:double,word_distance:double,language:string>>")
    if languages:
        every = sorted({w for language in languages for w in language.words})

        def share(common: Column) -> Column:
            words = F.array(*[F.lit(word) for word in every])
            return F.transform(words, lambda word: (F.size(common) - F.size(F.array_remove(common, word))) / n)

        other = in_other_script(joined, F.col(f"{prefix}c{len(CLASSES)}"), F.col(f"{prefix}chars"), known_scripts(languages))
        rows = rows.withColumn(f"{prefix}compared", (n >= MIN_WORDS) & ~other)
        compared = F.col(f"{prefix}compared")
        rows = rows.withColumn(f"{prefix}common", F.when(compared, _bind(F.filter(words, lambda w: w.isin(every)), share)))
        shares = F.array(*[F.col(c) / F.col(f"{prefix}chars") for c in counts])

        def compare(text: Column) -> Column:
            common = {word: text["common"][i] for i, word in enumerate(every)}
            found = []
            for language in languages:
                by_class = class_distance([text["shares"][i] for i in range(len(counts))], language)
                by_word = word_distance(common, language)
                lacks = lacks_common(common, n, language)
                found.append(
                    F.struct(
                        lacks.alias("lacks_common"), by_class.alias("class_distance"), by_word.alias("word_distance"), F.lit(language.name).alias("language")
                    )
                )

            def worse(x: Column) -> Column:
                distance = F.greatest(x["class_distance"] / MAX_CLASS_DISTANCE, x["word_distance"] / MAX_WORD_DISTANCE)
                # Missing common words put a language beyond the limit, which is 1.
                return F.struct((distance + F.when(x["lacks_common"], 1.0).otherwise(0.0)).alias("distance"), x.alias("of"))

            return F.array_min(F.transform(F.array(*found), worse))

        # Within a lambda these many small terms stay out of the generated code, which the JVM would else not compile.
        near = F.when(compared, _bind(F.struct(shares.alias("shares"), F.col(f"{prefix}common").alias("common")), compare))
    rows = rows.withColumn(f"{prefix}near", near)
    near, repeats, lines = F.col(f"{prefix}near"), F.col(f"{prefix}repeats"), F.col(f"{prefix}lines")
    failed = (n < 20) | (100 * repeats > 30 * n)
    measures = {
        "n_words": n.cast("long"),
        "word_chars": F.col(f"{prefix}chars").cast("long"),
        "n_symbols": F.col(f"{prefix}c{SYMBOLS}").cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeats.cast("long"),
        "base_failed": failed,
        "language": near["of"]["language"],
        "class_distance": near["of"]["class_distance"],
        "word_distance": near["of"]["word_distance"],
        "lacks_common": near["of"]["lacks_common"],
        "kept": ~failed & F.coalesce(near["distance"] <= 1, F.lit(True)),
    }
    quality = F.struct(*[value.alias(name) for name, value in measures.items()]).alias("quality")
    return rows.select(*[c for c in docs.columns if c != "quality"], quality)


def keep_good(docs: DataFrame, languages: list[Language], text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with their columns as they are."""
    own, mark = free_name(docs, "_quality"), free_name(docs, "_kept")
    judged = judge(docs.withColumnRenamed("quality", own), languages, text_column)
    # A filter would be moved down to the scan with every step of the verdict written out in it, many
    # times over. Exploding an array that rejected rows lack keeps the same rows and computes each step once.
    kept = judged.select("*", F.explode(F.when(F.col("quality.kept"), F.array(F.lit(0)))).alias(mark))
    return kept.select(*[F.col(own).alias(c) if c == "quality" else F.col(c) for c in docs.columns])
