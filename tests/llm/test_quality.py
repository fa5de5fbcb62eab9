"""Quality rules against plain Python, and verdicts on made-up prose and junk."""

import math
import random
import re

import pytest

from tests.llm.texts import ODD, WORD
from tidemark.llm.quality import fit_languages, judge, keep_good

ENGLISH = "the cat of the house and a dog in the garden is what we see that it was for you on this day with all of the others "
GERMAN = "der Hund und die Katze in dem Haus von den Leuten ist das was wir sehen mit der Frau auf dem Weg zu sich und nicht "


def measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def jensen_shannon(p, q):
    """The distance between two histograms, each completed by the share of everything else."""
    p, q = ([*x, max(0.0, 1 - sum(x))] for x in (p, q))
    middle = [(a + b) / 2 for a, b in zip(p, q, strict=True)]
    divergence = lambda x: sum(a * math.log2(a / m) for a, m in zip(x, middle, strict=True) if a > 0)
    return math.sqrt(max(0.0, (divergence(p) + divergence(q)) / 2))


@pytest.fixture(scope="module")
def documents(spark):
    line = "one two three four five six seven eight nine ten"
    odd = [*ODD, line, f"{line}\n{line}\n\n{line} x", "a " * 40, f"{line} {line[4:]} and {line}", "#a *b $c % & | < > #\n#a", ENGLISH * 2, "\x0b\x0cx\ry\r\n"]
    rows = [(i, text, None, "k") for i, text in enumerate(odd)]
    rows += [(100 + i, " ".join(f"{w}{i}" if k % 3 == 0 else w for k, w in enumerate((ENGLISH * 3).split())), "en", "k") for i in range(20)]
    rows += [(200 + i, " ".join(f"{w}{i}" if k % 3 == 0 else w for k, w in enumerate((GERMAN * 3).split())), "de", "k") for i in range(20)]
    rows += [(300, " ".join(f"{i}#$%&***{i}" for i in range(90)), None, "k"), (301, " ".join(f"zzz{i} the" for i in range(90)), None, "k")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, _words string")


def test_measures_equal_plain_python(documents):
    for row in judge(documents, []).collect():
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == measures(row.text), row.text
        assert q.base_failed == (q.n_words < 20 or 100 * q.n_repeat_words > 30 * q.n_words)
        assert q.kept != q.base_failed and row._words == "k"


def test_junk_is_far_from_every_language(documents):
    languages = fit_languages(documents)
    assert [x.name for x in languages] == ["de", "en"]
    found = {r.doc_id: r.quality for r in judge(documents, languages).collect()}
    assert not found[300].base_failed and not found[300].kept
    assert not found[301].kept
    assert {found[i].language for i in range(100, 120)} == {"en"} and {found[i].language for i in range(200, 220)} == {"de"}
    assert all(found[i].kept or found[i].base_failed for i in (*range(100, 120), *range(200, 220)))


def test_keeps_the_rows_that_pass(documents):
    languages = fit_languages(documents)
    rows = documents.withColumnRenamed("lang", "quality")
    good = {r.doc_id for r in judge(documents, languages).collect() if r.quality.kept}
    kept = keep_good(rows, languages)
    assert kept.columns == rows.columns and {r.doc_id for r in kept.collect()} == good


def test_keeps_clean_texts_of_rare_languages(spark):
    russian = "и в не на я что он с как это по но они мы она так его за был от меня еще нет о из ему теперь когда даже ну "
    greek = "και το να η του της με που την από για είναι στο οι τον δεν τα των μας σε ένα αυτό θα στην μια ήταν ως όταν "

    rng = random.Random(4)
    text = lambda common, n: " ".join(rng.choices(common.split(), k=n))
    rows = [(i, text(ENGLISH, 900), "en") for i in range(250)]
    rows += [(1000 + i, text(russian, 80), "ru") for i in range(25)] + [(2000, text(greek, 80), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages = fit_languages(docs)
    assert [x.name for x in languages] == ["en", "ru"]
    found = {r.doc_id: r.quality for r in judge(docs.where("doc_id >= 1000"), languages).collect()}
    assert all(q.n_words >= 50 and not q.base_failed and q.kept for q in found.values())
    assert found[1000].language == "ru" and found[2000].language is None


def test_random_letters_lack_common_words(spark, documents):
    rng = random.Random(5)
    letters = lambda n: " ".join("".join(rng.choices("aeiouaeiounrstlmdc", k=rng.randrange(2, 9))) for _ in range(n))
    clean = lambda n: " ".join(rng.choices((ENGLISH + "house garden river stone light paper ").split(), k=n))
    rows = [(i, letters(60 + 40 * i)) for i in range(20)] + [(100 + i, clean(50 + i)) for i in range(100)]
    languages = fit_languages(documents)
    found = {r.doc_id: r.quality for r in judge(spark.createDataFrame(rows, "doc_id long, text string"), languages).collect()}
    assert not any(q.base_failed for q in found.values())
    assert all(found[i].lacks_common and not found[i].kept for i in range(20))
    assert all(not found[i].lacks_common and found[i].kept for i in range(100, 200))


def test_small_languages_have_references(spark):
    rng = random.Random(6)
    # Invented languages of one script: each has its own words, and the small one has a few documents only.
    syllables = [a + b for a in "ptkbdgmnlrsvz" for b in "aeiou"]
    vocabulary = {lang: ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(400)] for lang in ("big", "small")}
    weights = [1 / (3 + i) for i in range(400)]
    text = lambda lang: " ".join(rng.choices(vocabulary[lang], weights, k=90))
    rows = [(i, text("big"), "big") for i in range(200)] + [(1000 + i, text("small"), "small") for i in range(4)] + [(2000, "brief", "brief")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages = fit_languages(docs)
    assert [x.name for x in languages] == ["big", "small"]
    found = {r.doc_id: r.quality for r in judge(docs.where("doc_id between 1000 and 1999"), languages).collect()}
    assert len(found) == 4 and all(q.kept and q.language == "small" for q in found.values())


def test_distances_equal_their_definition(documents):
    languages = fit_languages(documents)
    compared = [r for r in judge(documents, languages).collect() if r.quality.language]
    assert len(compared) > 40
    for row in compared:
        q, text = row.quality, WORD.findall(row.text)
        language = next(x for x in languages if x.name == q.language)
        common = [text.count(w) / len(text) for w in language.words]
        assert q.word_distance == pytest.approx(jensen_shannon(common, list(language.words.values())), abs=1e-6)
        letters = "".join(text)
        groups = ("aeiou", "0123456789", ".,;:!?'\"()-", "#*$%&|<>")
        classes = [sum(c in group for c in letters) / len(letters) for group in groups]
        classes.append((len(letters.encode()) - len(letters)) / len(letters))
        assert q.class_distance == pytest.approx(jensen_shannon(classes, language.classes), abs=1e-6)


def test_empty_table_has_no_languages(documents):
    empty = documents.limit(0)
    assert fit_languages(empty) == [] and judge(empty, []).collect() == []
