"""Language identification: proper probabilities, held-out accuracy, odd texts."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.texts import ODD
from tidemark.llm.language import character_trigrams, fit, identify, log_probabilities, train

SYLLABLES = {"en": "the ing and th er tion wh ou sh ly".split(), "fr": "le ment eau que oui ère tion de eux ai".split(), "de": "der sch ung ein keit ich üb von ge zu".split()}


def text(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_probabilities_after_each_context_sum_to_one():
    rng = random.Random(1)
    names = ["en", "fr"]
    keys = [character_trigrams(pa.array([text(rng, name, 300)]))[0] for name in names]
    found = [np.unique(k, return_counts=True) for k in keys]
    lang = np.repeat([0, 1], [len(f[0]) for f in found])
    models = fit(names, np.concatenate([f[0] for f in found]), lang, np.concatenate([f[1] for f in found]))
    # All letters that occur, and one that stands for all others.
    letters = np.append(models.letters[:-1], np.uint64(ord("ж")))
    for context in ("th", "eu", "qz", "  "):
        keys = (np.uint64(ord(context[0])) << np.uint64(42)) | (np.uint64(ord(context[1])) << np.uint64(21)) | letters
        assert np.allclose(np.exp(log_probabilities(models, keys)).sum(axis=0), 1.0)


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, lang, rng.randrange(10, 200)), lang, "x") for i in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    docs = spark.createDataFrame(rows + [(900, None, "en", "x"), (901, "a b", None, "x")], "doc_id long, text string, lang string, score string")
    models = train(docs, F.col("doc_id") % 5 != 0)
    found = identify(docs, models).where("doc_id % 5 = 0 and doc_id < 900").collect()
    assert len(found) == 60 and all(r.lang_pred == r.lang and 0.5 < r.score <= 1 and not r.unusual for r in found)
    odd = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, "жук пчела муха оса", "the\x00and"])], "doc_id long, text string")
    for row in identify(odd, models).collect():
        some = any(c.isalpha() for c in row.text or "")
        assert (row.lang_pred == "und") == (not some) and 0 <= row.score <= 1
        assert row.unusual or row.text != "жук пчела муха оса"
    assert train(docs.limit(0)) is None
    assert {r.lang_pred for r in identify(odd, None).collect()} == {"und"}
    assert identify(odd.limit(0), models).collect() == []


def test_rare_languages_have_a_model(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, "en", 20), "en") for i in range(1500)] + [(2000 + i, text(rng, "de", 60), "de") for i in range(10)]
    rows.append((3000, "12 34", "none"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = train(docs, F.col("doc_id") % 5 != 0)
    assert models.names == ["de", "en"]
    assert all(r.lang_pred == r.lang for r in identify(docs, models).where("doc_id % 5 = 0 and doc_id < 3000").collect())
