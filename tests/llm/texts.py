"""Small made-up texts for tests."""

from __future__ import annotations

import random
import re

WORD = re.compile("[^\x20\x09-\x0d]+")


def words(text: str | None) -> list[str]:
    """Words of a text with A-Z as a-z."""
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    """``n`` invented words."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def changed(rng: random.Random, text: list[str], edits: int) -> list[str]:
    """A copy with some words replaced."""
    text = list(text)
    for _ in range(edits):
        text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
    return text


#: Odd texts: null, empty, blank, one word, no letters, characters outside ASCII.
ODD = [None, "", " \t\n ", "word", "Word", "a b", "A  b", "123 456", "漢字 かな", "é é ñ", " ", "🙂 🙂"]
