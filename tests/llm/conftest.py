"""Documents that the tests build themselves; all texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {"en": "the an ing er on tion re st".split(), "fr": "le é eau ou que ç ai ment".split(), "de": "ein ch sch ü ung ge keit ß".split()}


def prose(rng: random.Random, lang: str, words: int) -> str:
    made = ("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))
    return " ".join(w + "." * (rng.random() < 0.1) for w in made).capitalize()


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


ODD_ROWS = [
    (901, None, None, None), (902, "", "en", "a"), (903, " \n\t ", None, "a"), (904, "…!?", "fr", None),
    (905, "word " * 30_000, "en", "a"), (905, "word " * 30_000, "en", "a"), (906, "x" * 200_000, None, "b"), (907, "one two", "en", "b"),
]
