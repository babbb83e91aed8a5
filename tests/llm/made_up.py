"""Made-up prose for the tests of corpus operations."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row int, size string, doc string"
SYLLABLES = {"en": "the and ing er th on re ti en or".split(), "de": "der und sch ein ung ch ie zu ber ß".split()}
COMMON = {"en": "the of and to in".split(), "de": "der die und ein zu".split()}


def prose(rng: random.Random, lang: str = "en", words: int = 120) -> str:
    """Made-up sentences that look alike within a language."""
    out = []
    for i in range(words):
        word = rng.choice(COMMON[lang]) if rng.random() < 0.4 else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        out.append(word + (".\n" if i % 40 == 39 else ". " if i % 12 == 11 else " "))
    return "".join(out).strip()


def with_extras(rows: list[tuple]) -> list[tuple]:
    """Rows of ``doc_id, text, lang, source`` with columns whose names the operations use themselves."""
    return [(*r, None if r[1] is None else len(r[1]), "x", 1, None, "y") for r in rows]
