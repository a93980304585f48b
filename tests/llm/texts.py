"""Random texts made up for the tests, and rows that are odd on purpose."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
DOCUMENTS = "doc_id long, text string, lang string, source string"


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n))


def edited(rng: random.Random, text: str, changes: int) -> str:
    """A copy of ``text`` with some words replaced."""
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, one very long word, mixed white space and case, and repeated rows."""
    return [None, "", " \t\n", "one", "Two words", "x" * 70_000, "A\tb\x0bC\r\nd  e ", "same text here", "same text here", "ü é 漢字 🙂"]
