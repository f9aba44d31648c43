"""Small document tables with the odd rows every operator must take.  All texts are made up for the tests."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = "the a tree river stone walks slowly over green hills and old houses near Été naïve 北京 42 x7 don't".split()


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed).choices(VOCABULARY, k=words)
    return " ".join(w + random.Random(f"{seed}{i}").choice(["", "", "", ",", ".", "\n", "  "]) for i, w in enumerate(chosen))


def odd_documents() -> list[tuple]:
    """Nulls in each column, empty and blank texts, a repeated row, a repeated id, ties and a very long text."""
    same = prose(1, 80)
    texts = [None, "", " \n\t ", "one", "two words", same, same, prose(2, 60), prose(3, 200), prose(4, 30_000), "x" * 30_000]
    rows = [(i, text, "en" if i % 2 else None, None, None) for i, text in enumerate(texts)]
    return [*rows, rows[7], (8, prose(5, 70), "de", "web", 1), (None, prose(6, 70), "de", "web", 1), (None, None, None, None, None)]
