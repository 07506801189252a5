"""Made-up rows for the tests: odd texts, and random ones with copied passages."""

from __future__ import annotations

import random

ODD = ["", None, " ", "\n\n", "one", "Two  words here", "é" * 30, "\x00a\x00", "日本語 の 文章", "x " * 3000]
SCHEMA = "doc_id long, text string, root string, id string, n_words int"


def rows(texts: list[str | None]) -> list[tuple]:
    """Documents with further columns whose names the operators use themselves."""
    return [(i, t, None, f"r{i}", i) for i, t in enumerate(texts)]


def corpus(seed: int, n: int, words: int = 60) -> list[str]:
    """Random texts; some copy others whole, with small edits, or in part."""
    rng = random.Random(seed)
    out: list[str] = []
    for _ in range(n):
        text = [rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 99)) for _ in range(rng.randint(1, 2 * words))]
        kind = rng.random()
        if out and kind < 0.5:
            other = rng.choice(out).split(" ")
            if kind < 0.1:
                text = other
            elif kind < 0.3:
                text = other[:]
                for _ in range(rng.randint(0, 3)):
                    text[rng.randrange(len(text))] = "edit"
            else:
                at = rng.randrange(len(other))
                text[3:3] = other[at : at + words]
        out.append(" ".join(text))
    return out
