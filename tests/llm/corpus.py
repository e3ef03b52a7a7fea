"""Small corpora that tests build: invented words in made-up languages, with odd rows."""

from __future__ import annotations

import random

SYLLABLES = {"aa": ["ka", "lo", "mi", "ru", "te"], "bb": ["sch", "ung", "ein", "pf", "üb"], "cc": ["ción", "os", "ñe", "ja", "ll"]}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, lang: str, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)]


def documents(n: int = 120, seed: int = 1) -> list[tuple]:
    """Rows of ``SCHEMA``: plain texts, then copies, a long text, and missing, empty and letterless ones."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = list(SYLLABLES)[i % 3]
        rows.append((i, " ".join(words(rng, lang, rng.randint(5, 80))), lang, "a" if i % 3 else "b"))
    rows += [(n + i, rows[0][1], "aa", "a") for i in range(40)]
    rows.append((n + 40, " ".join(words(rng, "bb", 20_000)), "bb", "a"))
    odd = [None, "", "  \n", "12 34 !?", "ka", "Ka\tLO\nmi"]
    rows += [(n + 41 + i, text, None if i % 2 else "aa", None) for i, text in enumerate(odd)]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def groups(n: int, links) -> list[int]:
    """The smallest member of each member's group, from pairs of members."""
    root = list(range(n))
    for a, b in links:
        ra, rb = root[a], root[b]
        if ra != rb:
            root = [min(ra, rb) if r in (ra, rb) else r for r in root]
    return root
