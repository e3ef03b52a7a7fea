import random
import re
from collections import Counter

import numpy as np

from ledgerlift.llm import collocations as module
from ledgerlift.llm.collocations import collocations, equal_parts


def by_hand(rows, longest=3, least=10, absorbed=50, best=2000):
    n, counts = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for i in range(len(words)) for k in range(1, longest + 1) if i + k <= len(words))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k, counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        found[lang, *words] = (a, *min(cuts))
    held = {(lang, *words[i : i + k]): 0 for lang, *words in found for k in range(2, len(words)) for i in range(len(words) - k + 1)}
    for lang, *words in found:
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                held[lang, *words[i : i + k]] = max(held[lang, *words[i : i + k]], found[lang, *words][0])
    out = []
    for lang in n:
        own = [(-score, -a, " ".join(words).encode(), l, r) for (x, *words), (a, score, _, l, r) in found.items() if x == lang and 100 * held.get((x, *words), -1) < absorbed * a]
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(own)[:best], 1)]
    return sorted(out)


def texts(n=400):
    rng = random.Random(5)
    words = ["New", "york", "Ünder", "the", "of", "a", "b", "ſ", "𝒳", "c-d", " ", "x\r"] + [f"w{i}" for i in range(30)]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [("".join(w + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n"]) for w in rng.choices(words, weights, k=rng.randint(0, 40))), rng.choice(["en", "en", "de", None])) for _ in range(n)]
    rows += [("same line again, same line", "en")] * 50  # a third of the rows may be copies
    return rows + [(None, "en"), ("", "fr"), (" .,\n", None), ("one", "it"), ("tick tock " * 20_000, "de")]


SCHEMA = "text string, lang string, word string, n long"


def test_same_as_counting_by_hand(spark, monkeypatch):
    rows = texts()
    docs = spark.createDataFrame([(*r, "clash", -1) for r in rows], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in collocations(docs).collect())
    assert got == by_hand(rows) and got
    monkeypatch.setattr(module, "WORD_SUFFIXES", 100)  # common first words are dealt over tasks
    monkeypatch.setattr(module, "SAMPLE", 3)
    monkeypatch.setattr(module, "TASK_SUFFIXES", 1000)
    monkeypatch.setattr(module, "RUN_BYTES", 500)
    assert sorted(tuple(r) for r in collocations(docs).collect()) == got
    assert sorted(tuple(r) for r in collocations(docs, longest=4, least=5, best=30).collect()) == by_hand(rows, 4, 5, best=30)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(None, None, None, None)], SCHEMA)).count() == 0


def test_quicksort_counts_every_prefix():
    rng = np.random.default_rng(1)
    columns = np.minimum.accumulate(rng.integers(-1, 6, (3, 500)), axis=0)
    columns[0] = np.abs(columns[0])
    columns[1:][:, :][columns[1:] > 3] = -1
    columns[2][columns[1] < 0] = -1
    weights = rng.integers(1, 4, 500)
    want = Counter()
    for row, w in zip(columns.T.tolist(), weights.tolist()):
        for k in range(1, 4):
            if row[k - 1] >= 0:
                want[tuple(row[:k])] += w
    depth, row, n = equal_parts(columns.copy(), weights, [5, 5, 5])
    assert {tuple(columns[:d, r].tolist()): c for d, r, c in zip(depth.tolist(), row.tolist(), n.tolist())} == {k: v for k, v in want.items() if v >= 5}
