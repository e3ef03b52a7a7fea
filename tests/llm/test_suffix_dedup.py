import random

import numpy as np

from ledgerlift.llm.suffix_dedup import Suffixes, remove_earlier_text
from tests.llm.corpus import words


def plain_kept(rows, window):
    """Kept bytes and removed runs by row, from a dictionary of all strings of ``window`` bytes."""
    first = {}
    late = float("inf")
    texts = [(late if i is None else i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for k in range(len(t) - window + 1):
            s = t[k : k + window]
            first[s] = min(first.get(s, late), i)
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - window + 1):
            if first[t[k : k + window]] < i:
                gone[k : k + window] = True
        out.append((len(t), bytes(b for b, g in zip(t, gone) if not g), int((np.diff(gone.astype(int)) == -1).sum())))
    return out


def test_same_as_plain_strings(spark):
    rng = random.Random(12)
    shared = [" ".join(words(rng, "cc", n)) for n in (6, 10, 15, 40, 200)]
    rows = []
    for i in range(140):
        passage = rng.choice(shared)
        a = rng.randrange(len(passage)) if rng.random() < 0.6 else 0
        own = [" ".join(words(rng, "aa", rng.randint(0, 25))) for _ in range(2)]
        rows.append((i * 7 % 151, own[0] + passage[a : a + rng.randint(30, 900)] + own[1]))
    rows += [(500, rows[5][1]), (501, rows[5][1]), (501, rows[5][1]), (None, rows[5][1]), (None, "b" * 300), (None, "b" * 300)]
    rows += [(600, None), (601, ""), (602, "a" * 300), (603, "a" * 49), (604, "a" * 120 + "é" * 60), (605, " ".join(words(rng, "bb", 15_000)))]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_bytes string").repartition(4)
    for window in (50, 12):
        got = [(r.doc_id, (r.n_bytes, bytes(r.kept), len(r.span_starts))) for r in remove_earlier_text(table, window).collect()]
        assert sorted(got, key=str) == sorted(zip([r[0] for r in rows], plain_kept(rows, window)), key=str)


def test_suffix_sort():
    rng = np.random.default_rng(2)
    for letters in (1, 2, 20):
        data = rng.integers(97, 97 + letters, 3000).astype(np.uint8)
        starts = rng.integers(0, 2950, 700)
        group = np.sort(rng.integers(0, 5, 700).astype(np.uint64))
        order, run = Suffixes(data, 50).equal_runs(starts, group)
        found = [(int(group[k]), data[starts[k] : starts[k] + 50].tobytes()) for k in order]
        assert found == sorted(found)
        assert len(set(run.tolist())) == len(set(found))


def test_no_rows(no_docs):
    assert remove_earlier_text(no_docs).count() == 0
