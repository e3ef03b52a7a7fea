import random
import re
from collections import Counter

from ledgerlift.llm.substring_dedup import remove_repeated_text
from tests.llm.corpus import words


def plain_kept(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def test_same_as_plain_windows(spark):
    rng = random.Random(11)
    shared = [words(rng, "bb", n) for n in (34, 35, 36, 50, 120)]
    texts = []
    for i in range(150):
        parts = [words(rng, "aa", rng.randint(0, 60)) for _ in range(3)]
        passage = rng.choice(shared)
        cut = rng.choice([0, 0, rng.randrange(len(passage))])
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts[0] + passage[cut:] + parts[1] + parts[2]))
    texts += [texts[3], texts[3], None, "", " \n", "one", " ".join(["again"] * 80), " ".join(["a", "b"] * 40), " ".join(words(rng, "cc", 20_000))]
    table = spark.createDataFrame([(i if i else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, kept int").repartition(4)
    for window in (35, 5):
        got = {r.doc_id or 0: (r.n_words, sum(r.span_ends) - sum(r.span_starts), r.kept) for r in remove_repeated_text(table, window).collect()}
        assert [got[i] for i in range(len(texts))] == plain_kept(texts, window)


def test_no_rows(no_docs):
    assert remove_repeated_text(no_docs).count() == 0
