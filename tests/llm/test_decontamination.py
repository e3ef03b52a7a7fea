import random
import re

from ledgerlift.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import words


def own_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items):
    own = own_words(text)
    hit, found = set(), set()
    for item_id, item in items:
        item = own_words(item)
        size = min(13, len(item))
        for k in range(len(item) - size + 1 if item else 0):
            for i in range(len(own) - size + 1):
                if own[i : i + size] == item[k : k + size]:
                    hit |= set(range(i, i + size))
                    found.add(str(item_id))
    return len(own), hit, sorted(found)


def test_same_as_plain_search(spark):
    rng = random.Random(8)
    items = [(i, " ".join(words(rng, "bb", n))) for i, n in enumerate([1, 3, 12, 13, 14, 40, 40])]
    items += [(7, items[5][1]), (8, None), (9, "!? "), (None, "ka")]
    docs = [(i, " ".join(words(rng, "aa", 30))) for i in range(20)]
    for i in range(60):
        part = own_words(items[rng.randrange(7)][1])
        a = rng.randrange(len(part))
        docs.append((20 + i, ", ".join(words(rng, "aa", rng.randint(0, 300)) + part[a : a + rng.randint(1, 40)] + words(rng, "aa", 9)).upper()))
    docs += [(100, None), (101, ""), (102, "..."), (103, items[5][1]), (103, items[5][1])]
    table = spark.createDataFrame(docs, "found long, text string")  # a name that the result has too
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for size in (4 << 20, 400):  # in one block and in several
        got = find_contamination(table, benchmark, block_bytes=size).select("document.*", "found.*").collect()
        assert len(got) == len(docs)
        for row in got:
            n, hit, ids = plain_hits(row.text, [x for x in items if x[0] is not None])
            covered = {i for a, b in zip(row.hit_starts, row.hit_ends) for i in range(a, b)}
            assert (row.n_words, covered, row["items"]) == (n, hit, ids)
    clean = [text for _, text in docs if not (h := plain_hits(text, items[:8]))[1] or 20 * len(h[1]) < h[0]]
    assert sorted((r.text for r in drop_contaminated(table, benchmark).collect()), key=str) == sorted(clean, key=str)
    assert find_contamination(table, benchmark.limit(0)).where("size(found.items) > 0").count() == 0
    assert find_contamination(table.limit(0), benchmark).count() == 0
