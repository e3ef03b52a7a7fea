import random
import re

import numpy as np
import xxhash

from ledgerlift.llm.components import connected_components
from ledgerlift.llm.simhash import close_links, fingerprint, near_duplicates, one_of_each_group
from tests.llm.corpus import SCHEMA, groups


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    own = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def close(a, b, most=3):
    return ((a ^ b) & (1 << 64) - 1).bit_count() <= most


def test_groups_same_as_all_pairs(spark, docs):
    rng = random.Random(4)
    rows = docs.collect()
    long = next(r.text for r in rows if r.n_chars and r.n_chars > 50_000).split()
    edited = []
    for i in range(60):  # near copies, made by changing a few words of a long text
        copy = list(long[:3000])
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(3000)] = "new"
        edited.append((1000 + i, " ".join(copy), "bb", "a", 0))
    texts = {r[0]: r[1] for r in [*rows, *edited]}
    ids = sorted(texts)
    prints = [plain_fingerprint(texts[i]) for i in ids]
    want = groups(len(ids), [(i, j) for i in range(len(ids)) for j in range(i) if close(prints[i], prints[j])])
    all_docs = docs.unionAll(spark.createDataFrame(edited, SCHEMA))
    got = {r.doc_id: (r["print"] & (1 << 64) - 1, r.component_id) for r in near_duplicates(all_docs).collect()}
    assert got == {i: (p, ids[g]) for i, p, g in zip(ids, prints, want)}
    kept = [r.doc_id for r in one_of_each_group(all_docs).collect()]
    assert sorted(kept) == sorted({ids[g] for g in want})


def test_links_within_keys():
    rng = np.random.default_rng(1)
    for _ in range(60):
        n = int(rng.integers(1, 150))
        keys = np.sort(rng.integers(0, rng.integers(1, 9), n))
        prints = rng.integers(0, 2**63, 5, dtype=np.uint64)[rng.integers(0, 5, n)]
        for _ in range(rng.integers(0, 6)):
            prints = prints ^ (np.uint64(1) << rng.integers(0, 64, n, dtype=np.uint64))
        pairs = [(i, j) for i in range(n) for j in range(i) if keys[i] == keys[j] and close(int(prints[i]), int(prints[j]))]
        a, b = close_links(keys, prints, 3)
        assert len(a) < n and groups(n, zip(a.tolist(), b.tolist())) == groups(n, pairs)


def test_odd_rows(spark, no_docs):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (3, None), (4, " "), (None, "z z z")]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(odd).collect()), key=str)
    assert got == [(3, 3), (4, 3), (7, 7), (7, 7), (None, 7), (None, None)]
    assert sorted((r.doc_id for r in one_of_each_group(odd).collect()), key=str) == [3, 7, None, None]
    assert near_duplicates(no_docs).count() == one_of_each_group(no_docs).count() == 0
    assert fingerprint("Ka LO") == plain_fingerprint("ka lo") == xxhash.xxh64_intdigest("ka lo", seed=42)


def test_components(spark):
    rng = random.Random(6)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(200, 260)] + [(None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups(261, [x for x in links if None not in x])
    assert [found.get(i, i) for i in range(261)] == want
