import math
import random

import numpy as np
import pytest

from ledgerlift.llm import hard_negatives as module
from ledgerlift.llm.hard_negatives import CoverTree, hard_negatives, mislabelled_negatives

SCHEMA = "vec_id long, label int, v array<double>, score long, q string"


def by_hand(rows, anchors, positives=5, negatives=10, low=30, high=90):
    rows = [r for r in rows if None not in r[:3]]
    width = max(len(v) for _, _, v in rows)
    full = np.array([list(v) + [0] * (width - len(v)) for _, _, v in rows], dtype=object)
    out = set()
    for i, label, v in {r[0]: r for r in rows if r[0] in anchors}.values():
        own = full @ np.array(list(v) + [0] * (width - len(v)), dtype=object)
        near = sorted((-int(s), j, other) for s, (j, other, _) in zip(own, rows) if j != i)
        for score, j, _ in [x for x in near if x[2] == label][:positives]:
            wrong = [(s, k) for s, k, other in near if other != label and low * -score <= 100 * -s <= high * -score][:negatives]
            out |= {(i, j, rank, k, -score, -s) for rank, (s, k) in enumerate(wrong, 1)}
    return sorted(out)


def clustered(n=900, seed=4):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 100, (6, 8))
    rows = [(i, i % 4, np.floor(centres[rng.integers(6)] + rng.normal(0, 8, 8)).tolist()) for i in range(n)]
    rows += [(n + i, i % 3, rows[7][2]) for i in range(450)]  # a third of the rows may be copies
    return rows + [(5000, 1, [3.0]), (5100, 0, []), (5200, None, [1.0]), (5300, 2, None), (None, 1, [1.0])]


@pytest.mark.parametrize("block, questions", [(8192, 16384), (150, 30)])
def test_same_as_all_scores(spark, monkeypatch, block, questions):
    monkeypatch.setattr(module, "BLOCK_VECTORS", block)
    monkeypatch.setattr(module, "BLOCK_QUESTIONS", questions)
    rows = clustered()
    table = spark.createDataFrame([(*r, -1, "clash") for r in rows], SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in hard_negatives(table.where("vec_id % 50 = 0"), table).collect())
    assert got and got == by_hand(rows, {i for i, *_ in rows if i is not None and i % 50 == 0})


def test_tree_covers_its_vectors():
    vectors = np.array([v for _, _, v in clustered()[:1350]])
    tree = CoverTree(vectors)
    nodes, leaves = [tree.root], 0
    while nodes:
        node = nodes.pop()
        members = tree.order[node.begin : node.end]
        assert np.linalg.norm(tree.points[members] - tree.points[node.centre], axis=1).max() <= node.radius + tree.slack
        assert not node.children or sum(c.end - c.begin for c in node.children) == len(members)
        nodes += node.children
        leaves += not node.children
    assert leaves > 5 and sorted(tree.order) == list(range(len(vectors)))


def test_embeddings_table(spark, scratch_dir):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(16)], rng.choice([*range(10), None])) for i in range(600)]
    rows += [(700, None, 1), (701, [1.0, None], 1), (707, [math.nan], 1), (800, [math.inf] * 16, 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch_dir}/embeddings.parquet")
    good = [(i, (x + 1) % 10 if i % 7 == 0 else x, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v, x in rows if x is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)]
    assert sorted(tuple(r) for r in mislabelled_negatives(spark, scratch_dir).collect()) == by_hand(good, {i for i, *_ in good if i % 100 == 0})


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(none, none).count() == 0
