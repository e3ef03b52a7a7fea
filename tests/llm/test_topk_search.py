import math
import random

from ledgerlift.llm.topk_search import top_k, whole_components


def test_same_as_all_scores(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.25, rng.uniform(-1, 1)]) for _ in range(8)]) for i in range(300)]
    rows += [(300, rows[20][1]), (301, rows[20][1]), (302, None), (303, [1.0, None] * 4), (304, [math.nan] * 8), (305, [math.inf] * 8), (306, [0.5]), (320, [])]
    vectors = whole_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = sorted(tuple(r) for r in top_k(vectors.where("vec_id % 20 = 0"), vectors, k=7).collect())

    import numpy as np

    good = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in good if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)[:7]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == sorted(want)


def test_few_and_no_candidates(spark):
    vectors = whole_components(spark.createDataFrame([(0, [1.0]), (1, [0.5]), (1, [0.5])], "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in top_k(vectors.where("vec_id = 0"), vectors).collect()] == [(0, 1, 1, 2048), (0, 2, 1, 2048)]
    assert top_k(vectors.limit(0), vectors).count() == top_k(vectors, vectors.limit(0)).count() == 0
