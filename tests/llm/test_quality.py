import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlift.llm.quality import fit_quality, isotonic, score_quality, with_statistics
from tests.llm.corpus import words


def described(spark, rows):
    return with_statistics(spark.createDataFrame(rows, "doc_id long, text string, score string, label int")).select(
        "document", "statistics", "document.label", F.expr("cast(document.doc_id % 4 as int)").alias("fold"))


def test_unseen_rows_are_ranked(spark):
    rng, rows = random.Random(2), []
    for i in range(900):
        text = words(rng, "aa", rng.randint(20, 60))
        label = int(rng.random() < 0.7)
        rows.append((i, " ".join(text if label else [w for w in text[:10] for _ in range(4)]), "own", label))
    seen, unseen = described(spark, rows[:600]), described(spark, rows[600:])
    found = score_quality(unseen, fit_quality(seen)).select("label", "score", "document.score").toPandas().to_numpy()
    good, poor = found[found[:, 0] == 1, 1], found[found[:, 0] == 0, 1]
    assert np.mean(good[:, None] > poor) > 0.98
    assert good.min() >= 0 and good.max() <= 1 and set(found[:, 2]) == {"own"}


def test_odd_texts_and_labels(spark):
    rows = [(i, text, None, 1) for i, text in enumerate([None, "", " ", "a", "é" * 50_000, "a b " * 20_000])]
    one_label = fit_quality(described(spark, rows))
    assert {r.score for r in score_quality(described(spark, rows), one_label).select("score").collect()} == {1.0}
    nothing = fit_quality(described(spark, rows).limit(0))
    assert {r.score for r in score_quality(described(spark, rows), nothing).select("score").collect()} == {0.0}


def test_isotonic():
    x, heights = isotonic(np.arange(5), np.array([0.1, 0.5, 0.3, 0.3, 0.9]), np.array([1, 1, 1, 2, 1]))
    assert np.allclose(heights, [0.1, 0.35, 0.9]) and np.allclose(x, [0, 2.25, 4])
