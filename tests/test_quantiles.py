"""Exact quantiles by counting, against numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlift.operators.evaluation import roc_auc
from ledgerlift.operators.profiling import exact_quantiles


@pytest.mark.parametrize("together", [1, 50, 1 << 20])
def test_same_as_numpy(spark, together):
    rng = np.random.default_rng(3)
    columns = {
        "spread": rng.normal(0, 1e6, 3000), "same": np.full(3000, 7.0), "tied": rng.integers(0, 3, 3000).astype(float),
        "infinite": np.where(rng.random(3000) < 0.1, np.inf, rng.random(3000)), "few": np.array([None] * 2997 + [1.0, 4.0, 2.0], dtype=object), "none": np.array([None] * 3000, dtype=object),
    }
    rows = [tuple(None if v is None else float(v) for v in r) for r in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(4).cache()
    qs = (0.0, 0.25, 0.5, 0.75, 0.9999, 1.0)
    got = {(r.column, r.q): r.value for r in exact_quantiles(df, list(columns), qs, together).collect()}
    want = {}
    for c, values in columns.items():
        values = sorted(float(v) for v in values if v is not None)
        for q in qs if values else ():
            h = q * (len(values) - 1)
            a, b = values[int(h)], values[min(int(h) + 1, len(values) - 1)]
            want[c, q] = a if h == int(h) or a == b else a + (h - int(h)) * (b - a)
    assert got == pytest.approx(want)


def test_roc_auc_of_sure_scores(spark):
    """Scores that all lie close to 0 or 1 are told apart."""
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 400)
    scores = np.where(rng.random(400) < 0.8, labels, 1 - labels) + rng.normal(0, 1e-9, 400).round(10)
    pairs = (scores[labels == 1][:, None] > scores[labels == 0]).mean() + 0.5 * (scores[labels == 1][:, None] == scores[labels == 0]).mean()
    df = spark.createDataFrame([(float(s), int(x)) for s, x in zip(scores, labels)], "probability double, label int").withColumn("run_id", F.lit("a"))
    assert roc_auc(df).first().roc_auc == pytest.approx(pairs)
