"""Prediction text and the classification report against plain Python."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from ledgerlift.plans import holdout_jobs as H
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def scores():
    return pq.read_table(os.path.join(data_dir(), "sf0.01", "holdout_scores.parquet")).to_pylist()


def _gate(r):
    likely = r["probability"] > 0.5
    return likely, (r["predicted_days"] if likely else 0.0)


def test_batch_text(spark, scores):
    got = {r["score_id"]: r for r in H.format_predictions_batch(spark, os.path.join(data_dir(), "sf0.01")).collect()}
    for r in scores:
        likely, days = _gate(r)
        g = got[r["score_id"]]
        assert g["probability_text"] == "%.2f" % r["probability"]
        assert g["days_text"] == "%.2f" % days
        assert g["likely_text"] == str(likely)


def test_single_text(spark, scores):
    got = {r["score_id"]: r for r in H.format_prediction_single(spark, os.path.join(data_dir(), "sf0.01")).collect()}
    for r in scores:
        likely, days = _gate(r)
        g = got[r["score_id"]]
        assert g["percent_text"] == f"{round(r['probability'] * 100, 2)}%"
        assert g["days_text"] == f"{round(days, 1)} days"
        assert g["likely_text"] == ("Yes" if likely else "No")


def test_rounding_edge_values(spark):
    from pyspark.sql import functions as F

    from ledgerlift.functions.formatting import fixed_decimals, rounded_repr

    values = [0.125, 2.675, 0.5, 115.4, 0.0, 1e-9, 0.005, 0.015, 1234.565, 99.995, 0.845, -0.005, -2.675, 0.375,
              1.005, 8.345, 0.0049999999999999999, 12345678.125, 0.29]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", fixed_decimals(F.col("x"), 2).alias("a"), rounded_repr(F.col("x") * 100, 2).alias("b")).collect()
    for r in rows:
        assert r["a"] == "%.2f" % r["x"], r
        assert r["b"] == repr(round(r["x"] * 100, 2)), r


def test_classification_report(spark, scores):
    got = {(r["run_id"], r["class"]): r for r in
           H.classification_report_by_run(spark, os.path.join(data_dir(), "sf0.01")).collect()}
    runs = sorted({r["run_id"] for r in scores})
    for run in runs:
        rows = [r for r in scores if r["run_id"] == run]
        pred = [int(r["probability"] > 0.5) for r in rows]
        lab = [r["label"] for r in rows]

        def div(a, b):
            return a / b if b else 0.0

        stats = {}
        for c in (0, 1):
            tp = sum(p == c and t == c for p, t in zip(pred, lab))
            npred, nlab = sum(p == c for p in pred), sum(t == c for t in lab)
            p, rc = div(tp, npred), div(tp, nlab)
            stats[c] = (p, rc, div(2 * p * rc, p + rc), nlab)
            g = got[(run, str(c))]
            assert math.isclose(g["precision"], p) and math.isclose(g["recall"], rc)
            assert math.isclose(g["f1"], stats[c][2]) and g["support"] == nlab
        n = len(rows)
        acc = got[(run, "accuracy")]
        assert math.isclose(acc["f1"], sum(p == t for p, t in zip(pred, lab)) / n) and acc["precision"] is None
        macro = got[(run, "macro avg")]
        assert math.isclose(macro["f1"], (stats[0][2] + stats[1][2]) / 2) and macro["support"] == n
        weighted = got[(run, "weighted avg")]
        assert math.isclose(weighted["recall"], (stats[0][1] * stats[0][3] + stats[1][1] * stats[1][3]) / n)
