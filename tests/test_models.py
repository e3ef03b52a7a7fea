"""Model training and scoring laws, with small forests to keep the suite quick."""

from __future__ import annotations

import math
import os
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlift.plans import features as feat
from ledgerlift.plans import model_jobs as M
from ledgerlift.plans import training as T
from ledgerlift.sources.tables import read_ledger
from tests.conftest import data_dir

SMALL = T.ForestSettings(num_trees=12, max_depth=6, max_bins=32)


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="module")
def trained(spark, tables, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("models"))
    report = {(r["model"], r["metric"]): r for r in M.train_models(spark, tables, model_dir, SMALL).collect()}
    return model_dir, report


def test_training_report_laws(spark, tables, trained):
    _, report = trained
    acc = report[("completion", "accuracy")]["value"]
    auc = report[("completion", "roc_auc")]["value"]
    assert 0 <= acc <= 1 and 0.5 < auc <= 1
    split = T.with_split(feat.build_account_features(read_ledger(spark, tables)))
    test = split.where("is_test")
    n_test = test.count()
    assert report[("completion", "accuracy")]["n_test"] == n_test
    majority = max(test.where("loan_completed = 1").count(), test.where("loan_completed = 0").count()) / n_test
    assert acc >= majority - 0.02
    assert report[("timing", "mae")]["value"] >= 0
    assert report[("timing", "r2")]["value"] <= 1


def test_importances_sum_to_one(spark, trained):
    model_dir, _ = trained
    models = M.load_models(spark, model_dir)
    imp = M._importance_rows(spark, models)
    for kind in ("completion", "timing"):
        rows = imp.where(F.col("model") == kind).collect()
        assert len(rows) == 26
        assert all(0 <= r["importance"] <= 1 for r in rows)
        assert math.isclose(sum(r["importance"] for r in rows), 1.0, abs_tol=1e-9)
    top = M.top_importances(imp).collect()
    assert len(top) == 30
    by_model = {}
    for r in top:
        by_model.setdefault(r["model"], []).append(r)
    for rows in by_model.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 16))
        assert all(a["importance"] >= b["importance"] for a, b in zip(rows, rows[1:]))


def _objective(x, y, w, b):
    z = x @ w + b
    s = np.where(y == 1, 1.0, -1.0)
    return 0.5 * float(w @ w) + float(np.sum(np.logaddexp(0.0, -s * z)))


def test_logistic_objective_is_minimal(spark, tables):
    table, cols, names = M._extended_split(spark, tables)
    prepared, inputs, names = M._with_kits(M._median_prepared(table, cols), cols, names)
    train = prepared.where(~F.col("is_test"))
    model = T.fit_logistic(train, inputs)
    lr = model.stages[-1]
    rows = model.transform(train).select("kit_type", "l_features", "label").collect()
    x = np.array([r["l_features"].toArray() for r in rows], dtype=float)
    y = np.array([r["label"] for r in rows])
    assert x.shape[1] == len(names)
    kits = {}
    for r, row in zip(rows, x):  # one indicator is set: that of the account's kit
        kits.setdefault(r["kit_type"], set()).add(tuple(n for n, v in zip(names[len(cols):], row[len(cols):]) if v))
    assert all(len(found) == 1 for found in kits.values())
    assert kits.pop(None, {()}) == {()}
    found = {kit: name for kit, [(name,)] in kits.items()}
    assert all(name.startswith(f"kit_{kit}") for kit, name in found.items())
    assert len(set(found.values())) == len(found)
    w, b = lr.coefficients.toArray(), lr.intercept
    best = _objective(x, y, w, b)
    rng = np.random.default_rng(0)
    for _ in range(20):
        dw = rng.normal(size=w.shape) * 1e-3 * (np.abs(w) + 1e-6)
        assert _objective(x, y, w + dw, b) >= best * (1 - 1e-9)
    assert _objective(x, y, w, b + 1e-3) >= best * (1 - 1e-9)


def test_ten_thousand_kits_train_as_one_column(spark):
    n = 10_000
    # Kits with an even number are always paid off; every 50th account has no kit.
    accounts = spark.range(2 * n).select(
        F.when(F.col("id") % 50 != 49, F.format_string("kit %05d", F.col("id") % n)).alias("kit_type"),
        (F.col("id") % 2 == 0).cast("double").alias("label"), F.lit(1.0).alias("x0"))
    encoded, kits = T.with_kit_vector(accounts)
    assert kits == [f"kit {i:05d}" for i in range(n) if i % 50 != 49]
    assert encoded.columns == ["kit_type", "label", "x0", "kit_vector"]
    vectors = {r["kit_type"]: r["kit_vector"] for r in encoded.collect()}
    assert vectors[None].numNonzeros() == 0 and vectors[None].size == len(kits)
    assert vectors["kit 00002"].indices.tolist() == [2]
    weights = T.fit_logistic(encoded, ["x0", "kit_vector"], max_iter=20).stages[-1].coefficients.toArray()[1:]
    assert all((w > 0) == (int(kit[4:]) % 2 == 0) for kit, w in zip(kits, weights))


def test_accounts_without_any_kit_get_no_vector(spark):
    accounts = spark.createDataFrame([("a", None), ("b", None)], "account_id string, kit_type string")
    encoded, kits = T.with_kit_vector(accounts)
    assert kits == [] and encoded.columns == accounts.columns


def test_accounts_of_a_training_are_scored_without_building_them_again(spark, scratch_dir, monkeypatch):
    built, build, fit = [], M.feat.build_account_features, M._fit_and_save
    monkeypatch.setattr(M.feat, "build_account_features", lambda ledger: built.append(1) or build(ledger))
    monkeypatch.setattr(M, "_fit_and_save", lambda ledger, folder: fit(ledger, folder, T.ForestSettings(num_trees=3, max_depth=3, max_bins=16)))
    monkeypatch.setattr(M, "default_model_dir", lambda *_: scratch_dir)
    tables = os.path.join(data_dir(), "sf0.001")
    first = sorted(M.score_completion(spark, tables).collect())
    assert len(built) == 1
    assert sorted(M.score_completion(spark, tables).collect()) == first and len(built) == 2


def test_both_forests_are_fitted_at_the_same_time(hand_ledger, tmp_path, monkeypatch):
    both, saved = threading.Barrier(2, timeout=60), []

    class Model:
        def save(self, path):
            saved.append(os.path.basename(path))

    def fit(*_):
        both.wait()  # fails if the other fit doesn't start before this one ends
        return Model()

    monkeypatch.setattr(T, "fit_forest", fit)
    M._fit_and_save(hand_ledger, str(tmp_path))
    assert sorted(saved) == [T.CLASSIFIER, T.REGRESSOR]
