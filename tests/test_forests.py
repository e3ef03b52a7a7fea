"""Forests: large and small nodes are split alike, and no task adds up statistics for every node of a deep tree."""

import json

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor

from ledgerlift.operators import forests


@pytest.fixture(scope="module")
def rows(spark):
    made = np.random.default_rng(5).integers(0, 40, (600, 3)).astype(float)
    return spark.createDataFrame([(f"A{i}", Vectors.dense(x), float(3 * x[0] + (x[1] > 20)), float(x[0] > 10)) for i, x in enumerate(made.tolist())],
                                 ["account_id", "features", "days", "paid"]).repartition(3)


def test_trees_do_not_depend_on_where_nodes_are_split(rows):
    forest = RandomForestRegressor(labelCol="days", numTrees=3, maxDepth=20, maxBins=64, featureSubsetStrategy="all", seed=1)
    by_task = forests.fit_forest_model(rows, forest)
    added_up = forests.fit_forest_model(rows.repartition(5), forest, node_rows=50)
    scores = [{r["account_id"]: r["prediction"] for r in m.transform(rows).collect()} for m in (by_task, added_up)]
    assert scores[0] == pytest.approx(scores[1])
    assert by_task.totalNumNodes == added_up.totalNumNodes
    assert max(abs(scores[0][r["account_id"]] - r["days"]) for r in rows.collect()) < 6


def test_classes_and_importances(rows):
    forest = RandomForestClassifier(labelCol="paid", numTrees=5, maxDepth=8, maxBins=64, featureSubsetStrategy="all", seed=1)
    model = forests.fit_forest_model(rows, forest)
    assert model.transform(rows).where("prediction <> paid").count() == 0
    assert model.featureImportances.toArray().tolist() == pytest.approx([1, 0, 0])


def test_deep_trees_take_few_jobs(spark, rows):
    """Each further level used to take a job of its own, with statistics of all its nodes."""
    jobs = []
    for depth in (2, 30):
        spark.sparkContext.setJobGroup(f"depth-{depth}", "forest")
        forests.fit_forest_model(rows, RandomForestRegressor(labelCol="days", numTrees=2, maxDepth=depth, maxBins=64, seed=1))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth-{depth}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 2


def test_trees_stay_a_table(rows, tmp_path, monkeypatch):
    """What the driver and every scoring task hold of a model doesn't grow with its trees."""
    settings = dict(labelCol="days", numTrees=9, maxBins=64, seed=1)
    small, large = (forests.fit_forest_model(rows, RandomForestRegressor(maxDepth=depth, **settings)) for depth in (1, 20))
    assert large.totalNumNodes > 50 * small.totalNumNodes
    assert len(json.dumps(large.about)) < 1.1 * len(json.dumps(small.about))
    scores = {r["account_id"]: r["prediction"] for r in large.transform(rows).collect()}
    PipelineModel([large]).write().save(str(tmp_path / "saved"))
    monkeypatch.setattr(forests, "SCORED_NODES", 100)
    monkeypatch.setattr(forests, "SCORED_ROWS", 150)
    again = PipelineModel.load(str(tmp_path / "saved")).transform(rows.repartition(7))
    assert {r["account_id"]: r["prediction"] for r in again.collect()} == pytest.approx(scores)


def test_samples_without_rows_grow_no_tree(spark):
    two = spark.createDataFrame([("a", Vectors.dense(1.0), 4.0), ("b", Vectors.dense(2.0), 4.0)], ["account_id", "features", "days"])
    model = forests.fit_forest_model(two, RandomForestRegressor(labelCol="days", numTrees=40, seed=1))
    assert len(model.about["trees"]) < 40
    assert {r["prediction"] for r in model.transform(two).collect()} == {4.0}
