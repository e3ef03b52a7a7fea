"""Infinity repairs on hand-made columns, and plans without Python UDFs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlift.operators import cleaning

INF = math.inf
CASES = [
    # input, median repair, cap repair
    ([1.0, 4.0, INF, -INF, None], [1.0, 4.0, 2.5, 2.5, 2.5], [1.0, 4.0, 6.0, -1.0, None]),
    ([-4.0, -2.0, INF, -INF], [-4.0, -2.0, -3.0, -3.0], [-4.0, -2.0, -3.0, -6.0]),
    ([INF, -INF], [None, None], [0.0, 0.0]),
    ([INF, -INF, None], [None, None, None], [None, -1.0, None]),
    ([1.0, None], [1.0, None], [1.0, None]),
]


@pytest.mark.parametrize("values,median,cap", CASES)
def test_repairs(spark, values, median, cap):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    exprs = [("x", F.col("x"))]
    med = cleaning.apply_median_repair(df, exprs, cleaning.median_repair_values(df, exprs), keep=["i"])
    capped = cleaning.apply_cap_repair(df, exprs, cleaning.cap_repair_values(df, exprs), keep=["i"])
    assert [r["x"] for r in med.orderBy("i").collect()] == median
    assert [r["x"] for r in capped.orderBy("i").collect()] == cap


def test_audit_and_counts(spark):
    df = spark.createDataFrame([(1.0, INF), (float("nan"), 2.0), (3e10, None)], "a double, b double")
    exprs = [("a", F.col("a")), ("b", F.col("b"))]
    row = cleaning.audit_matrix(df, exprs).first()
    assert row["has_inf"] and row["has_missing"] and row["max_abs"] == INF and row["too_large"]
    counts = {r["column"]: r["n_inf"] for r in cleaning.infinity_counts(df, exprs).collect()}
    assert counts == {"b": 1}


def test_main_plans_run_no_python(spark, sf001):
    from ledgerlift.plans.features import build_account_features
    from ledgerlift.plans.report_jobs import completion_by_kit_table

    for df in (build_account_features(sf001), completion_by_kit_table(sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan
