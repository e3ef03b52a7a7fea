"""Results that are written and read back, refreshed stores, and errors for bad input."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlift.operators import cleaning
from ledgerlift.operators.account_aggregates import transaction_type_counts
from ledgerlift.plans import model_jobs, report_jobs
from ledgerlift.plans.features import kit_columns
from tests.conftest import data_dir


@pytest.mark.parametrize("job", [report_jobs.build_extended_features, report_jobs.replace_infinite_with_median_approx, report_jobs.cap_infinite_values])
def test_tables_with_kit_columns_can_be_stored(spark, scratch_dir, job):
    table = job(spark, os.path.join(data_dir(), "sf0.01"))
    table.write.parquet(os.path.join(scratch_dir, "table"))
    stored = spark.read.parquet(os.path.join(scratch_dir, "table"))
    assert stored.columns == table.columns and stored.count() > 0


def test_kit_names_differ_in_any_case():
    names = kit_columns(["Lamp", "LAMP", "Home", "Type"])
    assert names["Home"] == "kit_Home" and len({n.lower() for n in [*names.values(), "kit_type"]}) == 5


def test_more_than_ten_thousand_types(spark):
    rows = spark.range(10_100).select(F.lit("A").alias("account_id"), F.col("id").cast("string").alias("txn_type"))
    assert transaction_type_counts(rows).agg(F.count("*"), F.sum("n")).first() == (10_100, 10_100)


def test_infinities_that_the_fitted_rows_lacked(spark):
    inf = float("inf")
    seen, new = (spark.createDataFrame([(x,) for x in v], "x double") for v in ([1.0, 3.0, None], [inf, -inf, None, 2.0]))
    exprs = [("x", F.col("x"))]
    medians = cleaning.median_repair_values(seen, exprs, every=True)
    assert [r.x for r in cleaning.apply_median_repair(new, exprs, medians).collect()] == [2.0, 2.0, None, 2.0]
    caps = cleaning.cap_repair_values(seen, exprs)
    assert [r.x for r in cleaning.apply_cap_repair(new, exprs, caps).collect()] == [4.5, -1.0, None, 2.0]


def test_models_belong_to_a_ledger(spark, hand_ledger, scratch_dir):
    path = os.path.join(scratch_dir, "ledger.parquet")
    hand_ledger.write.parquet(path)
    before = model_jobs.default_model_dir(spark, scratch_dir)
    hand_ledger.limit(5).write.mode("append").parquet(path)
    assert model_jobs.default_model_dir(spark, scratch_dir) != before
