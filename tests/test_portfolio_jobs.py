"""The cleaned ledger, payoff curves and yearly snapshots."""

from __future__ import annotations

import datetime as dt
import os
import threading

import pytest
from pyspark.sql import functions as F

from ledgerlift.plans import portfolio_jobs as P
from ledgerlift.plans.features import build_account_features, completion_design_matrix
from ledgerlift.sources.tables import read_ledger
from tests.conftest import data_dir
from tests.oracle import assert_matches, duck

CASES = [(P.clean_ledger, P.CLEAN_LEDGER_SQL), (P.payoff_curves_by_cohort, P.PAYOFF_CURVES_BY_COHORT_SQL)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=["clean_ledger", "payoff_curves_by_cohort"])
def test_job_matches_sql(spark, folder, job, sql):
    tables = os.path.join(data_dir(), folder)
    assert_matches(job(spark, tables), duck(tables), sql)


def test_cleaning_twice_changes_only_the_copies(spark):
    once = P.clean_ledger(spark, os.path.join(data_dir(), "odd"))
    twice = P.merge_deliveries(once.drop("n_copies"))
    assert {r.n_copies for r in twice.select("n_copies").distinct().collect()} == {1}
    assert twice.drop("n_copies").exceptAll(once.drop("n_copies")).isEmpty() and twice.count() == once.count()


def test_large_ledgers_are_cleaned_in_small_tasks(spark):
    day = F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz")
    ledger = spark.range(60, numPartitions=1).select(
        F.col("id").alias("txn_seq"), (F.col("id") % 20).cast("string").alias("account_id"), F.lit("Home").alias("kit_type"), day.alias("txn_ts"),
        F.lit("Payment").alias("txn_type"), *[F.lit(1.0).alias(c) for c in P.AMOUNTS], day.alias("ingested_at"))
    small = P.merge_deliveries(ledger, rows_per_task=10)
    assert "RepartitionByExpression" in small._jdf.queryExecution().analyzed().toString()
    assert sorted((r.txn_seq, r.n_copies) for r in small.collect()) == [(i, 3) for i in range(20)]
    assert small.exceptAll(P.merge_deliveries(ledger)).isEmpty()


def test_snapshots_use_only_what_had_arrived(spark):
    ledger = read_ledger(spark, os.path.join(data_dir(), "sf0.001"))
    found = P.yearly_snapshots(ledger)
    first = found.agg(F.min("snapshot_year")).first()[0]
    known = ledger.where(F.col("ingested_at") < F.lit(dt.datetime(first, 1, 1)).cast("timestamp_ntz"))
    accounts = build_account_features(known).where("final_status is null or final_status not in ('Payoff', 'Cancellation')")
    want = {r.account_id: r.features for r in completion_design_matrix(accounts).collect()}
    got = {r.account_id: r.features for r in found.where(F.col("snapshot_year") == first).collect()}
    assert got == want and got


def test_snapshots_of_a_single_year_are_empty(spark):
    ledger = read_ledger(spark, os.path.join(data_dir(), "sf0.001"))
    assert P.yearly_snapshots(ledger.where(F.year("ingested_at") == 2022)).isEmpty()


def test_snapshots_are_built_at_the_same_time(spark, monkeypatch):
    ledger = read_ledger(spark, os.path.join(data_dir(), "sf0.001")).where(F.year("ingested_at").between(2021, 2024))
    both = threading.Barrier(2, timeout=60)

    def build(rows):
        both.wait()  # fails if the other year doesn't start before this one ends
        return build_account_features(rows)

    monkeypatch.setattr(P.feat, "build_account_features", build)
    assert {r[0] for r in P.yearly_snapshots(ledger).select("snapshot_year").distinct().collect()} == {2022, 2023}
