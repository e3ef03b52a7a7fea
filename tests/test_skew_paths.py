"""Split paths for very large keys give exactly the unsplit results."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pytest

from ledgerlift.operators.account_aggregates import account_base, account_starts
from ledgerlift.operators.sequences import payment_sequence_stats, ranges_needed, with_account_start
from ledgerlift.schema import LEDGER_SCHEMA
from tests.conftest import data_dir
from tests.oracle import _close


def _rows(df, key):
    return sorted((tuple(r[c] for c in df.columns) for r in df.collect()), key=lambda t: tuple(
        (x is None, str(x)) for x in (t[i] for i in key)))


@pytest.mark.parametrize("order", ["input", "time"])
def test_sequence_stats_split_equals_unsplit(spark, order):
    ledger = spark.read.parquet(os.path.join(data_dir(), "odd", "ledger.parquet"))
    base = account_base(ledger)
    plain = payment_sequence_stats(ledger, base, order, 30, ranges=1)
    split = payment_sequence_stats(ledger, base, order, 30, ranges=40)
    assert _rows(plain, [0]) == _rows(split, [0])


def test_larger_ledgers_get_more_ranges(spark):
    ledger = spark.read.parquet(os.path.join(data_dir(), "sf0.001", "ledger.parquet"))
    payments = ledger.where("account_id is not null and txn_type = 'Payment'").count()
    assert ranges_needed(ledger) is None
    for base in (None, account_base(ledger)):
        assert payments / ranges_needed(ledger, base, rows_per_range=5) <= 5


def test_account_start_split_equals_unsplit(spark):
    ledger = spark.read.parquet(os.path.join(data_dir(), "odd", "ledger.parquet"))
    cols = ["txn_seq", "account_id", "t0"]
    plain = with_account_start(ledger, account_starts(ledger)).select(*cols)
    split = with_account_start(ledger, account_starts(ledger), rows_per_task=50).select(*cols)
    assert _rows(plain, [0, 1]) == _rows(split, [0, 1])


def test_rollup_invariants(spark):
    from pyspark.sql import functions as F

    from ledgerlift.plans.features import build_account_features

    ledger = spark.read.parquet(os.path.join(data_dir(), "sf0.01", "ledger.parquet"))
    a = build_account_features(ledger)
    b = build_account_features(ledger.repartition(7, "txn_seq"))
    ra, rb = _rows(a, [0]), _rows(b, [0])
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert all(_close(u, v) for u, v in zip(x, y)), (x, y)
    n_acc = ledger.where(F.col("account_id").isNotNull()).select("account_id").distinct().count()
    assert a.count() == n_acc
    assert a.where(F.col("early_payment_count") > F.col("payment_count")).count() == 0


def test_base_needs_no_sorting_of_ledger_rows(spark):
    amounts = {"Home": [10.0, 30.0], "Lamp": [50.0], None: [20.0, 20.0, None]}
    rows = [(10 * k + i, "A", kit, dt.datetime(2023, 1, 1 + k), "Payment", a, a, 5.0 * k, 100.0 + i, 10.0, 1.0, 90.0)
            for k, (kit, own) in enumerate(amounts.items()) for i, a in enumerate(own)]
    base = account_base(spark.createDataFrame(rows, LEDGER_SCHEMA))
    assert "SortAggregate" not in base._jdf.queryExecution().sparkPlan().toString()
    found, paid = base.first(), [a for own in amounts.values() for a in own if a]
    assert (found.kit_type, found.plan_total, found.last_plan_total, found.last_loan_received) == ("Home", 100.0, 102.0, 10.0)
    assert (found.payment_count, found.n_payment_rows, found.payment_sum) == (5, 6, sum(paid))
    assert found.payment_mean == pytest.approx(statistics.mean(paid)) and found.payment_std == pytest.approx(statistics.stdev(paid))
