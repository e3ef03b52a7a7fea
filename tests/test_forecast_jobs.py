"""Payoff forecasts, with small forests to keep the suite quick."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlift.plans import forecast_jobs as J
from ledgerlift.plans.training import FittedModel, ForestSettings
from ledgerlift.schema import STANDARD_FEATURES
from ledgerlift.sources.tables import read_ledger
from tests.conftest import data_dir
from tests.oracle import duck

SMALL = ForestSettings(num_trees=10, max_depth=4, max_bins=32)


def made_up_snapshots(spark, years):
    """Loans that are paid off if and only if their features are above 50; one feature is at times infinite."""
    rows = [(y, f"{y}-{i}", [float("inf") if i % 9 == 0 else 1.0] + [float(i)] * (len(STANDARD_FEATURES) - 1), int(i > 50 and y != 2021))
            for y in years for i in range(100)]
    return spark.createDataFrame(rows, "snapshot_year int, account_id string, features array<double>, paid_off_next_year int")


def test_backtest_learns_from_the_year_before(spark):
    found = {r.snapshot_year: r for r in J.backtest(made_up_snapshots(spark, (2021, 2022, 2023, 2025)), SMALL).collect()}
    assert sorted(found) == [2022, 2023]
    # No loan of 2021 was paid off, so there is nothing to learn for 2022.
    assert tuple(found[2022]) == (2022, 100, 100, 49, None, None, None)
    later = found[2023]
    assert (later.n_train, later.n_test, later.actual_payoffs) == (100, 100, 49)
    assert later.accuracy > 0.95 and later.roc_auc > 0.99 and abs(later.expected_payoffs - 49) < 8


def test_running_loans_and_their_balances(spark, tmp_path):
    tables = os.path.join(data_dir(), "sf0.001")
    found = {r.account_id: r for r in J.forecast_open_loans(spark, tables, str(tmp_path), SMALL).collect()}
    # Order by time with undated rows last; NaN counts as missing.
    latest = "last({0} ORDER BY txn_ts NULLS LAST, txn_seq) FILTER (WHERE {0} IS NOT NULL AND NOT isnan({0}))"
    want = dict(duck(tables).execute(f"""
        SELECT account_id, greatest({latest.format('plan_total')} - {latest.format('loan_received')}, CASE WHEN count(plan_total) > 0 AND count(loan_received) > 0 THEN 0 END)
        FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id
        HAVING coalesce(last(txn_type ORDER BY txn_ts NULLS LAST, txn_seq) FILTER (WHERE txn_type IS NOT NULL) NOT IN ('Payoff', 'Cancellation'), true)""").fetchall())
    assert {a: r.outstanding for a, r in found.items()} == pytest.approx(want)
    assert all(0 <= r.payoff_probability <= 1 for r in found.values())
    some, model = min(found), FittedModel.load(spark, str(tmp_path / "payoff"))
    ledger = read_ledger(spark, tables)
    assert J.forecast(ledger.where(F.col("account_id") == some), model).collect() == [found[some]]
    assert {r.payoff_probability for r in J.forecast(ledger, None).collect()} == {None}
