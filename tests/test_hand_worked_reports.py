"""Reports and design matrices on the hand-worked ledger, with expected values worked out by hand."""

from __future__ import annotations

import math

import pytest

from ledgerlift.plans import ledger_jobs as J
from ledgerlift.plans import model_jobs as M
from ledgerlift.plans import report_jobs as R
from ledgerlift.schema import LEDGER_SCHEMA
from tests.conftest import ts

#: Account A: plan terms, payments of 20, 30 and 40, and what follows from them over its 40 days.
FEATURES_OF_A = [10, 1, 90, 100, 3, 30, 10, 90, 20, 40, 30, 90, 14, 100, 1, 3, 0, 2, 50, 50, 0.075, 30, 0.9, 2.25, 1 / 3, 2.5]


def test_table_shape(spark, hand_tables):
    names = ["txn_seq", "account_id", "kit_type", "txn_ts", "txn_type", "amount", "days_purchased", "loan_received",
             "plan_total", "plan_deposit", "plan_daily_rate", "plan_duration"]
    types = ["bigint", "string", "string", "timestamp_ntz", "string"] + ["double"] * 7
    found = sorted(tuple(r) for r in R.ledger_table_shape(spark, hand_tables).collect())
    assert found == [(i + 1, n, t, 17) for i, (n, t) in enumerate(zip(names, types))]


def test_behaviour_by_outcome(spark, hand_tables):
    found = {r.loan_completed: tuple(r)[1:] for r in R.behaviour_by_outcome(spark, hand_tables).collect()}
    # A and E are paid off. C, F and c have payments but a lifetime of 0 days.
    assert found == {1: (1.0, pytest.approx(0.0375), 2), 0: (1.0, math.inf, 5)}


def test_infinities_of_the_matrix(spark, hand_tables):
    found = {r["column"]: r["n_inf"] for r in R.infinity_counts(spark, hand_tables).collect()}
    assert found == {"payment_frequency": 3, "days_purchased_ratio": 3, "repayment_pace": 5, "loan_paid_percentage": 1}
    assert tuple(R.audit_feature_matrix(spark, hand_tables).first()) == (True, False, math.inf, True)


def test_audit_and_missing_values_of_other_accounts(spark, hand_ledger, tmp_path):
    # A and B have lifetimes above 0; the new account G has a date and nothing else.
    new = spark.createDataFrame([(18, "G", None, ts("2023-01-01 00:00:00"), None, *[None] * 7)], LEDGER_SCHEMA)
    hand_ledger.where("account_id in ('A', 'B')").write.parquet(f"{tmp_path}/two/ledger.parquet")
    hand_ledger.union(new).write.parquet(f"{tmp_path}/more/ledger.parquet")
    assert tuple(R.audit_feature_matrix(spark, f"{tmp_path}/two").first()) == (False, False, 100.0, False)
    missing = {r["column"]: r["n_missing"] for r in R.account_table_null_counts(spark, f"{tmp_path}/more").collect()}
    assert {c for c, n in missing.items() if n} == {
        "kit_type", "plan_deposit", "plan_daily_rate", "plan_duration", "plan_total", "final_status", "loan_paid_percentage"}
    assert set(missing.values()) == {0, 1} and {"kit_Home", "kit_Lamp"} <= set(missing)


def test_design_matrices(spark, hand_tables):
    timing = {r.account_id: r for r in J.timing_design_matrix(spark, hand_tables).collect()}
    assert {a: r.label for a, r in timing.items()} == {"A": 40.0, "E": 0.0}
    assert timing["A"].features == pytest.approx(FEATURES_OF_A)
    scoring = M.scoring_feature_matrix(spark, hand_tables).collect()
    # The file without an account column can't be scored.
    assert sorted((r.upload_id, r.account_id) for r in scoring) == [(1, "A"), (2, "A"), (3, "A")]
    assert all(r.features == pytest.approx(FEATURES_OF_A) for r in scoring)
