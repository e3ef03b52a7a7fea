"""Account features on the hand-worked ledger, value by value."""

from __future__ import annotations

import math

import pytest

from ledgerlift.plans.features import STANDARD_COLUMNS, build_account_features, build_extended_features

EXPECTED = {
    # column: A, B, C, D, E, F, c
    "kit_type": ["Home", "Lamp", "Lamp", "Lamp", "Home", "Home", "Lamp"],
    "final_status": ["Payoff", "Cancellation", "Payment", "Redemption", "Payoff", "Cancellation", "Payment"],
    "account_lifetime_days": [40, 20, 0, 5, 0, 0, 0],
    "n_payment": [3, 2, 1, 0, 1, 1, 1],
    "payment_count": [3, 2, 1, 0, 0, 1, 1],
    "payment_sum": [90, 20, 25, 0, 0, 15, 5],
    "payment_std": [10, 0, 0, 0, 0, 0, 0],
    "avg_days_between_payments": [14, -11, 0, 0, 0, 0, 0],
    "loan_paid_percentage": [100, 10, 25, math.inf, 100, 15, 5],
    "early_payment_count": [2, 2, 1, 0, 0, 1, 1],
    "early_payment_amount": [50, 20, 25, 0, 0, 15, 5],
    "payment_frequency": [0.075, 0.1, 0, 0, 0, 0, 0],
    "payment_to_loan_ratio": [0.9, 0.2, 0.25, 0, 0, 0.15, 0.05],
    "payment_amount_cv": [1 / 3, 0, 0, 0, 0, 0, 0],
    "repayment_pace": [2.5, 0.5, 0, math.inf, 0, 0, 0],
    "loan_completed": [1, 0, 0, 0, 1, 0, 0],
}
ACCOUNTS = ["A", "B", "C", "D", "E", "F", "c"]


@pytest.mark.parametrize("ranges", [None, 5])
def test_standard_table_values(hand_ledger, ranges):
    df = build_account_features(hand_ledger, ranges=ranges)
    assert tuple(df.columns) == STANDARD_COLUMNS
    rows = {r["account_id"]: r for r in df.collect()}
    assert sorted(rows) == sorted(ACCOUNTS)
    for col, values in EXPECTED.items():
        for acc, want in zip(ACCOUNTS, values):
            got = rows[acc][col]
            if isinstance(want, str):
                assert got == want, (col, acc)
            else:
                assert got == pytest.approx(want, abs=1e-9), (col, acc, got)


def test_extended_table_values(hand_ledger):
    df = build_extended_features(hand_ledger)
    rows = {r["account_id"]: r for r in df.collect()}
    dfp = [2, 0, 0, -1, 0, 0, 0]
    freq = [0.075, 0.1, math.inf, 0, 0, math.inf, math.inf]
    for acc, d, f in zip(ACCOUNTS, dfp, freq):
        assert rows[acc]["days_to_first_payment"] == d
        assert rows[acc]["payment_frequency"] == pytest.approx(f)
    assert "kit_Home" in df.columns and "kit_Lamp" in df.columns
    assert rows["A"]["kit_Home"] == 1 and rows["A"]["kit_Lamp"] == 0
