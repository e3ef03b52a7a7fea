"""Ledger-level jobs against their reference SQL, on sf0.01 and on odd rows."""

from __future__ import annotations

import os

import pytest

from ledgerlift.plans import ledger_jobs as J
from tests.conftest import data_dir
from tests.oracle import assert_matches, duck

CASES = [
    ("first_plan_terms", J.first_plan_terms, J.FIRST_PLAN_TERMS_SQL),
    ("account_date_range", J.account_date_range, J.ACCOUNT_DATE_RANGE_SQL),
    ("final_status", J.final_status, J.FINAL_STATUS_SQL),
    ("payment_amount_stats", J.payment_amount_stats, J.PAYMENT_AMOUNT_STATS_SQL),
    ("loan_paid_percentage", J.loan_paid_percentage, J.LOAN_PAID_PERCENTAGE_SQL),
    ("transaction_type_counts", J.transaction_type_counts, J.TRANSACTION_TYPE_COUNTS_SQL),
    ("early_payment_stats", J.early_payment_stats, J.EARLY_PAYMENT_STATS_SQL),
    ("avg_days_between_payments", J.avg_days_between_payments, J.AVG_DAYS_BETWEEN_PAYMENTS_SQL),
    ("avg_days_between_payments_by_time", J.avg_days_between_payments_by_time,
     J.AVG_DAYS_BETWEEN_PAYMENTS_BY_TIME_SQL),
    ("days_to_first_payment", J.days_to_first_payment, J.DAYS_TO_FIRST_PAYMENT_SQL),
    ("account_start_per_row", J.account_start_per_row, J.ACCOUNT_START_PER_ROW_SQL),
    ("outcome_labels", J.outcome_labels, J.OUTCOME_LABELS_SQL),
    ("activity_flags", J.activity_flags, J.ACTIVITY_FLAGS_SQL),
    ("one_hot_kit", J.one_hot_kit, J.ONE_HOT_KIT_SQL),
    ("ledger_date_parts", J.ledger_date_parts, J.LEDGER_DATE_PARTS_SQL),
    ("filter_payments", J.filter_payments, J.FILTER_PAYMENTS_SQL),
    ("filter_early_window", J.filter_early_window, J.FILTER_EARLY_WINDOW_SQL),
    ("guarded_ratios", J.guarded_ratios, J.GUARDED_RATIOS_SQL),
    ("unguarded_ratios", J.unguarded_ratios, J.UNGUARDED_RATIOS_SQL),
    ("sort_chronologically", J.sort_chronologically, J.SORT_CHRONOLOGICALLY_SQL),
    ("preview_ledger", J.preview_ledger, J.PREVIEW_LEDGER_SQL),
    ("account_history", J.account_history, J.ACCOUNT_HISTORY_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    tables = os.path.join(data_dir(), folder)
    df = job(spark, tables)
    cols = [c for c in df.columns]
    if name == "sort_chronologically":
        cols = ["position", "txn_seq", "account_id", "txn_ts", "txn_type", "amount"]
    assert_matches(df, duck(tables), sql, cols)
