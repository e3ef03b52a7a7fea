"""Profiling, report and holdout jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from ledgerlift.plans import holdout_jobs as H
from ledgerlift.plans import report_jobs as R
from tests.conftest import data_dir
from tests.oracle import assert_matches, duck

CASES = [
    ("ledger_null_counts", R.ledger_null_counts, R.LEDGER_NULL_COUNTS_SQL),
    ("ledger_describe_numeric", R.ledger_describe_numeric, R.LEDGER_DESCRIBE_NUMERIC_SQL),
    ("distinct_kit_types", R.distinct_kit_types, R.DISTINCT_KIT_TYPES_SQL),
    ("distinct_transaction_types", R.distinct_transaction_types, R.DISTINCT_TRANSACTION_TYPES_SQL),
    ("kit_type_value_counts", R.kit_type_value_counts, R.KIT_TYPE_VALUE_COUNTS_SQL),
    ("transaction_type_value_counts", R.transaction_type_value_counts, R.TRANSACTION_TYPE_VALUE_COUNTS_SQL),
    ("ledger_date_span", R.ledger_date_span, R.LEDGER_DATE_SPAN_SQL),
    ("count_accounts", R.count_accounts, R.COUNT_ACCOUNTS_SQL),
    ("accounts_by_kit", R.accounts_by_kit, R.ACCOUNTS_BY_KIT_SQL),
    ("status_distribution", R.status_distribution, R.STATUS_DISTRIBUTION_SQL),
    ("outcome_rates", R.outcome_rates, R.OUTCOME_RATES_SQL),
    ("completion_by_kit", R.completion_by_kit, R.COMPLETION_BY_KIT_SQL),
    ("gate_predictions", H.gate_predictions, H.GATE_PREDICTIONS_SQL),
    ("accuracy_by_run", H.accuracy_by_run, H.ACCURACY_BY_RUN_SQL),
    ("roc_auc_by_run", H.roc_auc_by_run, H.ROC_AUC_BY_RUN_SQL),
    ("confusion_matrix_by_run", H.confusion_matrix_by_run, H.CONFUSION_MATRIX_BY_RUN_SQL),
    ("mae_by_run", H.mae_by_run, H.MAE_BY_RUN_SQL),
    ("rmse_by_run", H.rmse_by_run, H.RMSE_BY_RUN_SQL),
    ("r2_by_run", H.r2_by_run, H.R2_BY_RUN_SQL),
    ("split_train_test", H.split_train_test, H.SPLIT_TRAIN_TEST_SQL),
    ("late_arrivals_by_day", R.late_arrivals_by_day, R.LATE_ARRIVALS_BY_DAY_SQL),
    ("portfolio_by_plan_terms", R.portfolio_by_plan_terms, R.PORTFOLIO_BY_PLAN_TERMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    tables = os.path.join(data_dir(), folder)
    assert_matches(job(spark, tables), duck(tables), sql, rel=1e-7)
