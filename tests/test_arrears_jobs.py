"""Money at risk by month, against reference SQL and a hand-worked loan."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerlift.plans import arrears_jobs as A
from ledgerlift.schema import LEDGER_SCHEMA
from tests.conftest import data_dir, ts
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_as_sql(spark, folder):
    tables = os.path.join(data_dir(), folder)
    assert_matches(A.portfolio_at_risk_by_month(spark, tables), duck(tables), A.PORTFOLIO_AT_RISK_BY_MONTH_SQL)


def test_one_loan_falls_behind_and_ends(spark):
    rows = [(1, "A", "2023-01-11 00:00:00", "Payment", 10.0, 20.0), (2, "A", "2023-04-02 00:00:00", "Payoff", None, 100.0)]
    ledger = spark.createDataFrame([(seq, a, "Home", ts(t), typ, 1.0, days, paid, 100.0, 0.0, 1.0, 90.0) for seq, a, t, typ, days, paid in rows], LEDGER_SCHEMA)
    found = {(r.month, r.limit_days): (r.n_loans, r.owed, r.n_late, r.owed_late, r.at_risk_pct) for r in A.portfolio_at_risk(ledger).collect()}
    # 21, 49 and 80 days have passed by the ends of January to March, and 10 were bought.
    late, fine, none = (1, 80.0, 1, 80.0, 100.0), (1, 80.0, 0, 0.0, 0.0), (0, 0.0, 0, 0.0, None)
    want = {1: (late, fine, fine, fine), 2: (late, late, fine, fine), 3: (late, late, late, fine), 4: (none,) * 4}
    assert found == {(dt.date(2023, m, 1), k): state for m, states in want.items() for k, state in zip(A.LATE_DAYS, states)}
    assert A.portfolio_at_risk(ledger.limit(0)).isEmpty()
