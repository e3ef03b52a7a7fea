"""Shared fixtures: one local Spark session and small hand-built ledgers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ledgerlift.schema import LEDGER_SCHEMA


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerlift-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerlift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="ledgerlift-case-")


def ts(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s)


# A hand-worked ledger covering the tricky cases: a null first kit (A),
# rows out of input order and a changed plan (B), single payments (C and c),
# no payments with a zero plan total and an event after the Payoff (D), tied
# timestamps and a null amount (E), a null date (F) and a null account.
# Every row has plan_deposit 10, plan_daily_rate 1 and plan_duration 90.
HAND_ROWS = [
    (1, "A", None, "2023-01-01 00:00:00", "Incentive", 0, 5, 0, 100),
    (2, "A", "Home", "2023-01-03 00:00:00", "Payment", 20, 20, 20, 100),
    (3, "A", "Home", "2023-01-31 23:00:00", "Payment", 30, 30, 50, 100),
    (4, "A", "Home", "2023-02-01 00:00:00", "Payment", 40, 40, 90, 100),
    (5, "A", "Home", "2023-02-10 00:00:00", "Payoff", 10, None, 100, 100),
    (6, "B", "Home", "2023-01-11 12:00:00", "Payment", 10, 10, 20, 100),
    (7, "B", "Lamp", "2023-01-01 00:00:00", "Payment", 10, 10, 10, 100),
    (8, "B", "Home", "2023-01-21 00:00:00", "Cancellation", 0, 0, None, 200),
    (9, "C", "Lamp", "2023-01-05 00:00:00", "Payment", 25, 25, 25, 100),
    (10, "D", "Lamp", "2023-01-01 00:00:00", "Payoff", 5, 5, 5, 0),
    (11, "D", "Lamp", "2023-01-06 00:00:00", "Redemption", 0, 0, 5, 0),
    (12, "E", "Home", "2023-01-01 00:00:00", "Payment", None, None, 0, 100),
    (13, "E", "Home", "2023-01-01 00:00:00", "Payoff", 100, 0, 100, 100),
    (14, "F", "Home", None, "Cancellation", 0, 0, 15, 100),
    (15, "F", "Home", "2023-01-02 00:00:00", "Payment", 15, 15, 15, 100),
    (16, "c", "Lamp", "2023-01-07 00:00:00", "Payment", 5, 5, 5, 100),
    (17, None, "Home", "2023-01-01 00:00:00", "Payment", 99, 99, 99, 100),
]


def _f(x):
    return None if x is None else float(x)


@pytest.fixture(scope="session")
def hand_ledger(spark):
    rows = [
        (seq, acc, kit, ts(t), typ, _f(a), _f(d), _f(r), _f(tot), 10.0, 1.0, 90.0)
        for seq, acc, kit, t, typ, a, d, r, tot in HAND_ROWS
    ]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


@pytest.fixture(scope="session")
def sf001(spark):
    return spark.read.parquet(os.path.join(data_dir(), "sf0.01", "ledger.parquet"))


@pytest.fixture(scope="session")
def hand_tables(spark, hand_ledger):
    """A folder of tables: the hand-worked ledger, and made-up uploads that hold account A's rows."""
    folder = tempfile.mkdtemp(prefix="ledgerlift-hand-")
    hand_ledger.coalesce(1).write.parquet(f"{folder}/ledger.parquet")
    head = ("Account ID,Account Kit Type,Date of Transaction,Type of Transaction,Value of Transaction,Number of Days Purchased,"
            "Total Amount of Loan Received,Payment Plan Total Loan Value,Payment Plan Deposit,Payment Plan Daily Rate,Payment Plan Loan Duration")
    body = [",".join("" if v is None else str(v) for v in (*row[1:], 10, 1, 90)) for row in HAND_ROWS if row[1] == "A"]
    files = [(1, "batch", None, [head, *body]), (2, "single", "a", [head, *body]), (3, "single", "nobody", [head, *body]),
             (4, "single", "A", [head.replace("Account ID", "Account"), *body])]
    spark.createDataFrame([(i, f"{i}.csv", ts("2024-01-01 00:00:00"), mode, asked) for i, mode, asked, _ in files],
                          "upload_id long, file_name string, uploaded_at timestamp_ntz, mode string, requested_account string"
                          ).write.parquet(f"{folder}/uploads.parquet")
    spark.createDataFrame([(i, k, line) for i, _, _, lines in files for k, line in enumerate(lines)],
                          "upload_id long, line_no int, line string").write.parquet(f"{folder}/upload_lines.parquet")
    return folder
