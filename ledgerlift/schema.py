"""Column names, types and vocabularies shared by the whole library."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven ledger CSV headers a file must carry, in their canonical order,
# with the snake_case column each one binds to.
REQUIRED_HEADERS: tuple[tuple[str, str], ...] = (
    ("Account ID", "account_id"),
    ("Account Kit Type", "kit_type"),
    ("Date of Transaction", "txn_ts"),
    ("Type of Transaction", "txn_type"),
    ("Value of Transaction", "amount"),
    ("Number of Days Purchased", "days_purchased"),
    ("Total Amount of Loan Received", "loan_received"),
    ("Payment Plan Total Loan Value", "plan_total"),
    ("Payment Plan Deposit", "plan_deposit"),
    ("Payment Plan Daily Rate", "plan_daily_rate"),
    ("Payment Plan Loan Duration", "plan_duration"),
)

HEADER_TO_COLUMN = dict(REQUIRED_HEADERS)

STRING_COLUMNS = ("account_id", "kit_type", "txn_type")
DOUBLE_COLUMNS = (
    "amount",
    "days_purchased",
    "loan_received",
    "plan_total",
    "plan_deposit",
    "plan_daily_rate",
    "plan_duration",
)
PLAN_TERMS = ("plan_deposit", "plan_daily_rate", "plan_duration", "plan_total")

# Typed ledger columns produced by every source (txn_seq is the input order).
LEDGER_SCHEMA = T.StructType(
    [T.StructField("txn_seq", T.LongType())]
    + [T.StructField("account_id", T.StringType()), T.StructField("kit_type", T.StringType())]
    + [T.StructField("txn_ts", T.TimestampNTZType()), T.StructField("txn_type", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in DOUBLE_COLUMNS]
)

# Transaction types the features name explicitly. Each gets an n_<type> count
# column; Payoff and Cancellation define the labels and are not features.
NAMED_TYPES: tuple[str, ...] = ("Cancellation", "Incentive", "Payment", "Payoff", "Redemption")
PAYMENT = "Payment"
PAYOFF = "Payoff"
CANCELLATION = "Cancellation"
REDEMPTION = "Redemption"
INCENTIVE = "Incentive"

# The 26 model features of the standard account table, in training order.
STANDARD_FEATURES: tuple[str, ...] = (
    "plan_deposit",
    "plan_daily_rate",
    "plan_duration",
    "plan_total",
    "payment_count",
    "payment_mean",
    "payment_std",
    "payment_sum",
    "payment_min",
    "payment_max",
    "days_purchased_mean",
    "days_purchased_sum",
    "avg_days_between_payments",
    "loan_paid_percentage",
    "n_incentive",
    "n_payment",
    "n_redemption",
    "early_payment_count",
    "early_payment_amount",
    "early_days_purchased",
    "payment_frequency",
    "avg_payment_size",
    "payment_to_loan_ratio",
    "days_purchased_ratio",
    "payment_amount_cv",
    "repayment_pace",
)

# Columns of the extended account table that never enter a model matrix.
EXTENDED_NON_FEATURES: tuple[str, ...] = (
    "account_id",
    "kit_type",
    "first_transaction_date",
    "last_transaction_date",
    "final_status",
    "loan_cancelled",
    "n_payoff",
    "n_cancellation",
    "account_lifetime_days",
    "loan_completed",
)


def type_column(txn_type: str) -> str:
    """Name of the count column for a named transaction type."""
    return "n_" + txn_type.lower()
