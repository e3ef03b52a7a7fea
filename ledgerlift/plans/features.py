"""The per-account feature and label tables.

``build_account_features`` is the standard table the models train on (37
columns); ``build_extended_features`` is the exploratory variant with
unguarded ratios, days to first payment, activity flags and one indicator
column per kit type.

Plan: one partial-aggregating ``groupBy`` over the ledger (the base table),
one ordered pass over payment rows for gaps and the early window (see
:mod:`ledgerlift.operators.sequences`), and a join of the two on the account,
whose sides are both already partitioned by account. No Python UDF runs.
"""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.expressions import elapsed_days, ieee_div
from ledgerlift.operators.account_aggregates import (
    account_base,
    distinct_values,
    label_columns,
    lifetime_days,
    paid_percentage,
)
from ledgerlift.operators.sequences import payment_sequence_stats
from ledgerlift.schema import NAMED_TYPES, STANDARD_FEATURES, type_column
from ledgerlift.session import stable

EARLY_DAYS = 30

STANDARD_COLUMNS: tuple[str, ...] = (
    "account_id",
    "kit_type",
    "plan_deposit",
    "plan_daily_rate",
    "plan_duration",
    "plan_total",
    "first_transaction_date",
    "last_transaction_date",
    "account_lifetime_days",
    "final_status",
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
    *[type_column(t) for t in NAMED_TYPES],
    "early_payment_count",
    "early_payment_amount",
    "early_days_purchased",
    "payment_frequency",
    "avg_payment_size",
    "payment_to_loan_ratio",
    "days_purchased_ratio",
    "payment_amount_cv",
    "repayment_pace",
    "loan_completed",
    "loan_cancelled",
    "time_to_payoff",
)

RATIO_COLUMNS = (
    "payment_frequency",
    "avg_payment_size",
    "payment_to_loan_ratio",
    "days_purchased_ratio",
    "payment_amount_cv",
    "repayment_pace",
)


def _ratio_inputs() -> dict[str, Column]:
    return {
        "count": F.col("payment_count").cast("double"),
        "sum": F.col("payment_sum"),
        "mean": F.col("payment_mean"),
        "std": F.col("payment_std"),
        "days": F.col("days_purchased_sum"),
        "life": F.col("account_lifetime_days").cast("double"),
        "total": F.col("plan_total"),
        "paid": F.col("loan_paid_percentage"),
    }


def guarded_ratio_columns() -> list[Column]:
    """The six behaviour ratios, 0 unless the denominator is positive.

    Inputs are the raw (unfilled) aggregates: an account without payments has
    NULL inputs and gets 0, while an infinite paid percentage stays infinite.
    """
    x = _ratio_inputs()

    def guarded(num: Column, den: Column, cond: Column) -> Column:
        value = F.coalesce(ieee_div(num, den), F.lit(0.0))
        return F.when(F.coalesce(cond, F.lit(False)), value).otherwise(F.lit(0.0))

    return [
        guarded(x["count"], x["life"], x["life"] > 0).alias("payment_frequency"),
        guarded(x["sum"], x["count"], x["count"] > 0).alias("avg_payment_size"),
        guarded(x["sum"], x["total"], x["total"] > 0).alias("payment_to_loan_ratio"),
        guarded(x["days"], x["life"], x["life"] > 0).alias("days_purchased_ratio"),
        guarded(x["std"], x["mean"], (x["mean"] > 0) & (x["std"] > 0)).alias("payment_amount_cv"),
        guarded(x["paid"], x["life"], x["life"] > 0).alias("repayment_pace"),
    ]


def unguarded_ratio_columns() -> list[Column]:
    """The six ratios with plain IEEE division (x/0 infinite, 0/0 NULL)."""
    x = _ratio_inputs()
    return [
        ieee_div(x["count"], x["life"]).alias("payment_frequency"),
        ieee_div(x["sum"], x["count"]).alias("avg_payment_size"),
        ieee_div(x["sum"], x["total"]).alias("payment_to_loan_ratio"),
        ieee_div(x["days"], x["life"]).alias("days_purchased_ratio"),
        ieee_div(x["std"], x["mean"]).alias("payment_amount_cv"),
        ieee_div(x["paid"], x["life"]).alias("repayment_pace"),
    ]


def materialized_base(ledger: DataFrame) -> DataFrame:
    """The per-account base aggregate, written once and read back.

    The base feeds the split of very large accounts, the account start times
    and the final join; materialising it keeps that to one scan of the ledger.
    """
    return stable(account_base(ledger), "account-base")


def account_rollup(
    ledger: DataFrame,
    early_days: int = EARLY_DAYS,
    ranges: int | None = None,
    base: DataFrame | None = None,
) -> DataFrame:
    """Raw per-account aggregates before ratios and fills (one row per account).

    Payment statistics, gap and early columns are NULL for accounts without
    payment rows; ``n_early_rows`` is NULL or 0 without early payments.
    """
    if base is None:
        base = materialized_base(ledger)
    seq = payment_sequence_stats(ledger, base, "input", early_days, ranges)
    sequence_columns = ["avg_days_between_payments", "early_payment_count", "early_payment_amount", "early_days_purchased", "n_early_rows"]
    return base.join(seq, "account_id", "left").select(*base_columns(), *sequence_columns)


def base_columns() -> list[Column]:
    """The account table's columns that need no order of payments, from an account base."""
    no_amounts = F.col("payment_count") == 0
    return [
        "account_id",
        "kit_type",
        "plan_deposit",
        "plan_daily_rate",
        "plan_duration",
        "plan_total",
        "first_transaction_date",
        "last_transaction_date",
        lifetime_days().alias("account_lifetime_days"),
        "final_status",
        # Accounts without payment rows have no payment statistics at all.
        *[
            F.when(F.col("n_payment_rows") > 0, F.col(c)).alias(c)
            for c in ("payment_count", "payment_sum", "days_purchased_sum")
        ],
        F.when(~no_amounts, F.col("payment_mean")).alias("payment_mean"),
        "payment_std",
        "payment_min",
        "payment_max",
        "days_purchased_mean",
        paid_percentage().alias("loan_paid_percentage"),
        *[type_column(t) for t in NAMED_TYPES],
        "first_payment_ts",
        "n_payment_rows",
    ]


def build_account_features(ledger: DataFrame, early_days: int = EARLY_DAYS, ranges: int | None = None) -> DataFrame:
    """The standard account table: 37 columns, one row per non-null account.

    Ratios are computed before the zero fill; afterwards every NULL numeric
    column is 0 while infinities stay.
    """
    acc = account_rollup(ledger, early_days, ranges)
    acc = acc.select("*", *guarded_ratio_columns(), *label_columns())
    numeric = [c for c in STANDARD_COLUMNS if c not in ("account_id", "kit_type", "final_status",
                                                       "first_transaction_date", "last_transaction_date")]
    out = [F.col(c) for c in STANDARD_COLUMNS[:2]]
    for c in STANDARD_COLUMNS[2:]:
        out.append(F.coalesce(F.col(c), F.lit(0)).cast(_standard_type(c)).alias(c) if c in numeric else F.col(c))
    return acc.select(*out)


_BIGINT = {"account_lifetime_days", "payment_count", "early_payment_count", "time_to_payoff",
           *[type_column(t) for t in NAMED_TYPES]}
_INT = {"loan_completed", "loan_cancelled"}


def _standard_type(c: str) -> str:
    if c in _BIGINT:
        return "bigint"
    if c in _INT:
        return "int"
    return "double"


# ---------------------------------------------------------------------------
# Extended table
# ---------------------------------------------------------------------------

EXTENDED_ZERO_FILL = (
    "payment_count",
    "payment_mean",
    "payment_std",
    "payment_sum",
    "payment_min",
    "payment_max",
    "days_purchased_mean",
    "days_purchased_sum",
    "avg_days_between_payments",
    "early_payment_count",
    "early_payment_amount",
    "early_days_purchased",
    *RATIO_COLUMNS,
)


def kit_columns(kits: list[str]) -> dict[str, str]:
    """Names of the kits' indicator columns, unique in any letter case.

    A kit that differs from another only in case gets a suffix made from its exact text.
    """
    spellings = Counter(kit.lower() for kit in [*kits, "type"])
    suffix = lambda kit: f"_{zlib.crc32(kit.encode()):08x}" if spellings[kit.lower()] > 1 else ""
    return {kit: f"kit_{kit}{suffix(kit)}" for kit in kits}


def account_kits(base: DataFrame) -> list[str]:
    """Sorted distinct first kits of the accounts (the indicator vocabulary)."""
    return distinct_values(base.where(F.col("kit_type").isNotNull()), "kit_type")


def extended_columns(kits: list[str]) -> list[str]:
    return [
        "account_id",
        "kit_type",
        "plan_deposit",
        "plan_daily_rate",
        "plan_duration",
        "plan_total",
        "first_transaction_date",
        "last_transaction_date",
        "account_lifetime_days",
        "final_status",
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
        *[type_column(t) for t in NAMED_TYPES],
        "early_payment_count",
        "early_payment_amount",
        "early_days_purchased",
        "payment_frequency",
        "avg_payment_size",
        "payment_to_loan_ratio",
        "days_purchased_ratio",
        "payment_amount_cv",
        "days_to_first_payment",
        "repayment_pace",
        "loan_completed",
        "loan_cancelled",
        "has_redemptions",
        "has_incentives",
        *kit_columns(kits).values(),
    ]


def extended_rollup(
    ledger: DataFrame,
    kits: list[str] | None = None,
    early_days: int = EARLY_DAYS,
    ranges: int | None = None,
) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """The extended table as a DataFrame of raw aggregates plus one
    ``(name, expression)`` pair per output column.

    Kit values may differ only in letter case, and Spark resolves column names
    case-insensitively, so callers that work column by column (audits,
    repairs, matrices) use these expressions instead of looking kit columns up
    by name. The kit vocabulary is collected from the ledger unless given.
    """
    base = materialized_base(ledger)
    if kits is None:
        kits = account_kits(base)
    acc = account_rollup(ledger, early_days, ranges, base=base)
    acc = acc.select(
        "*",
        *[c.alias("_u_" + n) for c, n in zip(unguarded_ratio_columns(), RATIO_COLUMNS)],
        *label_columns(),
        elapsed_days("first_transaction_date", "first_payment_ts").alias("_dfp"),
    )
    # Audits, repairs and model studies read the rollup several times.
    acc = stable(acc, "extended-rollup")
    names = kit_columns(kits)
    kit_set = set(names.values())
    exprs: list[tuple[str, Column]] = []
    for c in extended_columns(kits):
        src = F.col("_u_" + c) if c in RATIO_COLUMNS else None
        if c in EXTENDED_ZERO_FILL:
            e = F.coalesce(src if src is not None else F.col(c), F.lit(0)).cast(_standard_type(c))
        elif c == "days_to_first_payment":
            e = F.coalesce(F.col("_dfp"), F.lit(-1)).cast("bigint")
        elif c == "has_redemptions":
            e = (F.col("n_redemption") > 0).cast("int")
        elif c == "has_incentives":
            e = (F.col("n_incentive") > 0).cast("int")
        elif c in kit_set and c != "kit_type":
            continue
        else:
            e = F.col(c)
        exprs.append((c, e))
    exprs += [(names[k], F.coalesce(F.col("kit_type") == F.lit(k), F.lit(False)).cast("int")) for k in kits]
    return acc, exprs


def build_extended_features(
    ledger: DataFrame,
    kits: list[str] | None = None,
    early_days: int = EARLY_DAYS,
    ranges: int | None = None,
) -> DataFrame:
    """The exploratory account table.

    Differences from the standard table: ratios are unguarded (infinities and
    NULLs possible before the fill), days to first payment (-1 if never paid),
    redemption/incentive flags and one 0/1 column per kit (``kit_<value>``,
    exact text, none dropped; an account without kit has all zeros). Only the
    payment, early, gap and ratio columns are zero-filled; plan terms and the
    paid percentage keep their NULLs. There is no ``time_to_payoff`` column.
    """
    acc, exprs = extended_rollup(ledger, kits, early_days, ranges)
    return acc.select(*[e.alias(n) for n, e in exprs])


def extended_matrix_exprs(exprs: list[tuple[str, Column]]) -> list[tuple[str, Column]]:
    """The model features of an extended table, as ``(name, double expression)``."""
    from ledgerlift.schema import EXTENDED_NON_FEATURES

    return [(n, e.cast("double")) for n, e in exprs if n not in EXTENDED_NON_FEATURES]


# ---------------------------------------------------------------------------
# Design matrices
# ---------------------------------------------------------------------------


def feature_array(names: list[str] | tuple[str, ...] = STANDARD_FEATURES) -> Column:
    """The named columns as one ``array<double>`` in the given order."""
    return F.array(*[F.col(c).cast("double") for c in names])


def completion_design_matrix(accounts: DataFrame) -> DataFrame:
    """``account_id``, the 26 standard features, and the payoff label."""
    return accounts.select("account_id", feature_array().alias("features"), F.col("loan_completed").alias("label"))


def timing_design_matrix(accounts: DataFrame) -> DataFrame:
    """The 26 features of paid-off accounts with days to payoff as label."""
    return accounts.where(F.col("loan_completed") == 1).select(
        "account_id", feature_array().alias("features"), F.col("time_to_payoff").cast("double").alias("label")
    )


def guarded_ratios(ledger: DataFrame) -> DataFrame:
    return account_base(ledger).select(*base_columns()).select("account_id", *guarded_ratio_columns())


def unguarded_ratios(ledger: DataFrame) -> DataFrame:
    return account_base(ledger).select(*base_columns()).select("account_id", *unguarded_ratio_columns())
