"""Per-account aggregates of the ledger, computed in one ``groupBy``.

Every value here is a declarative aggregate (``min``/``max``, conditional
``count``/``sum``, ``stddev_samp``, null-skipping ``min_by``/``max_by``), so
Spark combines each map task's rows before the shuffle. A single account that
holds a large share of the ledger therefore sends one partial row per task,
not its raw rows, and does not form a straggler reduce task.

Rules that the aggregates implement:

* Rows with a NULL account are dropped before grouping.
* "First" and "last" follow the time order (time ascending, missing times
  last, then ``txn_seq``) and skip NULL values column by column, so one
  output row may mix values of different ledger rows.
* NaN counts as missing in every numeric aggregate.
* Payment statistics cover rows whose type is exactly ``Payment``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.expressions import (
    elapsed_days,
    first_non_null,
    ieee_div,
    is_type,
    last_non_null,
    type_filter,
    nan_to_null,
    time_order,
    time_position,
)
from ledgerlift.schema import DOUBLE_COLUMNS, NAMED_TYPES, PAYMENT, PLAN_TERMS, type_column


def keyed_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows with a non-NULL account and NaN turned into NULL."""
    cols = [F.col(c) for c in ledger.columns if c not in DOUBLE_COLUMNS]
    cols += [nan_to_null(c).alias(c) for c in DOUBLE_COLUMNS if c in ledger.columns]
    return ledger.where(F.col("account_id").isNotNull()).select(*cols)


def _partial_aggregates() -> list[Column]:
    """What :func:`account_base` keeps of the rows that share account, kit and type.

    All of it has a fixed width, so Spark keeps one entry per group in memory
    instead of sorting the rows of a whole task.
    """
    position = F.col("_position")

    def by_position(name: str, value_by, end) -> list[Column]:
        source = name.removeprefix("last_")
        known = F.when(F.col(source).isNotNull(), position)
        return [value_by(source, known).alias(name), end(known).alias(f"_at_{name}")]

    aggs = [F.min(position).alias("_first"), F.max(position).alias("_last")]
    for c in PLAN_TERMS:
        aggs += by_position(c, F.min_by, F.min)
    for c in ("last_loan_received", "last_plan_total"):
        aggs += by_position(c, F.max_by, F.max)
    return aggs + [
        F.min("txn_ts").alias("_min_ts"), F.max("txn_ts").alias("_max_ts"), F.count(F.lit(1)).alias("_n"),
        F.count("amount").alias("_n_amount"), F.avg("amount").alias("_mean"), F.var_pop("amount").alias("_variance"),
        F.sum("amount").alias("_sum"), F.min("amount").alias("_min"), F.max("amount").alias("_max"),
        F.count("days_purchased").alias("_n_days"), F.sum("days_purchased").alias("_days"),
    ]


def _merged_squares(parts: Column) -> Column:
    """Sum of squared distances from the common mean, from each part's count ``n``, ``mean`` and own ``squares``."""

    def merge(a: Column, b: Column) -> Column:
        n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        return F.struct(n.alias("n"), (a["mean"] + apart * b["n"] / n).alias("mean"),
                        (a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / n).alias("squares"))

    return F.aggregate(F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1))), F.get(parts, F.lit(0)), merge)["squares"]


def base_aggregates(types: tuple[str, ...] = NAMED_TYPES) -> list[Column]:
    """Aggregate expressions of the per-account base table, over the groups of :func:`_partial_aggregates`."""
    pay = is_type(PAYMENT)
    paid = lambda c: F.when(pay, F.col(c))
    rows_of = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).cast("bigint")
    part = F.struct(F.col("_n_amount").cast("double").alias("n"), F.col("_mean").alias("mean"), (F.col("_variance") * F.col("_n_amount")).alias("squares"))
    count, squares = F.coalesce(F.sum(paid("_n_amount")), F.lit(0)), _merged_squares(F.collect_list(F.when(pay & (F.col("_n_amount") > 0), part)))
    aggs = [F.min_by("kit_type", F.when(F.col("kit_type").isNotNull(), F.col("_first"))).alias("kit_type")]
    aggs += [F.min_by(c, f"_at_{c}").alias(c) for c in PLAN_TERMS]
    aggs += [
        F.min("_min_ts").alias("first_transaction_date"),
        F.max("_max_ts").alias("last_transaction_date"),
        F.max_by("txn_type", F.when(F.col("txn_type").isNotNull(), F.col("_last"))).alias("final_status"),
        *[F.max_by(c, f"_at_{c}").alias(c) for c in ("last_loan_received", "last_plan_total")],
        count.alias("payment_count"),
        F.try_divide(F.sum(paid("_sum")), count).alias("payment_mean"),
        F.when(count > 1, F.sqrt(squares / F.nullif(count - 1, F.lit(0)))).alias("payment_std"),
        F.coalesce(F.sum(paid("_sum")), F.lit(0.0)).alias("payment_sum"),
        F.min(paid("_min")).alias("payment_min"),
        F.max(paid("_max")).alias("payment_max"),
        F.try_divide(F.sum(paid("_days")), F.sum(paid("_n_days"))).alias("days_purchased_mean"),
        F.coalesce(F.sum(paid("_days")), F.lit(0.0)).alias("days_purchased_sum"),
        F.min(paid("_min_ts")).alias("first_payment_ts"),
        rows_of(pay).alias("n_payment_rows"),
        F.sum("_n").alias("n_rows"),
    ]
    return aggs + [rows_of(is_type(t)).alias(type_column(t)) for t in types]


def account_base(ledger: DataFrame, types: tuple[str, ...] = NAMED_TYPES) -> DataFrame:
    """One row per non-NULL account with every partial-aggregatable statistic.

    Columns: ``account_id``, first kit and plan terms, first/last transaction
    time, final status, latest running total and plan total, payment amount and
    days-purchased statistics, first payment time, row counts per named type,
    and the payment ranges used to split very large accounts.

    Rows are first grouped by account, kit and type. Texts are keys there and
    need no sorting, and an account has few such groups.
    """
    rows = keyed_rows(ledger).withColumn("_position", time_position())
    return rows.groupBy("account_id", "kit_type", "txn_type").agg(*_partial_aggregates()).groupBy("account_id").agg(*base_aggregates(types))


def account_starts(ledger: DataFrame) -> DataFrame:
    """Each account's first transaction time ``t0`` and its number of rows ``n_rows``."""
    return ledger.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.min("txn_ts").alias("t0"), F.count("*").alias("n_rows"))


def lifetime_days() -> Column:
    return elapsed_days("first_transaction_date", "last_transaction_date")


def paid_percentage() -> Column:
    """Latest running total over latest plan total, as a percentage."""
    return ieee_div(F.col("last_loan_received"), F.col("last_plan_total")) * F.lit(100.0)


# ---------------------------------------------------------------------------
# Standalone per-account queries
# ---------------------------------------------------------------------------


def first_plan_terms(ledger: DataFrame) -> DataFrame:
    """Earliest non-null kit type and plan terms per account, column by column."""
    ord_ = time_order()
    rows = keyed_rows(ledger)
    return rows.groupBy("account_id").agg(
        first_non_null("kit_type", ord_).alias("kit_type"),
        *[first_non_null(c, ord_).alias(c) for c in PLAN_TERMS],
    )


def account_date_range(ledger: DataFrame) -> DataFrame:
    """First and last transaction time per account and the floored lifetime."""
    return (
        keyed_rows(ledger)
        .groupBy("account_id")
        .agg(F.min("txn_ts").alias("first_transaction_date"), F.max("txn_ts").alias("last_transaction_date"))
        .withColumn("account_lifetime_days", lifetime_days())
    )


def final_status(ledger: DataFrame) -> DataFrame:
    """Type of each account's last transaction in time order (nulls skipped)."""
    return (
        keyed_rows(ledger)
        .groupBy("account_id")
        .agg(last_non_null("txn_type", time_order()).alias("final_status"))
    )


def payment_amount_stats(ledger: DataFrame) -> DataFrame:
    """Payment amount and days-purchased statistics of accounts with payments."""
    pays = keyed_rows(ledger).where(type_filter(PAYMENT))
    return pays.groupBy("account_id").agg(
        F.count("amount").alias("payment_count"),
        F.avg("amount").alias("payment_mean"),
        F.stddev_samp("amount").alias("payment_std"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("payment_sum"),
        F.min("amount").alias("payment_min"),
        F.max("amount").alias("payment_max"),
        F.avg("days_purchased").alias("days_purchased_mean"),
        F.coalesce(F.sum("days_purchased"), F.lit(0.0)).alias("days_purchased_sum"),
    )


def latest_balances(ledger: DataFrame) -> DataFrame:
    """Latest recorded running total and plan total per account, each where it isn't missing."""
    ord_ = time_order()
    return (
        keyed_rows(ledger)
        .groupBy("account_id")
        .agg(
            last_non_null("loan_received", ord_).alias("last_loan_received"),
            last_non_null("plan_total", ord_).alias("last_plan_total"),
        )
    )


def loan_paid_percentage(ledger: DataFrame) -> DataFrame:
    """Latest recorded running total over the latest plan total, times 100."""
    return latest_balances(ledger).select("account_id", paid_percentage().alias("loan_paid_percentage"))


def days_to_first_payment(ledger: DataFrame) -> DataFrame:
    """Floored days from an account's first transaction to its first payment."""
    pay = is_type(PAYMENT)
    return (
        keyed_rows(ledger)
        .groupBy("account_id")
        .agg(F.min("txn_ts").alias("t0"), F.min(F.when(pay, F.col("txn_ts"))).alias("first_pay"))
        .select("account_id", elapsed_days("t0", "first_pay").alias("days_to_first_payment"))
    )


def activity_flags(ledger: DataFrame) -> DataFrame:
    """0/1 flags: the account ever had a Redemption / an Incentive."""
    return (
        keyed_rows(ledger)
        .groupBy("account_id")
        .agg(
            F.max(is_type("Redemption").cast("int")).alias("has_redemptions"),
            F.max(is_type("Incentive").cast("int")).alias("has_incentives"),
        )
    )


def outcome_labels(ledger: DataFrame) -> DataFrame:
    """Final status, payoff and cancellation labels and days to payoff."""
    return (
        keyed_rows(ledger)
        .groupBy("account_id")
        .agg(
            last_non_null("txn_type", time_order()).alias("final_status"),
            F.min("txn_ts").alias("first_transaction_date"),
            F.max("txn_ts").alias("last_transaction_date"),
        )
        .select("account_id", "final_status", *label_columns())
    )


def label_columns() -> list[Column]:
    status = F.col("final_status")
    return [
        F.coalesce(status == F.lit("Payoff"), F.lit(False)).cast("int").alias("loan_completed"),
        F.coalesce(status == F.lit("Cancellation"), F.lit(False)).cast("int").alias("loan_cancelled"),
        lifetime_days().alias("time_to_payoff"),
    ]


def transaction_type_counts(ledger: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Rows per (account, transaction type), zero for pairs without rows.

    The types are every distinct non-null type of the ledger unless given. Rows
    are counted per account and type, and each account's counts become one map,
    in which every type is looked up.
    """
    rows = keyed_rows(ledger)
    if types is None:
        vocabulary = rows.where(F.col("txn_type").isNotNull()).select("txn_type").distinct()
    else:
        vocabulary = ledger.sparkSession.createDataFrame([(t,) for t in types], "txn_type string")
    counted = rows.groupBy("account_id", "txn_type").agg(F.count("*").alias("n"))
    own = F.collect_list(F.when(F.col("txn_type").isNotNull(), F.struct("txn_type", "n")))
    by_type = counted.groupBy("account_id").agg(F.map_from_entries(own).alias("_by_type"))
    return with_every_value(by_type, vocabulary, "txn_type").select(
        "account_id", "txn_type", F.coalesce(F.try_element_at("_by_type", F.col("txn_type")), F.lit(0)).cast("bigint").alias("n")
    )


#: Values of a vocabulary that travel together.
_VALUES_TOGETHER = 256


def with_every_value(rows: DataFrame, vocabulary: DataFrame, column: str) -> DataFrame:
    """Each row once for every value of ``vocabulary``, a table with the one column ``column``.

    The vocabulary stays a table of blocks of values. A row is sent to each
    block, not to each value, and only the number of blocks reaches the driver.
    """
    blocks = 1 + vocabulary.count() // _VALUES_TOGETHER
    block = F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")
    values = vocabulary.groupBy(block.alias("_block")).agg(F.collect_list(column).alias("_values"))
    sent = rows.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return sent.join(values, "_block").withColumn(column, F.explode("_values")).drop("_block", "_values")


def named_type_counts(ledger: DataFrame) -> DataFrame:
    """Per account, one count column for each named transaction type."""
    counts = [F.count_if(F.col("txn_type") == t).cast("bigint").alias(type_column(t)) for t in sorted(NAMED_TYPES)]
    return keyed_rows(ledger).groupBy("account_id").agg(*counts)


def distinct_values(df: DataFrame, column: str) -> list:
    """Sorted distinct values of a column, for callers that make each one a column or an output row per account."""
    return sorted((r[0] for r in df.select(column).distinct().collect()), key=lambda v: (v is None, v))
