"""Order-dependent payment statistics, safe against very large accounts.

Two account features depend on the order of an account's rows rather than on
a commutative aggregate:

* the mean floored gap in days between consecutive payment rows, taken in
  input order (``txn_seq``) or in time order, and
* the early-window statistics, which compare each payment with the account's
  first transaction time ``t0``.

A plain window partitioned by account would send all rows of one account to
one task. Instead, payments are range-partitioned by account and order, so
every range holds a similar number of rows and a large account spans many of
them. The window runs per (account, range), each reports its own gap sum and
its first and last row, and a second, small window over these summaries adds
the gaps between ranges. All accounts follow the same rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.functions.expressions import elapsed_days, type_filter
from ledgerlift.operators.account_aggregates import account_starts, keyed_rows
from ledgerlift.operators.skew import ROWS_PER_TASK, salted_lookup
from ledgerlift.schema import PAYMENT
from ledgerlift.session import stable

ORDERS = ("input", "time")
#: Payment rows of one range. Tasks sort a range in memory, so larger ledgers get more ranges.
ROWS_PER_RANGE = 250_000


def _row_order(order: str):
    """The order of rows, and the same order as one comparable value."""
    if order == "input":
        return [F.col("txn_seq").asc()], F.col("txn_seq")
    if order == "time":
        return [F.col("txn_ts").asc_nulls_last(), F.col("txn_seq").asc()], F.struct(F.col("txn_ts").isNull(), F.col("txn_ts"), F.col("txn_seq"))
    raise ValueError(f"order must be one of {ORDERS}, got {order!r}")


def ranges_needed(ledger: DataFrame, base: DataFrame | None = None, rows_per_range: int = ROWS_PER_RANGE) -> int | None:
    """How many ranges keep a large ledger's ranges small; None if the session's own number will do."""
    if base is not None:
        n = base.agg(F.sum("n_payment_rows")).first()[0] or 0
    else:
        n = ledger.where(F.col("account_id").isNotNull() & type_filter(PAYMENT)).count()
    if n <= 4 * rows_per_range:
        return None
    return max(int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n // rows_per_range))


def payment_ranges(ledger: DataFrame, order: str = "input", ranges: int | None = None) -> DataFrame:
    """The payment rows with ``_chunk``, the number of their range in account and row order.

    Stored, because a range's number has to stay the same for all that read it.
    """
    by = [F.col("account_id"), *_row_order(order)[0]]
    pays = keyed_rows(ledger).where(type_filter(PAYMENT)).select("account_id", "txn_seq", "txn_ts", "amount", "days_purchased")
    pays = pays.repartitionByRange(ranges, *by) if ranges else pays.repartitionByRange(*by)
    return stable(pays.withColumn("_chunk", F.spark_partition_id()), "payment-ranges")


def payment_sequence_stats(
    ledger: DataFrame,
    base: DataFrame | None = None,
    order: str = "input",
    early_days: int | None = 30,
    ranges: int | None = None,
) -> DataFrame:
    """Per account with at least one payment row: gap and early-window stats.

    ``base`` is :func:`~ledgerlift.operators.account_aggregates.account_base`
    of the same ledger, needed unless ``early_days`` is None. ``ranges`` is the
    number of row ranges, by default as many as the ledger's size asks for. Columns:
    ``account_id``, ``avg_days_between_payments`` (NULL without a gap), and
    unless ``early_days`` is None ``early_payment_count``,
    ``early_payment_amount``, ``early_days_purchased`` and ``n_early_rows``.
    """
    row_order, struct_key = _row_order(order)
    ranges = ranges or ranges_needed(ledger, base)
    pays = payment_ranges(ledger, order, ranges)
    if ranges:  # a given number also keeps Spark from merging ranges into large tasks
        pays = pays.repartition(ranges, "account_id", "_chunk")
    if early_days is not None:
        # One start time per account and range, so a large account's rows stay apart.
        starts = pays.select("account_id", "_chunk").distinct().join(
            base.select("account_id", F.col("first_transaction_date").alias("_t0")), "account_id"
        )
        pays = pays.join(starts, ["account_id", "_chunk"])

    w = Window.partitionBy("account_id", "_chunk").orderBy(*row_order)
    prev = F.lag(F.struct(F.col("txn_ts").alias("ts")), 1).over(w)
    pays = pays.withColumn("_gap", elapsed_days(prev["ts"], F.col("txn_ts")))

    chunk_aggs = [
        F.sum("_gap").alias("_gap_sum"),
        F.count("_gap").alias("_gap_n"),
        F.min_by(F.struct(F.col("txn_ts").alias("ts")), struct_key).alias("_first"),
        F.max_by(F.struct(F.col("txn_ts").alias("ts")), struct_key).alias("_last"),
    ]
    if early_days is not None:
        early = (
            F.col("txn_ts").isNotNull()
            & (elapsed_days("_t0", "txn_ts") <= F.lit(early_days))
        )
        chunk_aggs += [
            F.count(F.when(early, F.col("amount"))).alias("_e_count"),
            F.sum(F.when(early, F.col("amount"))).alias("_e_amount"),
            F.sum(F.when(early, F.col("days_purchased"))).alias("_e_days"),
            F.count_if(early).alias("_e_rows"),
        ]
    chunks = pays.groupBy("account_id", "_chunk").agg(*chunk_aggs)

    w2 = Window.partitionBy("account_id").orderBy("_chunk")
    chunks = chunks.withColumn(
        "_bgap", elapsed_days(F.lag(F.col("_last"), 1).over(w2)["ts"], F.col("_first")["ts"])
    )
    gap_sum = F.coalesce(F.sum("_gap_sum"), F.lit(0)) + F.coalesce(F.sum("_bgap"), F.lit(0))
    gap_n = F.sum("_gap_n") + F.count("_bgap")
    final = [
        F.when(gap_n > 0, gap_sum.cast("double") / gap_n).alias("avg_days_between_payments"),
    ]
    if early_days is not None:
        final += [
            F.sum("_e_count").cast("bigint").alias("early_payment_count"),
            F.coalesce(F.sum("_e_amount"), F.lit(0.0)).alias("early_payment_amount"),
            F.coalesce(F.sum("_e_days"), F.lit(0.0)).alias("early_days_purchased"),
            F.sum("_e_rows").cast("bigint").alias("n_early_rows"),
        ]
    return chunks.groupBy("account_id").agg(*final)


def with_account_start(rows: DataFrame, starts: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Every ledger row of an account with its account's first transaction time ``t0``.

    ``starts`` is :func:`~ledgerlift.operators.account_aggregates.account_starts`
    of the whole ledger. Rows of very large accounts are spread over several
    salts by ``txn_seq`` and their ``t0`` row is replicated per salt (see
    :func:`ledgerlift.operators.skew.salted_lookup`), so no single task
    receives a whole large account.
    """
    return salted_lookup(
        rows.where(F.col("account_id").isNotNull()), starts.select("account_id", "t0"), ["account_id"],
        starts, "n_rows", F.col("txn_seq"), rows_per_task=rows_per_task,
    )


def early_payment_stats(ledger: DataFrame, days: int = 30) -> DataFrame:
    """Payments within ``days`` floored days of each account's first transaction; accounts without any are left out."""
    pays = keyed_rows(ledger).where(type_filter(PAYMENT) & F.col("txn_ts").isNotNull())
    pays = with_account_start(pays.select("account_id", "txn_seq", "txn_ts", "amount", "days_purchased"), account_starts(ledger))
    return pays.where(elapsed_days("t0", "txn_ts") <= days).groupBy("account_id").agg(
        F.count("amount").alias("early_payment_count"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("early_payment_amount"),
        F.coalesce(F.sum("days_purchased"), F.lit(0.0)).alias("early_days_purchased"),
    )
