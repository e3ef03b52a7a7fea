"""Money at risk: what open loans still owe, and how far behind schedule they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlift.functions.expressions import elapsed_days, last_non_null
from ledgerlift.plans.portfolio_jobs import CLEAN_LEDGER_SQL, ENDED, merge_deliveries
from ledgerlift.session import stable
from ledgerlift.sources.tables import read_ledger

#: A loan counts as late above each of these numbers of days.
LATE_DAYS = (0, 30, 60, 90)


def _first_day(month: F.Column) -> F.Column:
    """The first day of a month given as months since year 0."""
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def loan_states(rows: DataFrame) -> DataFrame:
    """Each account's state at the end of every month in which it has transactions.

    The grouping by account and month combines before the shuffle, so the
    windows see at most one row per account and month, however large an account
    is. ``until`` is the last month before the next state, NULL for the latest.
    """
    order = F.struct("txn_ts", "txn_seq")
    monthly = rows.groupBy("account_id", (F.year("txn_ts") * 12 + F.month("txn_ts") - 1).alias("month")).agg(
        F.min("txn_ts").alias("started"), F.sum("days_purchased").alias("days"),
        *[last_non_null(c, order).alias(c) for c in ("txn_type", "plan_total", "loan_received")])
    account = Window.partitionBy("account_id").orderBy("month")
    latest = {c: F.last(c, ignorenulls=True).over(account) for c in ("txn_type", "plan_total", "loan_received")}
    return monthly.select(
        "month", (F.lead("month").over(account) - 1).alias("until"), F.first("started").over(account).alias("started"),
        F.coalesce(F.sum("days").over(account), F.lit(0.0)).alias("days_bought"), latest["txn_type"].alias("status"),
        (latest["plan_total"] - latest["loan_received"]).alias("owed"))


def portfolio_at_risk(transactions: DataFrame, late_days: tuple[int, ...] = LATE_DAYS) -> DataFrame:
    """Per month and limit of lateness, the open loans, what they owe, and the part that is late.

    A loan is as many days late as have passed since its first transaction
    beyond the days of service bought. ``transactions`` holds each transaction once.
    """
    states = stable(loan_states(transactions.where(F.col("txn_ts").isNotNull())), "loan-states")
    span = states.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    if span["first"] is None:
        span = {"first": 0, "last": -1}
    running = states.where(~F.coalesce(F.col("status").isin(*ENDED), F.lit(False)) & (F.col("owed") > 0))
    each = running.withColumn("month", F.explode(F.sequence("month", F.coalesce("until", F.lit(span["last"])))))
    late = elapsed_days("started", _first_day(F.col("month") + 1).cast("timestamp_ntz")) - F.col("days_bought")
    sums = [F.count("*").alias("n_loans"), F.sum("owed").alias("owed")]
    for k in late_days:
        sums += [F.count_if(F.col("late") > k).alias(f"n_{k}"), F.sum(F.when(F.col("late") > k, F.col("owed"))).alias(f"owed_{k}")]
    found = each.withColumn("late", late).groupBy("month").agg(*sums)
    limits = F.array(*[F.struct(F.lit(k).alias("limit_days"), F.col(f"n_{k}").alias("n_late"), F.col(f"owed_{k}").alias("owed_late")) for k in late_days])
    months = transactions.sparkSession.range(span["first"], span["last"] + 1).select(F.col("id").cast("int").alias("month"))
    return months.join(found, "month", "left").select("month", "n_loans", "owed", F.explode(limits).alias("limit")).select(
        _first_day(F.col("month")).alias("month"), "limit.limit_days", F.coalesce("n_loans", F.lit(0)).alias("n_loans"),
        F.coalesce("owed", F.lit(0.0)).alias("owed"), F.coalesce("limit.n_late", F.lit(0)).alias("n_late"),
        F.coalesce("limit.owed_late", F.lit(0.0)).alias("owed_late"),
        F.when(F.col("owed") > 0, 100 * F.coalesce("limit.owed_late", F.lit(0.0)) / F.col("owed")).alias("at_risk_pct"))


def portfolio_at_risk_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how much of the money still owed sits on late loans."""
    return portfolio_at_risk(merge_deliveries(read_ledger(spark, tables_dir)))


PORTFOLIO_AT_RISK_BY_MONTH_SQL = f"""
WITH l AS (SELECT * FROM ({CLEAN_LEDGER_SQL}) WHERE txn_ts IS NOT NULL),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(txn_ts)), date_trunc('month', max(txn_ts)), INTERVAL 1 MONTH)) AS month FROM l),
limits AS (SELECT unnest([0, 30, 60, 90]) AS limit_days),
states AS (
  SELECT month, account_id, last(txn_type ORDER BY txn_ts, txn_seq) FILTER (WHERE txn_type IS NOT NULL) AS status,
    last(plan_total ORDER BY txn_ts, txn_seq) FILTER (WHERE plan_total IS NOT NULL)
      - last(loan_received ORDER BY txn_ts, txn_seq) FILTER (WHERE loan_received IS NOT NULL) AS owed,
    date_diff('microsecond', min(txn_ts), month + INTERVAL 1 MONTH) // 86400000000 - coalesce(sum(days_purchased), 0) AS days_late
  FROM months JOIN l ON txn_ts < month + INTERVAL 1 MONTH GROUP BY month, account_id),
loans AS (SELECT * FROM states WHERE owed > 0 AND coalesce(status NOT IN ('Payoff', 'Cancellation'), true))
SELECT CAST(month AS DATE) AS month, limit_days, count(account_id) AS n_loans, coalesce(sum(owed), 0.0) AS owed,
  count(account_id) FILTER (WHERE days_late > limit_days) AS n_late,
  coalesce(sum(owed) FILTER (WHERE days_late > limit_days), 0.0) AS owed_late,
  100 * coalesce(sum(owed) FILTER (WHERE days_late > limit_days), 0.0) / sum(owed) AS at_risk_pct
FROM months CROSS JOIN limits LEFT JOIN loans USING (month) GROUP BY month, limit_days
"""
