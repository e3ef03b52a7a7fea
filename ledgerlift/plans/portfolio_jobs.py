"""Jobs on the portfolio over time: the cleaned ledger, payoff curves and yearly snapshots."""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlift.functions.expressions import last_non_null, nan_to_null
from ledgerlift.operators import account_aggregates as agg
from ledgerlift.plans import features as feat
from ledgerlift.session import at_once, work_path
from ledgerlift.sources.tables import read_ledger

AMOUNTS = ("amount", "days_purchased", "loan_received", "plan_total", "plan_deposit", "plan_daily_rate", "plan_duration")
#: Final statuses of loans that have ended.
ENDED = ("Payoff", "Cancellation")
#: Ledger rows that one task combines into transactions.
ROWS_PER_TASK = 250_000


def one_spelling(column: str) -> F.Column:
    """Text in upper case without spaces around it; NULL if nothing is left."""
    return F.nullif(F.upper(F.trim(F.col(column))), F.lit(""))


def merge_deliveries(ledger: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Each transaction of a ledger once, with the number of rows that delivered it.

    Rows with equal content are one transaction, whatever their position and
    arrival time; rows without a transaction time only if they share their
    position as well. All of it is one grouping, which combines before the
    shuffle, so a transaction delivered very often stays cheap. Rows without an
    account are left out.

    Few transactions repeat, so a task keeps nearly all of its rows in memory
    while it combines them. The rows of a large ledger are therefore dealt to
    tasks of about ``rows_per_task`` rows first.
    """
    tasks = -(-ledger.count() // rows_per_task)
    if tasks > 1:  # copies of one position stay as far apart as they were read
        ledger = ledger.repartition(tasks, F.col("txn_seq"), F.spark_partition_id())
    rows = ledger.withColumns({c: one_spelling(c) for c in ("account_id", "kit_type")} | {c: nan_to_null(c) for c in AMOUNTS})
    content = [c for c in ledger.columns if c not in ("txn_seq", "ingested_at")]
    undated = F.when(F.col("txn_ts").isNull(), F.col("txn_seq")).alias("undated_seq")
    merged = rows.where(F.col("account_id").isNotNull()).groupBy(*content, undated).agg(
        F.min("txn_seq").alias("txn_seq"), F.min_by("ingested_at", "txn_seq").alias("ingested_at"), F.count(F.lit(1)).alias("n_copies"))
    return merged.select(*ledger.columns, "n_copies")


def clean_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the billing feed: one spelling per account and kit, each transaction once.

    Writes the tables ``ledger`` and ``without_account`` (the rows that name no
    account, as they came) below ``out_dir`` and returns the first.
    """
    out_dir = out_dir or work_path(spark, "clean-ledger", uuid.uuid4().hex)
    ledger = read_ledger(spark, tables_dir)
    ledger.where(one_spelling("account_id").isNull()).write.parquet(f"{out_dir}/without_account")
    merge_deliveries(ledger).write.parquet(f"{out_dir}/ledger")
    return spark.read.parquet(f"{out_dir}/ledger")


CLEAN_LEDGER_SQL = """
WITH l AS (
  SELECT txn_seq, nullif(upper(trim(account_id, ' ')), '') AS account_id, nullif(upper(trim(kit_type, ' ')), '') AS kit_type,
    txn_ts, txn_type, ingested_at,
    CASE WHEN NOT isnan(amount) THEN amount END AS amount,
    CASE WHEN NOT isnan(days_purchased) THEN days_purchased END AS days_purchased,
    CASE WHEN NOT isnan(loan_received) THEN loan_received END AS loan_received,
    CASE WHEN NOT isnan(plan_total) THEN plan_total END AS plan_total,
    CASE WHEN NOT isnan(plan_deposit) THEN plan_deposit END AS plan_deposit,
    CASE WHEN NOT isnan(plan_daily_rate) THEN plan_daily_rate END AS plan_daily_rate,
    CASE WHEN NOT isnan(plan_duration) THEN plan_duration END AS plan_duration
  FROM ledger),
numbered AS (
  SELECT *, CASE WHEN txn_ts IS NULL THEN txn_seq END AS undated_seq FROM l WHERE account_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (same ORDER BY txn_seq) AS place, count(*) OVER same AS n_copies
  FROM numbered
  WINDOW same AS (PARTITION BY account_id, kit_type, txn_ts, txn_type, amount, days_purchased, loan_received,
                  plan_total, plan_deposit, plan_daily_rate, plan_duration, undated_seq))
SELECT * EXCLUDE (undated_seq, place) FROM ranked WHERE place = 1
"""


def payoff_curves(ledger: DataFrame) -> DataFrame:
    """Paid-off and cancelled loans by starting month and months since then.

    The ledger shrinks to the last status per account and month. Each change of
    status adds to one count and takes from another, so running sums over the
    few (cohort, month) pairs give the curves. Months without a change repeat
    the one before.
    """
    month = (F.year("txn_ts") * 12 + F.month("txn_ts") - 1).alias("month")
    order = F.struct("txn_ts", "txn_seq")
    monthly = (ledger.where(F.col("account_id").isNotNull() & F.col("txn_ts").isNotNull())
               .groupBy("account_id", month).agg(last_non_null("txn_type", order).alias("status")))
    account = Window.partitionBy("account_id").orderBy("month")
    before = F.last("status", ignorenulls=True).over(account.rowsBetween(Window.unboundedPreceding, -1))
    changes = monthly.select("month", F.first("month").over(account).alias("cohort"), before.alias("before"),
                             F.coalesce("status", before).alias("status"))

    def change(status: str) -> F.Column:
        now, then = (F.coalesce(F.col(c) == status, F.lit(False)).cast("long") for c in ("status", "before"))
        return F.sum(now - then)

    counts = changes.groupBy("cohort", "month").agg(
        F.sum((F.col("month") == F.col("cohort")).cast("long")).alias("started"), change("Payoff").alias("paid"), change("Cancellation").alias("cancelled"))
    cohort = Window.partitionBy("cohort").orderBy("month")
    running = counts.select(
        "cohort", "month", *[F.sum(c).over(cohort).alias(c) for c in ("started", "paid", "cancelled")],
        # One row per pair of calendar months is left here, so a single window over all of them is small.
        F.coalesce(F.lead("month").over(cohort) - 1, F.max("month").over(Window.partitionBy())).alias("until"))
    filled = running.withColumn("month", F.explode(F.sequence("month", "until")))
    return filled.select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since_start"), F.col("started").alias("n_accounts"),
        F.col("paid").alias("n_paid_off"), F.col("cancelled").alias("n_cancelled"), (100 * F.col("paid") / F.col("started")).alias("paid_off_pct"))


def payoff_curves_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast loans started in the same month get paid off or cancelled."""
    return payoff_curves(read_ledger(spark, tables_dir))


PAYOFF_CURVES_BY_COHORT_SQL = """
WITH l AS (SELECT * FROM ledger WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL),
starts AS (SELECT account_id, date_trunc('month', min(txn_ts)) AS cohort FROM l GROUP BY account_id),
months AS (
  SELECT account_id, cohort, unnest(range(0, date_diff('month', cohort, (SELECT max(txn_ts) FROM l)) + 1)) AS k FROM starts),
statuses AS (
  SELECT account_id, cohort, k, last(txn_type ORDER BY txn_ts, txn_seq) FILTER (WHERE txn_type IS NOT NULL) AS status
  FROM months JOIN l USING (account_id) WHERE txn_ts < cohort + to_months(CAST(k + 1 AS INTEGER)) GROUP BY ALL)
SELECT CAST(cohort AS DATE) AS cohort_month, k AS months_since_start, count(*) AS n_accounts,
  count_if(coalesce(status = 'Payoff', false)) AS n_paid_off, count_if(coalesce(status = 'Cancellation', false)) AS n_cancelled,
  100.0 * count_if(coalesce(status = 'Payoff', false)) / count(*) AS paid_off_pct
FROM statuses GROUP BY cohort, k
"""


def known_before(ledger: DataFrame, year: int) -> DataFrame:
    """The rows that had arrived when ``year`` began."""
    return ledger.where(F.col("ingested_at") < F.make_timestamp_ntz(*map(F.lit, (year, 1, 1, 0, 0, 0))))


def open_loans(accounts: DataFrame) -> DataFrame:
    """Accounts whose loan has neither been paid off nor cancelled."""
    return accounts.where(~F.coalesce(F.col("final_status").isin(*ENDED), F.lit(False)))


def yearly_snapshots(ledger: DataFrame) -> DataFrame:
    """Loans open at the start of each year: what was known then, and whether they were paid off a year later.

    A year counts if rows arrived before it began and after it ended.
    """
    span = ledger.agg(F.year(F.min("ingested_at")).alias("first"), F.year(F.max("ingested_at")).alias("last")).first()

    def snapshot(year: int) -> DataFrame:
        accounts = open_loans(feat.build_account_features(known_before(ledger, year)))
        later = agg.final_status(known_before(ledger, year + 1)).select("account_id", F.col("final_status").alias("later"))
        paid = F.coalesce(F.col("later") == "Payoff", F.lit(False)).cast("int")
        return accounts.select("account_id", feat.feature_array().alias("features")).join(later, "account_id", "left").select(
            F.lit(year).alias("snapshot_year"), "account_id", "features", paid.alias("paid_off_next_year"))

    years = range(span["first"] + 1, span["last"]) if span["first"] else ()
    none = ledger.sparkSession.createDataFrame([], "snapshot_year int, account_id string, features array<double>, paid_off_next_year int")
    return reduce(DataFrame.unionByName, at_once(ledger.sparkSession, *[partial(snapshot, year) for year in years]), none)


def open_account_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and loan open at its start: features known by then, and whether it was paid off a year later."""
    return yearly_snapshots(read_ledger(spark, tables_dir))
