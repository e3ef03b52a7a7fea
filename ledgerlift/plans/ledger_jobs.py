"""Ledger-level jobs: per-account statistics, filters and row-level views.

Each job takes the session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their names; the test suite checks the jobs against
them on an in-process SQL engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.expressions import elapsed_days, type_filter
from ledgerlift.operators import account_aggregates as agg
from ledgerlift.operators import sequences
from ledgerlift.operators.ordering import preview_ledger as _preview
from ledgerlift.operators.ordering import sort_chronologically as _sort
from ledgerlift.operators.profiling import with_date_parts
from ledgerlift.operators.sequences import payment_sequence_stats, with_account_start
from ledgerlift.plans import features as feat
from ledgerlift.schema import PAYMENT
from ledgerlift.session import stable, work_path
from ledgerlift.sources.tables import read_ledger


def first_plan_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the earliest non-null kit type and plan terms, column by column."""
    return agg.first_plan_terms(read_ledger(spark, tables_dir))


FIRST_PLAN_TERMS_SQL = """
SELECT account_id,
  first(kit_type ORDER BY txn_ts NULLS LAST, txn_seq) FILTER (WHERE kit_type IS NOT NULL) AS kit_type,
  first(plan_deposit ORDER BY txn_ts NULLS LAST, txn_seq)
    FILTER (WHERE plan_deposit IS NOT NULL AND NOT isnan(plan_deposit)) AS plan_deposit,
  first(plan_daily_rate ORDER BY txn_ts NULLS LAST, txn_seq)
    FILTER (WHERE plan_daily_rate IS NOT NULL AND NOT isnan(plan_daily_rate)) AS plan_daily_rate,
  first(plan_duration ORDER BY txn_ts NULLS LAST, txn_seq)
    FILTER (WHERE plan_duration IS NOT NULL AND NOT isnan(plan_duration)) AS plan_duration,
  first(plan_total ORDER BY txn_ts NULLS LAST, txn_seq)
    FILTER (WHERE plan_total IS NOT NULL AND NOT isnan(plan_total)) AS plan_total
FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id
"""


def account_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, first and last transaction time and the floored lifetime in days."""
    return agg.account_date_range(read_ledger(spark, tables_dir))


ACCOUNT_DATE_RANGE_SQL = """
SELECT account_id, min(txn_ts) AS first_transaction_date, max(txn_ts) AS last_transaction_date,
  CAST(floor(date_diff('microsecond', min(txn_ts), max(txn_ts)) / 86400000000) AS BIGINT)
    AS account_lifetime_days
FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id
"""


def final_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the type of its last transaction in time order."""
    return agg.final_status(read_ledger(spark, tables_dir))


FINAL_STATUS_SQL = """
SELECT account_id,
  last(txn_type ORDER BY txn_ts NULLS LAST, txn_seq) FILTER (WHERE txn_type IS NOT NULL) AS final_status
FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id
"""


def payment_amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account with payments, statistics of payment amounts and days purchased."""
    return agg.payment_amount_stats(read_ledger(spark, tables_dir))


PAYMENT_AMOUNT_STATS_SQL = """
WITH p AS (
  SELECT account_id, CASE WHEN NOT isnan(amount) THEN amount END AS a,
         CASE WHEN NOT isnan(days_purchased) THEN days_purchased END AS d
  FROM ledger WHERE account_id IS NOT NULL AND txn_type = 'Payment')
SELECT account_id, count(a) AS payment_count, avg(a) AS payment_mean, stddev_samp(a) AS payment_std,
  coalesce(sum(a), 0) AS payment_sum, min(a) AS payment_min, max(a) AS payment_max,
  avg(d) AS days_purchased_mean, coalesce(sum(d), 0) AS days_purchased_sum
FROM p GROUP BY account_id
"""


def loan_paid_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, latest running total over latest plan total, times 100."""
    return agg.loan_paid_percentage(read_ledger(spark, tables_dir))


LOAN_PAID_PERCENTAGE_SQL = """
WITH t AS (
  SELECT account_id,
    last(loan_received ORDER BY txn_ts NULLS LAST, txn_seq)
      FILTER (WHERE loan_received IS NOT NULL AND NOT isnan(loan_received)) AS r,
    last(plan_total ORDER BY txn_ts NULLS LAST, txn_seq)
      FILTER (WHERE plan_total IS NOT NULL AND NOT isnan(plan_total)) AS t
  FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT account_id,
  CASE WHEN t = 0 THEN (CASE WHEN r > 0 THEN 'inf'::DOUBLE WHEN r < 0 THEN '-inf'::DOUBLE END)
       ELSE r / t * 100 END AS loan_paid_percentage
FROM t
"""


def transaction_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and transaction type seen in the ledger, the number of rows (0 included)."""
    return agg.transaction_type_counts(read_ledger(spark, tables_dir))


TRANSACTION_TYPE_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT account_id FROM ledger WHERE account_id IS NOT NULL),
     t AS (SELECT DISTINCT txn_type FROM ledger WHERE txn_type IS NOT NULL),
     c AS (SELECT account_id, txn_type, count(*) AS n FROM ledger
           WHERE account_id IS NOT NULL AND txn_type IS NOT NULL GROUP BY ALL)
SELECT a.account_id, t.txn_type, coalesce(c.n, 0) AS n
FROM a CROSS JOIN t LEFT JOIN c ON c.account_id = a.account_id AND c.txn_type = t.txn_type
"""


def early_payment_stats(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Per account, payments in the first ``days`` floored days after its first transaction."""
    return sequences.early_payment_stats(read_ledger(spark, tables_dir), days)


EARLY_PAYMENT_STATS_SQL = """
WITH s AS (SELECT account_id, min(txn_ts) AS t0 FROM ledger WHERE account_id IS NOT NULL GROUP BY 1),
e AS (
  SELECT l.account_id, CASE WHEN NOT isnan(amount) THEN amount END AS a,
         CASE WHEN NOT isnan(days_purchased) THEN days_purchased END AS d
  FROM ledger l JOIN s USING (account_id)
  WHERE l.txn_type = 'Payment' AND l.txn_ts IS NOT NULL
    AND floor(date_diff('microsecond', s.t0, l.txn_ts) / 86400000000) <= 30)
SELECT account_id, count(a) AS early_payment_count, coalesce(sum(a), 0) AS early_payment_amount,
       coalesce(sum(d), 0) AS early_days_purchased
FROM e GROUP BY account_id
"""


def avg_days_between_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account with payments, the mean floored gap between consecutive payments in input order."""
    ledger = read_ledger(spark, tables_dir)
    return payment_sequence_stats(ledger, order="input", early_days=None)


def avg_days_between_payments_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account with payments, the mean floored gap between consecutive payments in time order."""
    ledger = read_ledger(spark, tables_dir)
    return payment_sequence_stats(ledger, order="time", early_days=None)


AVG_DAYS_BETWEEN_PAYMENTS_SQL = """
WITH p AS (
  SELECT account_id, txn_ts,
    lag(txn_ts) OVER (PARTITION BY account_id ORDER BY txn_seq) AS prev_ts,
    row_number() OVER (PARTITION BY account_id ORDER BY txn_seq) AS rn
  FROM ledger WHERE account_id IS NOT NULL AND txn_type = 'Payment')
SELECT account_id,
  avg(CASE WHEN rn > 1 THEN floor(date_diff('microsecond', prev_ts, txn_ts) / 86400000000) END)
    AS avg_days_between_payments
FROM p GROUP BY account_id
"""

AVG_DAYS_BETWEEN_PAYMENTS_BY_TIME_SQL = """
WITH p AS (
  SELECT account_id, txn_ts,
    lag(txn_ts) OVER (PARTITION BY account_id ORDER BY txn_ts NULLS LAST, txn_seq) AS prev_ts,
    row_number() OVER (PARTITION BY account_id ORDER BY txn_ts NULLS LAST, txn_seq) AS rn
  FROM ledger WHERE account_id IS NOT NULL AND txn_type = 'Payment')
SELECT account_id,
  avg(CASE WHEN rn > 1 THEN floor(date_diff('microsecond', prev_ts, txn_ts) / 86400000000) END)
    AS avg_days_between_payments
FROM p GROUP BY account_id
"""


def days_to_first_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, floored days from its first transaction to its first payment."""
    return agg.days_to_first_payment(read_ledger(spark, tables_dir))


DAYS_TO_FIRST_PAYMENT_SQL = """
SELECT account_id,
  CAST(floor(date_diff('microsecond', min(txn_ts),
       min(txn_ts) FILTER (WHERE txn_type = 'Payment')) / 86400000000) AS BIGINT) AS days_to_first_payment
FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id
"""


def account_start_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyed ledger row with its account's first transaction time and the days since."""
    ledger = read_ledger(spark, tables_dir)
    rows = with_account_start(ledger.select("txn_seq", "account_id", "txn_ts"), agg.account_starts(ledger))
    return rows.select("txn_seq", "account_id", "t0", elapsed_days("t0", "txn_ts").alias("days_since_start"))


ACCOUNT_START_PER_ROW_SQL = """
SELECT txn_seq, account_id, t0,
  CAST(floor(date_diff('microsecond', t0, txn_ts) / 86400000000) AS BIGINT) AS days_since_start
FROM (SELECT txn_seq, account_id, txn_ts, min(txn_ts) OVER (PARTITION BY account_id) AS t0
      FROM ledger WHERE account_id IS NOT NULL)
"""


def outcome_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, final status, payoff and cancellation labels and days to payoff."""
    return agg.outcome_labels(read_ledger(spark, tables_dir))


OUTCOME_LABELS_SQL = """
WITH s AS (
  SELECT account_id,
    last(txn_type ORDER BY txn_ts NULLS LAST, txn_seq) FILTER (WHERE txn_type IS NOT NULL) AS final_status,
    min(txn_ts) AS f, max(txn_ts) AS l
  FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT account_id, final_status,
  CAST(coalesce(final_status = 'Payoff', false) AS INTEGER) AS loan_completed,
  CAST(coalesce(final_status = 'Cancellation', false) AS INTEGER) AS loan_cancelled,
  CAST(floor(date_diff('microsecond', f, l) / 86400000000) AS BIGINT) AS time_to_payoff
FROM s
"""


def activity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, whether it ever had a redemption and whether it ever had an incentive."""
    return agg.activity_flags(read_ledger(spark, tables_dir))


ACTIVITY_FLAGS_SQL = """
SELECT account_id,
  CAST(coalesce(bool_or(txn_type = 'Redemption'), false) AS INTEGER) AS has_redemptions,
  CAST(coalesce(bool_or(txn_type = 'Incentive'), false) AS INTEGER) AS has_incentives
FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id
"""


def transaction_type_counts_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, how many transactions of each named type it has, in one column each."""
    return agg.named_type_counts(read_ledger(spark, tables_dir))


TRANSACTION_TYPE_COUNTS_WIDE_SQL = """
SELECT account_id,
  count(*) FILTER (WHERE txn_type = 'Cancellation') AS n_cancellation, count(*) FILTER (WHERE txn_type = 'Incentive') AS n_incentive,
  count(*) FILTER (WHERE txn_type = 'Payment') AS n_payment, count(*) FILTER (WHERE txn_type = 'Payoff') AS n_payoff,
  count(*) FILTER (WHERE txn_type = 'Redemption') AS n_redemption
FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id
"""


def one_hot_kit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form kit indicators: per account and kit value, 1 if it is the account's kit."""
    ledger = read_ledger(spark, tables_dir)
    kits_of = agg.first_plan_terms(ledger).select("account_id", "kit_type")
    kits_of = stable(kits_of, "account-kits")
    kits = kits_of.where("kit_type is not null").select(F.col("kit_type").alias("kit")).distinct()
    return agg.with_every_value(kits_of, kits, "kit").select("account_id", "kit", F.coalesce(F.col("kit_type") == F.col("kit"), F.lit(False)).cast("int").alias("is_kit"))


ONE_HOT_KIT_SQL = """
WITH k AS (
  SELECT account_id,
    first(kit_type ORDER BY txn_ts NULLS LAST, txn_seq) FILTER (WHERE kit_type IS NOT NULL) AS kit
  FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id),
v AS (SELECT DISTINCT kit FROM k WHERE kit IS NOT NULL)
SELECT k.account_id, v.kit, CAST(coalesce(k.kit = v.kit, false) AS INTEGER) AS is_kit
FROM k CROSS JOIN v
"""


def ledger_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row with calendar year, month, day and English weekday name."""
    return with_date_parts(read_ledger(spark, tables_dir))


LEDGER_DATE_PARTS_SQL = """
SELECT txn_seq, account_id, txn_ts, CAST(year(txn_ts) AS INTEGER) AS txn_year,
  CAST(month(txn_ts) AS INTEGER) AS txn_month, CAST(day(txn_ts) AS INTEGER) AS txn_day,
  dayname(txn_ts) AS txn_weekday
FROM ledger
"""


def filter_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose type is exactly 'Payment', all columns unchanged."""
    return read_ledger(spark, tables_dir).where(type_filter(PAYMENT))


FILTER_PAYMENTS_SQL = "SELECT * FROM ledger WHERE txn_type = 'Payment'"


def filter_early_window(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Ledger rows within ``days`` floored days of their account's first transaction."""
    ledger = read_ledger(spark, tables_dir)
    rows = with_account_start(ledger, agg.account_starts(ledger))
    keep = F.col("txn_ts").isNotNull() & (elapsed_days("t0", "txn_ts") <= F.lit(days))
    return rows.where(keep).select(*ledger.columns)


FILTER_EARLY_WINDOW_SQL = """
SELECT * EXCLUDE (t0) FROM (
  SELECT *, min(txn_ts) OVER (PARTITION BY account_id) AS t0 FROM ledger WHERE account_id IS NOT NULL)
WHERE txn_ts IS NOT NULL AND floor(date_diff('microsecond', t0, txn_ts) / 86400000000) <= 30
"""


def guarded_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the six behaviour ratios, 0 where the denominator is not positive."""
    return feat.guarded_ratios(read_ledger(spark, tables_dir))


def unguarded_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the six behaviour ratios with plain IEEE division."""
    return feat.unguarded_ratios(read_ledger(spark, tables_dir))


# Inputs of the ratios: payment statistics, lifetime, first plan total and
# paid percentage, before any fill.
_RATIO_INPUTS_SQL = """
WITH b AS (
  SELECT account_id,
    floor(date_diff('microsecond', min(txn_ts), max(txn_ts)) / 86400000000) AS life,
    first(plan_total ORDER BY txn_ts NULLS LAST, txn_seq)
      FILTER (WHERE plan_total IS NOT NULL AND NOT isnan(plan_total)) AS t1,
    last(loan_received ORDER BY txn_ts NULLS LAST, txn_seq)
      FILTER (WHERE loan_received IS NOT NULL AND NOT isnan(loan_received)) AS r,
    last(plan_total ORDER BY txn_ts NULLS LAST, txn_seq)
      FILTER (WHERE plan_total IS NOT NULL AND NOT isnan(plan_total)) AS tl
  FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id),
p AS (
  SELECT account_id, count(a) AS cnt, coalesce(sum(a), 0) AS s, avg(a) AS m, stddev_samp(a) AS sd,
         coalesce(sum(d), 0) AS ds
  FROM (SELECT account_id, CASE WHEN NOT isnan(amount) THEN amount END AS a,
               CASE WHEN NOT isnan(days_purchased) THEN days_purchased END AS d
        FROM ledger WHERE account_id IS NOT NULL AND txn_type = 'Payment') GROUP BY account_id),
x AS (
  SELECT b.account_id, p.cnt, p.s, p.m, p.sd, p.ds, b.life, b.t1,
    CASE WHEN b.tl = 0 THEN (CASE WHEN b.r > 0 THEN 'inf'::DOUBLE WHEN b.r < 0 THEN '-inf'::DOUBLE END)
         ELSE b.r / b.tl * 100 END AS pct
  FROM b LEFT JOIN p USING (account_id))
"""


def _ieee(num: str, den: str) -> str:
    return (
        f"CASE WHEN ({den}) = 0 THEN (CASE WHEN ({num}) > 0 THEN 'inf'::DOUBLE "
        f"WHEN ({num}) < 0 THEN '-inf'::DOUBLE END) ELSE ({num}) / ({den}) END"
    )


GUARDED_RATIOS_SQL = _RATIO_INPUTS_SQL + f"""
SELECT account_id,
  CASE WHEN life > 0 THEN coalesce(cnt / life, 0) ELSE 0 END AS payment_frequency,
  CASE WHEN cnt > 0 THEN coalesce(s / cnt, 0) ELSE 0 END AS avg_payment_size,
  CASE WHEN t1 > 0 THEN coalesce(s / t1, 0) ELSE 0 END AS payment_to_loan_ratio,
  CASE WHEN life > 0 THEN coalesce(ds / life, 0) ELSE 0 END AS days_purchased_ratio,
  CASE WHEN m > 0 AND sd > 0 THEN coalesce(sd / m, 0) ELSE 0 END AS payment_amount_cv,
  CASE WHEN life > 0 THEN coalesce(pct / life, 0) ELSE 0 END AS repayment_pace
FROM x
"""

UNGUARDED_RATIOS_SQL = _RATIO_INPUTS_SQL + f"""
SELECT account_id,
  {_ieee('cnt', 'life')} AS payment_frequency,
  {_ieee('s', 'cnt')} AS avg_payment_size,
  {_ieee('s', 't1')} AS payment_to_loan_ratio,
  {_ieee('ds', 'life')} AS days_purchased_ratio,
  {_ieee('sd', 'm')} AS payment_amount_cv,
  {_ieee('pct', 'life')} AS repayment_pace
FROM x
"""


def build_account_features(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The standard account table of the whole ledger, written as CSV with a header.

    The table is written (overwriting) to ``out_path``, by default a folder
    below the shared checkpoint folder. The rollup is materialised once, so
    the CSV and the returned DataFrame do not recompute it.
    """
    from ledgerlift.sources.csv_files import write_features_csv

    table = stable(feat.build_account_features(read_ledger(spark, tables_dir)), "account-features")
    path = out_path or work_path(spark, "account_features", _slug(tables_dir))
    write_features_csv(table, path)
    return table


def _slug(path: str) -> str:
    import hashlib

    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


def completion_design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier's input: 26 standard features per account and the payoff label."""
    return feat.completion_design_matrix(feat.build_account_features(read_ledger(spark, tables_dir)))


def timing_design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regressor's input: 26 features of paid-off accounts and days to payoff."""
    return feat.timing_design_matrix(feat.build_account_features(read_ledger(spark, tables_dir)))


def sort_chronologically(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ledger numbered in time order, missing times last, then input order."""
    return _sort(read_ledger(spark, tables_dir))


SORT_CHRONOLOGICALLY_SQL = """
SELECT row_number() OVER (ORDER BY txn_ts NULLS LAST, txn_seq) AS position, * FROM ledger
"""


def preview_ledger(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` ledger rows in input order."""
    return _preview(read_ledger(spark, tables_dir), n)


PREVIEW_LEDGER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY txn_seq) AS INTEGER) AS position, *
FROM (SELECT * FROM ledger ORDER BY txn_seq LIMIT 5)
"""

AGENT_ACCOUNT = "AG00000001"


def account_history(spark: SparkSession, tables_dir: str, account_id: str = AGENT_ACCOUNT) -> DataFrame:
    """All ledger rows of one account, matched exactly (a pushed-down equality filter)."""
    return read_ledger(spark, tables_dir).where(F.col("account_id") == F.lit(account_id))


ACCOUNT_HISTORY_SQL = "SELECT * FROM ledger WHERE account_id = 'AG00000001'"
