"""Profiling, portfolio-report and feature-matrix audit jobs.

Profiles describe the raw ledger (shape, missing values, numeric summaries,
vocabularies); portfolio reports summarise accounts by outcome and kit; the
matrix jobs audit and repair the exploratory feature matrix before training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.operators import account_aggregates as agg
from ledgerlift.operators import cleaning, profiling
from ledgerlift.operators.account_aggregates import account_base
from ledgerlift.plans import features as feat
from ledgerlift.session import stable
from ledgerlift.sources.tables import read_ledger

LEDGER_NUMERIC = (
    "amount",
    "days_purchased",
    "loan_received",
    "plan_total",
    "plan_deposit",
    "plan_daily_rate",
    "plan_duration",
)

# ---------------------------------------------------------------------------
# Ledger profiles
# ---------------------------------------------------------------------------


def ledger_table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's columns in stored order with their Spark types, and its row count."""
    return profiling.table_shape(read_ledger(spark, tables_dir))


def ledger_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in double columns) per ledger column."""
    return profiling.null_counts(read_ledger(spark, tables_dir))


LEDGER_NULL_COUNTS_SQL = """
UNPIVOT (
  SELECT count_if(txn_seq IS NULL) AS txn_seq, count_if(account_id IS NULL) AS account_id,
    count_if(kit_type IS NULL) AS kit_type, count_if(txn_ts IS NULL) AS txn_ts,
    count_if(txn_type IS NULL) AS txn_type,
    count_if(amount IS NULL OR isnan(amount)) AS amount,
    count_if(days_purchased IS NULL OR isnan(days_purchased)) AS days_purchased,
    count_if(loan_received IS NULL OR isnan(loan_received)) AS loan_received,
    count_if(plan_total IS NULL OR isnan(plan_total)) AS plan_total,
    count_if(plan_deposit IS NULL OR isnan(plan_deposit)) AS plan_deposit,
    count_if(plan_daily_rate IS NULL OR isnan(plan_daily_rate)) AS plan_daily_rate,
    count_if(plan_duration IS NULL OR isnan(plan_duration)) AS plan_duration,
    count_if(ingested_at IS NULL) AS ingested_at
  FROM ledger) ON COLUMNS(*) INTO NAME "column" VALUE n_missing
"""


def ledger_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each double column."""
    return profiling.describe_numeric(read_ledger(spark, tables_dir), list(LEDGER_NUMERIC))


def ledger_describe_numeric_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric summary with sketch-based quartiles (values of the column, rank error under 0.01%)."""
    return profiling.describe_numeric(read_ledger(spark, tables_dir), list(LEDGER_NUMERIC), approx=True)


def _describe_sql(c: str) -> str:
    v = f"CASE WHEN NOT isnan({c}) THEN {c} END"
    return (
        f"SELECT '{c}' AS \"column\", count({v}) AS n, avg({v}) AS mean, stddev_samp({v}) AS std, "
        f"min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
        f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM ledger"
    )


LEDGER_DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(_describe_sql(c) for c in LEDGER_NUMERIC)


def distinct_kit_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct kit type as exact text, NULL included."""
    return profiling.distinct_values_table(read_ledger(spark, tables_dir), "kit_type")


DISTINCT_KIT_TYPES_SQL = "SELECT DISTINCT kit_type FROM ledger"


def distinct_transaction_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct transaction type as exact text, NULL included."""
    return profiling.distinct_values_table(read_ledger(spark, tables_dir), "txn_type")


DISTINCT_TRANSACTION_TYPES_SQL = "SELECT DISTINCT txn_type FROM ledger"


def kit_type_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows per non-null kit type, most frequent first."""
    return profiling.value_counts(read_ledger(spark, tables_dir), "kit_type")


KIT_TYPE_VALUE_COUNTS_SQL = (
    "SELECT kit_type, count(*) AS n FROM ledger WHERE kit_type IS NOT NULL GROUP BY 1 ORDER BY n DESC"
)


def transaction_type_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows per non-null transaction type, most frequent first."""
    return profiling.value_counts(read_ledger(spark, tables_dir), "txn_type")


TRANSACTION_TYPE_VALUE_COUNTS_SQL = (
    "SELECT txn_type, count(*) AS n FROM ledger WHERE txn_type IS NOT NULL GROUP BY 1 ORDER BY n DESC"
)


def ledger_date_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest transaction, the exact interval between them and its length in days."""
    return profiling.date_span(read_ledger(spark, tables_dir))


LEDGER_DATE_SPAN_SQL = """
SELECT min(txn_ts) AS earliest, max(txn_ts) AS latest, max(txn_ts) - min(txn_ts) AS span,
  date_diff('microsecond', min(txn_ts), max(txn_ts)) / 86400000000 AS span_days
FROM ledger
"""


def count_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact number of distinct non-null account ids."""
    return profiling.count_accounts(read_ledger(spark, tables_dir))


COUNT_ACCOUNTS_SQL = "SELECT count(DISTINCT account_id) AS n_accounts FROM ledger"


def accounts_by_kit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts per kit, each account taking its first non-null kit in input order."""
    return profiling.accounts_by_kit(read_ledger(spark, tables_dir))


ACCOUNTS_BY_KIT_SQL = """
SELECT kit_type, count(*) AS n_accounts FROM (
  SELECT account_id, first(kit_type ORDER BY txn_seq) FILTER (WHERE kit_type IS NOT NULL) AS kit_type
  FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id)
WHERE kit_type IS NOT NULL GROUP BY kit_type ORDER BY n_accounts DESC
"""


def ledger_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One combined opening profile of the ledger, one row per column in stored order:
    type, row count, missing values, approximate distinct values, and for double
    columns mean, sample std, min and max. Computed in a single aggregate."""
    ledger = read_ledger(spark, tables_dir)
    fields = ledger.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        numeric = f.name in LEDGER_NUMERIC
        clean = F.when(~F.isnan(c), c) if numeric else c
        aggs += [
            F.count_if(c.isNull() | (F.isnan(c) if numeric else F.lit(False))).alias(f"m{i}"),
            F.approx_count_distinct(c).alias(f"d{i}"),
            F.min(clean).cast("string").alias(f"lo{i}"),
            F.max(clean).cast("string").alias(f"hi{i}"),
            (F.avg(clean) if numeric else F.lit(None).cast("double")).alias(f"mean{i}"),
            (F.stddev_samp(clean) if numeric else F.lit(None).cast("double")).alias(f"std{i}"),
        ]
    row = ledger.agg(*aggs)
    items = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("n_rows"),
            F.col(f"m{i}").alias("n_missing"),
            F.col(f"d{i}").alias("approx_distinct"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"),
        )
        for i, f in enumerate(fields)
    ]
    return row.select(F.explode(F.array(*items)).alias("_r")).select("_r.*")


# ---------------------------------------------------------------------------
# Portfolio reports
# ---------------------------------------------------------------------------


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts per non-null final status, most frequent first."""
    st = agg.final_status(read_ledger(spark, tables_dir))
    return (
        st.where(F.col("final_status").isNotNull())
        .groupBy("final_status")
        .agg(F.count(F.lit(1)).alias("n_accounts"))
        .orderBy(F.col("n_accounts").desc(), "final_status")
    )


STATUS_DISTRIBUTION_SQL = """
SELECT final_status, count(*) AS n_accounts FROM (
  SELECT account_id,
    last(txn_type ORDER BY txn_ts NULLS LAST, txn_seq) FILTER (WHERE txn_type IS NOT NULL) AS final_status
  FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id)
WHERE final_status IS NOT NULL GROUP BY 1 ORDER BY 2 DESC
"""


def outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of accounts paid off, percent cancelled, and the rest."""
    labels = agg.outcome_labels(read_ledger(spark, tables_dir))
    r = labels.agg(
        (F.avg("loan_completed") * 100).alias("completion_rate"),
        (F.avg("loan_cancelled") * 100).alias("cancellation_rate"),
    )
    return r.select("*", (F.lit(100.0) - F.col("completion_rate") - F.col("cancellation_rate")).alias("other_rate"))


OUTCOME_RATES_SQL = """
WITH s AS (
  SELECT account_id,
    last(txn_type ORDER BY txn_ts NULLS LAST, txn_seq) FILTER (WHERE txn_type IS NOT NULL) AS st
  FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id),
r AS (SELECT avg(CASE WHEN st = 'Payoff' THEN 1 ELSE 0 END) * 100 AS completion_rate,
             avg(CASE WHEN st = 'Cancellation' THEN 1 ELSE 0 END) * 100 AS cancellation_rate FROM s)
SELECT completion_rate, cancellation_rate, 100 - completion_rate - cancellation_rate AS other_rate FROM r
"""


def completion_by_kit_table(ledger: DataFrame) -> DataFrame:
    """Payoff percentage and account count per first kit (by time), highest first."""
    base = account_base(ledger)
    done = F.coalesce(F.col("final_status") == F.lit("Payoff"), F.lit(False)).cast("int")
    return (
        base.where(F.col("kit_type").isNotNull())
        .groupBy("kit_type")
        .agg((F.avg(done) * 100).alias("completion_pct"), F.count(F.lit(1)).alias("n_accounts"))
        .orderBy(F.col("completion_pct").desc(), "kit_type")
    )


def completion_by_kit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which kit types get paid off most often: payoff percentage per kit, highest first."""
    return completion_by_kit_table(read_ledger(spark, tables_dir))


COMPLETION_BY_KIT_SQL = """
WITH a AS (
  SELECT account_id,
    first(kit_type ORDER BY txn_ts NULLS LAST, txn_seq) FILTER (WHERE kit_type IS NOT NULL) AS kit_type,
    last(txn_type ORDER BY txn_ts NULLS LAST, txn_seq) FILTER (WHERE txn_type IS NOT NULL) AS st
  FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT kit_type, avg(CASE WHEN st = 'Payoff' THEN 1 ELSE 0 END) * 100 AS completion_pct,
       count(*) AS n_accounts
FROM a WHERE kit_type IS NOT NULL GROUP BY kit_type ORDER BY completion_pct DESC
"""


def behaviour_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean early payment count and mean (unguarded, filled) payment frequency
    of paid-off versus other accounts."""
    acc, exprs = feat.extended_rollup(read_ledger(spark, tables_dir), kits=[])
    e = dict(exprs)
    return (
        acc.select(
            e["loan_completed"].alias("loan_completed"),
            e["early_payment_count"].alias("early_payment_count"),
            e["payment_frequency"].alias("payment_frequency"),
        )
        .groupBy("loan_completed")
        .agg(
            F.avg("early_payment_count").alias("mean_early_payment_count"),
            F.avg("payment_frequency").alias("mean_payment_frequency"),
            F.count(F.lit(1)).alias("n_accounts"),
        )
    )


def build_extended_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploratory account table, stored and read back."""
    return stable(feat.build_extended_features(read_ledger(spark, tables_dir)), "extended-features")


def account_table_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the extended account table after its fills."""
    acc, exprs = feat.extended_rollup(read_ledger(spark, tables_dir))
    return profiling.null_counts(acc, exprs)


# ---------------------------------------------------------------------------
# Feature-matrix audit and repair
# ---------------------------------------------------------------------------


def _matrix(spark: SparkSession, tables_dir: str):
    acc, exprs = feat.extended_rollup(read_ledger(spark, tables_dir))
    return acc, feat.extended_matrix_exprs(exprs), dict(exprs)


def audit_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infinities, missing values and huge magnitudes in the classifier's matrix."""
    acc, x, _ = _matrix(spark, tables_dir)
    return cleaning.audit_matrix(acc, x)


def infinity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature columns holding infinities, with the number of infinite cells."""
    acc, x, _ = _matrix(spark, tables_dir)
    return cleaning.infinity_counts(acc, x)


def _median_repaired(spark: SparkSession, tables_dir: str, approx: bool) -> DataFrame:
    acc, x, _ = _matrix(spark, tables_dir)
    stats = cleaning.median_repair_values(acc, x, approx=approx)
    return cleaning.apply_median_repair(acc, x, stats, keep=["account_id"])


def replace_infinite_with_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In columns holding infinities, infinities and missing values become the exact finite median."""
    return _median_repaired(spark, tables_dir, approx=False)


def replace_infinite_with_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The median repair with a sketch-based median, for very large account tables."""
    return _median_repaired(spark, tables_dir, approx=True)


def cap_infinite_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regressor's matrix (paid-off accounts) with infinities replaced by caps."""
    acc, x, e = _matrix(spark, tables_dir)
    done = acc.where(e["loan_completed"] == 1)
    stats = cleaning.cap_repair_values(done, x)
    return cleaning.apply_cap_repair(done, x, stats, keep=["account_id"])


# ---------------------------------------------------------------------------
# Feed monitoring
# ---------------------------------------------------------------------------

LATE_DAYS = 10


def late_arrivals_by_day(spark: SparkSession, tables_dir: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Per calendar day of ingestion: rows received, rows that arrived at least
    ``late_days`` floored days after their transaction, the distinct accounts
    those late rows change (each must be recomputed by an incremental refresh),
    and the largest delay in days. Rows without a transaction time count as
    received but never as late."""
    from ledgerlift.functions.expressions import elapsed_days

    ledger = read_ledger(spark, tables_dir)
    lag = elapsed_days("txn_ts", "ingested_at")
    late = F.coalesce(lag >= F.lit(late_days), F.lit(False))
    return (
        ledger.select(F.to_date("ingested_at").alias("ingest_day"), "account_id", lag.alias("_lag"),
                      late.alias("_late"))
        .groupBy("ingest_day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if("_late").alias("n_late"),
            F.count_distinct(F.when(F.col("_late"), F.col("account_id"))).alias("n_late_accounts"),
            F.max("_lag").alias("max_lag_days"),
        )
        .orderBy("ingest_day")
    )


LATE_ARRIVALS_BY_DAY_SQL = """
WITH l AS (
  SELECT CAST(ingested_at AS DATE) AS ingest_day, account_id,
         CAST(floor(date_diff('microsecond', txn_ts, ingested_at) / 86400000000) AS BIGINT) AS lag
  FROM ledger)
SELECT ingest_day, count(*) AS n_rows, count_if(coalesce(lag >= 10, false)) AS n_late,
       count(DISTINCT account_id) FILTER (WHERE lag >= 10) AS n_late_accounts, max(lag) AS max_lag_days
FROM l GROUP BY ingest_day ORDER BY ingest_day
"""


def portfolio_by_plan_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payoff and cancellation percentages per plan (first daily rate and first
    duration of each account, time order), with account counts; accounts
    missing either term are left out. Largest plans first."""
    base = account_base(read_ledger(spark, tables_dir))
    done = F.coalesce(F.col("final_status") == F.lit("Payoff"), F.lit(False)).cast("int")
    gone = F.coalesce(F.col("final_status") == F.lit("Cancellation"), F.lit(False)).cast("int")
    return (
        base.where(F.col("plan_daily_rate").isNotNull() & F.col("plan_duration").isNotNull())
        .groupBy("plan_daily_rate", "plan_duration")
        .agg(
            F.count(F.lit(1)).alias("n_accounts"),
            (F.avg(done) * 100).alias("completion_pct"),
            (F.avg(gone) * 100).alias("cancellation_pct"),
        )
        .orderBy(F.col("n_accounts").desc(), "plan_daily_rate", "plan_duration")
    )


PORTFOLIO_BY_PLAN_TERMS_SQL = """
WITH a AS (
  SELECT account_id,
    first(plan_daily_rate ORDER BY txn_ts NULLS LAST, txn_seq)
      FILTER (WHERE plan_daily_rate IS NOT NULL AND NOT isnan(plan_daily_rate)) AS plan_daily_rate,
    first(plan_duration ORDER BY txn_ts NULLS LAST, txn_seq)
      FILTER (WHERE plan_duration IS NOT NULL AND NOT isnan(plan_duration)) AS plan_duration,
    last(txn_type ORDER BY txn_ts NULLS LAST, txn_seq) FILTER (WHERE txn_type IS NOT NULL) AS st
  FROM ledger WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT plan_daily_rate, plan_duration, count(*) AS n_accounts,
  avg(CASE WHEN st = 'Payoff' THEN 1 ELSE 0 END) * 100 AS completion_pct,
  avg(CASE WHEN st = 'Cancellation' THEN 1 ELSE 0 END) * 100 AS cancellation_pct
FROM a WHERE plan_daily_rate IS NOT NULL AND plan_duration IS NOT NULL
GROUP BY plan_daily_rate, plan_duration ORDER BY n_accounts DESC
"""
