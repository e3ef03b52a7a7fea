"""Jobs over saved holdout predictions of model comparison runs.

Metrics are grouped per ``run_id`` and computed from partial aggregates; see
:mod:`ledgerlift.operators.evaluation`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.split import holdout_flag
from ledgerlift.operators import evaluation as ev
from ledgerlift.sources.tables import read_ledger, read_table


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holdout_scores")


def gate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely payoff when probability > 0.5; expected days, 0.0 unless likely."""
    return ev.gate_predictions(_scores(spark, tables_dir), keep=["score_id", "account_id"])


GATE_PREDICTIONS_SQL = """
SELECT score_id, account_id, probability AS completion_probability, probability > 0.5 AS likely_to_complete,
  CASE WHEN probability > 0.5 THEN predicted_days ELSE 0.0 END AS expected_time_to_payoff_days
FROM holdout_scores
"""


def format_predictions_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gated predictions as the batch report's text: two decimals and True/False."""
    gated = ev.gate_predictions(_scores(spark, tables_dir), keep=["score_id", "account_id"])
    return ev.format_batch(gated, keep=["score_id", "account_id"])


def format_prediction_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gated predictions as the single-account result: percentage, days, Yes/No."""
    gated = ev.gate_predictions(_scores(spark, tables_dir), keep=["score_id"])
    return ev.format_single(gated, keep=["score_id"])


def accuracy_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correctly classified holdout rows per run."""
    return ev.accuracy(_scores(spark, tables_dir))


ACCURACY_BY_RUN_SQL = """
SELECT run_id, avg(CASE WHEN (probability > 0.5)::INT = label THEN 1.0 ELSE 0.0 END) AS accuracy,
  count(*) AS n_rows
FROM holdout_scores GROUP BY run_id
"""


def roc_auc_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the payoff probability per run (ties count one half)."""
    return ev.roc_auc(_scores(spark, tables_dir))


ROC_AUC_BY_RUN_SQL = """
WITH r AS (
  SELECT run_id, label, rank() OVER (PARTITION BY run_id ORDER BY probability) AS lo,
         count(*) OVER (PARTITION BY run_id, probability) AS ties
  FROM holdout_scores),
m AS (SELECT run_id, label, lo + (ties - 1) / 2.0 AS midrank FROM r)
SELECT run_id,
  CASE WHEN count_if(label = 1) > 0 AND count_if(label = 0) > 0 THEN
    (sum(midrank) FILTER (WHERE label = 1) - count_if(label = 1) * (count_if(label = 1) + 1) / 2.0)
    / (count_if(label = 1) * count_if(label = 0)) END AS roc_auc,
  count_if(label = 1) AS n_pos, count_if(label = 0) AS n_neg
FROM m GROUP BY run_id
"""


def confusion_matrix_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four (label, predicted) cells per run, empty cells as 0."""
    return ev.confusion_matrix(_scores(spark, tables_dir))


CONFUSION_MATRIX_BY_RUN_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM holdout_scores),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS t(label, predicted)),
c AS (SELECT run_id, label, (probability > 0.5)::INT AS predicted, count(*) AS n
      FROM holdout_scores GROUP BY ALL)
SELECT runs.run_id, cells.label, cells.predicted, coalesce(c.n, 0) AS n
FROM runs CROSS JOIN cells
LEFT JOIN c ON c.run_id = runs.run_id AND c.label = cells.label AND c.predicted = cells.predicted
"""


def classification_report_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: per-class precision, recall, F1, support; accuracy; macro and weighted averages."""
    return ev.classification_report(_scores(spark, tables_dir))


def mae_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error of the ungated predicted days per run."""
    return ev.mae(_scores(spark, tables_dir))


MAE_BY_RUN_SQL = """
SELECT run_id, avg(abs(actual_days - predicted_days)) AS mae, count(*) AS n_rows
FROM holdout_scores GROUP BY run_id
"""


def rmse_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error of the ungated predicted days per run."""
    return ev.rmse(_scores(spark, tables_dir))


RMSE_BY_RUN_SQL = """
SELECT run_id, sqrt(avg((actual_days - predicted_days) ^ 2)) AS rmse, count(*) AS n_rows
FROM holdout_scores GROUP BY run_id
"""


def r2_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient of determination of the predicted days per run."""
    return ev.r2(_scores(spark, tables_dir))


R2_BY_RUN_SQL = """
WITH s AS (
  SELECT run_id, sum((actual_days - predicted_days) ^ 2) AS sse,
         var_pop(actual_days) * count(*) AS sst, count(*) AS n_rows
  FROM holdout_scores GROUP BY run_id)
SELECT run_id,
  CASE WHEN n_rows < 2 THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END)
       ELSE 1 - sse / sst END AS r2, n_rows
FROM s
"""


def compare_runs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All runs side by side on accuracy, ROC AUC, MAE, RMSE and R², with their model kind."""
    return ev.compare_runs(_scores(spark, tables_dir))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's holdout flag under the seeded md5 rule (seed 42, share 0.2)."""
    ledger = read_ledger(spark, tables_dir)
    accounts = ledger.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    return accounts.select("account_id", holdout_flag().alias("is_test"))


SPLIT_TRAIN_TEST_SQL = """
SELECT account_id,
  CAST(('0x' || substr(md5('42:' || account_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.2 AS is_test
FROM (SELECT DISTINCT account_id FROM ledger WHERE account_id IS NOT NULL)
"""
