"""Payoff forecasts: models that know only what had arrived a year before the outcome.

Scores of :mod:`ledgerlift.plans.training` describe finished accounts. Here a
model learns from loans open at the start of a year and whether they were paid
off by its end, so its probabilities are forecasts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.operators import account_aggregates as agg
from ledgerlift.plans import features as feat
from ledgerlift.plans import training as T
from ledgerlift.plans.portfolio_jobs import open_loans, yearly_snapshots
from ledgerlift.schema import STANDARD_FEATURES
from ledgerlift.session import stable, work_path
from ledgerlift.sources.tables import read_ledger


def _named(snapshots: DataFrame) -> DataFrame:
    """Snapshots with a column for each feature; all rows may be trained on."""
    columns = [F.col("features")[i].alias(name) for i, name in enumerate(STANDARD_FEATURES)]
    return snapshots.select("account_id", F.col("paid_off_next_year").alias("label"), F.lit(False).alias("is_test"), *columns)


def fit_forecast(snapshots: DataFrame, settings: T.ForestSettings = T.DEFAULT_FOREST) -> T.FittedModel | None:
    """A classifier of payoff within a year, or nothing if all outcomes are the same."""
    seen = snapshots.agg(F.min("paid_off_next_year").alias("low"), F.max("paid_off_next_year").alias("high")).first()
    return None if seen["low"] == seen["high"] else T.fit_forest(_named(snapshots), T.CLASSIFIER, F.col("label"), settings)


def backtest(snapshots: DataFrame, settings: T.ForestSettings = T.DEFAULT_FOREST) -> DataFrame:
    """For each year with one before it: train on the year before, and compare the forecast with the outcome."""
    counts = {r["snapshot_year"]: r for r in snapshots.groupBy("snapshot_year").agg(
        F.count("*").alias("n"), F.sum("paid_off_next_year").alias("payoffs")).collect()}  # a row per year
    rows = []
    for year in sorted(y for y in counts if y - 1 in counts):
        model = fit_forecast(snapshots.where(F.col("snapshot_year") == year - 1), settings)
        found = (None, None, None)
        if model:
            scored = model.transform(_named(snapshots.where(F.col("snapshot_year") == year)), keep=["label"])
            scored = stable(scored.select("label", model.score_column().alias("score")), "forecasts")
            metrics = T.classifier_metrics(scored).first()
            found = (scored.agg(F.sum("score")).first()[0], metrics["accuracy"], metrics["roc_auc"])
        rows.append((year, counts[year - 1]["n"], counts[year]["n"], counts[year]["payoffs"], *found))
    return snapshots.sparkSession.createDataFrame(
        rows, "snapshot_year int, n_train long, n_test long, actual_payoffs long, expected_payoffs double, accuracy double, roc_auc double")


def backtest_payoff_forecast(spark: SparkSession, tables_dir: str, settings: T.ForestSettings = T.DEFAULT_FOREST) -> DataFrame:
    """How well payoffs could have been forecast in each past year."""
    return backtest(stable(yearly_snapshots(read_ledger(spark, tables_dir)), "snapshots"), settings)


def forecast(ledger: DataFrame, model: T.FittedModel | None) -> DataFrame:
    """Every loan still running: what it owes, and its chance of being paid off within a year.

    A loan that has paid more than its plan owes 0. Without a model the chance is NULL.
    """
    owed = agg.latest_balances(ledger).select(
        "account_id", F.when(F.col("last_plan_total") - F.col("last_loan_received") < 0, 0.0)
        .otherwise(F.col("last_plan_total") - F.col("last_loan_received")).alias("outstanding"))
    loans = open_loans(feat.build_account_features(ledger)).join(owed, "account_id")
    keep = ["account_id", "kit_type", "outstanding"]
    if model is None:
        return loans.select(*keep, F.lit(None).cast("double").alias("payoff_probability"))
    return model.transform(loans, keep).select(*keep, model.score_column().alias("payoff_probability"))


def forecast_open_loans(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                        settings: T.ForestSettings = T.DEFAULT_FOREST) -> DataFrame:
    """Forecast every running loan with a model of the latest year whose outcome is known.

    The model is saved in ``model_dir`` with its feature order and replacement values.
    """
    ledger = read_ledger(spark, tables_dir)
    snapshots = stable(yearly_snapshots(ledger), "snapshots")
    latest = snapshots.agg(F.max("snapshot_year")).first()[0]
    model = fit_forecast(snapshots.where(F.col("snapshot_year") == latest), settings) if latest else None
    if model:
        path = os.path.join(model_dir or work_path(spark, "forecasts", uuid.uuid4().hex), "payoff")
        model.save(path)
        model = T.FittedModel.load(spark, path)
    return forecast(ledger, model)
