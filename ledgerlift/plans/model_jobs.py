"""Training, evaluation and scoring jobs.

Fitted models live in a model folder (by default below the shared checkpoint
folder, one per input folder). ``train_models`` always fits and saves; the
other model jobs load the saved models, fitting them first if none exist.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlift.operators import cleaning
from ledgerlift.operators import evaluation as ev
from ledgerlift.plans import features as feat
from ledgerlift.plans import training as T
from ledgerlift.session import at_once, stable, work_path
from ledgerlift.sources.csv_files import write_features_csv
from ledgerlift.sources.tables import read_ledger

TOP_K = 15


def default_model_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the models of a ledger are kept; other rows at the same path give another folder."""
    ledger = read_ledger(spark, tables_dir)
    content = ledger.agg(F.count("*"), F.sum(F.xxhash64(*ledger.columns) % (1 << 40))).first()
    return work_path(spark, "models", hashlib.sha1(f"{tables_dir} {tuple(content)}".encode()).hexdigest()[:12])


def _accounts(ledger: DataFrame) -> DataFrame:
    """The standard account table with its holdout flag, materialised once."""
    return stable(T.with_split(feat.build_account_features(ledger)), "training-accounts")


def _completed() -> F.Column:
    return F.col("loan_completed") == 1


def train_models(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                 settings: T.ForestSettings = T.DEFAULT_FOREST) -> DataFrame:
    """Build the standard features, fit both forests, save them, report holdout metrics.

    Writes the account table as CSV (``<model_dir>/account_features``) and the
    two models with their feature order, type vocabulary and infinity repair
    values. Returns one row per (model, metric).
    """
    return train_on_ledger(read_ledger(spark, tables_dir), model_dir or default_model_dir(spark, tables_dir), settings)


def train_on_ledger(ledger: DataFrame, model_dir: str, settings: T.ForestSettings = T.DEFAULT_FOREST) -> DataFrame:
    """:func:`train_models` for a ledger from any source."""
    return _training_report(*_fit_and_save(ledger, model_dir, settings))


def _fit_and_save(ledger: DataFrame, model_dir: str, settings: T.ForestSettings = T.DEFAULT_FOREST) -> tuple[DataFrame, T.FittedModel, T.FittedModel]:
    """Write the account table and both fitted forests; return the split accounts and the models."""
    split = _accounts(ledger)
    done = split.where(_completed())

    def fit(rows: DataFrame, kind: str, label: str) -> T.FittedModel:
        if kind == T.REGRESSOR and rows.where(~F.col("is_test")).limit(1).count() == 0:
            raise ValueError("no paid-off accounts in the training rows; cannot fit the timing model")
        model = T.fit_forest(rows, kind, F.col(label), settings)
        model.save(os.path.join(model_dir, kind))
        return model

    _, clf, reg = at_once(
        split.sparkSession,
        lambda: write_features_csv(split.drop("is_test"), os.path.join(model_dir, "account_features")),
        lambda: fit(split, T.CLASSIFIER, "loan_completed"),
        lambda: fit(done, T.REGRESSOR, "time_to_payoff"),
    )
    return split, clf, reg


def metric_rows(one_row: DataFrame, metrics: list[str], keep: list[str]) -> DataFrame:
    """Unpivot a one-row metrics table into ``(metric, value)`` rows."""
    items = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    return one_row.select(*keep, F.explode(F.array(*items)).alias("_m")).select(*keep, "_m.metric", "_m.value")


def _training_report(split: DataFrame, clf: T.FittedModel, reg: T.FittedModel) -> DataFrame:
    cm = T.classifier_metrics(T.holdout_scores(clf, split, F.col("loan_completed")))
    rm = T.regressor_metrics(T.holdout_scores(reg, split.where(_completed()), F.col("time_to_payoff")))
    c = metric_rows(cm.withColumn("model", F.lit(T.CLASSIFIER)), ["accuracy", "roc_auc"], ["model", "n_test"])
    r = metric_rows(rm.withColumn("model", F.lit(T.REGRESSOR)), ["mae", "r2"], ["model", "n_test"])
    return c.unionByName(r).select("model", "metric", "value", F.col("n_test").cast("bigint"))


def load_models(spark: SparkSession, model_dir: str) -> tuple[T.FittedModel, T.FittedModel]:
    return (
        T.FittedModel.load(spark, os.path.join(model_dir, T.CLASSIFIER)),
        T.FittedModel.load(spark, os.path.join(model_dir, T.REGRESSOR)),
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _models_and_accounts(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> tuple[T.FittedModel, T.FittedModel, DataFrame | None]:
    """The saved models for ``tables_dir``, training them first if absent, and then also the accounts built for that."""
    model_dir, split = model_dir or default_model_dir(spark, tables_dir), None
    if not all(_exists(spark, os.path.join(model_dir, kind, "meta")) for kind in (T.CLASSIFIER, T.REGRESSOR)):
        split, _, _ = _fit_and_save(read_ledger(spark, tables_dir), model_dir)
    return *load_models(spark, model_dir), split


def ensure_models(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> tuple[T.FittedModel, T.FittedModel]:
    """The saved models for ``tables_dir``, training them first if absent."""
    return _models_and_accounts(spark, tables_dir, model_dir)[:2]


def fit_completion_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout accuracy and ROC AUC of the payoff forest, with split sizes."""
    clf, _, split = _models_and_accounts(spark, tables_dir)
    split = split or _accounts(read_ledger(spark, tables_dir))
    m = T.classifier_metrics(T.holdout_scores(clf, split, F.col("loan_completed")))
    n_train = split.where(~F.col("is_test")).count()
    return m.select("accuracy", "roc_auc", F.lit(n_train).cast("bigint").alias("n_train"),
                    F.col("n_test").cast("bigint"))


def fit_timing_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout MAE, RMSE and R² of the time-to-payoff forest, with split sizes."""
    _, reg, split = _models_and_accounts(spark, tables_dir)
    done = (split or _accounts(read_ledger(spark, tables_dir))).where(_completed())
    m = T.regressor_metrics(T.holdout_scores(reg, done, F.col("time_to_payoff")))
    n_train = done.where(~F.col("is_test")).count()
    return m.select("mae", "rmse", "r2", F.lit(n_train).cast("bigint").alias("n_train"),
                    F.col("n_test").cast("bigint"))


def score_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's payoff probability and hard class from the payoff forest."""
    clf, _, accounts = _models_and_accounts(spark, tables_dir)
    out = clf.transform(accounts or feat.build_account_features(read_ledger(spark, tables_dir)), keep=["account_id"])
    p = clf.score_column()
    return out.select("account_id", p.alias("probability"),
                      (p > F.lit(ev.THRESHOLD)).cast("int").alias("predicted"))


def score_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's predicted days to payoff from the timing forest (ungated)."""
    _, reg, accounts = _models_and_accounts(spark, tables_dir)
    out = reg.transform(accounts or feat.build_account_features(read_ledger(spark, tables_dir)), keep=["account_id"])
    return out.select("account_id", reg.score_column().alias("predicted_days"))


def _importance_rows(spark: SparkSession, models) -> DataFrame:
    rows = [(m.kind, f, float(v)) for m in models for f, v in m.importances()]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each of the 26 features in both forests (each sums to 1)."""
    return _importance_rows(spark, ensure_models(spark, tables_dir))


def top_importances(imp: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per model, the ``k`` most important features (ties by name), ranked from 1."""
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature"))
    return (
        imp.select("*", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("model", F.col("rank").cast("int"), "feature", "importance")
    )


def top_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 most important features of each forest."""
    return top_importances(feature_importances(spark, tables_dir))


# ---------------------------------------------------------------------------
# Studies on the extended matrix
# ---------------------------------------------------------------------------


#: What the studies of the extended features carry beside their numbers.
_STUDY_KEYS = ["account_id", "loan_completed", "time_to_payoff", "is_test", "kit_type"]


def _extended_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str], list[str]]:
    """Split accounts with their extended features except the kits; their columns and names."""
    acc, exprs = feat.extended_rollup(read_ledger(spark, tables_dir), kits=[])
    x = feat.extended_matrix_exprs(exprs)
    cols = [f"x{i}" for i in range(len(x))]
    table = acc.select("account_id", "kit_type", dict(exprs)["loan_completed"].alias("loan_completed"), "time_to_payoff",
                       *[e.alias(c) for c, (_, e) in zip(cols, x)])
    return stable(T.with_split(table), "extended-accounts"), cols, [n for n, _ in x]


def _with_kits(table: DataFrame, cols: list[str], names: list[str]) -> tuple[DataFrame, list[str], list[str]]:
    """Add the kits as one more, sparse, input; ``names`` gets a name for each of its places."""
    table, kits = T.with_kit_vector(table)
    return table, cols + ["kit_vector"] * bool(kits), names + list(feat.kit_columns(kits).values())


def _median_prepared(table: DataFrame, cols: list[str]) -> DataFrame:
    """Median repair with statistics of training rows; remaining NULLs become 0."""
    exprs = [(c, F.col(c)) for c in cols]
    stats = cleaning.median_repair_values(table.where(~F.col("is_test")), exprs, every=True)
    return (cleaning.apply_median_repair(table, exprs, stats, keep=_STUDY_KEYS).fillna(0.0, subset=cols)
            .withColumn("label", F.col("loan_completed").cast("double")))


def fit_completion_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic regression of payoff on the unscaled extended
    features (median-repaired with training statistics), and whether it converged."""
    table, cols, names = _extended_split(spark, tables_dir)
    prepared, inputs, names = _with_kits(stable(_median_prepared(table, cols), "extended-prepared"), cols, names)
    model = T.fit_logistic(prepared.where(~F.col("is_test")), inputs)
    lr = model.stages[-1]
    converged = lr.summary.totalIterations < lr.getMaxIter()
    coef = lr.coefficients.toArray().tolist()
    rows = [(n, float(c), converged) for n, c in zip(names, coef)]
    rows.append(("(intercept)", float(lr.intercept), converged))
    return spark.createDataFrame(rows, "feature string, coefficient double, converged boolean")


def compare_completion_classifiers(spark: SparkSession, tables_dir: str,
                                   settings: T.ForestSettings = T.DEFAULT_FOREST) -> DataFrame:
    """Forest and logistic regression fitted on one shared split of the extended
    features; holdout accuracy and ROC AUC of each. No winner is picked."""
    from pyspark.ml.functions import vector_to_array

    table, cols, names = _extended_split(spark, tables_dir)
    prepared, inputs, _ = _with_kits(stable(_median_prepared(table, cols), "extended-prepared"), cols, names)
    train, test = prepared.where(~F.col("is_test")), prepared.where(F.col("is_test"))
    forest = T.fit_forest_pipeline(train, inputs, T._classifier(settings, "f_features", "f_"))
    logistic = T.fit_logistic(train, inputs)
    results = []
    for name, model, prob in (("forest", forest, "f_probability"), ("logistic", logistic, "l_probability")):
        scored = model.transform(test).select(
            F.col("label").alias("label"), vector_to_array(F.col(prob))[1].alias("score")
        )
        results.append(T.classifier_metrics(stable(scored, "study-scores")).select(F.lit(name).alias("model"), "*"))
    return results[0].unionByName(results[1]).select("model", "accuracy", "roc_auc",
                                                     F.col("n_test").cast("bigint"))


def timing_model_report(spark: SparkSession, tables_dir: str, settings: T.ForestSettings = T.DEFAULT_FOREST,
                        out_dir: str | None = None) -> DataFrame:
    """Regress days to payoff of paid-off accounts on the capped extended
    features; holdout MAE, RMSE and R². The regressor's top 15 importances are
    written as a side table to ``<out_dir>/top_importances``."""
    table, cols, names = _extended_split(spark, tables_dir)
    done = table.where(F.col("loan_completed") == 1)
    exprs = [(c, F.col(c)) for c in cols]
    stats = cleaning.cap_repair_values(done.where(~F.col("is_test")), exprs)
    prepared = stable(
        cleaning.apply_cap_repair(done, exprs, stats, keep=_STUDY_KEYS)
        .fillna(0.0, subset=cols)
        .withColumn("label", F.col("time_to_payoff").cast("double")),
        "timing-prepared",
    )
    prepared, inputs, names = _with_kits(prepared, cols, names)
    model = T.fit_forest_pipeline(prepared.where(~F.col("is_test")), inputs, T._regressor(settings, "t_features", "t_"))
    scored = model.transform(prepared.where(F.col("is_test"))).select(
        "label", F.col("t_prediction").alias("score")
    )
    m = T.regressor_metrics(stable(scored, "study-scores"))
    imp = model.stages[-1].featureImportances.toArray().tolist()
    side = top_importances(spark.createDataFrame(
        [("timing", n, float(v)) for n, v in zip(names, imp)], "model string, feature string, importance double"))
    out = out_dir or work_path(spark, "timing_study", hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12])
    side.write.mode("overwrite").parquet(os.path.join(out, "top_importances"))
    return metric_rows(m, ["mae", "rmse", "r2"], ["n_test"]).select(
        "metric", "value", F.col("n_test").cast("bigint")
    )


# ---------------------------------------------------------------------------
# Scoring entry points
# ---------------------------------------------------------------------------


def score_ledger_accounts(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every ledger account scored with the saved models: probability, likely flag, days."""
    from ledgerlift.plans.scoring import predict_accounts, score_accounts
    from ledgerlift.schema import REQUIRED_HEADERS
    from ledgerlift.sources.csv_files import LedgerValidationError

    ledger = read_ledger(spark, tables_dir)
    absent = [h for h, c in REQUIRED_HEADERS if c not in ledger.columns]
    if absent:
        raise LedgerValidationError("missing required columns: " + ", ".join(absent))
    clf, reg, accounts = _models_and_accounts(spark, tables_dir, model_dir)
    return score_accounts(accounts, clf, reg, keep=["account_id"]) if accounts else predict_accounts(ledger, clf, reg)


def _parsed_uploads(spark: SparkSession, tables_dir: str):
    from ledgerlift.plans.upload_jobs import parse_uploads, read_uploads

    uploads, lines = read_uploads(spark, tables_dir)
    parsed, status = parse_uploads(uploads, lines)
    return uploads, parsed, status


def score_uploaded_files(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Score every valid batch upload on its own rows with the saved models.

    Writes the predictions, the number of prediction rows per file and the
    quarantined (failed) files below ``out_dir``; returns the predictions.
    """
    from ledgerlift.plans.scoring import score_files
    from ledgerlift.sources import uploads as U

    clf, reg = ensure_models(spark, tables_dir, model_dir)
    uploads, parsed, status = _parsed_uploads(spark, tables_dir)
    batch = uploads.where(F.col("mode") == "batch").select("upload_id")
    ok = status.where(F.col("status") == U.STATUS_OK).join(batch, "upload_id", "left_semi")
    rows = U.ledger_rows(parsed, ok)
    out = out_dir or work_path(spark, "scored_uploads", hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12])
    preds = score_files(rows, clf, reg)
    preds.write.mode("overwrite").parquet(os.path.join(out, "predictions"))
    preds = spark.read.parquet(os.path.join(out, "predictions"))
    counts = batch.join(preds.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_predictions")), "upload_id", "left")
    counts.fillna(0, subset=["n_predictions"]).write.mode("overwrite").parquet(os.path.join(out, "counts"))
    U.status_errors(status.join(batch, "upload_id", "left_semi")).write.mode("overwrite").parquet(
        os.path.join(out, "quarantine")
    )
    return preds


def score_single_account(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per single-account upload: find the requested account ignoring case and score it alone."""
    from ledgerlift.plans.scoring import score_single

    clf, reg = ensure_models(spark, tables_dir, model_dir)
    uploads, parsed, status = _parsed_uploads(spark, tables_dir)
    return score_single(uploads, parsed, status, clf, reg)


def scoring_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid upload and account, the 26 scoring features in training order."""
    from ledgerlift.plans.scoring import file_feature_matrix
    from ledgerlift.sources import uploads as U

    _, parsed, status = _parsed_uploads(spark, tables_dir)
    return file_feature_matrix(U.ledger_rows(parsed, status))


def score_csv_files(spark: SparkSession, model_dir: str, in_path: str, out_path: str, fmt: str = "csv") -> int:
    """Score all ledger CSV files below ``in_path`` with saved models, each on its own rows.

    Writes below ``out_path``: ``predictions`` (in the format ``fmt``) with the
    path of the file as ``file``, ``counts`` of predictions per file, and
    ``errors``, one for each file that can't be scored. Returns the number of
    predictions.
    """
    from ledgerlift.plans.scoring import score_files
    from ledgerlift.sources.csv_files import write_predictions
    from ledgerlift.sources.csv_ledgers import parse_files

    clf, reg = load_models(spark, model_dir)
    rows, errors = parse_files(spark, in_path)
    predictions = stable(score_files(rows, clf, reg).withColumnRenamed("upload_id", "file"), "csv-predictions")
    errors.withColumnRenamed("upload_id", "file").write.mode("overwrite").parquet(os.path.join(out_path, "errors"))
    predictions.groupBy("file").agg(F.count("*").alias("n_predictions")).write.mode("overwrite").parquet(os.path.join(out_path, "counts"))
    return write_predictions(predictions, os.path.join(out_path, "predictions"), fmt)


def train_and_score_csv_files(spark: SparkSession, ledger_path: str, uploads_path: str, out_path: str,
                              settings: T.ForestSettings = T.DEFAULT_FOREST) -> DataFrame:
    """From CSV files alone: train both models on one ledger, save them, and score other files with them.

    Writes ``models``, with the account table as CSV, ``metrics`` and
    ``scored`` (see :func:`score_csv_files`) below ``out_path``, and returns the
    predictions.
    """
    from ledgerlift.sources.csv_ledgers import read_ledger_csv

    models, scored = os.path.join(out_path, "models"), os.path.join(out_path, "scored")
    metrics = train_on_ledger(read_ledger_csv(spark, ledger_path), models, settings)
    metrics.write.mode("overwrite").parquet(os.path.join(out_path, "metrics"))
    score_csv_files(spark, models, uploads_path, scored, "parquet")
    return spark.read.parquet(os.path.join(scored, "predictions"))
