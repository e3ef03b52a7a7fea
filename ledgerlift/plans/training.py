"""Model training: the payoff classifier and the time-to-payoff regressor.

Both models are ``pyspark.ml`` pipelines (a ``VectorAssembler`` and a forest of
:mod:`ledgerlift.operators.forests`) fitted on the account table. The holdout is the seeded md5 split of
:mod:`ledgerlift.functions.split`. Infinite feature values are repaired before
fitting with statistics of training rows only: the classifier's columns get
the finite median, the regressor's get caps from the finite range. The
repair statistics, feature order and type vocabulary are saved next to the
fitted pipelines so scoring applies exactly the same inputs.

Note on what the holdout measures: days to payoff equals the account's
lifetime, which payment count over payment frequency reveals, and the paid
percentage is observed after the payoff. Holdout scores therefore describe
how well the features reproduce the outcome, not forecasting skill.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.split import SEED, TEST_SHARE, holdout_flag
from ledgerlift.operators import cleaning
from ledgerlift.operators import evaluation as ev
from ledgerlift.operators.forests import fit_forest_model
from ledgerlift.schema import NAMED_TYPES, STANDARD_FEATURES
from ledgerlift.session import stable


@dataclass(frozen=True)
class ForestSettings:
    """Forest parameters. Trees are grown on bootstrap samples; split thresholds
    are binned (``max_bins``), and Spark's models are at most 30 levels deep."""

    num_trees: int = 100
    max_depth: int = 30
    max_bins: int = 128
    seed: int = SEED


DEFAULT_FOREST = ForestSettings()

CLASSIFIER = "completion"
REGRESSOR = "timing"


def standard_exprs(names=STANDARD_FEATURES) -> list[tuple[str, Column]]:
    return [(n, F.col(n).cast("double")) for n in names]


def with_split(accounts: DataFrame, seed: int = SEED, share: float = TEST_SHARE) -> DataFrame:
    return accounts.withColumn("is_test", holdout_flag("account_id", seed, share))


def _prefixed(exprs, prefix: str) -> list[str]:
    return [f"{prefix}{i}" for i in range(len(exprs))]


def repaired_columns(df: DataFrame, exprs, stats: DataFrame, kind: str, prefix: str,
                     keep: list[str]) -> DataFrame:
    """Feature columns after the median (classifier) or cap (regressor) repair,
    renamed ``<prefix><i>`` so that two repaired copies can coexist; remaining
    NULLs become 0."""
    renamed = [(p, e) for p, (_, e) in zip(_prefixed(exprs, prefix), exprs)]
    if kind == "median":
        out = cleaning.apply_median_repair(df, renamed, stats, keep=keep)
    else:
        out = cleaning.apply_cap_repair(df, renamed, stats, keep=keep)
    return out.fillna(0.0, subset=[p for p, _ in renamed])


def _classifier(settings: ForestSettings, features_col: str, prefix: str) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=features_col,
        labelCol="label",
        probabilityCol=prefix + "probability",
        rawPredictionCol=prefix + "raw",
        predictionCol=prefix + "prediction",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        seed=settings.seed,
    )


def _regressor(settings: ForestSettings, features_col: str, prefix: str) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=features_col,
        labelCol="label",
        predictionCol=prefix + "prediction",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        impurity="variance",
        featureSubsetStrategy="all",
        bootstrap=True,
        seed=settings.seed,
    )


def fit_forest_pipeline(train: DataFrame, inputs: list[str], forest) -> PipelineModel:
    """Gather the ``inputs`` of accounts in the forest's features column, and fit it."""
    assembler = VectorAssembler(inputCols=inputs, outputCol=forest.getFeaturesCol())
    return PipelineModel([assembler, fit_forest_model(assembler.transform(train), forest)])


@dataclass
class FittedModel:
    """A fitted pipeline with everything scoring needs."""

    kind: str  # "completion" or "timing"
    pipeline: PipelineModel
    feature_names: list[str]
    repair: str  # "median" or "cap"
    repair_stats: DataFrame
    prefix: str

    def prepare(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """Repaired, renamed feature columns of ``df`` ready for ``transform``."""
        exprs = standard_exprs(self.feature_names)
        return repaired_columns(df, exprs, self.repair_stats, self.repair, self.prefix, keep)

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return self.pipeline.transform(self.prepare(df, keep))

    def score_column(self) -> Column:
        if self.kind == CLASSIFIER:
            return vector_to_array(F.col(self.prefix + "probability"))[1]
        return F.col(self.prefix + "prediction")

    def importances(self) -> list[tuple[str, float]]:
        forest = self.pipeline.stages[-1]
        imp = forest.featureImportances.toArray().tolist()
        return list(zip(self.feature_names, imp))

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(os.path.join(path, "pipeline"))
        self.repair_stats.write.mode("overwrite").parquet(os.path.join(path, "repair"))
        meta = {
            "kind": self.kind,
            "feature_names": self.feature_names,
            "repair": self.repair,
            "prefix": self.prefix,
            "types": list(NAMED_TYPES),
        }
        spark = self.repair_stats.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").json(
            os.path.join(path, "meta")
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedModel":
        meta = json.loads(spark.read.json(os.path.join(path, "meta")).first()["meta"])
        return FittedModel(
            kind=meta["kind"],
            pipeline=PipelineModel.load(os.path.join(path, "pipeline")),
            feature_names=meta["feature_names"],
            repair=meta["repair"],
            repair_stats=spark.read.parquet(os.path.join(path, "repair")),
            prefix=meta["prefix"],
        )


def fit_forest(split: DataFrame, kind: str, label: Column, settings: ForestSettings = DEFAULT_FOREST,
               feature_names=STANDARD_FEATURES) -> FittedModel:
    """Fit one forest on the training rows of ``split`` (which has ``is_test``).

    Repair statistics come from training rows only.
    """
    exprs = standard_exprs(feature_names)
    train = split.where(~F.col("is_test"))
    if kind == CLASSIFIER:
        repair, prefix = "median", "c_"
        stats = cleaning.median_repair_values(train, [(p, e) for p, (_, e) in zip(_prefixed(exprs, prefix), exprs)], every=True)
    else:
        repair, prefix = "cap", "r_"
        stats = cleaning.cap_repair_values(train, [(p, e) for p, (_, e) in zip(_prefixed(exprs, prefix), exprs)])
    stats = split.sparkSession.createDataFrame(stats.collect(), stats.schema)  # one row of numbers
    cols = _prefixed(exprs, prefix)
    est = _classifier(settings, prefix + "features", prefix) if kind == CLASSIFIER else _regressor(
        settings, prefix + "features", prefix
    )
    prepared = repaired_columns(train.withColumn("label", label.cast("double")), exprs, stats, repair, prefix,
                                keep=["account_id", "label"])
    pipeline = fit_forest_pipeline(prepared, cols, est)
    return FittedModel(kind, pipeline, list(feature_names), repair, stats, prefix)


def holdout_scores(model: FittedModel, split: DataFrame, label: Column) -> DataFrame:
    """Holdout rows with ``label`` and the model's score (probability or days), stored for all metrics."""
    test = split.where(F.col("is_test")).withColumn("label", label)
    out = model.transform(test, keep=["account_id", "label"])
    return stable(out.select("account_id", "label", model.score_column().alias("score")), "holdout-scores")


def classifier_metrics(scored: DataFrame) -> DataFrame:
    """One row: accuracy and exact ROC AUC of ``score`` against ``label``, and n_test."""
    s = scored.select(F.lit("all").alias("_g"), F.col("label").cast("int").alias("label"),
                      F.col("score").alias("probability"))
    acc = ev.accuracy(s, "_g")
    auc = ev.roc_auc(s, "_g")
    return acc.join(auc, "_g").select("accuracy", "roc_auc", F.col("n_rows").alias("n_test"))


def regressor_metrics(scored: DataFrame) -> DataFrame:
    """One row: MAE, RMSE and R² of ``score`` against ``label``, and n_test."""
    s = scored.select(F.lit("all").alias("_g"), F.col("label").cast("double").alias("actual_days"),
                      F.col("score").alias("predicted_days"))
    return ev.regression_errors(s, "_g").select("mae", "rmse", "r2", F.col("n_rows").alias("n_test"))


# ---------------------------------------------------------------------------
# Models on the extended matrix
# ---------------------------------------------------------------------------


def with_kit_vector(accounts: DataFrame, output: str = "kit_vector") -> tuple[DataFrame, list[str]]:
    """Add the 0/1 indicators of all kits as one sparse vector, and list the kits in its order.

    A row stores one number whatever the number of kits, and none if it has no kit.
    """
    if accounts.where(F.col("kit_type").isNotNull()).isEmpty():
        return accounts, []
    # Missing kits are kept as a last category, which the encoder then leaves out.
    index = StringIndexer(inputCol="kit_type", outputCol="_kit_index", stringOrderType="alphabetAsc", handleInvalid="keep")
    encoder = Pipeline(stages=[index, OneHotEncoder(inputCol="_kit_index", outputCol=output)]).fit(accounts)
    return encoder.transform(accounts).drop("_kit_index"), list(encoder.stages[0].labels)


def fit_logistic(train: DataFrame, feature_cols: list[str], max_iter: int = 1000):
    """L2 logistic regression with unscaled inputs and an unpenalised intercept.

    Minimises ``0.5 * |w|^2 + sum(log-loss)``: Spark's objective is the mean
    log-loss plus ``regParam / 2 * |w|^2``, so ``regParam = 1 / n_train``.
    """
    n = train.count()
    if n == 0:
        raise ValueError("no training rows")
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="l_features")
    lr = LogisticRegression(
        featuresCol="l_features",
        labelCol="label",
        probabilityCol="l_probability",
        rawPredictionCol="l_raw",
        predictionCol="l_prediction",
        maxIter=max_iter,
        regParam=1.0 / n,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        tol=1e-10,
    )
    return Pipeline(stages=[assembler, lr]).fit(train)
