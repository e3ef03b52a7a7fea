"""Classification and regression metrics over tables of scored rows.

Every metric is grouped (by default per comparison ``run_id``) and built from
partial aggregates, so a run holding most of the rows is still combined
map-side. The exact ROC AUC avoids ranking all of a run's rows in one task:
rows are first counted per (run, probability), the distinct probabilities are
split into ``buckets`` contiguous ranges, ranks are accumulated inside each
range, and a small table of per-range totals supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.functions.formatting import fixed_decimals, rounded_repr
from ledgerlift.session import stable

THRESHOLD = 0.5


def predicted_class(prob: str = "probability", threshold: float = THRESHOLD) -> Column:
    """1 if the probability is strictly above the threshold, else 0."""
    return F.coalesce(F.col(prob) > F.lit(threshold), F.lit(False)).cast("int")


def _accuracy() -> Column:
    hit = (predicted_class() == F.col("label")).cast("int")
    return F.sum(hit) / F.count(F.lit(1))


def accuracy(scored: DataFrame, group: str = "run_id") -> DataFrame:
    return scored.groupBy(group).agg(_accuracy().alias("accuracy"), F.count(F.lit(1)).alias("n_rows"))


def roc_auc(scored: DataFrame, group: str = "run_id", prob: str = "probability", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve per group; tied scores count one half.

    NULL when a group lacks positives or negatives. Distinct scores are dealt
    out in ranges of similar size, however close together they lie; the counts
    of the ranges then tell how many negatives score lower.
    """
    counts = scored.groupBy(group, prob).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    # Stored, because a range's number has to stay the same for all that read it.
    counts = stable(counts.repartitionByRange(group, prob).withColumn("_b", F.spark_partition_id()), "score-ranges")
    w = Window.partitionBy(group, "_b").orderBy(prob).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_neg_below_in", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    totals = counts.groupBy(group, "_b").agg(F.sum("_neg").alias("_bneg"))
    wb = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_b", F.coalesce(F.sum("_bneg").over(wb), F.lit(0)).alias("_off"))
    joined = counts.join(offsets, [group, "_b"])
    contrib = F.col("_pos").cast("double") * (
        (F.col("_off") + F.col("_neg_below_in")).cast("double") + F.col("_neg").cast("double") * 0.5
    )
    agg = joined.groupBy(group).agg(
        F.sum(contrib).alias("_u"), F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg")
    )
    den = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return agg.select(
        group,
        F.when(den > 0, F.col("_u") / den).alias("roc_auc"),
        F.col("n_pos").cast("bigint").alias("n_pos"),
        F.col("n_neg").cast("bigint").alias("n_neg"),
    )


def _cells(scored: DataFrame, group: str) -> DataFrame:
    pred = predicted_class()
    lab = F.col("label")
    return scored.groupBy(group).agg(
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, group: str = "run_id") -> DataFrame:
    """Four rows per group: every (label, predicted) cell, empty cells as 0."""
    cells = _cells(scored, group)
    items = [
        F.struct(F.lit(lab).alias("label"), F.lit(pr).alias("predicted"), F.col(c).alias("n"))
        for lab, pr, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
    ]
    return cells.select(group, F.explode(F.array(*items)).alias("_r")).select(group, "_r.*")


def _safe(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame, group: str = "run_id") -> DataFrame:
    """Per class precision, recall, F1 and support; then accuracy, macro and
    weighted averages. Any 0/0 is 0."""
    c = _cells(scored, group)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p1, r1 = _safe(tp, tp + fp), _safe(tp, tp + fn)
    p0, r0 = _safe(tn, tn + fn), _safe(tn, tn + fp)
    c = c.select(
        group,
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        (tn + fp).alias("s0"), (fn + tp).alias("s1"), n.alias("n"),
        _safe(tn + tp, n).alias("acc"),
    )

    def f1(p: str, r: str) -> Column:
        return _safe(F.lit(2.0) * F.col(p) * F.col(r), F.col(p) + F.col(r))

    def w(a: str, b: str) -> Column:
        return _safe(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    c = c.select("*", f1("p0", "r0").alias("f0"), f1("p1", "r1").alias("f1"))
    nul = F.lit(None).cast("double")

    def row(name: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(
            F.lit(name).alias("class"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    items = [
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", nul, nul, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), F.col("n")),
    ]
    return c.select(group, F.explode(F.array(*items)).alias("_r")).select(
        group,
        F.col("_r.class").alias("class"),
        F.col("_r.precision").alias("precision"),
        F.col("_r.recall").alias("recall"),
        F.col("_r.f1").alias("f1"),
        F.col("_r.support").cast("bigint").alias("support"),
    )


def _err(actual: str, predicted: str) -> Column:
    return F.col(actual) - F.col(predicted)


def regression_errors(scored: DataFrame, group: str = "run_id", actual: str = "actual_days", predicted: str = "predicted_days", others=()) -> DataFrame:
    """MAE, RMSE and R² per group in one pass, with ``n_rows`` and any ``others`` to aggregate.

    R² is 1 - SSE/SST; with SST = 0 it is 1 for a perfect fit, else 0; NULL below two rows.
    """
    e = _err(actual, predicted)
    n = F.count(F.lit(1))
    sse, sst = F.sum(e * e), F.var_pop(actual) * n
    r2_value = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )
    return scored.groupBy(group).agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"), r2_value.alias("r2"), n.alias("n_rows"), *others)


def mae(scored: DataFrame, group: str = "run_id") -> DataFrame:
    return regression_errors(scored, group).select(group, "mae", "n_rows")


def rmse(scored: DataFrame, group: str = "run_id") -> DataFrame:
    return regression_errors(scored, group).select(group, "rmse", "n_rows")


def r2(scored: DataFrame, group: str = "run_id") -> DataFrame:
    return regression_errors(scored, group).select(group, "r2", "n_rows")


def compare_runs(scored: DataFrame, group: str = "run_id") -> DataFrame:
    """Accuracy, ROC AUC, MAE, RMSE and R² side by side, one row per group."""
    others = [F.min("model_kind").alias("model_kind"), _accuracy().alias("accuracy")]
    out = regression_errors(scored, group, others=others).join(roc_auc(scored, group), group, "left")
    return out.select(group, "model_kind", "accuracy", "roc_auc", "mae", "rmse", "r2", "n_rows")


# ---------------------------------------------------------------------------
# Gating and formatting of predictions
# ---------------------------------------------------------------------------


def gate_predictions(scores: DataFrame, threshold: float = THRESHOLD, prob: str = "probability",
                     days: str = "predicted_days", keep: list[str] | None = None) -> DataFrame:
    """Likely payoff when the probability is strictly above ``threshold``; the
    expected days are the predicted days when likely, else exactly 0.0."""
    likely = F.coalesce(F.col(prob) > F.lit(threshold), F.lit(False))
    return scores.select(
        *(keep or []),
        F.col(prob).alias("completion_probability"),
        likely.alias("likely_to_complete"),
        F.when(likely, F.col(days)).otherwise(F.lit(0.0)).cast("double").alias("expected_time_to_payoff_days"),
    )


def format_batch(gated: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Batch report text: two decimals, and 'True'/'False'."""
    return gated.select(
        *(keep or []),
        fixed_decimals(F.col("completion_probability"), 2).alias("probability_text"),
        fixed_decimals(F.col("expected_time_to_payoff_days"), 2).alias("days_text"),
        F.when(F.col("likely_to_complete"), F.lit("True")).otherwise(F.lit("False")).alias("likely_text"),
    )


def format_single(gated: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Single-account text: '85.0%', '120.0 days', 'Yes'/'No'."""
    pct = F.col("completion_probability") * F.lit(100.0)
    return gated.select(
        *(keep or []),
        F.concat(rounded_repr(pct, 2), F.lit("%")).alias("percent_text"),
        F.concat(rounded_repr(F.col("expected_time_to_payoff_days"), 1), F.lit(" days")).alias("days_text"),
        F.when(F.col("likely_to_complete"), F.lit("Yes")).otherwise(F.lit("No")).alias("likely_text"),
    )
