"""Missing-value fills and infinity repairs of feature matrices.

Matrices are given as a DataFrame plus ``(name, expression)`` pairs, one per
feature column, so that column names differing only in case never need to be
resolved by name. Statistics are computed in one aggregate (with an exact or
sketch-based median where needed) and applied with a broadcast of that single
statistics row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.operators.profiling import exact_quantiles

Exprs = list[tuple[str, Column]]
INF = float("inf")


def _is_inf(e: Column) -> Column:
    return F.coalesce(F.abs(e) == F.lit(INF), F.lit(False))


def _finite(e: Column) -> Column:
    """The value if it is neither NULL, NaN nor infinite."""
    return F.when(~_is_inf(e) & ~F.isnan(e), e)


def audit_matrix(df: DataFrame, exprs: Exprs) -> DataFrame:
    """One row: any infinity, any missing value, the largest magnitude
    (infinity included) and whether it exceeds 1e10."""
    xs = [e.cast("double") for _, e in exprs]
    row = df.agg(
        F.max(F.greatest(*[_is_inf(x) for x in xs])).alias("has_inf"),
        F.max(F.greatest(*[x.isNull() | F.isnan(x) for x in xs])).alias("has_missing"),
        F.max(F.greatest(*[F.abs(F.when(~F.isnan(x), x)) for x in xs])).alias("max_abs"),
    )
    return row.select(
        F.coalesce("has_inf", F.lit(False)).alias("has_inf"),
        F.coalesce("has_missing", F.lit(False)).alias("has_missing"),
        "max_abs",
        F.coalesce(F.col("max_abs") > F.lit(1e10), F.lit(False)).alias("too_large"),
    )


def infinity_counts(df: DataFrame, exprs: Exprs) -> DataFrame:
    """Columns holding at least one infinity, with the number of infinite cells."""
    row = df.agg(*[F.count_if(_is_inf(e.cast("double"))).alias(f"_{i}") for i, (_, e) in enumerate(exprs)])
    items = [F.struct(F.lit(n).alias("column"), F.col(f"_{i}").alias("n_inf")) for i, (n, _) in enumerate(exprs)]
    return row.select(F.explode(F.array(*items)).alias("_r")).select("_r.*").where(F.col("n_inf") > 0)


def median_repair_values(df: DataFrame, exprs: Exprs, approx: bool = False, accuracy: int = 10_000,
                         every: bool = False) -> DataFrame:
    """One row of repair statistics: for each column, whether it holds an
    infinity (``inf_<i>``) and the median of its finite values (``med_<i>``).

    The exact median is found by counting; the
    approximate one is a mergeable sketch whose answer is a value of the
    column within ``1/accuracy`` of the middle rank. Columns without an infinity
    get a median only if ``every`` is set, for use on rows not seen here.
    """
    xs = [e.cast("double") for _, e in exprs]
    flags = df.agg(*[F.coalesce(F.max(_is_inf(x)), F.lit(False)).alias(f"inf_{i}") for i, x in enumerate(xs)])
    # One row of booleans: only columns holding an infinity need a median.
    flag_row = flags.first()
    flagged = [i for i in range(len(xs)) if every or flag_row[f"inf_{i}"]]
    spark = df.sparkSession
    flags = spark.createDataFrame([tuple(flag_row)], flags.schema)
    nulls = [F.lit(None).cast("double").alias(f"med_{i}") for i in range(len(xs)) if i not in flagged]
    if not flagged:
        return flags.select("*", *nulls)
    if approx:
        meds = df.agg(*[F.percentile_approx(_finite(xs[i]), 0.5, accuracy).alias(f"med_{i}") for i in flagged])
    else:
        finite = df.select(*[_finite(xs[i]).alias(f"c{i}") for i in flagged])
        q = exact_quantiles(finite, [f"c{i}" for i in flagged], (0.5,))
        meds = q.agg(*[F.max(F.when(F.col("column") == F.lit(f"c{i}"), F.col("value"))).alias(f"med_{i}")
                       for i in flagged])
    return _one_row(flags, meds).select("*", *nulls)


def _one_row(a: DataFrame, b: DataFrame) -> DataFrame:
    """Side-by-side of two single-row aggregates."""
    k = F.lit(1)
    return a.withColumn("_k", k).join(b.withColumn("_k", k), "_k").drop("_k")


def apply_median_repair(df: DataFrame, exprs: Exprs, stats: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Replace infinities and missing values by the median in flagged columns.

    ``stats`` is :func:`median_repair_values` (possibly of other rows, such as
    the training split). In unflagged columns only infinities change.
    """
    keep = keep or []
    joined = df.join(F.broadcast(stats.withColumn("_k", F.lit(1))), F.lit(1) == F.col("_k"))
    cols = [F.col(k) for k in keep]
    for i, (n, e) in enumerate(exprs):
        x = e.cast("double")
        bad = _is_inf(x) | x.isNull() | F.isnan(x)
        cols.append(F.when(F.col(f"inf_{i}") & bad | _is_inf(x), F.col(f"med_{i}")).otherwise(x).alias(n))
    return joined.select(*cols)


def cap_repair_values(df: DataFrame, exprs: Exprs) -> DataFrame:
    """One row of cap statistics per column: infinity flag, count of non-infinite
    cells (NULLs included), and max/min of non-infinite non-NULL values."""
    aggs = []
    for i, (_, e) in enumerate(exprs):
        x = e.cast("double")
        fin = _finite(x)
        aggs += [
            F.max(_is_inf(x)).alias(f"inf_{i}"),
            F.count_if(~_is_inf(x)).alias(f"nf_{i}"),
            F.max(fin).alias(f"hi_{i}"),
            F.min(fin).alias(f"lo_{i}"),
        ]
    return df.agg(*aggs)


def apply_cap_repair(df: DataFrame, exprs: Exprs, stats: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """+inf becomes 1.5 x the finite max; -inf becomes 1.5 x the finite min if
    that is negative, else -1. A column without non-infinite cells maps every
    infinity to 0. Only infinite cells change."""
    keep = keep or []
    joined = df.join(F.broadcast(stats.withColumn("_k", F.lit(1))), F.lit(1) == F.col("_k"))
    cols = [F.col(k) for k in keep]
    for i, (n, e) in enumerate(exprs):
        x = e.cast("double")
        nf, hi, lo = F.col(f"nf_{i}"), F.col(f"hi_{i}"), F.col(f"lo_{i}")
        pos = F.when(nf == 0, F.lit(0.0)).otherwise(hi * F.lit(1.5))
        neg = F.when(nf == 0, F.lit(0.0)).when(lo < 0, lo * F.lit(1.5)).otherwise(F.lit(-1.0))
        fixed = F.when(x == F.lit(INF), pos).when(x == F.lit(-INF), neg).otherwise(x)
        cols.append(fixed.alias(n))
    return joined.select(*cols)
