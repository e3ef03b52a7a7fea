"""Table profiles: shape, missing values, numeric summaries, vocabularies.

Each profile is one aggregate over the table (partial aggregation, one
shuffle of tiny partial rows) followed by an ``explode`` that turns the
single wide result row into one row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlift.functions.expressions import first_non_null, nan_to_null


def _unpivot(row: DataFrame, items: list[Column]) -> DataFrame:
    return row.select(F.explode(F.array(*items)).alias("_r")).select("_r.*")


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column in stored order: position, name, type and the row count."""
    items = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("n_rows"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _unpivot(df.agg(F.count(F.lit(1)).alias("n_rows")), items)


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, exprs: list[tuple[str, Column]] | None = None, name: str = "n_missing") -> DataFrame:
    """Rows that are NULL (or NaN in floating columns) per column.

    ``exprs`` optionally gives ``(name, expression)`` pairs to profile instead
    of the DataFrame's own columns.
    """
    if exprs is None:
        tests = [(c, _missing(df, c)) for c in df.columns]
    else:
        tests = [(n, e.isNull() | (F.isnan(e) if _is_floating(df, e) else F.lit(False))) for n, e in exprs]
    row = df.agg(*[F.count_if(t).alias(f"_{i}") for i, (_, t) in enumerate(tests)])
    items = [F.struct(F.lit(n).alias("column"), F.col(f"_{i}").alias(name)) for i, (n, _) in enumerate(tests)]
    return _unpivot(row, items)


def _is_floating(df: DataFrame, e: Column) -> bool:
    dtype = df.select(e).schema.fields[0].dataType
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


QUARTILES = (0.25, 0.5, 0.75)


def describe_numeric(df: DataFrame, columns: list[str] | None = None, approx: bool = False,
                     accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of numeric columns,
    over non-missing values (NaN is missing).

    Exact quartiles interpolate linearly between order statistics found by
    counting (:func:`exact_quantiles`); ``approx=True`` uses Spark's
    mergeable quantile sketch instead, whose answers are values of the column
    within ``1/accuracy`` of the requested rank.
    """
    columns = columns or numeric_columns(df)
    clean = df.select(*[nan_to_null(c).alias(c) for c in columns])
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(c).alias(f"mean{i}"),
            F.stddev_samp(c).alias(f"std{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
        ]
        if approx:
            aggs.append(F.percentile_approx(c, list(QUARTILES), accuracy).alias(f"q{i}"))
    row = clean.agg(*aggs)
    items = []
    for i, c in enumerate(columns):
        q = [F.col(f"q{i}")[j] for j in range(3)] if approx else [F.lit(None).cast("double")] * 3
        items.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"std{i}").alias("std"),
                F.col(f"min{i}").alias("min"),
                q[0].alias("q25"),
                q[1].alias("q50"),
                q[2].alias("q75"),
                F.col(f"max{i}").alias("max"),
            )
        )
    out = _unpivot(row, items)
    if approx:
        return out
    quarts = exact_quantiles(clean, columns, QUARTILES)
    pivot = quarts.groupBy("column").agg(
        *[F.max(F.when(F.col("q") == F.lit(q), F.col("value"))).alias(n) for q, n in zip(QUARTILES, ("q25", "q50", "q75"))]
    )
    return out.drop("q25", "q50", "q75").join(pivot, "column", "left").select(
        "column", "n", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


#: Values of a range that one task may rank.
RANKED_TOGETHER = 1 << 20
_SKETCH = 10_000


def exact_quantiles(df: DataFrame, columns: list[str], qs: tuple[float, ...], together: int = RANKED_TOGETHER) -> DataFrame:
    """Exact linearly interpolated quantiles of each column's non-NULL values.

    Rows ``(column, q, value)``; columns without values give no rows.

    Nothing is sorted as a whole. A quantile lies in a range of values, at first
    that of its column. While the range holds more than ``together`` rows, a
    quantile sketch proposes a narrower one around the wanted rank, and counting
    the rows below and inside confirms it. What remains is counted per distinct
    value and ranked. Only the ends and counts of ranges reach the driver.
    """
    x = [F.col(c).cast("double") for c in columns]
    sizes = df.agg(*[F.count(v) for v in x]).first()
    ranges = {(i, q): _Range(sizes[i], q * (sizes[i] - 1)) for i in range(len(columns)) for q in qs if sizes[i]}
    while wide := [(i, r) for (i, _), r in ranges.items() if r.inside > together and not r.done]:
        near = df.agg(*[F.percentile_approx(F.when(r.holds(x[i]), x[i]), r.around(), _SKETCH) for i, r in wide]).first()
        found = df.agg(*[c for (i, r), (low, high) in zip(wide, near)
                         for c in (F.count_if(x[i] < low), F.count_if((x[i] >= low) & (x[i] <= high)))]).first()
        for k, ((_, r), (low, high)) in enumerate(zip(wide, near)):
            r.narrow(low, high, found[2 * k], found[2 * k + 1])
    schema = "k int, column string, q double, first double, last double, share double"
    wanted = [(k, columns[i], q, float(int(r.rank) - r.below), float(-(-r.rank // 1) - r.below), r.rank % 1) for k, ((i, q), r) in enumerate(ranges.items())]
    wanted = F.broadcast(df.sparkSession.createDataFrame(wanted, schema))
    inside = [F.when(r.holds(x[i]), F.struct(F.lit(k).alias("k"), x[i].alias("v"))) for k, ((i, _), r) in enumerate(ranges.items())]
    inside = F.array(*inside) if inside else F.array().cast("array<struct<k:int,v:double>>")
    counts = df.select(F.explode(inside).alias("r")).where("r is not null").groupBy("r.k", "r.v").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("k").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    at = lambda rank: F.min(F.when(F.col("upto") > F.col(rank), F.col("v")))
    ends = counts.withColumn("upto", upto).join(wanted, "k").groupBy("column", "q", "share").agg(at("first").alias("a"), at("last").alias("b"))
    return ends.select("column", "q", F.when((F.col("share") == 0) | (F.col("a") == F.col("b")), F.col("a")).otherwise(F.col("a") + F.col("share") * (F.col("b") - F.col("a"))).alias("value"))


class _Range:
    """The values from ``low`` to ``high``, which hold the ``rank`` of a quantile, and the rows below and inside."""

    def __init__(self, n: int, rank: float) -> None:
        self.low, self.high, self.below, self.inside, self.rank = -float("inf"), float("inf"), 0, n, rank
        self.slack, self.done = 2 / _SKETCH, False

    def holds(self, value: Column) -> Column:
        return (value >= self.low) & (value <= self.high)

    def around(self) -> list[float]:
        """Shares of the rows inside between which the rank must lie, given the sketch's error."""
        share = (self.rank - self.below) / self.inside
        return [max(0.0, share - self.slack), min(1.0, share + self.slack)]

    def narrow(self, low: float, high: float, below: int, inside: int) -> None:
        """Take a proposed range if it holds the rank. One that is no narrower has few distinct values, and is the last."""
        if below <= self.rank <= below + inside - 1:
            self.done = inside == self.inside
            self.low, self.high, self.below, self.inside = low, high, below, inside
        else:
            self.slack *= 4


def distinct_values_table(df: DataFrame, column: str) -> DataFrame:
    """Every distinct value of ``column`` as exact text, NULL included."""
    return df.select(column).distinct()


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value of ``column``, most frequent first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(column))
    )


def date_span(ledger: DataFrame) -> DataFrame:
    """Earliest and latest transaction, their exact interval and the span in days."""
    r = ledger.agg(F.min("txn_ts").alias("earliest"), F.max("txn_ts").alias("latest"))
    micros = F.timestamp_diff("MICROSECOND", F.col("earliest"), F.col("latest"))
    return r.select(
        "earliest",
        "latest",
        (F.col("latest") - F.col("earliest")).alias("span"),
        (micros / F.lit(86_400_000_000)).alias("span_days"),
    )


def count_accounts(ledger: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL account ids."""
    return ledger.agg(F.count_distinct("account_id").alias("n_accounts"))


def accounts_by_kit(ledger: DataFrame) -> DataFrame:
    """Accounts per kit, each account taking its first non-NULL kit in input order."""
    first = (
        ledger.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(first_non_null("kit_type", F.col("txn_seq")).alias("kit_type"))
    )
    return (
        first.where(F.col("kit_type").isNotNull())
        .groupBy("kit_type")
        .agg(F.count(F.lit(1)).alias("n_accounts"))
        .orderBy(F.col("n_accounts").desc(), F.col("kit_type"))
    )


def with_date_parts(ledger: DataFrame) -> DataFrame:
    """Ledger rows with calendar year, month, day and English weekday name."""
    ts = F.col("txn_ts")
    return ledger.select(
        "*",
        F.year(ts).alias("txn_year"),
        F.month(ts).alias("txn_month"),
        F.dayofmonth(ts).alias("txn_day"),
        F.date_format(ts, "EEEE").alias("txn_weekday"),
    )
