"""Column expressions with the numeric and ordering rules of the ledger.

* Day counts are floored elapsed time: 23 hours is 0 days, -2 hours is -1 day.
* Division follows IEEE arithmetic (x/0 is a signed infinity, 0/0 missing)
  even when the session runs in ANSI mode.
* NaN means "missing": comparisons such as ``x > 0`` must be false for it, so
  NaN is turned into NULL wherever a value enters a guard or an aggregate.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NULL for NaN, the value otherwise."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, floored (bigint, NULL if either is)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(DAY_MICROS)).cast("bigint")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, without zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _col(ts))


def ieee_div(a: Column | str, b: Column | str) -> Column:
    """``a / b`` with IEEE semantics; 0/0 and NaN come back as NULL."""
    a, b = _col(a).cast("double"), _col(b).cast("double")
    inf = F.lit(float("inf"))
    q = F.when(b == 0, F.when(a > 0, inf).when(a < 0, -inf)).otherwise(a / b)
    return nan_to_null(q)


def is_type(txn_type: str, column: str = "txn_type") -> Column:
    """Exact, case-sensitive match on the transaction type (NULL-safe: false)."""
    return F.coalesce(F.col(column) == F.lit(txn_type), F.lit(False))


def type_filter(txn_type: str, column: str = "txn_type") -> Column:
    """Filter predicate for an exact transaction type; a plain equality so that
    it reaches the Parquet scan as a pushed-down filter."""
    return F.col(column) == F.lit(txn_type)


def time_order(ts: str = "txn_ts", seq: str = "txn_seq") -> Column:
    """Sort key of the ledger's time order: time ascending, missing times
    after every dated row, then input position."""
    return F.struct(F.col(ts).isNull().alias("no_ts"), F.col(ts).alias("ts"), F.col(seq).alias("seq"))


def time_position(ts: str = "txn_ts", seq: str = "txn_seq") -> Column:
    """:func:`time_order` as one number, which aggregates can keep in a hash table."""
    micros = F.coalesce(epoch_micros(ts), F.lit(2**63 - 1)).cast("decimal(19,0)")
    return (micros * F.lit(Decimal(2**63)) + F.col(seq)).cast("decimal(38,0)")


def first_non_null(value: Column | str, order: Column) -> Column:
    """Value of the first row in ``order`` whose value is not NULL.

    ``min_by`` ignores rows whose ordering key is NULL, so masking the key
    skips missing values; this is a partial aggregate and combines map-side.
    """
    value = _col(value)
    return F.min_by(value, F.when(value.isNotNull(), order))


def last_non_null(value: Column | str, order: Column) -> Column:
    """Value of the last row in ``order`` whose value is not NULL."""
    value = _col(value)
    return F.max_by(value, F.when(value.isNotNull(), order))
