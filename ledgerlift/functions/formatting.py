"""Number formatting that rounds the exact binary value of a double.

``x * 10**d`` is formed as an unevaluated sum ``p + err`` of two doubles
(Dekker's error-free product, using Veltkamp's split of ``x``), which is the
exact product. Rounding that exact value to an integer with ties to even and
printing the integer with ``d`` decimals gives the same text as correctly
rounded formatting of the binary double, e.g. 0.125 -> '0.12' and
2.675 -> '2.67' (its binary value lies below 2.675). Everything is a Spark
column expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1


def scaled_round_half_even(x: Column, decimals: int) -> Column:
    """round-half-even(x * 10**decimals) of the exact binary x, as bigint."""
    scale = float(10**decimals)
    x = x.cast("double")
    p = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    f = F.floor(p)
    # p - f and 0.5 are both multiples of p's unit in the last place, so
    # |err| (at most half of it) can only decide the exact-half case.
    r = p - f
    up = (
        F.when(r > 0.5, 1)
        .when(r < 0.5, 0)
        .when(err > 0, 1)
        .when(err < 0, 0)
        .when(F.pmod(f, F.lit(2)) == 1, 1)
        .otherwise(0)
    )
    return (f + up).cast("bigint")


def _digits(k: Column, decimals: int) -> tuple[Column, Column, Column]:
    a = F.abs(k)
    div = F.lit(10**decimals)
    whole = F.floor(a / div).cast("string")
    frac = F.lpad(F.pmod(a, div).cast("string"), decimals, "0")
    sign = F.when(k < 0, F.lit("-")).otherwise(F.lit(""))
    return sign, whole, frac


def fixed_decimals(x: Column, decimals: int) -> Column:
    """Text with exactly ``decimals`` digits after the point, e.g. '115.40'."""
    k = scaled_round_half_even(x, decimals)
    sign, whole, frac = _digits(k, decimals)
    return F.concat(sign, whole, F.lit("."), frac)


def rounded_repr(x: Column, decimals: int) -> Column:
    """x rounded to ``decimals`` places, written as the shortest decimal that
    reads back as the rounded double, with at least one fractional digit:
    85.0, 54.17, 0.0."""
    k = scaled_round_half_even(x, decimals)
    sign, whole, frac = _digits(k, decimals)
    trimmed = F.regexp_replace(frac, "0+$", "")
    frac = F.when(trimmed == "", F.lit("0")).otherwise(trimmed)
    return F.concat(sign, whole, F.lit("."), frac)
