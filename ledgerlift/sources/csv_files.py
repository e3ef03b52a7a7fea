"""What ledger CSV fields may hold, and the sinks of account tables and predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Field texts that mean "missing" in ledger exports.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

# Accepted date layouts: 'YYYY-MM-DD HH:MM:SS', the same with 'T' for the
# space, or 'YYYY-MM-DD' alone (midnight). Ledger exports may have fractions of a second.
DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?$"
FRACTION_PATTERN = DATE_PATTERN.replace(r"(\d{2}))?$", r"(\d{2}(?:\.\d{1,6})?))?$")


class LedgerValidationError(ValueError):
    """A ledger file that cannot be scored, with the reason."""


def missing_to_null(c: Column) -> Column:
    return F.when(~c.isin(*MISSING_TOKENS), c)


def parse_timestamp(c: Column, fractions: bool = False) -> Column:
    """Timestamp without zone in one of the accepted layouts.

    NULL when the text does not fit a layout or names no real instant (such as
    February 30); callers tell the two apart from a NULL input.
    """
    pattern = FRACTION_PATTERN if fractions else DATE_PATTERN

    def part(i: int) -> Column:
        return F.regexp_extract(c, pattern, i)

    def num(i: int, kind: str = "int") -> Column:
        return F.when(part(i) != "", part(i).cast(kind)).otherwise(F.lit(0).cast(kind))

    seconds = num(6, "decimal(8,6)")
    fits = c.rlike(pattern) & (seconds < 60)
    ts = F.try_make_timestamp_ntz(num(1), num(2), num(3), num(4), num(5), seconds)
    return F.when(fits, ts)


def write_features_csv(accounts: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the account table as headed CSV files."""
    accounts.write.mode("overwrite").option("header", True).csv(path)


def write_predictions(predictions: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write a prediction table as CSV (with header), JSON or Parquet, overwriting,
    and return its row count, which is taken during the write."""
    if fmt not in ("csv", "json", "parquet"):
        raise ValueError(f"unknown format {fmt!r}")
    rows = Observation()
    counted = predictions.observe(rows, F.count(F.lit(1)).alias("n"))
    counted.write.mode("overwrite").options(**({"header": True} if fmt == "csv" else {})).format(fmt).save(path)
    return rows.get.get("n", 0)
