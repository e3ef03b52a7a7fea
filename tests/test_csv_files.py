"""Headed ledger CSV files: round trip, column binding by name, validation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from ledgerlift.sources.csv_files import write_predictions


def _write(path, header, rows):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_write_predictions_counts_rows(spark, scratch_dir, fmt):
    df = spark.range(5).select(F.col("id").cast("string").alias("account_id"), F.lit(0.5).alias("p"))
    assert write_predictions(df, os.path.join(scratch_dir, fmt), fmt) == 5


def test_no_predictions_count_as_none(spark, scratch_dir):
    assert write_predictions(spark.createDataFrame([], "account_id string"), os.path.join(scratch_dir, "none")) == 0
