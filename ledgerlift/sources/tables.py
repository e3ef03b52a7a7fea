"""Parquet tables of a data folder, one file or folder per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame (schema from the file)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger")
