"""Session-level helpers: the shared working folder and stored intermediates."""

from __future__ import annotations

import gc
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

#: Steps that one session runs at the same time.
STEPS_AT_ONCE = 4
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediates and kept outputs, which every executor can reach.

    ``spark.checkpoint.dir`` names it. A session without that setting uses a
    folder in its SQL warehouse, which is shared as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or os.path.join(warehouse, "_checkpoints"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared working folder for a job's outputs."""
    return os.path.join(checkpoint_dir(spark), "ledgerlift", *parts)


def stable(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the shared working folder and read it back.

    Used where an intermediate is read more than once (so it is computed once,
    in one job) or must not be recomputed differently (global positions). The
    written table also survives the loss of the executors that computed it.
    """
    spark = df.sparkSession
    path = work_path(spark, "intermediate", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    _STORED[stored] = path
    return stored


def discard(*stored: DataFrame) -> None:
    """Delete tables that ``stable`` wrote, once nothing will read them again."""
    for df in stored:
        path = _STORED.pop(df, None)
        if path:
            folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def at_once(spark: SparkSession, *steps: Callable) -> list:
    """Run steps that don't need each other at the same time, and return their results in order.

    Many short jobs leave cores idle. Those of another step can use them.
    """
    if not steps:
        return []
    with ThreadPoolExecutor(min(len(steps), STEPS_AT_ONCE)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk that finished steps hold.

    Spark deletes shuffle files when the driver's garbage collector finds that
    no plan needs them. Asking for a collection between large steps keeps the
    files of one step at a time.
    """
    gc.collect()
    spark._jvm.System.gc()
