"""Exact top-k inner-product search in three phases with a uniform threshold.

A score is the sum of partial scores over slices of the components. First,
short lists of the best partial scores give each query a cutoff that its k-th
best score can't be below. If a score reaches the cutoff, one of its partial
scores reaches the cutoff's equal share; so the second phase collects all such
entries, and the third resolves just their whole scores.

Queries and candidates meet in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

K = 20
SLICES = 2
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 16384
#: Queries that one matrix product takes.
_AT_ONCE = 128


def whole_components(vectors: DataFrame, factor: int = 64, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``v``: each component times ``factor``, rounded down.

    Vectors that are missing, or hold a missing or non-finite component, and
    rows without an id are left out.
    """
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    own = vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & ~bad)
    return own.select(F.col(vec_id).cast("long").alias("vec_id"), F.transform(embedding, lambda x: F.floor(x.cast("double") * factor).cast("double")).alias("v"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _partial_scores(queries: np.ndarray, candidates: np.ndarray, slices: int) -> list[np.ndarray]:
    cuts = np.linspace(0, queries.shape[1], slices + 1).astype(int)
    return [queries[:, a:b] @ candidates[:, a:b].T for a, b in zip(cuts[:-1], cuts[1:])]


def _blocks(queries: pa.Table, candidates: pa.Table):
    """The candidates' vectors beside a run of queries at a time."""
    sides = [queries["q"].combine_chunks(), candidates["v"].combine_chunks()]
    width = max(pc.max(pc.list_value_length(side)).as_py() for side in sides)
    q, c = (_matrix(side, width) for side in sides)
    for a in range(0, len(q), _AT_ONCE):
        yield slice(a, a + _AT_ONCE), q[a : a + _AT_ONCE], c


def _local_cutoffs(k: int, slices: int):
    """Phase 1: in one block, the k-th best whole score among the entries that lead a partial list."""

    def cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, others, found = queries["query_id"].to_numpy(), candidates["vec_id"].to_numpy(), np.zeros(0)
        if len(ids) and len(others) > k:
            found = np.zeros(len(ids))
            for rows, q, c in _blocks(queries, candidates):
                parts = _partial_scores(q, c, slices)
                own = ids[rows, None] == others
                for part in parts:
                    part[own] = -np.inf
                lead = np.concatenate([np.argpartition(-part, k - 1, axis=1)[:, :k] for part in parts], axis=1)
                lead.sort(axis=1)
                scores = sum(np.take_along_axis(part, lead, axis=1) for part in parts)
                scores[:, 1:][lead[:, 1:] == lead[:, :-1]] = -np.inf  # in more than one list
                found[rows] = np.partition(scores, -k, axis=1)[:, -k]
        return pa.table({"query_id": pa.array(ids[: len(found)], pa.int64()), "cutoff": pa.array(found, pa.float64())})

    return cell


def _entries(slices: int):
    """Phases 2 and 3: entries with a partial score of a share of the cutoff, then their whole scores."""

    def cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, others = queries["query_id"].to_numpy(), candidates["vec_id"].to_numpy()
        cutoffs = queries["cutoff"].to_numpy(zero_copy_only=False)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(ids) and len(others):
            for rows, q, c in _blocks(queries, candidates):
                cutoff = cutoffs[rows]
                reach = np.zeros((len(q), len(c)), bool)
                for part in _partial_scores(q, c, slices):
                    reach |= part >= (cutoff / slices)[:, None]
                reach &= ids[rows, None] != others
                i, j = np.nonzero(reach)
                scores = np.concatenate([np.einsum("ij,ij->i", q[i[a : a + 65536]], c[j[a : a + 65536]]) for a in range(0, len(i), 65536)] or [np.zeros(0)])
                keep = scores >= cutoff[i]
                found.append((ids[rows][i[keep]], others[j[keep]], scores[keep]))
        q, v, s = map(np.concatenate, zip(*found))
        return pa.table({"query_id": q, "vec_id": v, "score": s.astype(np.int64)})

    return cell


def top_k(queries: DataFrame, candidates: DataFrame, k: int = K, slices: int = SLICES) -> DataFrame:
    """Each query's ``k`` best candidates: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both sides hold ``vec_id`` and ``v``, a vector of whole numbers; a query is
    no candidate of its own. Ties go to the smaller id; with fewer candidates
    all are returned. Shorter vectors count as ending in zeros. Repeated query
    rows count once, while repeated candidate rows each take a rank. Scores are
    exact up to 2**53.
    """
    queries = queries.dropDuplicates(["vec_id"])
    n_queries, n_candidates = queries.count(), candidates.count()
    across, down = max(1, -(-n_queries // QUERY_BLOCK)), max(1, -(-n_candidates // CANDIDATE_BLOCK))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = candidates.select("vec_id", "v", own(down).alias("down")).withColumn("across", every(across)).groupBy("across", "down")
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), own(across).alias("across"))
    spread = lambda df: df.withColumn("down", every(down)).groupBy("across", "down")

    local = spread(asked).cogroup(rows).applyInArrow(_local_cutoffs(k, slices), "query_id long, cutoff double")
    cutoffs = local.groupBy("query_id").agg(F.max("cutoff").alias("cutoff"))
    asked = asked.join(cutoffs, "query_id", "left").select("query_id", "q", "across", F.coalesce("cutoff", F.lit(float("-inf"))).alias("cutoff"))
    entries = spread(asked).cogroup(rows).applyInArrow(_entries(slices), "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return entries.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = whole_components(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return top_k(vectors.where("vec_id % 20 = 0"), vectors)
