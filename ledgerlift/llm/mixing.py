"""Mixing documents to target weights when a document belongs to several domains at once.

A classifier fitted on a labelled table gives each document its posterior
probability of every domain. Least squares then finds a nonnegative rate for
each document such that the expected tokens of each domain match a target.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlift.llm.text_arrays import LOWER, SPACE_BYTES, byte_hashes, find_words, text_slices
from ledgerlift.session import stable

#: Upper bound of the documents that the classifier is fitted on.
FIT_DOCS = 12_000
N_BUCKETS = 512
N_STYLE = 4

_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[ord("0") : ord("9") + 1] = _WORD_BYTES[ord("A") : ord("Z") + 1] = True
_WORD_BYTES[ord("a") : ord("z") + 1] = _WORD_BYTES[0x80:] = True
_SYMBOL_BYTES = ~(_WORD_BYTES | SPACE_BYTES)

#: Target share of the tokens of each domain of ``labels``.
TARGETS = {"good": 0.85, "poor": 0.10, "toxic": 0.05}


@dataclass
class DomainModel:
    """Domains with the weights and intercepts of their logits."""

    domains: list[str]
    weights: np.ndarray
    intercepts: np.ndarray


def token_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and its features: hashed tokens and four of style.

    Tokens are words and runs of symbols, in lower case. Style: the share of
    words that repeat the one before, of symbol runs and of capitals, and the
    logarithm of the length.
    """
    lower, n_rows = LOWER[data], len(bounds) - 1
    starts, ends, first = find_words(lower, bounds, _WORD_BYTES)
    signs, sign_ends, first_sign = find_words(lower, bounds, _SYMBOL_BYTES)
    words, marks = byte_hashes(lower, starts, ends), byte_hashes(lower, signs, sign_ends)
    n_words, n_marks = np.diff(first), np.diff(first_sign)
    word_rows, mark_rows = np.repeat(np.arange(n_rows), n_words), np.repeat(np.arange(n_rows), n_marks)
    cells = np.concatenate([word_rows, mark_rows]) * N_BUCKETS + (np.concatenate([words, marks]) % np.uint64(N_BUCKETS)).astype(np.int64)
    counts = np.bincount(cells, minlength=n_rows * N_BUCKETS).reshape(n_rows, N_BUCKETS)
    total = np.maximum(n_words + n_marks, 1)
    again = np.bincount(word_rows[1:][(words[1:] == words[:-1]) & (word_rows[1:] == word_rows[:-1])], minlength=n_rows)
    capitals = np.add.reduceat(np.append(data != lower, False), np.minimum(bounds[:-1], len(data)), dtype=np.int64) * (np.diff(bounds) > 0)
    style = np.stack([again / total, n_marks / total, capitals / np.maximum(np.diff(bounds), 1), np.log1p(total) / 10], axis=1)
    return n_words, np.concatenate([np.sqrt(counts / total[:, None]), style], axis=1)


def fit_domains(labelled: DataFrame, fit_docs: int = FIT_DOCS) -> DomainModel:
    """Fit multinomial logistic regression on the columns ``text`` and ``domain``.

    At most about ``fit_docs`` rows take part, chosen by a hash of the row.
    Rows without a text or domain are left out. With fewer than two domains
    every document belongs wholly to the one there is.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("domain").isNotNull())
    counts = dict(sorted(map(tuple, labelled.groupBy("domain").count().collect())))
    if len(counts) < 2:
        return DomainModel(list(counts), np.zeros((len(counts), N_BUCKETS + N_STYLE)), np.zeros(len(counts)))
    share = min(1.0, fit_docs / sum(counts.values()))
    sample = labelled.where(F.pmod(F.xxhash64(*labelled.columns), F.lit(1 << 30)) < int(share * (1 << 30)))
    number = F.create_map(*[F.lit(x) for k, d in enumerate(counts) for x in (d, float(k))])

    def features(batches):
        for batch in batches:
            for start, end, data, bounds in text_slices(batch.column("text")):
                _, x = token_features(data, bounds)
                yield pa.RecordBatch.from_pydict({"x": pa.array(list(x), pa.list_(pa.float64())), "label": batch.column("label").slice(start, end - start)})

    rows = stable(sample.select("text", number[F.col("domain")].alias("label")).mapInArrow(features, "x array<double>, label double"), "domain-features")
    model = LogisticRegression(regParam=1e-4, maxIter=60, family="multinomial").fit(rows.select(array_to_vector("x").alias("features"), "label"))
    found = model.numClasses  # the highest domains may be missing from the sample
    missing = np.full(len(counts) - found, -30.0)
    return DomainModel(list(counts), np.vstack([model.coefficientMatrix.toArray(), np.zeros((len(missing), N_BUCKETS + N_STYLE))]),
                       np.concatenate([model.interceptVector.toArray(), missing]))


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Each row as the struct ``document``, with ``tokens`` (its words) and ``posteriors``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for start, end, data, bounds in text_slices(batch.column("document").field("text")):
                tokens, x = token_features(data, bounds)
                logits = x @ m.weights.T + m.intercepts
                p = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
                p /= p.sum(axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays([batch.column("document").slice(start, end - start), pa.array(tokens, pa.int64()),
                                                  pa.array(list(p), pa.list_(pa.float64()))], names=["document", "tokens", "posteriors"])

    packed = docs.select(F.struct("*").alias("document"))
    added = [T.StructField("tokens", T.LongType()), T.StructField("posteriors", T.ArrayType(T.DoubleType()))]
    return packed.mapInArrow(rows, T.StructType([*packed.schema.fields, *added]))


@dataclass
class Step:
    """A gradient step, and how far to go on in the direction of the last change afterwards."""

    direction: np.ndarray
    momentum: float


def rates_after(posteriors: np.ndarray, steps: list[Step], least: float) -> tuple[np.ndarray, np.ndarray]:
    """The documents' rates after the steps, each projected to ``least`` or more, and where the next step starts.

    A document's rate depends on its posteriors and the steps alone, so the
    rates are never stored between passes.
    """
    rates = ahead = np.ones(len(posteriors))
    for step in steps:
        moved = np.maximum(least, ahead - posteriors @ step.direction)
        rates, ahead = moved, moved + step.momentum * (moved - rates)
    return rates, ahead


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_rates(members: DataFrame, targets: np.ndarray, least: float = 0.0, passes: int = 60, tolerance: float = 1e-4) -> list[Step]:
    """Accelerated projected-gradient steps to rates whose expected tokens by domain come closest to ``targets``.

    ``members`` holds ``tokens`` and ``posteriors``. Each pass over it returns
    a few sums for each domain. Errors are weighed by the inverse of the domains'
    joint token matrix, under which a step of full length always converges.
    The fit ends when every domain is within ``tolerance`` of all tokens, or,
    for targets out of reach, when a pass removes less than a tenth of the squared
    error and less than a thousandth of what it was at first.
    """
    width = len(targets)

    def sums(weigh, n_rows: int) -> np.ndarray:
        """Sum over all documents of tokens times posteriors times each column that ``weigh`` gives."""

        def rows(batches):
            total = np.zeros((n_rows, width))
            for batch in batches:
                p, tokens = _matrix(batch.column("posteriors"), width), batch.column("tokens").to_numpy()
                total += (weigh(p) * tokens[:, None]).T @ p
            yield pa.RecordBatch.from_pydict({"k": np.arange(total.size), "v": total.reshape(-1)})

        found = dict(map(tuple, members.select("tokens", "posteriors").mapInArrow(rows, "k long, v double").groupBy("k").sum("v").collect()))
        return np.array([found.get(k, 0.0) for k in range(n_rows * width)]).reshape(n_rows, width)

    inverse = np.linalg.pinv(sums(lambda p: p, width))
    steps: list[Step] = []
    first, last = 0.0, np.inf
    run = 0  # steps since the momentum was last reset
    for _ in range(passes):
        gap, gap_ahead = sums(lambda p: np.stack(rates_after(p, steps, least), axis=1), 2) - targets
        error = gap @ inverse @ gap
        first = first if steps else error
        if np.abs(gap).max(initial=0) <= tolerance * targets.sum() or 0 <= last - error < min(1e-3 * first, 0.1 * last):
            break
        run = 0 if error > last else run
        last = error
        steps.append(Step(inverse @ gap_ahead, run / (run + 3)))
        run += 1
    return steps


def with_rates(members: DataFrame, steps: list[Step], least: float = 0.0) -> DataFrame:
    """Add ``rate`` to the output of ``domain_posteriors``."""

    def rows(batches):
        for batch in batches:
            p = batch.column("posteriors")
            rates = rates_after(_matrix(p, len(p[0])), steps, least)[0] if len(p) else np.zeros(0)
            yield batch.append_column("rate", pa.array(rates))

    return members.mapInArrow(rows, T.StructType([*members.schema.fields, T.StructField("rate", T.DoubleType())]))


def mix(docs: DataFrame, model: DomainModel, weights: dict[str, float], least: float = 0.0, relative: bool = False) -> DataFrame:
    """Each row as the struct ``document``, with ``tokens``, ``posteriors`` and ``rate``.

    ``weights`` are the target shares of the tokens, or if ``relative`` multiples
    of the domains' present shares. With ``least`` 0 the total
    stays what it is; otherwise it grows until no domain has to shrink, so that
    no document needs a lower rate. Targets that no rates can reach are met as
    closely as possible. Texts that are missing or have no words get a rate but
    count no tokens; repeated rows get equal rates; an empty table stays empty.
    """
    members = stable(domain_posteriors(docs, model), "domain-posteriors")
    if not model.domains:
        return members.withColumn("rate", F.lit(1.0))
    share = np.array([weights.get(d, 0.0) for d in model.domains])
    present = members.agg(*[F.sum(F.col("tokens") * F.col("posteriors")[k]) for k in range(len(share))]).first()
    present = np.array([x or 0.0 for x in present])
    share = share * present if relative else share
    total = present.sum() if not least else (present[share > 0] / share[share > 0]).max(initial=0) * share.sum()
    steps = fit_rates(members, total * share / max(share.sum(), 1e-300), least)
    return with_rates(members, steps, least)


def repeat_by_rate(mixed: DataFrame) -> DataFrame:
    """The documents, each as often as its rate says; a hash of its row decides about the fraction."""
    draw = F.pmod(F.xxhash64("document"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    times = F.floor(F.col("rate") + draw).cast("int")
    return mixed.where(times > 0).select("document", F.explode(F.array_repeat(F.lit(0), times))).select("document.*")


def labelled_domains(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS) -> DataFrame:
    """Documents with labels, as ``text`` and ``domain``: ``toxic``, else ``poor`` or ``good``.

    About ``fit_docs`` of the labels are taken, chosen by a hash of the id. That
    bounds their broadcast, so the texts are not shuffled to find them.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    own = labels.select("doc_id", domain.alias("domain")).where("domain is not null")
    share = min(1.0, fit_docs / max(1, own.count()))
    own = own.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select("doc_id", "text").join(F.broadcast(own), "doc_id").select("doc_id", "text", "domain")


def document_rates(spark, tables_dir: str) -> DataFrame:
    """How often to use each document so that good, poor and toxic text have their target shares."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_domains(labelled_domains(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    found = mix(docs.select("doc_id", "text"), model, TARGETS)
    shares = F.map_from_arrays(F.array(*map(F.lit, model.domains)), "posteriors") if model.domains else F.create_map()
    return found.select("document.doc_id", "tokens", shares.alias("posteriors"), "rate")
