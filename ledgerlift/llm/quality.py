"""Text quality from document statistics: kernel ridge regression with calibrated scores.

Random Fourier features approximate a Gaussian kernel, so the fit needs only
sums over partitions, of a fixed size. Isotonic regression then turns the ridge
scores into probabilities. It is fitted on scores from models that didn't see
the row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlift.llm.language_id import held_out
from ledgerlift.llm.text_arrays import LOWER, SPACE_BYTES, byte_hashes, find_words, range_hashes, text_slices
from ledgerlift.session import stable

N_FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
FOLDS = 4
THRESHOLD = 0.3
_SEED = 7
_BINS = 2000

_DIGITS, _SYMBOLS, _BEYOND = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_DIGITS[ord("0") : ord("9") + 1] = True
_SYMBOLS[0x21:0x7F] = True
_SYMBOLS[[c for c in range(0x21, 0x7F) if chr(c).isalnum() or chr(c) in ".,'"]] = False
_BEYOND[0x80:] = True
_WORDS = ~SPACE_BYTES

STATISTICS = ("log_words", "word_bytes", "word_bytes_spread", "digits", "symbols", "capitals", "beyond_ascii", "line_breaks",
              "full_stops", "repeats_last", "repeats_last_but_one", "new_words", "new_triples")


def document_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text: lengths, shares of kinds of bytes, and repetition."""
    n_rows, size = len(bounds) - 1, np.maximum(np.diff(bounds), 1)
    starts, ends, first = find_words(data, bounds, _WORDS)
    n_words = np.diff(first)
    some = np.maximum(n_words, 1)
    row = np.repeat(np.arange(n_rows), n_words)
    by_row = lambda rows, weights=None: np.bincount(rows, weights, minlength=n_rows)

    def share(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return (total[bounds[1:]] - total[bounds[:-1]]) / size

    lengths = ends - starts
    mean = by_row(row, lengths) / some
    spread = np.sqrt(np.maximum(by_row(row, lengths.astype(float) ** 2) / some - mean**2, 0))
    words = byte_hashes(data, starts, ends)
    again = lambda k: by_row(row[k:][(words[k:] == words[:-k]) & (row[k:] == row[:-k])]) / some

    def new(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        keyed = hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        _, at = np.unique(keyed, return_index=True)
        return by_row(rows[at]) / np.maximum(by_row(rows), 1)

    at = np.flatnonzero(row[2:] == row[:-2]) if len(row) > 2 else np.zeros(0, int)
    return np.stack([
        np.log1p(n_words), np.log1p(mean), np.log1p(spread), share(_DIGITS[data]), share(_SYMBOLS[data]), share(LOWER[data] != data),
        share(_BEYOND[data]), np.log1p(1000 * share(data == 0x0A)), share(data == ord(".")), again(1), again(2),
        new(words, row), new(range_hashes(words, at, at + 3), row[at]),
    ], axis=1)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``document``, with the array ``statistics``."""

    def rows(batches):
        for batch in batches:
            for start, end, data, bounds in text_slices(batch.column("document").field("text")):
                values = document_statistics(data, bounds)
                yield pa.RecordBatch.from_arrays([batch.column("document").slice(start, end - start), pa.array(list(values), pa.list_(pa.float64()))],
                                                 names=["document", "statistics"])

    packed = docs.select(F.struct("*").alias("document"))
    return packed.mapInArrow(rows, T.StructType([*packed.schema.fields, T.StructField("statistics", T.ArrayType(T.DoubleType()))]))


@dataclass
class QualityModel:
    """Scaling, ridge weights for each left-out fold and for none (the last), and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    levels: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.zeros(1))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(_SEED)
        directions = rng.normal(size=(statistics.shape[1], N_FEATURES)) / KERNEL_WIDTH
        shifts = rng.uniform(0, 2 * np.pi, N_FEATURES)
        scaled = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(scaled @ directions + shifts) * np.sqrt(2 / N_FEATURES)
        return np.concatenate([waves, np.ones((len(waves), 1))], axis=1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.features(statistics) @ self.weights[-1], *self.levels), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def isotonic(x: np.ndarray, share: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising steps closest to ``share``, with weights ``n``: their mean places and their heights."""
    steps: list[list[float]] = []
    for place, height, weight in zip(x, share, n):
        steps.append([place, height, weight])
        while len(steps) > 1 and steps[-2][1] >= steps[-1][1]:
            (a, h, v), (b, g, w) = steps[-2:]
            steps[-2:] = [[(a * v + b * w) / (v + w), (h * v + g * w) / (v + w), v + w]]
    return np.array([s[0] for s in steps]), np.array([s[1] for s in steps])


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on the columns ``statistics``, ``label`` (0 or 1) and ``fold`` (0 to 3).

    All rows take part. Each partition returns sums whose size doesn't depend
    on its rows. If all labels agree, or there are none, every score is their mean.
    """
    width = len(STATISTICS)
    moments = labelled.agg(F.count("*"), F.avg("label"), *[f(F.col("statistics")[k]) for k in range(width) for f in (F.avg, F.stddev_pop)]).first()
    n, mean_label, rest = moments[0], moments[1], np.array([x or 0.0 for x in moments[2:]])
    model = QualityModel(rest[::2], np.maximum(rest[1::2], 1e-6), np.zeros((FOLDS + 1, N_FEATURES + 1)))
    if mean_label in (None, 0.0, 1.0):
        model.levels = (np.zeros(1), np.full(1, mean_label or 0.0))
        return model
    shape = (FOLDS, N_FEATURES + 1, N_FEATURES + 2)

    def sums(batches):
        total = np.zeros(shape)
        for batch in batches:
            x, y, fold = model.features(_matrix(batch.column("statistics"))), batch.column("label").to_numpy(), batch.column("fold").to_numpy()
            for k in range(FOLDS):
                own = x[fold == k]
                total[k] += own.T @ np.column_stack([own, y[fold == k]])
        yield pa.RecordBatch.from_pydict({"k": np.arange(FOLDS * shape[1]), "v": pa.array(list(total.reshape(-1, shape[2])), pa.list_(pa.float64()))})

    rows = labelled.mapInArrow(sums, "k long, v array<double>")
    added = rows.select("k", F.posexplode("v").alias("column", "v")).groupBy("k", "column").agg(F.sum("v").alias("v")).toArrow()
    by_fold = np.zeros((FOLDS * shape[1], shape[2]))
    by_fold[added["k"].to_numpy(), added["column"].to_numpy()] = added["v"].to_numpy()
    by_fold = by_fold.reshape(shape)
    for k, equations in enumerate([*(by_fold.sum(axis=0) - by_fold), by_fold.sum(axis=0)]):
        seen = max(equations[-1, -2], 1)  # the rows' own number, as the last feature is one
        model.weights[k] = np.linalg.solve(equations[:, :-1] + RIDGE * seen / N_FEATURES * np.eye(shape[1]), equations[:, -1])

    def unseen(batches):
        for batch in batches:
            x, fold = model.features(_matrix(batch.column("statistics"))), batch.column("fold").to_numpy()
            scores = np.einsum("ij,ij->i", x, model.weights[fold])
            yield pa.RecordBatch.from_pydict({"bin": np.clip(np.round(scores * _BINS), -_BINS, 2 * _BINS).astype(np.int64), "label": batch.column("label")})

    bins = labelled.mapInArrow(unseen, "bin long, label int").groupBy("bin").agg(F.avg("label"), F.count("*")).collect()
    place, share, number = np.array(sorted(map(tuple, bins))).T
    model.levels = isotonic(place / _BINS, share, number)
    return model


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, to the output of ``with_statistics``."""

    def rows(batches):
        for batch in batches:
            yield batch.append_column("score", pa.array(model.score(_matrix(batch.column("statistics")))))

    return described.mapInArrow(rows, T.StructType([*described.schema.fields, T.StructField("score", T.DoubleType())]))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from the labels of those that aren't held out.

    Missing and empty texts have statistics of zero and get the score that
    belongs to them.
    """
    described = stable(with_statistics(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
                       .select(F.struct("document.doc_id").alias("document"), "statistics"), "document-statistics")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("label"))
    seen = described.select("document.doc_id", "statistics").where(~held_out()).join(labels, "doc_id")
    fold = (F.crc32(F.col("doc_id").cast("string")) % 5 - 1).cast("int")
    model = fit_quality(stable(seen.select("statistics", "label", fold.alias("fold")), "labelled-statistics"))
    return score_quality(described, model).select("document.doc_id", held_out("document.doc_id").alias("held_out"), "score",
                                                  (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
