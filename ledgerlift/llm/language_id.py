"""Language identification with naive Bayes over hashed character n-grams.

Fitting counts n-grams of a bounded sample of labelled documents and keeps one
matrix of log probabilities, which is broadcast. A prediction sums the rows of
the matrix that a text's n-grams name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlift.llm.text_arrays import mixed, text_slices

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3)
#: Upper bounds: sampled documents for each language, and entries of the matrix (languages times buckets).
DOCS_PER_LANGUAGE = 4000
MATRIX_ENTRIES = 1 << 21


@dataclass
class LanguageModel:
    """``log_p[bucket, language]`` and ``prior[language]``, as log probabilities."""

    languages: list[str]
    log_p: np.ndarray
    prior: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.frombuffer(bytes(chr(c).isalpha() for c in range(0x110000)), bool)


def ngram_buckets(texts: list[str], n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of the texts, and how many each text has.

    Texts are lower-cased; anything between two letter runs counts as one gap.
    """
    lowered = [f" {t.lower()} " for t in texts]
    chars = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    letter = _letters()[chars]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first character of each gap
    keep[:-1] |= letter[1:] & (row[1:] != np.concatenate([[-1], row[:-2]]))[: len(letter) - 1] if len(letter) > 1 else False
    chars, row = np.where(letter, chars, 0)[keep].astype(np.uint64), row[keep]
    found, rows = [], []
    for size in NGRAM_SIZES:
        if len(chars) < size:
            continue
        n = len(chars) - size + 1
        packed = np.full(n, size, np.uint64)
        for k in range(size):
            packed = (packed << np.uint64(20)) + chars[k : n + k]
        whole = row[:n] == row[size - 1 :]
        found.append((mixed(packed[whole]) % np.uint64(n_buckets)).astype(np.int64))
        rows.append(row[:n][whole])
    if not found:
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    buckets, rows = np.concatenate(found), np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return buckets[order], np.bincount(rows, minlength=len(texts))


def _slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    for first, end, _, _ in text_slices(column):
        yield first, [t or "" for t in column.slice(first, end - first).to_pylist()]


def fit_language_model(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit on the columns ``text`` and ``lang`` of ``labelled``; rows lacking either are left out.

    About ``docs_per_language`` documents of each language are used, chosen by
    a hash of the whole row. The number of buckets shrinks as the number of
    languages grows, which keeps the matrix within ``MATRIX_ENTRIES``.
    """
    spark = labelled.sparkSession
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = sorted(map(tuple, labelled.groupBy("lang").count().collect()))
    languages = [lang for lang, _ in counts]
    n_buckets = min(1 << 16, max(256, MATRIX_ENTRIES // max(1, len(languages))))
    totals = np.ones((n_buckets, len(languages)))
    if languages:
        shares = spark.createDataFrame(
            [(lang, k, min(1.0, docs_per_language / n)) for k, (lang, n) in enumerate(counts)], "lang string, k int, share double")
        draw = F.pmod(F.xxhash64(*labelled.columns), F.lit(1 << 30)) / F.lit(float(1 << 30))
        sample = labelled.withColumn("draw", draw).join(F.broadcast(shares), "lang").where("draw < share").select("k", "text")

        def count(batches):
            for batch in batches:
                k = batch.column("k").to_numpy()
                for first, texts in _slices(batch.column("text")):
                    buckets, sizes = ngram_buckets(texts, n_buckets)
                    cells, n = np.unique(buckets * len(languages) + np.repeat(k[first : first + len(texts)], sizes), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"cell": cells, "n": n})

        cells = sample.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        totals.reshape(-1)[cells["cell"].to_numpy()] += cells["n"].to_numpy()
    log_p = np.log(totals / totals.sum(axis=0)).astype(np.float32)
    n = np.array([n for _, n in counts], float)
    return LanguageModel(languages, log_p, np.log(n / n.sum()) if len(n) else n)


def predict(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    buckets, sizes = ngram_buckets(texts, len(model.log_p))
    langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    rows = np.flatnonzero(sizes)
    if not len(rows) or not model.languages:
        return langs, scores
    starts = np.concatenate([[0], np.cumsum(sizes[rows])[:-1]])
    logs = np.stack([np.add.reduceat(model.log_p[:, k][buckets].astype(float), starts) for k in range(len(model.languages))], axis=1)
    logs += model.prior
    best = logs.argmax(axis=1)
    scores[rows] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
    for row, k in zip(rows.tolist(), best.tolist()):
        langs[row] = model.languages[k]
    return langs, scores


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row as the struct ``document``, with ``lang_pred`` and ``score``.

    Only ``text`` is looked at, all of it. A missing text, an empty one and one
    without a letter get the language ``und`` and the score 0, and so does every
    text if the model was fitted on no rows. Equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches):
        for batch in batches:
            langs, scores = [], []
            for _, texts in _slices(batch.column("document").field("text")):
                own, score = predict(shared.value, texts)
                langs += own
                scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=["document", "lang_pred", "score"])

    packed = docs.select(F.struct("*").alias("document"))
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return packed.mapInArrow(rows, T.StructType([*packed.schema.fields, *added]))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents that no model is fitted on, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from the labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "document.doc_id", held_out("document.doc_id").alias("held_out"), "lang_pred", "score")
