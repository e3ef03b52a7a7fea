"""Benchmark decontamination: find training text that repeats benchmark items.

The normalised word windows of the benchmark are broadcast as a hash set. One
scan of the corpus hashes every window of every document, looks it up, and
compares the words of each hit with the benchmark's own. No rows are shuffled.

The broadcast has a fixed bound: a benchmark of more than ``block_bytes`` is
cut into blocks of at most that size, and the corpus is scanned once per block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlift.llm.text_arrays import LOWER, byte_hashes, covered, find_words, range_hashes, runs, text_slices
from ledgerlift.session import discard, stable

WINDOW = 13
BLOCK_BYTES = 4 << 20

#: Words are runs of letters, digits and all characters beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[ord("0") : ord("9") + 1] = True
WORD_BYTES[ord("A") : ord("Z") + 1] = True
WORD_BYTES[ord("a") : ord("z") + 1] = True
WORD_BYTES[0x80:] = True

_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_starts", T.ArrayType(T.IntegerType())),
    T.StructField("hit_ends", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def benchmark_windows(items: list[tuple[str, str]], window: int = WINDOW) -> dict[int, dict[int, dict[bytes, set[str]]]]:
    """For each window length, the items of each window, by the hash of its words.

    An item of fewer than ``window`` words, but not none, is one window of its
    own length. The inner key is the window's words, joined by single spaces.
    """
    found: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item_id, text in items:
        data = LOWER[np.frombuffer((text or "").encode(), np.uint8)]
        starts, ends, _ = find_words(data, np.array([0, len(data)]), WORD_BYTES)
        if not len(starts):
            continue
        words, size = byte_hashes(data, starts, ends), min(window, len(starts))
        first = np.arange(len(starts) - size + 1)
        raw = data.tobytes()
        for i, h in zip(first, range_hashes(words, first, first + size).tolist()):
            own = b" ".join(raw[s:e] for s, e in zip(starts[i : i + size], ends[i : i + size]))
            found[size][h][own].add(item_id)
    return {size: {h: dict(own) for h, own in by_hash.items()} for size, by_hash in found.items()}


def _scan(windows):
    """A function over Arrow batches that adds one block's hits to each row."""
    keys: dict[int, np.ndarray] = {}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = windows.value
        if not keys:
            keys.update({size: np.sort(np.fromiter(by_hash, np.uint64, len(by_hash))) for size, by_hash in known.items()})
        for batch in batches:
            out = []
            earlier = batch.column("found").to_pylist()
            for first, end, data, bounds in text_slices(batch.column("document").field("text")):
                out += _hits(LOWER[data], bounds, known, keys, earlier[first:end])
            kind = batch.schema.field("found").type
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(out, kind)], schema=batch.schema)

    return rows


def _hits(data, bounds, known, keys, earlier):
    starts, ends, first = find_words(data, bounds, WORD_BYTES)
    words = byte_hashes(data, starts, ends)
    raw = data.tobytes()
    row_ends = np.repeat(first[1:], np.diff(first))
    hits, items = defaultdict(list), defaultdict(set)
    for size, hashes in keys.items():
        begin = np.flatnonzero(np.arange(len(words)) + size <= row_ends)
        if not len(begin):
            continue
        own = range_hashes(words, begin, begin + size)
        at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
        for i, h in zip(begin[hashes[at] == own].tolist(), own[hashes[at] == own].tolist()):
            text = b" ".join(raw[s:e] for s, e in zip(starts[i : i + size].tolist(), ends[i : i + size].tolist()))
            if same := known[size][h].get(text):
                row = int(np.searchsorted(first, i, "right")) - 1
                hits[row].append((i - int(first[row]), size))
                items[row] |= same
    out = []
    for row, before in enumerate(earlier):
        n = int(first[row + 1] - first[row])
        spans = hits.get(row, []) + [(s, e - s) for s, e in zip(before["hit_starts"] or [], before["hit_ends"] or [])]
        if spans:
            s, size = np.array(spans).T
            s, e = runs(covered(s, s + size, n))
        else:
            s = e = np.zeros(0, int)
        out.append({"n_words": n, "hit_starts": s.tolist(), "hit_ends": e.tolist(),
                    "items": sorted(items.get(row, set()) | set(before["items"] or []))})
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document with the word ranges that repeat benchmark text.

    ``docs`` needs a ``text`` column, ``benchmark`` the columns ``item_id`` and
    ``text``. Returns the document's columns as the struct ``document`` and a
    struct ``found``: ``n_words``; ``hit_starts`` and ``hit_ends``, the maximal
    runs of hit words; ``items``, the sorted ids of the items that occur.

    Missing, empty and wordless texts have no words and no hits; such items,
    and items without an id, find nothing. Repeated rows are each returned.
    Other columns pass through inside ``document``, whatever their names.
    """
    spark = docs.sparkSession
    nothing = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hit_starts"),
                       F.array().cast("array<int>").alias("hit_ends"), F.array().cast("array<string>").alias("items"))
    out = docs.select(F.struct("*").alias("document"), nothing.alias("found"))
    schema = T.StructType([out.schema["document"], T.StructField("found", _FOUND)])
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // (block_bytes // 2)))  # half, as items aren't dealt out quite evenly
    held = None
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        windows = spark.sparkContext.broadcast(benchmark_windows([tuple(r) for r in own.toLocalIterator()], window))
        out = out.mapInArrow(_scan(windows), schema)
        if k + 1 < blocks:
            out, before = stable(out, "contamination"), held
            discard(*[before] if before is not None else [])
            held = out
    return out


def is_contaminated(one_in: int = 20):
    """Whether at least one word in ``one_in`` of a scanned document is hit."""
    return (n_hit() > 0) & (one_in * n_hit() >= F.col("found.n_words"))


def n_hit():
    """The number of hit words of a scanned document."""
    total = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda a, x: a + x)
    return total("found.hit_ends") - total("found.hit_starts")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, one_in: int = 20, **options) -> DataFrame:
    """``docs`` without the documents of which at least one word in ``one_in`` repeats the benchmark."""
    return find_contamination(docs, benchmark, **options).where(~is_contaminated(one_in)).select("document.*")


def contaminated_documents(spark, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and whether it is contaminated."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "document.doc_id", "found.n_words", n_hit().alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
