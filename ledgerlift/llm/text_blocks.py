"""Finding text that repeats anywhere in a corpus, with little data moved.

Documents are packed into compressed blocks of about 2 MB. Blocks ask questions
about hashes: each sends its distinct hashes to buckets, where those of all
blocks meet, and gets back what is known of each. A hash that a third of the
corpus holds reaches its bucket once for each block, not once for each text.

Not every position needs asking about. Every window of a text names an anchor,
the smallest hash of the short sequences in it. Equal windows name equal
anchors, so a window can repeat only if its anchor does.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.text_arrays import Ranges, text_slices
from ledgerlift.session import release_shuffles, stable

BLOCK_BYTES = 2 << 20
#: Windows whose anchors are found together, so that the arrays fit a processor's cache.
_STRETCH = 1 << 14
#: The low bits of a hash, which give way to its place in a stretch.
_PLACE = np.uint64((1 << 16) - 1)
#: Text for each bucket of hashes; with it the number of buckets grows with the corpus.
BUCKET_BYTES = 16 << 20
#: Stands for a missing id, and comes after all others.
NO_ID = np.iinfo(np.int64).max

_BLOCK = "block long, n_bytes long, ids binary, bounds binary, data binary"
_SENT = "question string, bucket int, block long, keys binary, low binary, high binary"
_REPLY = "question string, block long, bucket int, reply binary"


def _packed(x: np.ndarray) -> bytes:
    return zstandard.compress(x.tobytes(), 1)


def _unpacked(x: bytes, kind=np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(x), kind)


@dataclass
class Block:
    """Some documents: their ids, and their texts' bytes cut by ``bounds``."""

    number: int
    ids: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def _block(table: pa.Table) -> Block:
    row = table.select(["block", "ids", "bounds", "data"]).slice(0, 1).to_pylist()[0]
    return Block(row["block"], _unpacked(row["ids"]), _unpacked(row["bounds"]), _unpacked(row["data"], np.uint8))


def text_blocks(docs: DataFrame) -> DataFrame:
    """The ``doc_id`` and ``text`` of all rows as stored blocks. Missing texts count as empty."""

    def rows(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for first, end, data, bounds in text_slices(batch.column("text"), BLOCK_BYTES):
                yield pa.RecordBatch.from_pydict({"block": [number], "n_bytes": [len(data)], "ids": [_packed(ids[first:end])],
                                                  "bounds": [_packed(bounds)], "data": [zstandard.compress(data.tobytes(), 5)]})
                number += 1

    return stable(docs.select("doc_id", "text").mapInArrow(rows, _BLOCK), "text-blocks")


def n_buckets(blocks: DataFrame) -> int:
    return 1 + (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES


class Replies:
    """What a block has learnt: for each question, the reply about each of its distinct hashes."""

    def __init__(self, table: pa.Table | None, buckets: int) -> None:
        self.rows = {} if table is None else {(r["question"], r["bucket"]): r["reply"] for r in table.to_pylist()}
        self.buckets = buckets

    def about(self, question: str, keys: np.ndarray) -> np.ndarray:
        """The replies for ``keys``, which have to be all that the block asked about."""
        own, place = np.unique(keys, return_inverse=True)
        found, bucket = np.zeros(len(own), np.int64), (own % np.uint64(self.buckets)).astype(np.int64)
        for b in np.unique(bucket).tolist():
            found[bucket == b] = _unpacked(self.rows[question, b])
        return found[place]


def ask(blocks: DataFrame, replies: DataFrame | None, buckets: int, questions: Callable, firsts: tuple[str, ...] = ()) -> DataFrame:
    """Ask about hashes of every block, and return the stored replies beside the earlier ones.

    ``questions`` is a function of a block and its replies so far. For each
    question it gives hashes, each with a low and a high value. The reply about
    a hash is whether its lowest and highest value differ (0 or 1), or its lowest
    value for the questions in ``firsts``.
    """

    def sent(block: Block, known: Replies) -> pa.Table:
        rows = []
        for question, (keys, low, high) in questions(block, known).items():
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
            low, high = (f.reduceat(x[order], starts) if len(starts) else x for f, x in ((np.minimum, low), (np.maximum, high)))
            keys = keys[starts]
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            high = low if question in firsts else high
            rows += [(question, int(b), block.number, *(_packed(x[bucket == b]) for x in (keys, low, high - low))) for b in np.unique(bucket)]
        return pa.table(list(map(list, zip(*rows))) if rows else [[]] * 6, schema=_SENT_SCHEMA)

    def resolved(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        question = rows[0]["question"]
        keys = [_unpacked(r["keys"], np.uint64) for r in rows]
        lows = [_unpacked(r["low"]) for r in rows]
        own, place = np.unique(np.concatenate(keys), return_inverse=True)
        low, high = np.full(len(own), NO_ID), np.full(len(own), -NO_ID - 1)
        np.minimum.at(low, place, np.concatenate(lows))
        if question not in firsts:
            np.maximum.at(high, place, np.concatenate([x + _unpacked(r["high"]) for x, r in zip(lows, rows)]))
        reply = np.split((low if question in firsts else (low < high).astype(np.int64))[place], np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"question": [question] * len(rows), "block": [r["block"] for r in rows], "bucket": pa.array([r["bucket"] for r in rows], pa.int32()),
                         "reply": [_packed(x) for x in reply]})

    new = stable(for_each_block(blocks, replies, buckets, sent, _SENT).groupBy("question", "bucket").applyInArrow(resolved, _REPLY), "replies")
    release_shuffles(blocks.sparkSession)
    return new if replies is None else replies.unionAll(new)


_SENT_SCHEMA = pa.schema([("question", pa.string()), ("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("low", pa.binary()), ("high", pa.binary())])


def for_each_block(blocks: DataFrame, replies: DataFrame | None, buckets: int, use: Callable[[Block, Replies], pa.Table], schema: str) -> DataFrame:
    """The rows that ``use`` makes of each block and its replies."""
    if replies is None:
        def rows(batches):
            for batch in batches:
                for k in range(batch.num_rows):
                    yield from use(_block(pa.Table.from_batches([batch.slice(k, 1)])), Replies(None, buckets)).to_batches()

        return blocks.mapInArrow(rows, schema)
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(lambda one, known: use(_block(one), Replies(known, buckets)), schema)


@dataclass
class Phrases:
    """Runs of neighbouring windows that name the same anchor.

    A phrase begins at ``start`` and holds ``windows`` windows, of which the
    last ends with it. ``row`` is its document's place in the block.
    """

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    row: np.ndarray

    def only(self, keep: np.ndarray) -> Phrases:
        return Phrases(self.start[keep], self.windows[keep], self.anchor[keep], self.row[keep])

    def window_starts(self) -> tuple[np.ndarray, np.ndarray]:
        """The start of every window, and the phrase that it belongs to."""
        own = np.repeat(np.arange(len(self.start)), self.windows)
        return np.arange(len(own)) - np.repeat(np.cumsum(self.windows) - self.windows, self.windows) + self.start[own], own


def find_phrases(values: np.ndarray, bounds: np.ndarray, window: int, anchor: int) -> Phrases:
    """Cut rows of ``values`` into phrases of windows, by anchors of ``anchor`` values."""
    none = np.zeros(0, np.int64)
    if len(values) < window:
        return Phrases(none, none, none.astype(np.uint64), none)
    hashes, chosen = np.empty(len(values) - anchor + 1, np.uint64), np.empty(len(values) - window + 1, np.int64)
    for begin in range(0, len(chosen), _STRETCH):
        part = Ranges(values[begin : begin + _STRETCH + window - 1]).sliding(anchor)
        hashes[begin : begin + len(part)] = part
        least = (part & ~_PLACE) | np.arange(len(part), dtype=np.uint64)  # of equal hashes the first
        span, reach = window - anchor + 1, 1
        while 2 * reach <= span:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        if span > reach:
            least = np.minimum(least[: reach - span], least[span - reach :])
        chosen[begin : begin + len(least)] = (least & _PLACE).astype(np.int64) + begin
    new = np.concatenate([[True], chosen[1:] != chosen[:-1]])
    new[bounds[bounds < len(new)]] = True
    start = np.flatnonzero(new)
    row = np.searchsorted(bounds, start, "right") - 1
    windows = np.minimum(np.append(start[1:], len(new)), bounds[row + 1] - window + 1) - start  # none crosses a row
    return Phrases(start, windows, hashes[chosen[start]], row).only(windows > 0)


def in_one(block: Block, keys: np.ndarray, what: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes to send with values that differ as soon as ``what`` does, in the block or between blocks."""
    order = np.lexsort((what, keys))
    k, w = keys[order], what[order]
    mixed = np.zeros(len(k), bool)
    mixed[1:] = (k[1:] == k[:-1]) & (w[1:] != w[:-1])
    return k, np.where(mixed, -1, block.number), np.full(len(k), block.number)
