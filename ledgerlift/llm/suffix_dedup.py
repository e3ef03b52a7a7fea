"""Byte-exact deduplication with a suffix sort that compares by hashes.

The longest common extension of two suffixes comes from a binary search over
prefix hashes, so a comparison takes a number of steps that is logarithmic in
the length. Each block of documents merge-sorts the suffixes that may repeat,
takes equal ones together after comparing their bytes, and the results of all
blocks meet by hash.

Only suffixes that can decide anything are sorted. A phrase that an earlier
document has as a whole is settled at once, and one whose anchor no other text
shares can't repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.text_arrays import BYTE_VALUES, Ranges, covered, runs
from ledgerlift.llm.text_blocks import NO_ID, Block, Phrases, Replies, ask, find_phrases, for_each_block, in_one, n_buckets, text_blocks

WINDOW_BYTES = 50
_ANCHOR_BYTES = 24
_RESULT = "doc_id long, n_bytes long, span_starts array<long>, span_ends array<long>, kept binary"
_RESULT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("span_starts", pa.list_(pa.int64())),
                            ("span_ends", pa.list_(pa.int64())), ("kept", pa.binary())])


class Suffixes:
    """Suffixes of one byte array, compared over their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int) -> None:
        self.data, self.length = data, length
        ranges = Ranges(BYTE_VALUES[data])
        self.prefix, self.down = ranges.prefix, ranges.down

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The lengths of the common extensions of suffixes ``a`` and ``b``, pair by pair."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        before_a, before_b, down_a, down_b = self.prefix[a], self.prefix[b], self.down[a], self.down[b]
        while (open_ := low < high).any():
            half = (low + high + 1) // 2
            same = (self.prefix[a + half] - before_a) * down_a == (self.prefix[b + half] - before_b) * down_b
            low, high = np.where(open_ & same, half, low), np.where(open_ & ~same, half - 1, high)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``, pair by pair, or equals it where that counts too."""
        common = self.common(a, b)
        same = common == self.length
        last = len(self.data) - 1
        return np.where(same, or_equal, self.data[np.minimum(a + common, last)] < self.data[np.minimum(b + common, last)])

    def sort(self, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """An order that sorts the suffixes within each group; ``group`` is sorted already.

        The first bytes part most suffixes. The others are merge-sorted: each pass
        merges neighbouring sorted runs, where a suffix moves behind those of the
        other run that sort before it, found by binary search.
        """
        if not len(suffixes):
            return np.zeros(0, np.int64)
        lead = np.zeros((len(suffixes), 8), np.uint8)
        for k in range(min(8, self.length)):
            lead[:, k] = self.data[suffixes + k]
        lead = lead.view(">u8")[:, 0].astype(np.uint64)
        order = np.lexsort((lead, group))
        lead = lead[order]
        starts = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (lead[1:] != lead[:-1])]))
        sizes = np.diff(np.append(starts, len(group)))
        begin, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
        width = 1
        while width < sizes.max(initial=0):
            here = np.flatnonzero(size > width)
            place = here - begin[here]
            run = place // width
            other = begin[here] + (run ^ 1) * width
            low, high = other.copy(), np.clip(other + width, other, np.maximum(begin[here] + size[here], other))
            own, second = suffixes[order[here]], run % 2 == 1
            while (open_ := np.flatnonzero(low < high)).size:
                half = (low[open_] + high[open_]) // 2
                ahead = self.before(suffixes[order[half]], own[open_], second[open_])
                low[open_], high[open_] = np.where(ahead, half + 1, low[open_]), np.where(ahead, high[open_], half)
            new = begin[here] + (run // 2 * 2) * width + place % width + (low - other)
            order[new] = order[here]
            width *= 2
        return order

    def equal_runs(self, suffixes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A sorted order, and for each place in it the number of its run of equal suffixes."""
        order = self.sort(suffixes, group)
        ordered = suffixes[order]
        same = np.concatenate([[False], (group[1:] == group[:-1]) & (self.common(ordered[1:], ordered[:-1]) == self.length)])[: len(order)]
        for at in np.array_split(np.flatnonzero(same), 1 + len(order) // 65536):  # equal hashes are no proof
            offsets = np.arange(self.length)
            same[at] = (self.data[ordered[at][:, None] + offsets] == self.data[ordered[at - 1][:, None] + offsets]).all(axis=1)
        return order, np.cumsum(~same) - 1


class _Windows:
    """A block's phrases, sorted out by what other blocks have replied."""

    def __init__(self, block: Block, window: int) -> None:
        self.block, self.window = block, window
        values = BYTE_VALUES[block.data]
        self.ranges = Ranges(values)
        self.phrases = find_phrases(values, block.bounds, window, min(window, _ANCHOR_BYTES))

    def shared(self, known: Replies) -> tuple[Phrases, np.ndarray, np.ndarray]:
        """Phrases whose anchor other documents have too, with their hashes and ids."""
        own = self.phrases.only(known.about("anchors", self.phrases.anchor) > 0)
        return own, self.ranges.hashes(own.start, own.start + own.windows + self.window - 1), self.block.ids[own.row]

    def undecided(self, known: Replies) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows of phrases that no earlier document has whole, but whose anchor stands in other phrases.

        Places, hashes, ids, and groups outside which no window is equal.
        """
        own, hashes, ids = self.shared(known)
        keep = (known.about("phrases", hashes) == ids) & (known.about("variants", own.anchor) > 0)
        own, ids = own.only(keep), ids[keep]
        places, phrase = own.window_starts()
        return places, self.ranges.hashes(places, places + self.window), ids[phrase], own.anchor[phrase]

    def removed(self, known: Replies) -> np.ndarray:
        """Which bytes lie in a window that also starts in a document with a smaller id."""
        own, hashes, ids = self.shared(known)
        whole = own.only(known.about("phrases", hashes) < ids)
        places, hashes, ids, _ = self.undecided(known)
        places = places[known.about("windows", hashes) < ids]
        starts = np.concatenate([whole.start, places])
        ends = np.concatenate([whole.start + whole.windows + self.window - 1, places + self.window])
        return covered(starts, ends, len(self.block.data))


def remove_earlier_text(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Every document without the bytes that an earlier document has in strings of ``window`` bytes.

    A byte goes if any string of ``window`` bytes over it also starts in a
    document with a smaller ``doc_id``. Returns ``doc_id``, ``n_bytes``, the
    removed spans of bytes as ``span_starts`` and ``span_ends``, and ``kept``,
    the other bytes, which need not be valid UTF-8.

    ``docs`` needs ``doc_id`` and ``text``. Missing texts count as empty. Rows
    without an id come after all others and leave each other alone, and so do
    rows of the same id. Other columns are not looked at.
    """
    blocks = text_blocks(docs)
    buckets = n_buckets(blocks)

    def anchors(block: Block, known: Replies):
        own = _Windows(block, window).phrases
        return {"anchors": in_one(block, own.anchor, block.ids[own.row])}

    def phrases(block: Block, known: Replies):
        own, hashes, ids = _Windows(block, window).shared(known)
        return {"phrases": (hashes, ids, ids), "variants": (own.anchor, hashes.view(np.int64), hashes.view(np.int64))}

    def windows(block: Block, known: Replies):
        places, hashes, ids, anchor = _Windows(block, window).undecided(known)
        by_anchor = np.argsort(anchor, kind="stable")
        order, run = Suffixes(block.data, window).equal_runs(places[by_anchor], anchor[by_anchor])
        first = np.flatnonzero(np.diff(run, prepend=-1))
        order = by_anchor[order]
        least = np.minimum.reduceat(ids[order], first) if len(first) else ids
        return {"windows": (hashes[order[first]], least, least)}

    def cleaned(block: Block, known: Replies) -> pa.Table:
        gone, out = _Windows(block, window).removed(known), []
        for doc_id, a, b in zip(block.ids.tolist(), block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
            s, e = runs(gone[a:b])
            out.append((None if doc_id == NO_ID else doc_id, b - a, s.tolist(), e.tolist(), block.data[a:b][~gone[a:b]].tobytes()))
        return pa.table(list(map(list, zip(*out))), schema=_RESULT_SCHEMA)

    replies = ask(blocks, None, buckets, anchors)
    replies = ask(blocks, replies, buckets, phrases, firsts=("phrases",))
    replies = ask(blocks, replies, buckets, windows, firsts=("windows",))
    return for_each_block(blocks, replies, buckets, cleaned, _RESULT)


def documents_without_earlier_text(spark, tables_dir: str) -> DataFrame:
    """How many bytes of each document an earlier one has too, with a digest of what is left."""
    found = remove_earlier_text(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate(F.arrays_zip("span_starts", "span_ends"), F.lit(0).cast("long"), lambda n, s: n + s["span_ends"] - s["span_starts"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("span_starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
