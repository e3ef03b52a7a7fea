"""Substring deduplication by relative Lempel-Ziv parsing.

The reference is the corpus itself, its word windows indexed in buckets. Every
document is parsed greedily: a factor begins at the first word whose window
occurs in a bucket away from this place, and grows while the next window does.
Factors are at least one window long, and become the document's duplicate
spans. Where a factor ends, the windows across its boundary have been looked up
like all others, so no repeat is lost between two factors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.text_arrays import SPACE_BYTES, byte_hashes, covered, find_words, range_hashes, runs
from ledgerlift.llm.text_blocks import NO_ID, Block, Replies, ask, find_phrases, for_each_block, in_one, n_buckets, text_blocks

WINDOW_WORDS = 35
_ANCHOR_WORDS = 12
_RESULT = "doc_id long, n_words long, span_starts array<int>, span_ends array<int>, kept string"
_RESULT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("span_starts", pa.list_(pa.int32())),
                            ("span_ends", pa.list_(pa.int32())), ("kept", pa.string())])


class _Parse:
    """A block's words, phrases and indexed windows."""

    def __init__(self, block: Block, window: int) -> None:
        self.starts, self.ends, self.first = find_words(block.data, block.bounds, ~SPACE_BYTES)
        self.words = byte_hashes(block.data, self.starts, self.ends)
        self.window = window
        self.phrases = find_phrases(self.words, self.first, window, min(window, _ANCHOR_WORDS))

    def candidates(self, known: Replies) -> tuple[np.ndarray, np.ndarray]:
        """The windows whose anchors repeat: places and hashes."""
        repeated = self.phrases.only(known.about("anchors", self.phrases.anchor) > 0)
        places, _ = repeated.window_starts()
        return places, range_hashes(self.words, places, places + self.window)

    def factors(self, known: Replies) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the greedy parse's factors, as word numbers in the block."""
        places, hashes = self.candidates(known)
        indexed = np.zeros(len(self.words) + 1, bool)
        indexed[places[known.about("windows", hashes) > 0]] = True
        begins, ends = runs(indexed)
        return begins, ends + self.window - 1


def remove_repeated_text(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every document without the words that repeat in runs of at least ``window`` words.

    Words lie between ASCII white space. A word goes if it lies in any window
    whose words also start at another place, in the same document or another;
    all copies go. Returns ``doc_id``, ``n_words``, the removed spans of words
    as ``span_starts`` and ``span_ends``, and ``kept``, the other words joined
    by single spaces.

    ``docs`` needs ``doc_id`` and ``text``. Missing, empty and wordless texts
    have no words; repeated rows are copies of each other; rows without an id
    take part like all others. Other columns are not looked at.
    """
    blocks = text_blocks(docs)
    buckets = n_buckets(blocks)

    def anchors(block: Block, known: Replies):
        own = _Parse(block, window).phrases
        return {"anchors": in_one(block, own.anchor, own.start)}

    def windows(block: Block, known: Replies):
        places, hashes = _Parse(block, window).candidates(known)
        return {"windows": in_one(block, hashes, places)}

    def parsed(block: Block, known: Replies) -> pa.Table:
        own = _Parse(block, window)
        gone = covered(*own.factors(known), len(own.words))
        raw, out = block.data.tobytes(), []
        for row, doc_id in enumerate(block.ids.tolist()):
            a, b = own.first[row], own.first[row + 1]
            s, e = runs(gone[a:b])
            kept = np.flatnonzero(~gone[a:b]) + a
            text = b" ".join([raw[x:y] for x, y in zip(own.starts[kept].tolist(), own.ends[kept].tolist())])
            out.append((None if doc_id == NO_ID else doc_id, int(b - a), s.tolist(), e.tolist(), text.decode()))
        return pa.table(list(map(list, zip(*out))), schema=_RESULT_SCHEMA)

    replies = ask(blocks, None, buckets, anchors)
    replies = ask(blocks, replies, buckets, windows)
    return for_each_block(blocks, replies, buckets, parsed, _RESULT)


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, with a digest of what is left."""
    found = remove_repeated_text(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate(F.arrays_zip("span_starts", "span_ends"), F.lit(0).cast("long"), lambda n, s: n + s["span_ends"] - s["span_starts"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
