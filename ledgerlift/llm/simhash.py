"""SimHash near-duplicates: fingerprints of word shingles, linked at a few differing bits.

Fingerprints are first brought together where enough of their bits agree; in
each such group a hierarchical index in Gray order finds the close ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.components import connected_components
from ledgerlift.session import stable

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_FAN_OUT = 16
_PAIRS = 1 << 21


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set if over half of its shingles' hashes have it.

    A to Z are lower-cased, words lie between ASCII white space, and repeated
    shingles count each time. A text of fewer words is one shingle; one without
    words, or a missing one, has the fingerprint zero.
    """
    own = (text or "").encode().lower().split()
    if not own:
        return 0
    joined = b" ".join(own)
    ends = np.cumsum([len(w) + 1 for w in own]) - 1
    size = min(words, len(own))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(own) - size + 1]
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], _SEED) for s, e in zip(starts.tolist(), ends[size - 1 :].tolist())], np.uint64)
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit integer."""

    def rows(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, print long")


def _parts(mask: int, n: int) -> list[int]:
    """The set bits of ``mask`` cut into ``n`` masks of nearly equal size."""
    bits = [1 << i for i in range(64) if mask >> i & 1]
    cuts = [len(bits) * k // n for k in range(n + 1)]
    return [sum(bits[a:b]) for a, b in pairwise(cuts)]


def group_keys(fingerprint: Column, max_bits: int = MAX_BITS) -> Column:
    """Keys of which two fingerprints share at least one if at most ``max_bits`` bits differ.

    Of ``max_bits + 1`` parts one must be equal, and so must one part of the
    rest: each key names such a pair of parts.
    """
    whole = (1 << 64) - 1
    masks = [part | rest for part in _parts(whole, max_bits + 1) for rest in _parts(whole & ~part, max_bits + 1)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(k), fingerprint.bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(signed)])


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Places in Gray order, in which neighbours differ by one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All members of the ranges, and the range that each belongs to."""
    sizes = ends - starts
    own = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[own], own


class GrayIndex:
    """Groups of fingerprints, each under nodes that hold the bits which all below them share.

    ``prints`` is sorted by group and Gray rank; ``bounds`` cuts it into groups.
    Every level takes up to 16 neighbours into one node. A bit stands in the
    uppermost node that can hold it, and a search adds up the differences from
    the top down and drops a node as soon as they exceed the limit.
    """

    def __init__(self, prints: np.ndarray, bounds: np.ndarray) -> None:
        levels = [(prints, np.full(len(prints), ~np.uint64(0)), None)]
        self.groups = bounds
        while np.diff(self.groups).max(initial=0) > 1 or len(levels) < 2:
            bits, mask, _ = levels[-1]
            nodes = -(-np.diff(self.groups) // _FAN_OUT)
            k, own = _ranges(np.zeros(len(nodes), int), nodes)
            starts = self.groups[own] + k * _FAN_OUT
            shared = np.bitwise_and.reduceat(mask, starts)
            shared &= ~(np.bitwise_or.reduceat(bits, starts) ^ np.bitwise_and.reduceat(bits, starts))
            levels.append((np.bitwise_and.reduceat(bits, starts) & shared, shared, np.append(starts, self.groups[-1])))
            self.groups = np.concatenate([[0], np.cumsum(nodes)])
        self.levels = levels[::-1]

    def search(self, queries: np.ndarray, groups: np.ndarray, open_leaves: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Open leaves at up to ``most`` bits from each query, within its group: query numbers and leaves."""
        node, query = _ranges(self.groups[groups], self.groups[groups + 1])
        above, seen = np.zeros(len(node), np.uint64), np.zeros(len(node), np.int64)
        for bits, mask, children in self.levels:
            differ = (queries[query] ^ bits[node]) & (mask[node] & ~above)
            seen = seen + np.bitwise_count(differ)
            keep = seen <= most
            if children is None:
                keep &= open_leaves[node]
                return query[keep], node[keep]
            node, query, seen = node[keep], query[keep], seen[keep]
            above = mask[node]
            node, own = _ranges(children[node], children[node + 1])
            query, seen, above = query[own], seen[own], above[own]
        raise AssertionError("the last level has leaves")


def close_links(keys: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join, within each key, all fingerprints connected by steps of up to ``most`` bits.

    Rows come sorted by key. Returns row numbers: a group's first row found of
    each component, and the others in it. The links number less than the rows
    however many pairs are close.
    """
    order = np.lexsort((gray_rank(prints), keys))
    keys, prints = keys[order], prints[order]
    bounds = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
    large = np.diff(bounds) > 1
    rows, _ = _ranges(bounds[:-1][large], bounds[1:][large])
    if not len(rows):
        return rows, rows
    bounds = np.concatenate([[0], np.cumsum(np.diff(bounds)[large])])
    order, prints = order[rows], prints[rows]
    index, group = GrayIndex(prints, bounds), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    root, waiting = np.full(len(rows), -1), np.zeros(0, int)
    at_once = max(1, _PAIRS // int(np.diff(bounds).max()))
    following = bounds[:-1].copy()  # each group's first row that may still be open
    idle = np.arange(len(bounds) - 1)
    while True:
        # Groups with nothing left to follow begin a new component at their next open row.
        while len(idle):
            idle = idle[following[idle] < bounds[idle + 1]]
            taken = root[following[idle]] >= 0
            if not taken.any():
                break
            following[idle[taken]] += 1
        root[following[idle]] = following[idle]
        waiting = np.concatenate([waiting, following[idle]])
        if not len(waiting):
            break
        now, waiting = waiting[:at_once], waiting[at_once:]
        query, leaf = index.search(prints[now], group[now], root < 0, most)
        leaf, first = np.unique(leaf, return_index=True)
        root[leaf] = root[now[query[first]]]
        busy = np.zeros(len(bounds) - 1, bool)
        waiting = np.concatenate([waiting, leaf])
        busy[group[waiting]] = True
        idle = np.unique(group[now])
        idle = idle[~busy[idle]]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return order[root[linked]], order[linked]


def _link_rows(most: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            keys, prints, ids = (table[c].to_numpy() for c in ("key", "print", "id"))
            a, b = close_links(keys, prints.view(np.uint64), most)
            return pa.RecordBatch.from_pydict({"a": ids[a], "b": ids[b]})

        for batch in batches:  # sorted by key, so only the last key can go on in the next batch
            last = int(np.searchsorted(keys := batch.column("key").to_numpy(), keys[-1])) if batch.num_rows else 0
            if last or held and batch.num_rows and held[-1].column("key")[-1] != batch.column("key")[0]:
                yield links(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield links(pa.Table.from_batches(held))

    return rows


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and group: ``doc_id``, ``print``, ``component_id``.

    ``docs`` needs ``doc_id`` and ``text``. Documents are linked if at most
    ``max_bits`` bits of their fingerprints differ; ``component_id`` is the
    smallest id that can be reached by links, the document's own included.

    Texts without words, empty and missing ones share the fingerprint zero and
    are linked like any others. Rows without an id come back, but can't name a
    group. Rows with the same id count as one document. Other columns are not
    looked at.
    """
    prints = stable(fingerprints(docs, words), "fingerprints")
    firsts = stable(prints.groupBy("print").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    keyed = firsts.where("id is not null").select(F.explode(group_keys(F.col("print"), max_bits)).alias("key"), "print", "id")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_link_rows(max_bits), "a long, b long")
    groups = connected_components(links)
    named = firsts.join(groups, firsts["id"] == groups["node"], "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "print")


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest id.

    A row without an id stays, as nothing tells it from others in its group.
    """
    groups = near_duplicates(docs, words, max_bits)
    others = groups.where("doc_id != component_id").select("doc_id")
    first = docs.where("doc_id is not null").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return first.select(docs.columns).unionByName(docs.where("doc_id is null"))


def document_groups(spark, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
