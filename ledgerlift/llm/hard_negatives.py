"""Hard negatives: wrong answers that score nearly as well as the right ones.

Candidates are indexed in blocks, each by a cover tree. An extra component gives
all candidates of a block the same length, so the inner product with a query
depends on the distance alone. A node covers its vectors within a radius around
a centre; the centre's score and the radius bound the scores of them all. The
search visits the most promising node first. It leaves out the nodes that lie
outside a question's window of scores, or below what it has found already, and
computes the scores of the remaining leaves exactly.

Questions meet every block, many at a time. Each block answers with its best few.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlift.session import stable

BLOCK_VECTORS = 8192
BLOCK_QUESTIONS = 16384
#: Nodes of so few vectors aren't cut. A cut must leave so many vectors a node on average.
LEAF, SHARE = 64, 32
#: Questions that go down a tree together.
_AT_ONCE = 512


@dataclass
class Node:
    """Vectors ``begin`` to ``end`` of a block's order, all within ``radius`` of the one at ``centre``."""

    begin: int
    end: int
    centre: int
    radius: float
    children: list[Node]


class CoverTree:
    """A cover tree over whole-number vectors, given as rows."""

    def __init__(self, vectors: np.ndarray) -> None:
        square = np.einsum("ij,ij->i", vectors, vectors)
        self.square = square.max(initial=0)
        self.points = np.hstack([vectors, np.sqrt(self.square - square)[:, None]])
        self.slack = 1e-5 * (1 + np.sqrt(self.square))  # for rounding in distances
        self.order = np.arange(len(vectors))
        distance = self._distances(self.order, 0)
        self.root = Node(0, len(vectors), 0, distance.max(), [])
        nodes = [(self.root, distance.max())]
        while nodes:
            nodes += self._cut(*nodes.pop())

    def _distances(self, members: np.ndarray, centre: int) -> np.ndarray:
        apart = 2 * (self.square - self.points[members] @ self.points[centre])
        return np.sqrt(np.where(apart > 1e-12 * self.square, apart, 0))

    def _cut(self, node: Node, cover: float) -> list[tuple[Node, float]]:
        """Cover a node's vectors by balls of half the radius or less, centred on some of them."""
        members = self.order[node.begin : node.end]
        while len(members) > LEAF and node.radius > 0:
            cover /= 2
            balls, left, centre = [], members, node.centre
            while len(left) and len(balls) * SHARE < len(members):
                distance = self._distances(left, centre)
                near = distance <= cover
                balls.append((left[near], centre, distance[near].max()))
                left = left[~near]
                centre = left[0] if len(left) else centre
            if len(left):
                return []  # the vectors lie too far apart for a cut to help
            if len(balls) > 1:
                self.order[node.begin : node.end] = np.concatenate([ball for ball, _, _ in balls])
                ends = node.begin + np.cumsum([len(ball) for ball, _, _ in balls])
                node.children = [Node(int(end) - len(ball), int(end), int(centre), radius, []) for end, (ball, centre, radius) in zip(ends, balls)]
                return [(child, cover) for child in node.children]
        return []


@dataclass
class Questions:
    """Vectors that look for their best matches with scores from ``low`` to ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def best_in_tree(tree: CoverTree, ids: np.ndarray, labels: np.ndarray, asked: Questions, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``asked``, ids and scores of each question's ``k`` best matches in a tree, ties to the smaller id."""
    n = len(asked.ids)
    scores, found = np.full((n, k), -np.inf), np.full((n, k), np.iinfo(np.int64).max)
    reach = np.sqrt(np.einsum("ij,ij->i", asked.vectors, asked.vectors))
    heap, turn = [(0.0, 0, tree.root, np.full(n, np.inf), np.full(n, -np.inf))], 0
    while heap:
        _, _, node, most, least = heapq.heappop(heap)
        some = np.flatnonzero((most >= np.maximum(asked.low, scores[:, -1])) & (least <= asked.high))
        if not len(some):
            continue
        if node.children:
            centres = np.array([child.centre for child in node.children])
            middle = asked.vectors[some] @ tree.points[centres, :-1].T
            for j, child in enumerate(node.children):
                slack = reach[some] * (child.radius + tree.slack)
                most, least = np.full(n, -np.inf), np.full(n, np.inf)
                most[some], least[some] = middle[:, j] + slack, middle[:, j] - slack
                turn += 1
                heapq.heappush(heap, (-float(most[some].max()), turn, child, most, least))
            continue
        members = tree.order[node.begin : node.end]
        score = asked.vectors[some] @ tree.points[members, :-1].T
        own = asked.labels[some, None] == labels[members]
        wrong = (own != same_label) | (asked.ids[some, None] == ids[members]) | (score < asked.low[some, None]) | (score > asked.high[some, None])
        score[wrong] = -np.inf
        row, place = np.nonzero(score >= np.maximum(scores[some, -1], -np.finfo(float).max)[:, None])
        rows = np.concatenate([np.repeat(np.arange(len(some)), k), row])
        every = np.concatenate([scores[some].ravel(), score[row, place]])
        names = np.concatenate([found[some].ravel(), ids[members[place]]])
        order = np.lexsort([names, -every, rows])
        first = np.searchsorted(rows[order], np.arange(len(some)))
        top = order[first[:, None] + np.arange(k)]
        scores[some], found[some] = every[top], names[top]
    row, place = np.nonzero(scores > -np.inf)
    return row, found[row, place], scores[row, place].astype(np.int64)


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width``; shorter ones end in zeros."""
    sizes = lists.value_lengths().to_numpy().astype(int)
    full = np.zeros((len(sizes), width))
    full[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return full


_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _matches(asked: DataFrame, vectors: DataFrame, k: int, share: tuple[int, int] | None) -> DataFrame:
    """The ``k`` best matches of each question, with their ``rank``.

    Without ``share`` they are of the anchor's label. With it they are of other
    labels, and score from ``share[0]`` to ``share[1]`` percent of
    ``positive_score``.
    """

    def cell(questions: pa.Table, candidates: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)] * 3]
        if questions.num_rows and candidates.num_rows:
            questions, candidates = questions.combine_chunks(), candidates.combine_chunks()
            sides = [questions["q"].chunk(0), candidates["v"].chunk(0)]
            width = max(int(side.value_lengths().to_numpy().max()) for side in sides)
            ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
            tree, own = CoverTree(_matrix(sides[1], width)), questions["positive_score"].fill_null(0).to_numpy()
            low, high = (np.full(len(own), -np.inf), np.full(len(own), np.inf)) if share is None else (-(-share[0] * own // 100), share[1] * own // 100)
            anchors, own_labels = questions["anchor_id"].to_numpy(), questions["own_label"].to_numpy()
            for a in range(0, len(own), _AT_ONCE):
                some = slice(a, a + _AT_ONCE)
                part = Questions(anchors[some], own_labels[some], _matrix(sides[0][some], width), low[some], high[some])
                row, found, score = best_in_tree(tree, ids, labels, part, k, share is None)
                out.append([row + a, found, score])
        row, found, score = map(np.concatenate, zip(*out))
        keys = questions.select(["anchor_id", "positive_id", "positive_score"]).take(pa.array(row))
        return keys.append_column("vec_id", pa.array(found)).append_column("score", pa.array(score))

    across, down = 1 + asked.count() // BLOCK_QUESTIONS, 1 + vectors.count() // BLOCK_VECTORS
    place = lambda n, *keys: F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    questions = asked.withColumnRenamed("label", "own_label").withColumn("across", place(across, "anchor_id", "positive_id")).withColumn("down", every(down))
    candidates = vectors.withColumn("down", place(down, "vec_id")).withColumn("across", every(across))
    found = questions.groupBy("across", "down").cogroup(candidates.groupBy("across", "down")).applyInArrow(cell, _FOUND)
    rank = F.row_number().over(W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90)) -> DataFrame:
    """Each anchor's best matches of its own label, each with the best wrong ones in its window.

    Both tables have ``vec_id``, ``label`` and ``v``, a vector of whole numbers;
    other columns are ignored. A positive is one of the ``positives`` best rows
    of the anchor's label. Its ``negatives`` are the best rows of other labels
    that score from ``share[0]`` to ``share[1]`` percent of it. Result:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Ties go to the smaller id. An anchor never matches rows of its own id.
    Repeated anchors and positives count once, while repeated rows of ``vectors``
    each take a rank. Rows that lack an id, label or vector take no part. Shorter vectors
    count as ending in zeros. Fewer matches give fewer rows, an empty table
    none. Scores are exact up to 2**53.
    """
    good = "vec_id is not null and label is not null and v is not null"
    vectors = vectors.where(good).select("vec_id", "label", "v")
    asked = anchors.where(good).dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("anchor_id"), F.lit(None).cast("long").alias("positive_id"), F.lit(None).cast("long").alias("positive_score"), "label", F.col("v").alias("q"))
    best = _matches(asked, vectors, positives, None).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    best = stable(best.distinct().join(asked.select("anchor_id", "label", "q"), "anchor_id"), "positives")
    return _matches(best, vectors, negatives, share).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mislabelled_negatives(spark, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with the labels of every seventh one moved on by one."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))).select(
        "vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("v"))
    return hard_negatives(vectors.where("vec_id % 100 = 0"), vectors)
