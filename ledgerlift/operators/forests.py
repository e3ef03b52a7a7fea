"""Random forests whose small nodes are grown where their rows are.

Deep trees have very many small nodes. Adding up statistics over the whole
table for each of them takes far longer than sorting their few rows. So only
nodes with more than ``NODE_ROWS`` rows are split by statistics that all tasks
add up. The rows of every smaller node then go to one task, which grows the
rest of that tree.

Deep trees over many rows have more nodes than one machine should hold. So a
fitted forest stays a table, and scoring brings rows and trees together by a
shuffle: each task sends some of the rows down some of the trees.

Every row counts in each tree as often as a bootstrap sample would draw it,
which depends on its key, the tree and the seed alone.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.session import discard, stable

#: Rows of a node, drawn at least once, that one task can take.
NODE_ROWS = 500_000
#: How often a bootstrap sample draws a row: the chances of 0, of at most 1, and so on.
_DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
#: Nodes and rows that a task holds while it scores.
SCORED_NODES, SCORED_ROWS = 1_000_000, 1_000_000
#: A grown part of a tree: each node's feature (-1: none), last left bin, left child (the right one follows) and mean label.
_PART = "tree int, part int, importance array<double>, feature array<int>, cut array<int>, left array<int>, mean array<double>"
_FIELDS = ["weight", "total", "squares", "gain", "left", "right", "feature", "cut"]


def thresholds(rows: DataFrame, max_bins: int, seed: int) -> list[np.ndarray]:
    """Up to ``max_bins - 1`` cut points for each feature, from about ``max_bins ** 2`` rows and at least 10,000."""
    n, wanted = rows.count(), max(max_bins**2, 10_000)
    if n == 0:
        raise ValueError("no training rows")
    some = rows if n <= wanted else rows.where(F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(n)) < wanted)

    def cuts(feature: pd.DataFrame) -> pd.DataFrame:
        found = feature.sort_values("value")
        value, upto = found["value"].to_numpy(), found["n"].to_numpy().cumsum()
        last = np.arange(len(value) - 1)
        if len(last) >= max_bins:
            last = np.unique(np.searchsorted(upto, upto[-1] * np.arange(1, max_bins) / max_bins))
            last = last[last < len(value) - 1]
        return pd.DataFrame({"feature": [feature["feature"].iloc[0]], "cuts": [value[last] / 2 + value[last + 1] / 2]})

    counted = some.select(F.posexplode("x").alias("feature", "value")).groupBy("feature", "value").agg(F.count("*").alias("n"))
    found = counted.groupBy("feature").applyInPandas(cuts, "feature int, cuts array<double>").collect()  # max_bins numbers a feature
    return [np.array(r["cuts"], dtype=float) for r in sorted(found, key=lambda r: r["feature"])]


def drawn(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often the bootstrap sample of ``tree`` holds each row."""
    z = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (tree + 1) + 0xD1342543DE82EF95 * seed) % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_DRAWN, ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) / 2.0**53, side="right")


def best_splits(weight, total, choice, cells):
    """Gain in variance, feature and last left bin of each node's best split; gain 0 without one.

    ``cells(features)`` gives node, bin, weight and label total of all rows, for one feature per node.
    """
    gain, feature, cut = np.zeros(len(weight)), np.full(len(weight), -1), np.full(len(weight), -1)
    before_w, before_t = np.cumsum(weight) - weight, np.cumsum(total) - total
    for features in choice.T:
        node, bins, w, t = cells(features)
        order = np.argsort(bins, kind="stable")
        order = order[np.argsort(node[order], kind="stable")]
        node, bins = node[order], bins[order]
        end = np.flatnonzero((node[1:] == node[:-1]) & (bins[1:] != bins[:-1]))
        if not len(end):
            continue
        at = node[end]
        left_w, left_t = np.cumsum(w[order])[end] - before_w[at], np.cumsum(t[order])[end] - before_t[at]
        better = left_t**2 / left_w + (total[at] - left_t) ** 2 / (weight[at] - left_w) - total[at] ** 2 / weight[at]
        starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        highest = np.repeat(np.maximum.reduceat(better, starts), np.diff(np.r_[starts, len(at)]))
        nodes, first = np.unique(at[better == highest], return_index=True)
        first = np.flatnonzero(better == highest)[first]
        found = better[first] / weight[nodes]
        won = found > gain[nodes]
        nodes, first = nodes[won], first[won]
        gain[nodes], feature[nodes], cut[nodes] = found[won], features[nodes], bins[end[first]]
    return gain, feature, cut


def _choice(rng, nodes: int, features: int, per_node: int) -> np.ndarray:
    """The features that each node may split by."""
    if per_node >= features:
        return np.tile(np.arange(features), (nodes, 1))
    return np.argpartition(rng.random((nodes, features)), per_node - 1, axis=1)[:, :per_node]


def grow(bins, label, weight, depth: int, per_node: int, rng) -> dict[str, np.ndarray]:
    """A tree of at most ``depth`` further levels over the given rows, level by level."""
    levels, first, node, count = [], 0, np.zeros(len(label), dtype=np.int64), 1
    while count:
        sums = [np.bincount(node, weight * label**k, count) for k in range(3)]
        w, t, s = sums
        level = {"weight": w, "total": t, "squares": s, "gain": np.full(count, -1.0)} | {k: np.full(count, -1) for k in _FIELDS[4:]}
        levels.append(level)
        mixed = np.flatnonzero(s / w - (t / w) ** 2 > 1e-12 * s / w) if len(levels) <= depth else np.array([], dtype=int)
        place = np.full(count, -1)
        place[mixed] = np.arange(len(mixed))
        keep = place[node] >= 0
        bins, label, weight, node = bins[keep], label[keep], weight[keep], place[node[keep]]
        small, row, totals = node.astype(np.uint16 if len(mixed) < 65536 else np.int64), np.arange(len(node)), weight * label
        gain, feature, cut = best_splits(w[mixed], t[mixed], _choice(rng, len(mixed), bins.shape[1], per_node),
                                         lambda features: (small, bins[row, features[node]], weight, totals))
        split = np.flatnonzero(gain > 1e-12 * s[mixed] / w[mixed])
        place = np.full(len(mixed), -1)
        place[split] = 2 * np.arange(len(split))
        ids, first = mixed[split], first + count
        level["gain"][ids], level["feature"][ids], level["cut"][ids] = gain[split], feature[split], cut[split]
        level["left"][ids], level["right"][ids] = first + place[split], first + place[split] + 1
        keep = place[node] >= 0
        bins, label, weight, node = bins[keep], label[keep], weight[keep], node[keep]
        node, count = place[node] + (bins[np.arange(len(node)), feature[node]] > cut[node]), 2 * len(split)
    return {k: np.concatenate([level[k] for level in levels]) for k in _FIELDS}


def _binned(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """The bin of each value: the number of its feature's cut points below it."""
    kind = np.uint8 if max(map(len, cuts), default=0) < 256 else np.int32
    return np.column_stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)]).astype(kind)


def _importance(feature: np.ndarray, gain: np.ndarray, weight: np.ndarray, features: int) -> np.ndarray:
    """What the splits by each feature take from the variance of all rows."""
    inner = feature >= 0
    return np.bincount(feature[inner], gain[inner] * weight[inner], features)


def _reached(top: list[dict], bins: np.ndarray) -> np.ndarray:
    """The node of an unfinished tree that each row has come to. Children stand after their parents."""
    node = np.zeros(len(bins), dtype=np.int64)
    for i, n in enumerate(top):
        if n["feature"] >= 0:
            here = np.flatnonzero(node == i)
            node[here] = np.where(bins[here, n["feature"]] > n["cut"], n["right"], n["left"])
    return node


def _split_large(rows: DataFrame, samples, trees: int, features: int, max_bins: int, depth: int, per_node: int, seed: int,
                 node_rows: int) -> list[list[dict]]:
    """The tops of all trees: nodes are split until each has at most ``node_rows`` rows or can't be split."""
    new = lambda level, n: {"level": level, "rows": n, "feature": -1, "cut": -1, "left": -1, "right": -1, "open": True}
    n = rows.count()
    tops = [[new(0, n)] for _ in range(trees)]
    while large := {(t, i) for t, top in enumerate(tops) for i, n in enumerate(top)
                    if n["open"] and n["feature"] < 0 and n["rows"] > node_rows and n["level"] < depth}:

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = {}
            for tree, bins, label, weight in samples(batches):
                node = _reached(tops[tree], bins)
                for i in np.unique(node):
                    if (tree, i) in large:
                        here = node == i
                        w, y, own = weight[here], label[here], bins[here]
                        got = sums.setdefault((tree, int(i)), np.zeros((features, 4, max_bins)))
                        for f in range(features):
                            for k, v in enumerate((w, w * y, w * y * y, None)):
                                got[f, k] += np.bincount(own[:, f], v, max_bins)
            for (tree, i), got in sums.items():
                yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "part": pa.array([i], pa.int32()), "sums": [got.tobytes()]})

        def split(node: pd.DataFrame) -> pd.DataFrame:
            tree, i = int(node["tree"].iloc[0]), int(node["part"].iloc[0])
            sums = np.zeros((features, 4, max_bins))
            for got in node["sums"]:
                sums += np.frombuffer(got).reshape(sums.shape)
            w, t, s, _ = sums[0].sum(axis=1)

            def cells(chosen):
                bins = np.flatnonzero(sums[chosen[0], 0])
                return np.zeros(len(bins), dtype=int), bins, sums[chosen[0], 0, bins], sums[chosen[0], 1, bins]

            choice = _choice(np.random.default_rng([seed, tree, i, 1]), 1, features, per_node)
            gain, feature, cut = (v[0] for v in best_splits(np.array([w]), np.array([t]), choice, cells))
            if gain <= 1e-12 * s / w:
                gain, feature, cut = -1.0, -1, -1
            n = sums[max(feature, 0), 3]
            return pd.DataFrame([(tree, i, w, t, s, gain, feature, cut, int(n[: cut + 1].sum()), int(n[cut + 1 :].sum()))])

        summed = rows.mapInArrow(add_up, "tree int, part int, sums binary").groupBy("tree", "part")
        for r in summed.applyInPandas(split, "tree int, part int, weight double, total double, squares double, gain double, feature int, cut int, n_left long, n_right long").collect():
            top, node = tops[r["tree"]], tops[r["tree"]][r["part"]]
            node.update({k: r[k] for k in ("weight", "total", "squares", "gain", "feature", "cut")}, open=False)
            if r["feature"] >= 0:
                node.update(left=len(top), right=len(top) + 1)
                top += [new(node["level"] + 1, r["n_left"]), new(node["level"] + 1, r["n_right"])]
    return tops


def fit_forest_model(train: DataFrame, estimator, key: str = "account_id", node_rows: int = NODE_ROWS):
    """Fit ``estimator``, a ``pyspark.ml`` random forest for numbers or for labels 0 and 1, with its own settings.

    ``key`` tells the rows of ``train`` apart. All features count as numbers.
    """
    get = estimator.getOrDefault
    trees, depth, max_bins, seed = (get(p) for p in ("numTrees", "maxDepth", "maxBins", "seed"))
    classes = get("impurity") == "gini"
    rows = stable(train.select(F.xxhash64(key).alias("key"), F.col(get("labelCol")).cast("double").alias("label"),
                               vector_to_array(get("featuresCol")).alias("x")), "forest-rows")
    cuts = thresholds(rows, max_bins, seed)
    features = len(cuts)
    per_node = math.ceil(math.sqrt(features)) if get("featureSubsetStrategy") == "sqrt" else features

    def samples(batches):
        for b in batches:
            keys, label = (b.column(c).to_numpy(zero_copy_only=False) for c in ("key", "label"))
            x = b.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(keys), features)
            bins = _binned(x, cuts)
            for tree in range(trees if len(keys) else 0):
                weight = drawn(keys, tree, seed)
                own = np.flatnonzero(weight)
                yield tree, bins[own], label[own], weight[own].astype(float)

    tops = _split_large(rows, samples, trees, features, max_bins, depth, per_node, seed, node_rows)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, bins, label, weight in samples(batches):
            node = _reached(tops[tree], bins)
            parts = [i for i in np.unique(node) if tops[tree][i]["open"]]
            own = [node == i for i in parts]
            yield pa.RecordBatch.from_pydict({
                "tree": pa.array([tree] * len(parts), pa.int32()), "part": pa.array(parts, pa.int32()),
                **{name: pa.array([v[o].tobytes() for o in own], pa.binary()) for name, v in (("bins", bins), ("label", label), ("weight", weight))}})

    kind = _binned(np.empty((0, features)), cuts).dtype

    def finish(node: pd.DataFrame) -> pd.DataFrame:
        tree, part = int(node["tree"].iloc[0]), int(node["part"].iloc[0])
        bins, label, weight = (np.frombuffer(b"".join(node[c]), t) for c, t in (("bins", kind), ("label", float), ("weight", float)))
        # Equal rows in any order give equal trees.
        grown = grow(bins.reshape(-1, features), label, weight, depth - tops[tree][part]["level"], per_node, np.random.default_rng([seed, tree, part]))
        return pd.DataFrame({"tree": [tree], "part": [part], "importance": [_importance(grown["feature"], grown["gain"], grown["weight"], features)],
                             **{c: [grown[c].astype(np.int32)] for c in ("feature", "cut", "left")}, "mean": [grown["total"] / grown["weight"]]})

    dealt = rows.mapInArrow(deal, "tree int, part int, bins binary, label binary, weight binary")
    n_parts = sum(n["open"] for top in tops for n in top)
    parts = stable(dealt.repartition(max(n_parts, 1), "tree", "part").groupBy("tree", "part").applyInPandas(finish, _PART), "forest")
    importance, nodes, grown = np.zeros((trees, features)), 0, {t for t, top in enumerate(tops) if not top[0]["open"]}
    for r in parts.select("tree", "importance", F.size("feature").alias("n")).toLocalIterator():
        importance[r["tree"]] += r["importance"]
        nodes += r["n"]
        grown.add(r["tree"])  # of very few rows, a tree's sample may hold none
    for tree, top in enumerate(tops):
        done = [n for n in top if not n["open"]]
        nodes += len(done)
        if done:
            importance[tree] += _importance(*(np.array([n[k] for n in done]) for k in ("feature", "gain", "weight")), features)
    discard(rows)
    each = importance.sum(axis=1, keepdims=True)
    importance = np.divide(importance, each, out=np.zeros_like(importance), where=each > 0).sum(axis=0)
    keep = ("feature", "cut", "left", "right", "open")
    return ForestModel(parts, {
        "features_col": get("featuresCol"), "prediction_col": get("predictionCol"), "probability_col": get("probabilityCol") if classes else None,
        "trees": sorted(grown), "nodes": int(nodes), "cuts": [c.tolist() for c in cuts], "importances": (importance / (importance.sum() or 1.0)).tolist(),
        "tops": [[{k: n[k] for k in keep} | {"mean": None if n["open"] else n["total"] / n["weight"]} for n in top] for top in tops]})


def _means(parts: dict[int, tuple], top: list[dict], bins: np.ndarray) -> np.ndarray:
    """The mean label of the leaf that each row comes to in one tree."""
    node, found = _reached(top, bins), np.empty(len(bins))
    for i in np.unique(node):
        here = np.flatnonzero(node == i)
        if not top[i]["open"]:
            found[here] = top[i]["mean"]
            continue
        feature, cut, left, mean = parts[i]
        own, at, going = bins[here], np.zeros(len(here), dtype=np.int64), np.arange(len(here))
        while len(going := going[feature[at[going]] >= 0]):
            now = at[going]
            at[going] = left[now] + (own[going, feature[now]] > cut[now])
        found[here] = mean[at]
    return found


class ForestModel(Model, MLWritable, MLReadable):
    """A fitted forest: a table of trees, and ``about`` with its columns, cut points and the tops of large trees.

    ``transform`` adds the prediction and, for labels 0 and 1, the probabilities, as Spark's own forests do.
    """

    def __init__(self, parts: DataFrame, about: dict):
        super().__init__()
        self.parts, self.about = parts, about

    @property
    def totalNumNodes(self) -> int:
        return self.about["nodes"]

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the decrease in impurity, averaged over the trees."""
        return DenseVector(self.about["importances"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        about = self.about
        rows = stable(dataset.withColumn("_row", F.monotonically_increasing_id()), "rows-to-score")
        mean = F.col("_total") / len(about["trees"])
        scored = rows.join(self._totals(rows.select("_row", vector_to_array(about["features_col"]).alias("x")), rows.count()), "_row")
        if about["probability_col"] is None:
            return scored.withColumn(about["prediction_col"], mean).drop("_row", "_total")
        return scored.withColumns({about["probability_col"]: array_to_vector(F.array(1 - mean, mean)),
                                   about["prediction_col"]: (mean > 0.5).cast("double")}).drop("_row", "_total")

    def _totals(self, rows: DataFrame, n: int) -> DataFrame:
        """The sum of all trees' answers for each ``_row``. Answers are added in the same order in any run."""
        cuts, tops, trees = [np.array(c, dtype=float) for c in self.about["cuts"]], self.about["tops"], self.about["trees"]
        groups = min(len(trees), max(8, -(-self.about["nodes"] // SCORED_NODES)))
        slices = max(1, -(-n // SCORED_ROWS))
        features, kind = len(cuts), _binned(np.empty((0, len(cuts))), cuts).dtype

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if b.num_rows:
                    row = b.column("_row").to_numpy()
                    x = b.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(row), features)
                    yield pa.RecordBatch.from_pydict({"block": pa.array(row[:1]), "row": [row.tobytes()], "bins": [_binned(x, cuts).tobytes()]})

        def descend(some: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
            own = {}
            for tree, part, *nodes in some[["tree", "part", "feature", "cut", "left", "mean"]].itertuples(index=False):
                own.setdefault(tree, {})[part] = nodes
            group, found = int(blocks["group"].iloc[0]) if len(blocks) else 0, []
            for bins in blocks["bins"]:
                bins = np.frombuffer(bins, kind).reshape(-1, features)
                found.append(sum(_means(own.get(tree, {}), tops[tree], bins) for tree in trees[group::groups]).tobytes())
            return pd.DataFrame({"block": blocks["block"], "group": blocks["group"], "row": blocks["row"].where(blocks["group"] == 0, None), "sums": found})

        def add(block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values("group")
            return pd.DataFrame({"_row": np.frombuffer(block["row"].iloc[0], np.int64), "_total": sum(np.frombuffer(s) for s in block["sums"])})

        every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        blocks = rows.mapInArrow(pack, "block long, row binary, bins binary")
        blocks = blocks.withColumn("slice", F.pmod(F.xxhash64("block"), F.lit(slices)).cast("int")).withColumn("group", every(groups))
        parts = self.parts.drop("importance").withColumn("group", (F.array_position(F.lit(trees), F.col("tree")) - 1).cast("int") % groups).withColumn("slice", every(slices))
        sums = parts.groupBy("group", "slice").cogroup(blocks.groupBy("group", "slice")).applyInPandas(descend, "block long, group int, row binary, sums binary")
        return sums.groupBy("block").applyInPandas(add, "_row long, _total double")

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={"about": self.model.about})
        self.model.parts.write.parquet(os.path.join(path, "trees"))


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        about = DefaultParamsReader.loadMetadata(path, self.sparkSession)["about"]
        return ForestModel(self.sparkSession.read.schema(_PART).parquet(os.path.join(path, "trees")), about)
