"""Connected components of a large graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.session import discard, stable


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``node`` and ``component``.

    ``links`` holds pairs of ids in the columns ``a`` and ``b``. Only ids with a
    link to a smaller id of their component come back; all others are their own
    component. Links without an id on one side, and of an id to itself, count
    for nothing.

    Large-star and small-star steps alternate: each hangs a node's neighbours
    on its smallest one, until every component is a star. The links are stored
    after each round, so lost executors never cost more than one.
    """
    edges = stable(links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    mark = None
    while True:
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionAll(edges.select("lo", "hi"))
        nearest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("other > node").join(nearest, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo"))
        large = stable(large.distinct(), "large-star")
        below = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(below, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        new = stable(small.unionAll(below.select("hi", "least")).distinct(), "small-star")
        discard(edges, large)
        edges, before = new, mark
        mark = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo") % (1 << 40))).first())
        if mark == before or not mark[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
