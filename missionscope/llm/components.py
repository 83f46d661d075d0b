"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missionscope.session import shared_dir


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of the nodes 0 to ``size - 1``."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        for end in (left, right):
            np.minimum.at(new, label[end], least)
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_components(links: DataFrame, most_rounds: int = 50) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` but the components' smallest.

    Alternating large-star and small-star steps: each node passes its smallest
    neighbour on to its other neighbours until every component is a star around
    its smallest node. A step groups and joins on nodes, so no component is ever
    gathered in one place; each round is written to the checkpoint folder, from
    which a lost executor's part is read again. Links to oneself are ignored.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = links.checkpoint(), None
    for _ in range(most_rounds):
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = small.where("a <> b").distinct().checkpoint()
    raise RuntimeError(f"components did not settle within {most_rounds} rounds")
