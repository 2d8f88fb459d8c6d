"""Bounded all-pairs work inside groups, and connected components of the links found."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import written


def deal_tiles(members: DataFrame, group: str, member: str, chunk_rows: int) -> DataFrame:
    """Split the pairs of each group into tiles of at most two chunks.

    ``members`` has one row per group and member.  A group is dealt by hash into
    chunks of about ``chunk_rows`` rows, and every two chunks, and each chunk
    with itself, make a tile, so no task holds more than two chunks whatever
    the size of the group.  Adds ``tile`` (the key) and ``side``: rows of side
    0 meet those of side 1, and in tiles of one chunk all have side 2 and meet
    each other.  Groups of one row are left out.
    """
    sizes = members.groupBy(F.col(group).alias("tile_group")).agg(F.count(F.lit(1)).alias("tile_n")).where("tile_n > 1")
    chunks = F.ceil(F.col("tile_n") / F.lit(float(chunk_rows))).cast("int")
    dealt = members.join(sizes, F.col(group) == F.col("tile_group")).withColumn("tile_chunks", chunks).withColumn(
        "tile_own", F.pmod(F.xxhash64(F.col(member), F.lit(5)), F.col("tile_chunks")).cast("int"))
    spread = dealt.withColumn("tile_other", F.explode(F.sequence(F.lit(0), F.col("tile_chunks") - 1)))
    return spread.select(
        *members.columns,
        F.concat_ws(":", group, F.least("tile_own", "tile_other"), F.greatest("tile_own", "tile_other")).alias("tile"),
        F.when(F.col("tile_own") == F.col("tile_other"), 2).when(
            F.col("tile_own") < F.col("tile_other"), 0).otherwise(1).alias("side"),
    ).repartition("tile").sortWithinPartitions("tile")


def roots_of(first: np.ndarray, second: np.ndarray, n: int) -> np.ndarray:
    """Smallest reachable index for each of ``n`` nodes, given the ends of the links."""
    root = np.arange(n)
    while len(first):
        low = np.minimum(root[first], root[second])
        before = root.copy()
        np.minimum.at(root, root[first], low)
        np.minimum.at(root, root[second], low)
        root = root[root]
        if np.array_equal(before, root):
            far = root[first] != root[second]
            if not far.any():
                break
            first, second = first[far], second[far]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id reachable.

    Each round hangs the larger neighbours of every id on its smallest
    neighbour, then the smaller ones likewise, until nothing changes.  Chains
    halve each round.  Every round is written, so a lost executor never
    repeats earlier rounds.
    """
    edges = written(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state or after[0] == 0:
            break
        state = after
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smallest = hung.groupBy("a").agg(F.min("b").alias("least"))
        joined = hung.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(joined.union(smallest.select("a", "least")).where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
