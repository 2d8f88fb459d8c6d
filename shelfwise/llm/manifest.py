"""A Merkle manifest of a corpus: one digest for all documents, and for each the proof that it belongs under it."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.common import corpus_table, written

HEX = 64
#: Nodes that one task holds at a time, at most.
BLOCK = 1024
#: Fields of a document that its leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Stands for a node in the steps of its own proof.
PLACE = "*"


def digest(*fields: Column) -> Column:
    """SHA-256 over the fields: ``-`` for null, else the length in bytes, ``:`` and the value, so no two rows read alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def with_starts(counts: DataFrame, levels: int = 3) -> DataFrame:
    """Popcount directory: adds ``start``, the sum of ``n`` over the smaller ``word`` values of the tree.

    ``counts`` has one row per (tree, word).  Words are summed inside runs of
    2**15 neighbouring values, those runs inside larger ones and so on, so no
    task sums a whole tree.
    """
    zone = F.shiftright("word", 15) if levels else F.lit(0)
    inside = Window.partitionBy("tree", zone).orderBy("word")
    summed = counts.withColumn("start", F.sum("n").over(inside) - F.col("n"))
    if not levels:
        return summed
    zones = with_starts(counts.groupBy("tree", zone.alias("word")).agg(F.sum("n").alias("n")), levels - 1).select(
        F.col("tree").alias("zone_tree"), F.col("word").alias("zone"), F.col("start").alias("zone_start"))
    joined = summed.join(zones, (F.col("tree") == F.col("zone_tree")) & (F.shiftright("word", 15) == F.col("zone")))
    return joined.withColumn("start", F.col("start") + F.col("zone_start")).select(*counts.columns, "start")


def place_leaves(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree by id: adds ``slot`` (from 0) and ``n`` (leaves in the tree).

    ``leaves`` has tree, id, leaf and any other columns.  The ids of a tree form a bitmap, kept as its
    non-empty 64-bit words and merged by OR.  A leaf's slot is the start of its
    word, from the directory, plus the set bits below its own, so leaves are
    never sorted.  Only words in which an id occurs more than once are: there,
    equal ids follow each other by leaf.
    """
    below = "~shiftleft(-1L, cast(id & 63 as int))"
    keyed = leaves.withColumn("word", F.shiftright("id", 6))
    words = written(keyed.groupBy("tree", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("mask"), F.count(F.lit(1)).alias("n")), "bitmap-words")
    sizes = words.groupBy("tree").agg(F.sum("n").alias("n_tree"))
    index = with_starts(words).join(sizes, "tree")
    found = keyed.join(index, ["tree", "word"])
    simple = F.bit_count("mask") == F.col("n")
    ranked = found.where(simple).withColumn("slot", F.col("start") + F.bit_count(F.expr(f"mask & {below}")))
    ties = Window.partitionBy("tree", "word").orderBy("id", "leaf")
    tied = found.where(~simple).withColumn("slot", F.col("start") + F.row_number().over(ties) - 1)
    return ranked.union(tied).select(*leaves.columns, "slot", F.col("n_tree").alias("n"))


def block_levels(nodes: list[str], n: int, fanout: int) -> list[str]:
    """Digests of a block, level by level from its nodes up; ``n`` nodes in the whole tree say how far."""
    levels, held, step = ["".join(nodes)], 1, HEX * fanout
    while n > 1 and held * fanout <= BLOCK:
        n, held, low = -(-n // fanout), held * fanout, levels[-1]
        levels.append("".join(sha256(low[i:i + step].encode()).hexdigest() for i in range(0, len(low), step)))
    return levels


def proof_steps(levels: list[str], at: int, fanout: int) -> list[str]:
    """For the node at place ``at``, what is hashed on each level up, with PLACE for the node itself."""
    steps = []
    for level in levels[:-1]:
        first = at - at % fanout
        steps.append(level[HEX * first:HEX * at] + PLACE + level[HEX * (at + 1):HEX * (first + fanout)])
        at //= fanout
    return steps


def block_slots(fanout: int) -> int:
    """Leaves under a node as many levels up as fit in one block."""
    slots = fanout
    while slots * fanout <= BLOCK:
        slots *= fanout
    return slots


def reduce_trees(nodes: DataFrame, most: int, fanout: int) -> list[DataFrame]:
    """``nodes`` (tree, slot, node, n) and every table above it, up to one node a tree.

    Slots are keyed into blocks, and each block is reduced by itself.  ``most``
    is the size of the largest tree.
    """
    block = block_slots(fanout)

    def top_of_block(key: tuple, table: pa.Table) -> pa.Table:
        table, n = table.sort_by("slot"), table["n"][0].as_py()
        return pa.table({"tree": [key[0].as_py()], "slot": [key[1].as_py()], "n": [-(-n // block)],
                         "node": [block_levels(table["node"].to_pylist(), n, fanout)[-1]]})

    tables = [nodes]
    while most > 1:
        above = tables[-1].select("tree", "slot", "n", "node").groupBy("tree", F.floor(F.col("slot") / block).alias(
            "block")).applyInArrow(top_of_block, "tree string, slot long, n long, node string")
        tables.append(written(above, "tree-nodes"))
        most = -(-most // block)
    return tables


def prove_nodes(tables: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The rows of ``tables[0]`` with ``steps`` from each node to the root, and the other columns of its tree in ``tops``.

    ``tops`` has one row per tree: tree, slot (0), steps (those above the tree) and any others.
    """
    block = block_slots(fanout)
    added = [f for f in tops.schema if f.name not in ("tree", "slot")]
    for nodes in reversed(tables[:-1]):
        schema = StructType([*nodes.schema, *added])
        groups = nodes.groupBy("tree", F.floor(F.col("slot") / block).alias("block"))
        tops = groups.cogroup(tops.groupBy("tree", "slot")).applyInArrow(_descend(schema.names, fanout), schema)
    return tops


def _descend(names: list[str], fanout: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def descend(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("slot")
        levels = block_levels(table["node"].to_pylist(), table["n"][0].as_py(), fanout)
        rest = above["steps"][0].as_py()
        columns = {name: table[name] for name in table.column_names}
        columns |= {name: pa.repeat(above[name][0], len(table)) for name in names if name not in columns and name != "steps"}
        columns["steps"] = pa.array([proof_steps(levels, at, fanout) + rest for at in range(len(table))], pa.list_(pa.string()))
        return pa.table({name: columns[name] for name in names})

    return descend


def merkle_manifest(leaves: DataFrame, fanout: int = 2) -> DataFrame:
    """Join all leaves under one root; adds ``steps``, ``subroot`` and ``root`` to each row.

    ``leaves`` has tree (string), id (long) and leaf, and may have other small
    columns.  Every ``fanout`` consecutive leaves of a tree, by id, are hashed
    into one node, and so on to the tree's ``subroot``; the subroots, by tree
    name, are hashed likewise to ``root``.  The last run of a level may be
    shorter, down to one node.  A tree of one leaf has that leaf as subroot.

    ``steps`` proves the row: ``fold_proof`` turns it and the leaf into the
    root.  Null trees come first, null ids before all others; rows equal in tree
    and id follow each other by leaf.  An empty table gives no rows.
    """
    columns = [c for c in leaves.columns if c not in ("steps", "subroot", "root")]
    named = leaves.select(
        *[F.col(f"`{c}`").alias(f"own_{c}") for c in columns if c != "leaf"], "leaf",
        F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")).alias("tree"),
        F.coalesce("id", F.lit(-(1 << 63))).alias("id"))
    placed = written(place_leaves(written(named, "leaves")).withColumnRenamed("leaf", "node"), "placed-leaves")
    largest = placed.agg(F.max("n")).first()[0] or 0
    tables = reduce_trees(placed, largest, fanout)
    subroots = tables[-1].select("tree", "node")
    order = Window.orderBy("tree")
    trunk = written(subroots.select(
        F.lit("").alias("tree"), (F.row_number().over(order) - 1).cast("long").alias("slot"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n"), "node", F.col("tree").alias("name")), "subroots")
    trunk_tables = reduce_trees(trunk, trunk.count(), fanout)
    none = F.array().cast("array<string>")
    top = trunk_tables[-1].select("tree", "slot", none.alias("steps"), F.col("node").alias("root"))
    if len(trunk_tables) == 1:
        trees = trunk.select(F.col("name").alias("tree"), "slot", none.alias("steps"), F.col("node").alias("subroot"),
                             F.col("node").alias("root"))
    else:
        trees = prove_nodes(trunk_tables, top, fanout).select(
            F.col("name").alias("tree"), F.lit(0).cast("long").alias("slot"), "steps", F.col("node").alias("subroot"), "root")
    if len(tables) == 1:
        proved = placed.join(trees.drop("slot"), "tree")
    else:
        proved = prove_nodes(tables, trees, fanout)
    return proved.select(*[F.col("node" if c == "leaf" else f"`own_{c}`").alias(c) for c in columns], "steps", "subroot", "root")


def fold_proof(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to; equal to the manifest's root only for the original leaf."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(PLACE), node), 256))


def proof_digest(steps: Column) -> Column:
    """One SHA-256 over all siblings in a proof, from the leaf to the root."""
    return F.sha2(F.replace(F.array_join(steps, ""), F.lit(PLACE), F.lit("")), 256)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf, proof and root of each document in one tree per language, and a trial of the proofs.

    In every seventh document or so (by checksum of its id) the trial raises
    ``n_chars`` by one: the root worked out from such a row must differ.
    """
    docs = corpus_table(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    others = {c: F.col(c) for c in FIELDS} | {"n_chars": F.col("n_chars") + 1}
    leaf = digest(*[F.col(c) for c in FIELDS])
    leaves = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("id"), leaf.alias("leaf"),
                         F.when(changed, digest(*others.values())).alias("changed"))
    proved = merkle_manifest(leaves).withColumn("folded_root", fold_proof(F.coalesce("changed", "leaf"), F.col("steps")))
    return proved.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
