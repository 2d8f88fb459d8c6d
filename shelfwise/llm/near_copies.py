"""Near-copies of documents: an LSH forest proposes clusters, full shingle sets confirm the links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import corpus_table, group_tables, written
from shelfwise.llm.hashing import mixed, shingle_hashes, text_chunks, word_hashes, word_spans
from shelfwise.llm.links import connected_components, deal_tiles, roots_of

SHINGLE_WORDS = 5
#: Sorted orders of the forest, and the values that two documents must share to be neighbours in one.
#: At similarity 0.75 a pair is missed by all 20 orders once in 2,000 times.
ORDERS = 20
DEPTH = 4
#: Neighbours at most this far apart in an order are compared one by one; a region that is denser
#: becomes one cluster as it is.
REACH = 256
CHUNK_ROWS = 1024
COLUMNS = 4096


def distinct_shingles(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_chunks(texts):
        starts, ends, firsts = word_spans(data, offsets)
        shingles, owner = shingle_hashes(word_hashes(data, starts, ends), firsts, width)
        cuts = np.searchsorted(owner, np.arange(len(offsets)))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield np.unique(shingles[a:b])


def signatures(sets: list[np.ndarray], n_values: int) -> np.ndarray:
    """MinHash values (32 bits each) of non-empty sets, one row per set."""
    joined = np.concatenate(sets)
    cuts = np.cumsum([0, *map(len, sets[:-1])])
    seeds = mixed(np.arange(1, 2 * n_values + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(sets), n_values), dtype=np.uint32)
    for k in range(n_values):
        values = (joined * seeds[2 * k] + seeds[2 * k + 1]) >> np.uint64(32)
        out[:, k] = np.minimum.reduceat(values.astype(np.uint32), cuts)
    return out


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, two set hashes and the signature of each document."""
    for batch in batches:
        ids, row = batch.column(0), 0
        held: list[np.ndarray] = []

        def described() -> pa.RecordBatch:
            full = [s for s in held if len(s)]
            values = iter(signatures(full, ORDERS * DEPTH)) if full else iter(())
            return pa.RecordBatch.from_arrays([
                ids.slice(row, len(held)),
                pa.array([len(s) for s in held], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in held], pa.int64()),
                pa.array([int(mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in held], pa.int64()),
                pa.array([next(values).tobytes() if len(s) else None for s in held], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])

        for shingles in distinct_shingles(batch.column(1)):
            held.append(shingles)
            if len(held) == 512:
                yield described()
                row, held = row + len(held), []
        if held:
            yield described()


def _orders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document and order: the leading values as a key, then the rest, cut to a byte each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint32).reshape(
            batch.num_rows, -1)
        short = values.astype(np.uint8)
        for order in range(ORDERS):
            lead = values[:, order * DEPTH:(order + 1) * DEPTH].astype(np.uint64)
            key = np.full(batch.num_rows, order, dtype=np.uint64)
            for k in range(DEPTH):
                key = mixed(key ^ lead[:, k])
            turned = np.roll(short, -(order + 1) * DEPTH, axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), batch.column("doc_id"),
                 pa.array([row.tobytes() for row in turned], pa.binary())], names=["region", "doc_id", "rest"])


def _neighbours(least: float) -> object:
    """Links between near neighbours of a sorted order, as (a, b) with one root per cluster found.

    Rows arrive sorted by region and signature.  Only the last REACH rows are
    held between batches.  Neighbours link if their signatures agree in at
    least ``least`` of all places.  Once a region is denser than REACH, its
    rows all link to its first row: a cluster may be too wide, never too small.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        first_id, rank = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            region = batch.column("region").to_numpy()
            ids = batch.column("doc_id").to_numpy()
            rest = np.frombuffer(b"".join(batch.column("rest").to_pylist()), np.uint8).reshape(len(ids), -1)
            begins = np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1]]))
            group = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(ids))))
            first_id, rank = ids[begins][group], np.arange(len(ids)) - begins[group]
            if held is not None:
                old = held
                if old["region"][-1] == region[0]:
                    same = group == 0
                    first_id = np.where(same, old["first"][-1], first_id)
                    rank = np.where(same, rank + old["rank"][-1] + 1, rank)
                region, ids = np.concatenate([old["region"], region]), np.concatenate([old["ids"], ids])
                rest = np.concatenate([old["rest"], rest])
                first_id, rank = np.concatenate([old["first"], first_id]), np.concatenate([old["rank"], rank])
            n_old = 0 if held is None else len(held["ids"])
            ends_a, ends_b = [], []
            rows = np.arange(len(ids) - 1)
            for gap in range(1, REACH + 1):
                rows = rows[rows + gap < len(ids)]
                rows = rows[region[rows] == region[rows + gap]]
                if not len(rows):
                    break
                new = rows[rows + gap >= n_old]
                for cut in range(0, len(new), 1 << 16):
                    part = new[cut:cut + (1 << 16)]
                    alike = (rest[part] == rest[part + gap]).mean(axis=1) >= least
                    ends_a.append(part[alike])
                    ends_b.append(part[alike] + gap)
            a = np.concatenate(ends_a) if ends_a else np.zeros(0, np.int64)
            b = np.concatenate(ends_b) if ends_b else np.zeros(0, np.int64)
            root = roots_of(a, b, len(ids))
            linked = np.flatnonzero(root != np.arange(len(ids)))
            dense = np.flatnonzero(rank >= REACH)
            reached = np.unique(np.maximum(np.concatenate([dense[rank[dense] == REACH] - k for k in range(REACH + 1)]
                                                          or [dense]), 0)) if len(dense) else dense
            wide = np.union1d(dense, reached).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([ids[linked], ids[wide]])),
                pa.array(np.concatenate([ids[root[linked]], first_id[wide]]))], names=["a", "b"])
            keep = slice(max(0, len(ids) - REACH), None)
            held = {"region": region[keep], "ids": ids[keep], "rest": rest[keep], "first": first_id[keep],
                    "rank": rank[keep]}

    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray] | None) -> np.ndarray:
    """Sizes of the intersections of sets: every left one with every right one, or all left ones with each other."""
    sets = left + (right or [])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    use = count[column] > 1
    row, column = row[use], shared[column[use]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    n_left = len(left)
    total = np.zeros((n_left, len(sets) - n_left if right is not None else n_left), dtype=np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        block = np.zeros((len(sets), min(COLUMNS, int(column[b - 1]) - low + 1)), dtype=np.float32)
        block[row[a:b], column[a:b] - low] = 1
        total += block[:n_left] @ (block[n_left:] if right is not None else block).T
    return total


def _confirm(percent: int) -> object:
    """Links of each tile whose full sets are similar enough, as (a, b) with one root per cluster."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in group_tables(batches, "tile"):
            tiles = table.column("tile").combine_chunks().dictionary_encode()
            codes = tiles.indices.to_numpy() if isinstance(tiles, pa.DictionaryArray) else np.concatenate(
                [c.indices.to_numpy() for c in tiles.chunks])
            begins = np.append(np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])), len(codes))
            ids, side = table.column("doc_id").to_numpy(), table.column("side").to_numpy()
            blobs = table.column("shingles").to_pylist()
            a_ids, b_ids = [], []
            for low, high in zip(begins[:-1], begins[1:]):
                own = np.arange(low, high)
                left, right = own[side[own] != 1], own[side[own] == 1]
                sets = {int(i): np.frombuffer(blobs[i], np.uint64) for i in own}
                if side[low] != 2 and not (len(left) and len(right)):
                    continue
                one = side[low] == 2
                both = overlaps([sets[i] for i in left], None if one else [sets[i] for i in right])
                other = left if one else right
                sizes = {i: len(s) for i, s in sets.items()}
                n_a, n_b = np.array([sizes[i] for i in left]), np.array([sizes[i] for i in other])
                p, q = np.nonzero(100 * both >= percent * (n_a[:, None] + n_b[None, :] - both))
                p, q = left[p] - low, other[q] - low
                root = roots_of(p[p != q], q[p != q], len(own))
                linked = np.flatnonzero(root != np.arange(len(own)))
                a_ids.append(ids[own[linked]])
                b_ids.append(ids[own[root[linked]]])
            if a_ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(a_ids)), pa.array(np.concatenate(b_ids))], names=["a", "b"])

    return run


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = distinct_shingles(batch.column("text"))
        for row in range(0, batch.num_rows, 256):
            part = batch.slice(row, 256)
            yield pa.RecordBatch.from_arrays(
                [part.column("cluster"), part.column("doc_id"),
                 pa.array([next(sets).tobytes() for _ in range(part.num_rows)], pa.binary())],
                names=["cluster", "doc_id", "shingles"])


def near_copies(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Groups of documents linked by near-equal text, one row per row of ``docs`` (doc_id, text).

    A document's set holds its distinct runs of five words, A-Z lower-cased; a
    shorter text is one run.  Documents link when their sets' Jaccard similarity
    is at least ``similarity``; ``component_id`` is the smallest doc_id reachable
    and ``kept`` marks the document that has it.

    Equal sets are one class from the start.  The forest only proposes clusters;
    within a cluster all full sets are compared, in tiles of bounded size.
    Texts that are null or have no words, and rows without doc_id, link with
    nothing and are kept.  Rows that share a doc_id count as one document.
    """
    percent = round(100 * similarity)
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = written(plain.mapInArrow(
        _describe, "doc_id long, n_shingles long, set_a long, set_b long, signature binary"), "signatures")
    usable = described.where("n_shingles > 0 and doc_id is not null")
    classes = written(usable.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "text-classes")
    ordered = classes.select("doc_id", "signature").mapInArrow(_orders, "region long, doc_id long, rest binary")
    near = ordered.repartition("region").sortWithinPartitions("region", "rest", "doc_id").mapInArrow(
        _neighbours(max(0.0, similarity - 0.2)), "a long, b long")
    clusters = connected_components(near)
    members = plain.join(clusters.select(F.col("id").alias("doc_id"), F.col("component").alias("cluster")), "doc_id")
    sets = members.select("cluster", "doc_id", "text").mapInArrow(
        _shingle_sets, "cluster long, doc_id long, shingles binary")
    links = deal_tiles(sets, "cluster", "doc_id", CHUNK_ROWS).select("tile", "side", "doc_id", "shingles").mapInArrow(
        _confirm(percent), "a long, b long")
    components = connected_components(links)
    of_class = classes.join(components, F.col("doc_id") == F.col("id"), "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    rows = described.select("doc_id", "n_shingles", "set_a", "set_b").join(
        of_class, ["set_a", "set_b", "n_shingles"], "left")
    return rows.select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            F.col("doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_copies(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` but for those whose group of near-copies has a smaller doc_id."""
    gone = near_copies(docs, **options).where(~F.col("kept")).select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the size of its shingle set, its group of near-copies and whether it is the one kept."""
    return near_copies(corpus_table(spark, tables_dir, "documents"))
