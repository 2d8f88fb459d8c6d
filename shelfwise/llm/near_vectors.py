"""Near-copies of embeddings through an inverted index of nearest reference vectors."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import corpus_table, group_tables, written
from shelfwise.llm.links import connected_components, deal_tiles, roots_of

#: Reference vectors (pivots) are a sample of the data.  Their number follows the square root of the
#: number of vectors, so the lists of the index grow no faster than that, within these bounds.
PIVOTS = (32, 4096)
#: Pivots are less parallel than this.  Otherwise a large group of near-copies would hold many pivots, all
#: about equally near to each member, and chance would decide which of them a member is filed under.
APART = 0.9
#: Nearest pivots that a vector is filed under; two vectors that share one of them are compared.
NEAREST = 8
CHUNK_ROWS = 1024


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a column of equally long number lists as doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True), np.finfo(float).tiny)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread_out(pivots: np.ndarray) -> np.ndarray:
    """The unit vectors among ``pivots`` that are not nearly parallel to an earlier one that stays."""
    close = pivots @ pivots.T >= APART
    kept = np.zeros(len(pivots), dtype=bool)
    for i, near in enumerate(close):
        kept[i] = not (near & kept).any()
    return pivots[kept]


def _by_pivot(pivots: np.ndarray) -> object:
    """A row per vector and near pivot: the posting list, and all near pivots in order of nearness."""
    width, near = pivots.shape[1], min(NEAREST, len(pivots))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 4096):
                batch = whole.slice(low, 4096)
                column = batch.column("embedding")
                fits = np.asarray(column.value_lengths()) == width
                batch = batch.filter(pa.array(fits))
                if not batch.num_rows:
                    continue
                closeness = unit_rows(matrix(batch.column("embedding"))) @ pivots.T
                order = np.argsort(-closeness, axis=1, kind="stable")[:, :near].astype(np.int32)
                row = np.repeat(np.arange(batch.num_rows), near)
                yield pa.RecordBatch.from_arrays([
                    pa.array([f"{label}/{p}" for label, p in zip(
                        np.array(batch.column("label").to_pylist(), dtype=object)[row], order.ravel())]),
                    batch.column("vec_id").take(pa.array(row)), batch.column("copies").take(pa.array(row)),
                    pa.array(order.ravel()), pa.array([o.tobytes() for o in order], pa.binary()).take(pa.array(row)),
                    batch.column("embedding").take(pa.array(row)),
                ], names=["list", "vec_id", "copies", "pivot", "near", "embedding"])

    return run


def _verify(cosine: float) -> object:
    """Links of each tile: per vector the copies it links to, and one root per cluster found."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in group_tables(batches, "tile"):
            table = table.combine_chunks()
            tiles = np.array(table.column("tile").to_pylist(), dtype=object)
            begins = np.append(np.flatnonzero(np.concatenate([[True], tiles[1:] != tiles[:-1]])), len(tiles))
            for low, high in zip(begins[:-1], begins[1:]):
                part = table.slice(low, high - low).combine_chunks().to_batches()[0]
                side, ids = part.column("side").to_numpy(), part.column("vec_id").to_numpy()
                copies, pivot = part.column("copies").to_numpy(), int(part.column("pivot")[0].as_py())
                near = np.frombuffer(b"".join(part.column("near").to_pylist()), np.int32).reshape(len(ids), -1)
                rows = unit_rows(matrix(part.column("embedding")))
                p, q = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
                if not (len(p) and len(q)):
                    continue
                a, b = np.nonzero(rows[p] @ rows[q].T >= cosine)
                a, b = p[a], q[b]
                if side[0] == 2:
                    a, b = a[a < b], b[a < b]
                # A pair meets in every list that both vectors are in; the first pivot they share counts it.
                shared = (near[a][:, :, None] == near[b][:, None, :]).any(axis=2)
                first = np.where(shared, near[a], np.iinfo(np.int32).max).min(axis=1)
                a, b = a[first == pivot], b[first == pivot]
                links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                root = roots_of(a, b, len(ids))
                hit = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[hit]), pa.array(ids[root[hit]]), pa.array(links[hit].astype(np.int64))],
                    names=["a", "b", "links"])

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Groups of vectors of one label that are nearly parallel, one row per row of ``vectors``.

    ``vectors`` has vec_id, embedding and label.  Vectors link when their labels
    are equal and their cosine, in double precision, is at least ``cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest vec_id reachable and ``kept`` marks the vector that has it.

    Equal vectors are one class that carries its count, so a thousand copies
    cost one.  Each class is described by its nearest pivots in order and filed
    under each of them; all vectors in one list are compared, in tiles of bounded
    size.  Vectors that
    are null, empty, zero or hold null or non-finite parts, and those without
    label, link with nothing.  A table holds vectors of one length; shorter ones
    link with their equals only.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    sound = F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    described = rows.withColumn("sound", F.coalesce(sound & F.col("label").isNotNull(), F.lit(False)))
    classes = written(described.where("sound").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    n = classes.count()
    wanted = min(max(PIVOTS[0], math.isqrt(n)), PIVOTS[1])
    sample = classes.orderBy(F.xxhash64("vec_id", F.lit(3)), "vec_id").limit(wanted).select("embedding").collect()
    width = max((len(r.embedding) for r in sample), default=0)
    if width:
        pivots = spread_out(unit_rows(np.array(
            [r.embedding for r in sample if len(r.embedding) == width], dtype=np.float64)))
        kind = vectors.schema["embedding"].dataType.simpleString()
        lists = classes.select("vec_id", "embedding", "label", "copies").mapInArrow(_by_pivot(pivots), (
            f"list string, vec_id long, copies long, pivot int, near binary, embedding {kind}"))
        found = written(deal_tiles(lists, "list", "vec_id", CHUNK_ROWS).mapInArrow(
            _verify(cosine), "a long, b long, links long"), "vector-links")
    else:
        found = rows.sparkSession.createDataFrame([], "a long, b long, links long")
    components = connected_components(found)
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    of_class = classes.join(counts, "vec_id", "left").join(components, F.col("vec_id") == F.col("id"), "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    return described.join(of_class, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding, its links, its group of near-copies and whether it is the one kept."""
    return near_vectors(corpus_table(spark, tables_dir, "embeddings"))
