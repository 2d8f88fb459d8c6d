"""Language identification with string kernels."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import corpus_table
from shelfwise.llm.hashing import text_chunks
from shelfwise.llm.language_model import is_held_out

#: Lengths of the byte n-grams whose presence the kernel compares, and the bits of an n-gram's place.
LENGTHS = (1, 2, 3, 4)
BITS = 17
#: Labelled documents per language that the classifier is fitted on, and how many of them are landmarks.
SAMPLE = 400
LANDMARKS = 64
RIDGE = 0.1

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def present_grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct n-gram places of each whole text, sorted; digits and signs count like letters."""
    seen = np.zeros(1 << BITS, dtype=bool)
    for _, data, offsets in text_chunks(texts):
        code, places = np.zeros(len(data), dtype=np.uint32), []
        values = _LOWER[data]
        for n in range(1, max(LENGTHS) + 1):
            code = code[:len(values) - n + 1] | (values[n - 1:] << np.uint32(8 * (n - 1)))
            if n in LENGTHS:
                places.append((code * np.uint32(0x9E3779B1) + np.uint32(n * 0x85EBCA6B & 0xFFFFFFFF))
                              >> np.uint32(32 - BITS))
        for low, high in zip(offsets[:-1], offsets[1:]):
            for n, place in zip(LENGTHS, places):
                seen[place[low:max(low, high - n + 1)]] = True
            found = np.flatnonzero(seen)
            seen[found] = False
            yield found.astype(np.uint32)


def _grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(
                [g.tobytes() for g in present_grams(batch.column("text"))], pa.binary())], names=["lang", "grams"])


def labelled_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` rows of each language, chosen by the hash of their text."""
    hashed = labelled.withColumn("draw", F.pmod(F.xxhash64("text", F.lit(11)), F.lit(1 << 40)) / float(1 << 40))
    sizes = hashed.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # A little more than needed by share, then exactly the lowest draws, so no task sorts a whole language.
    near = hashed.join(F.broadcast(sizes), "lang").where(F.col("draw") * F.col("n") <= 1.5 * per_language + 20)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return near.withColumn("rank", rank).where(F.col("rank") <= per_language).select("lang", "text")


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and, for each n-gram place, its weight for every language.

    The kernel of two texts is the number of n-grams that both have, divided by
    the root of the product of their numbers.  Nystroem's method expresses it by
    landmarks; ridge regression on that gives one score per language against the
    rest.  As both are linear in the n-grams of the text, they fold into one
    matrix.
    """
    rows = labelled_sample(labelled, SAMPLE).select("lang", "text").mapInArrow(_grams, "lang string, grams binary")
    sample = sorted((r.lang, bytes(r.grams)) for r in rows.collect() if r.grams)
    names = sorted({lang for lang, _ in sample})
    if not names:
        return [], np.zeros((1 << BITS, 0), dtype=np.float32)
    sets = [np.frombuffer(g, dtype=np.uint32) for _, g in sample]
    own = np.array([names.index(lang) for lang, _ in sample])
    marks = np.concatenate([np.flatnonzero(own == k)[:LANDMARKS] for k in range(len(names))])
    has = np.zeros((1 << BITS, len(marks)), dtype=np.float32)
    for k, m in enumerate(marks):
        has[sets[m], k] = 1 / np.sqrt(len(sets[m]))
    kernel = np.array([has[s].sum(axis=0) / np.sqrt(len(s)) for s in sets], dtype=np.float64)
    wanted = np.where(own[:, None] == np.arange(len(names)), 1.0, -1.0)
    weight = 1 / np.bincount(own)[own]
    left = kernel.T @ (kernel * weight[:, None]) + RIDGE / len(sets) * (kernel[marks] + 1e-6 * np.eye(len(marks)))
    solved = np.linalg.lstsq(left, kernel.T @ (wanted * weight[:, None]), rcond=None)[0]
    return names, has @ solved.astype(np.float32)


def _predict(shared) -> object:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = shared.value
        for batch in batches:
            sets = present_grams(batch.column("text"))
            for row in range(0, batch.num_rows, 512):
                part = batch.slice(row, 512)
                scores = np.array([np.ones(len(s), np.float32) @ weights[s] / np.sqrt(max(len(s), 1))
                                   for s in (next(sets) for _ in range(part.num_rows))])
                best = scores.argmax(axis=1)
                rise = np.exp(4 * (scores - scores.max(axis=1, keepdims=True)))
                yield pa.RecordBatch.from_arrays(
                    [*part.drop_columns("text").columns, pa.array([names[b] for b in best]),
                     pa.array((1 / rise.sum(axis=1)).astype(np.float64))],
                    names=[*(n for n in part.schema.names if n != "text"), "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, parts: int = 3, part: int = 1) -> DataFrame:
    """The most likely language of each text.

    ``docs`` has doc_id, text and lang, one result row for each row.  The
    classifier learns from rows with text and lang, but for documents whose
    crc32(doc_id) leaves ``part`` modulo ``parts``; it is fitted on at most
    SAMPLE of them per language.  Only the text enters a prediction.  ``score``
    is the share of the best language among the exponentials of all scores.
    Texts that are null or have no letter are ``und`` with score 0, as is all
    text where nothing is labelled.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang",
                       is_held_out(F.col("doc_id"), parts, part).alias("held_out"))
    names, weights = fit(rows.where(~F.col("held_out") & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    asked = rows.select("doc_id", "held_out", lettered.alias("lettered"), "text")
    if not names:
        return asked.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast((names, weights))
    predicted = asked.mapInArrow(
        _predict(shared), "doc_id long, held_out boolean, lettered boolean, lang_pred string, score double")
    return predicted.select(
        "doc_id", "held_out", F.when(F.col("lettered"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its predicted language, and whether it was held out from training."""
    return identify_languages(corpus_table(spark, tables_dir, "documents"))
