"""Pieces that several corpus operators share: words, written tables, arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import new_run_dir
from shelfwise.sources.tables import table_path

#: The characters that separate words: space and the ASCII controls tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for null and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    none = F.array().cast("array<string>")
    return F.when(trimmed == "", none).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others inside ``other``, where no name can clash with new ones."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*rest or [F.lit(0).alias("none")]).alias("other"))


def unpacked(columns: list[str], *used: str) -> list[Column]:
    """The original ``columns`` of a frame made by ``packed``, in their order."""
    return [F.col(c) if c in used else F.col("other")[c].alias(c) for c in columns]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it was running,
    never a recomputation from the start.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def group_tables(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut a stream of batches sorted by ``key`` into tables that never split a key's rows.

    Each table holds all the whole keys that have arrived so far, so many small
    groups are handled in one vectorised step.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key)
        last = keys[len(keys) - 1]
        if keys[0] == last:
            if held and held[-1].column(key)[held[-1].num_rows - 1] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch)
            continue
        cut = len(keys) - 1
        while keys[cut - 1] == last:
            cut -= 1
        yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)
