"""From raw documents to encoded training text, one written stage after another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import corpus_table, words_of, written
from shelfwise.llm.lines import drop_repeated_lines
from shelfwise.llm.mixing import mixed_documents
from shelfwise.llm.near_copies import without_near_copies
from shelfwise.llm.pieces import decode_texts, default_model, encode_texts
from shelfwise.llm.quality import good_documents


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those that consisted of nothing else go."""
    # Written first, or Spark would work out each text again inside the filter.
    left = written(drop_repeated_lines(docs), "left-lines").where((F.col("n_dropped") == 0) | (F.size(words_of(F.col("text"))) > 0))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in the target mix of sources, some of them twice."""
    return mixed_documents(docs)


def to_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of each document, with whether they decode to its text."""
    decoded = decode_texts(encode_texts(docs, default_model()), default_model())
    return decoded.select("doc_id", "source", "lang", "piece_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near-copies", drop_near_copies),
    ("source mix", mix),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each is written before the next reads it."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
