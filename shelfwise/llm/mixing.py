"""Mix the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import corpus_table, packed, unpacked, words_of

#: Documents of one source and size class are dealt over this many strata, so a source
#: that holds most of the corpus is still numbered by many tasks.
STRATA = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Target size of each source.

    ``sizes`` has one row per source: (source, source_size).  Sources take the
    weights in turn, ordered by code point with null last, and share ``share``
    times the whole corpus.  No target exceeds ``most`` times its source; what
    that frees goes to the others by weight.

    Sources reach their limits in the order of limit per unit of weight.  If
    those before one of them are full, the rest share one level (size per unit
    of weight); that level rises up to the last source that fills and falls
    afterwards, so the highest is the one that holds.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = limits.withColumn("level", left / open_weight)
    target = F.least(F.col("limit"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def source_offset(seed: int) -> Column:
    """One offset in [0, 1) per source, the same in every run with this seed."""
    mixed = F.xxhash64(F.coalesce(F.col("source"), F.lit("")), F.col("source").isNull(), F.lit(seed))
    return F.pmod(mixed, F.lit(1 << 30)) / F.lit(float(1 << 30))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How many copies of each document a mix with the target source weights takes.

    Adds ``mix_size`` (words), ``mix_source_size``, ``mix_target`` and
    ``mix_copies`` to the rows of ``docs`` (doc_id, text, source and any other
    columns; old ones of these names are replaced).  Every document of a source expects target / size copies.  The
    expectations are summed along the documents of the source, ordered by size
    class and size, and a document is taken once for every whole number that
    the running sum plus one random offset crosses.  Neighbours in that order
    are alike in size, so the words taken stay close to the target.

    Documents without words have size 0 and are dealt like the others; a source
    of only such documents has target 0 and gives no copies.  Null sources form
    one source.  Repeated rows count each time.  Reruns agree.
    """
    used = ("doc_id", "text", "source")
    columns = [c for c in docs.columns if c not in ("mix_size", "mix_source_size", "mix_target", "mix_copies")]
    sized = packed(docs.select(*[F.col(f"`{c}`") for c in columns]), *used).withColumn("mix_size", F.size(words_of(F.col("text"))).cast("long")).withColumns({
        "mix_class": F.floor(F.log2(F.col("mix_size") + 1.0) * 2).cast("int"),
        "mix_stratum": F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(STRATA)).cast("int"),
        "mix_tie": F.xxhash64("text"),
        "mix_source": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
    })
    counts = sized.groupBy("mix_source", "source", "mix_class", "mix_stratum").agg(
        F.count(F.lit(1)).alias("n"), F.sum("mix_size").alias("words"))
    targets = source_targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("mix_source").orderBy(F.desc("mix_class"), "mix_stratum").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    plan = starts.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("mix_source").alias("s"), F.col("mix_class").alias("c"), F.col("mix_stratum").alias("t"), "before",
        F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"))
    inside = Window.partitionBy("mix_source", "mix_class", "mix_stratum").orderBy(
        F.desc("mix_size"), "doc_id", "mix_tie")
    ranked = sized.withColumn("mix_rank", F.row_number().over(inside))
    rate = F.when(F.col("mix_source_size") > 0, F.col("mix_target") / F.col("mix_source_size")).otherwise(0.0)
    place = F.col("before") + F.col("mix_rank")
    crossed = F.floor(source_offset(seed) + rate * place) - F.floor(source_offset(seed) + rate * (place - 1))
    on = (F.col("mix_source") == F.col("s")) & (F.col("mix_class") == F.col("c")) & (F.col("mix_stratum") == F.col("t"))
    return ranked.join(plan, on).withColumn(
        "mix_copies", F.least(crossed, F.lit(int(-(-most // 1)))).cast("int")
    ).select(*unpacked(columns, *used), "mix_size", "mix_source_size", "mix_target", "mix_copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with the columns of ``docs``."""
    taken = mix_sources(docs, **options).where("mix_copies > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("mix_copies"))).alias("mix_copy")
    return taken.select("*", copies).select(*[F.col(f"`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its size, its source's size and target, and the words that the mix takes from it."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_copies") * F.col("mix_size")).alias("taken"))
