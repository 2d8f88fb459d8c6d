"""Quality rules whose limits follow each language and source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import SPACES, corpus_table, words_of, written

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"

#: Measures that are unusual only when high, and the least width of their normal range.
HIGH = {"symbol_rate": 0.01, "dup_line_rate": 0.2, "repeat_rate": 0.1, "upper_rate": 0.03, "mark_rate": 0.02,
        "stutter_rate": 0.02}
#: Measures that are unusual on either side.
BOTH = {"word_length": 0.5}


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts that the rules use, one row per document and no shuffle.

    Null texts have no words.  ``n_repeat_words`` counts each word that lies in
    an eight-word window found twice or more in the text, the first one
    included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    windows = F.when(F.size("words") >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.get(F.col("words"), i + k) for k in range(WINDOW_WORDS)]),
    )).otherwise(F.array().cast("array<bigint>"))
    measured = docs.withColumn("words", words_of(F.col("text"))).withColumn("windows", windows)
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    measured = measured.withColumn("ordered", F.when(has_repeats, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    n = F.size("ordered")
    twice = F.filter("ordered", lambda p, i: (
        ((i > 0) & (F.get(F.col("ordered"), i - 1)["h"] == p["h"]))
        | ((i < n - 1) & (F.get(F.col("ordered"), i + 1)["h"] == p["h"]))))
    measured = measured.withColumn("starts", F.sort_array(F.transform(twice, lambda p: p["i"])))
    reach = F.transform("starts", lambda s, i: F.least(
        F.coalesce(F.get(F.col("starts"), i + 1) - s, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    covered = F.aggregate(reach, F.lit(0).cast("bigint"), lambda total, x: total + x)
    stutters = F.size(F.filter("words", lambda w, i: w == F.get(F.col("words"), i - 1)))
    return measured.select(
        "doc_id", "lang", "source", F.xxhash64("text").alias("text_key"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(covered, F.lit(0)).alias("n_repeat_words"),
        stutters.cast("long").alias("n_stutters"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
        F.length(F.regexp_replace(text, r"[^!?|{}=\[\]]+", "")).cast("long").alias("n_marks"),
    )


def rates(measures: DataFrame) -> DataFrame:
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return measures.withColumns({
        "symbol_rate": F.col("n_symbols") / chars,
        "dup_line_rate": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_rate": F.col("n_repeat_words") / words,
        "stutter_rate": F.col("n_stutters") / words,
        "upper_rate": F.col("n_upper") / chars,
        "mark_rate": F.col("n_marks") / chars,
        "word_length": F.col("word_chars") / words,
    })


def adaptive_limits(measured: DataFrame, spread: float, least_docs: int) -> DataFrame:
    """Lower and upper limit of each measure per language and source.

    A quantile sketch is built per group and merged: a group of fewer than
    ``least_docs`` documents takes the merged sketch of its language, and a
    small language that of the corpus.  Limits lie ``spread`` interquartile
    ranges beyond the quartiles.
    """
    names = [*HIGH, *BOTH]
    groups = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(F.col(m).cast("double")).alias(m) for m in names])
    languages = groups.groupBy("lang").agg(F.sum("n").alias("lang_n"), *[
        F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in names]).withColumnRenamed("lang", "lang_key")
    corpus = languages.agg(*[F.kll_merge_agg_double(f"lang_{m}").alias(f"all_{m}") for m in names])
    chosen = groups.join(languages, F.col("lang").eqNullSafe(F.col("lang_key"))).crossJoin(corpus)

    def sketch(m: str) -> Column:
        return F.when(F.col("n") >= least_docs, F.col(m)).when(
            F.col("lang_n") >= least_docs, F.col(f"lang_{m}")).otherwise(F.col(f"all_{m}"))

    limits = []
    for m, width in (HIGH | BOTH).items():
        low, high = (F.kll_sketch_get_quantile_double(sketch(m), F.lit(q)) for q in (0.25, 0.75))
        room = F.greatest(high - low, F.lit(width)) * spread
        limits.append((high + room).alias(f"{m}_most"))
        if m in BOTH:
            limits.append((low - room).alias(f"{m}_least"))
    return chosen.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), *limits)


def judge_quality(docs: DataFrame, least_words: int = 20, most_repeated: float = 0.30, spread: float = 3.0,
                  least_docs: int = 200) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (doc_id, text, lang, source).

    ``base_failed`` marks texts of fewer than ``least_words`` words or with more
    than ``most_repeated`` of their words in repeated windows.  The others are
    kept unless a measure lies outside the limits of their language and source.
    Null languages and sources are groups of their own.
    """
    measured = written(text_measures(docs.select("doc_id", "text", "lang", "source")), "text-measures")
    percent = round(100 * most_repeated)
    judged = rates(measured).withColumn(
        "base_failed", (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * percent))
    limits = adaptive_limits(judged.where(~F.col("base_failed")), spread, least_docs)
    joined = judged.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang"))
                         & F.col("source").eqNullSafe(F.col("limit_source")), "left")
    outside = [F.col(m) > F.col(f"{m}_most") for m in HIGH | BOTH] + [F.col(m) < F.col(f"{m}_least") for m in BOTH]
    unusual = F.coalesce(reduce(lambda a, b: a | b, outside), F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & ~unusual)


def good_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps."""
    bad = judge_quality(docs, **options).where(~F.col("kept")).select(
        F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key"))
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_key"]), "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document, whether it fails the fixed rules and whether it is kept."""
    judged = judge_quality(corpus_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
