"""Remove lines that repeat an earlier line of the corpus, up to a few edits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import SPACES, corpus_table, packed, unpacked, written

#: Letters whose counts every candidate carries.  An edit changes each count by at most one, so lines
#: whose counts differ more need no edit distance.
LETTERS = "en"
#: Candidate lines up to this number are sent to all tasks, so that the texts of the others stay put.
FEW = 1_000_000
#: More lines than this under one key are divided further before they meet, up to DEPTH times.
CROWD = 16
DEPTH = 4


def segments(line: Column, edits: int, probing: bool) -> list[tuple[Column, Column]]:
    """Keys of the segments by which lines within ``edits`` edits find each other, each with the rest of the line.

    A line of length l is filed under its ``edits`` + 1 equal segments, one of
    which survives any ``edits`` edits.  A line that probes takes, for each
    length that a partner may have (its own or up to ``edits`` less), the
    substrings that can be such a segment: the places are limited by the edits
    that still fit before and behind it.  What two lines have left without a
    segment they share is within ``edits`` edits again.
    """
    size, found = F.length(line), []
    for shorter in range(edits + 1 if probing else 1):
        other = size - shorter
        for i in range(edits + 1):
            start = F.floor(other * i / (edits + 1)).cast("int")
            width = F.floor(other * (i + 1) / (edits + 1)).cast("int") - start
            low, high = max(-i, shorter - (edits - i)), min(i, shorter + (edits - i))
            for shift in range(low, high + 1) if probing else (0,):
                at = start + shift
                found.append((F.xxhash64(F.lit(i), other, line.substr(at + 1, width)), F.concat(
                    line.substr(F.lit(1), at), line.substr(at + width + 1, size))))
    return found


def letter_counts(line: Column) -> Column:
    """How often each of LETTERS is in a line."""
    return F.array(*[F.length(line) - F.length(F.replace(line, F.lit(c), F.lit(""))) for c in LETTERS])


def under_keys(side: DataFrame, edits: int, probing: bool) -> DataFrame:
    """(key, line_hash, counts, rest) for every segment of ``rest`` in ``side`` (line_hash, counts, parent, rest)."""
    pieces = F.array(*[F.struct(F.xxhash64("parent", key).alias("key"), rest.alias("rest"))
                       for key, rest in segments(F.col("rest"), edits, probing)])
    return side.select("line_hash", "counts", F.explode(pieces).alias("piece")).select(
        "piece.key", "line_hash", "counts", "piece.rest")


def meetings(filed: DataFrame, probes: DataFrame, edits: int, crowd: int | None) -> DataFrame:
    """Pairs (a, b) of different lines under one key whose letter counts are close.

    Where more than ``crowd`` lines are filed under a key, their pairs are left
    out; each line that probes there gives one row with the key and no a.
    """
    a, b = (side.select("key", F.col("line_hash").alias(k), F.col("counts").alias(f"{k}_counts"))
            for k, side in (("a", filed), ("b", probes)))
    pair = reduce(lambda x, y: x & y, [
        F.abs(F.get("a_counts", F.lit(k)) - F.get("b_counts", F.lit(k))) <= edits for k in range(len(LETTERS))],
        F.col("a") != F.col("b"))
    if crowd is None:
        return a.join(b, "key").where(pair).select(F.lit(None).cast("long").alias("key"), "a", "b")
    same_key = Window.partitionBy("key").orderBy("a")
    everyone = same_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    a = a.withColumns({"crowded": F.count(F.lit(1)).over(everyone) > crowd, "place": F.row_number().over(same_key)})
    met = a.where(~F.col("crowded") | (F.col("place") == 1)).join(b, "key").where(F.col("crowded") | pair)
    return met.select(F.when(F.col("crowded"), F.col("key")).alias("key"), F.when(~F.col("crowded"), F.col("a")).alias("a"), "b")


def close_pairs(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs (a, b) of lines that may be within ``edits`` edits; none that are is missing.

    Lines that share a segment meet.  If many share one, they are divided
    further: without it they are still within ``edits`` edits, so they must
    share a segment of the rest as well.  After DEPTH rounds only lines that
    agree in nearly everything are left under one key, and all of them meet.
    """
    whole = lines.select("line_hash", "counts", F.lit(0).cast("long").alias("parent"), F.col("line").alias("rest"))
    sides, found = [whole, whole], []
    for depth in range(DEPTH + 1):
        last = depth == DEPTH
        keyed = [under_keys(side, edits, probing) for side, probing in zip(sides, (False, True))]
        met = written(meetings(*keyed, edits, None if last else CROWD), "line-pairs")
        found.append(met.where("a is not null").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
        crowded = met.where("key is not null")
        if last or crowded.isEmpty():
            break
        if not depth:
            # Every line that is filed under a crowded key also probes there.
            here = whole.join(crowded.select(F.col("b").alias("line_hash")).distinct(), "line_hash", "left_semi")
            keyed = [under_keys(here, edits, probing) for probing in (False, True)]
        both = keyed[0].withColumn("probing", F.lit(False)).union(keyed[1].withColumn("probing", F.lit(True)))
        rest = written(both.join(crowded.select("key").distinct(), "key", "left_semi").withColumnRenamed("key", "parent"),
                       "crowded-lines")
        sides = [rest.where(~F.col("probing")), rest.where("probing")]
    return written(reduce(DataFrame.union, found).distinct(), "line-pairs")


def close_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Lines that have an earlier line within ``edits`` edits: (line_hash).

    ``lines`` has one row per different line: line_hash, line, its letter counts
    counts, first_doc, first_line.
    """
    pairs = close_pairs(lines, edits)
    asked = pairs.select(F.col("a").alias("line_hash")).union(pairs.select("b")).distinct()
    texts = lines.join(F.broadcast(asked) if pairs.count() <= FEW else asked, "line_hash", "left_semi")
    one, two = (texts.select(F.col("line_hash").alias(k), F.col("line").alias(f"{k}_line"),
                             F.struct("first_doc", "first_line").alias(f"{k}_first")) for k in "ab")
    near = pairs.join(one, "a").join(two, "b").where(F.levenshtein("a_line", "b_line", edits) >= 0)
    return near.select(F.when(F.col("a_first") < F.col("b_first"), F.col("b")).otherwise(F.col("a")).alias(
        "line_hash")).distinct()


def drop_repeated_lines(docs: DataFrame, edits: int = 1, least_chars: int = 20) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without the lines that repeat earlier ones.

    Lines are ordered by doc_id and place.  A line goes if an earlier line is
    equal or within ``edits`` edits; of each set of such lines the first stays.
    Lines shorter than ``least_chars`` characters without outer spaces always
    stay, as do empty ones, so layout and short remarks survive.  Adds
    ``n_lines`` and ``n_dropped``.  Null texts stay null with no lines.  Rows
    equal in doc_id and text count as one document.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    keyed = packed(docs.select(*[F.col(f"`{c}`") for c in columns]), "doc_id", "text").withColumn(
        "text_key", F.xxhash64("text"))
    lines = keyed.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(
        F.length(F.btrim("line", F.lit(SPACES))) >= least_chars).withColumns(
        {"line_hash": F.xxhash64("line"), "line_check": F.hash("line")})
    # The place of a line's first occurrence and its text travel together through one aggregate.
    place = F.struct("doc_id", "text_key", "line_no", "line")
    first = F.col("first.line")
    firsts = written(lines.groupBy("line_hash", "line_check").agg(F.min(place).alias("first")).select(
        "line_hash", "line_check", F.col("first.doc_id").alias("first_doc"), F.col("first.text_key").alias("first_key"),
        F.col("first.line_no").alias("first_line"), first.alias("line"), letter_counts(first).alias("counts")), "first-lines")
    close = close_lines(firsts, edits).withColumn("close", F.lit(True))
    kept = firsts.join(close, "line_hash", "left").where("close is null").select(
        F.col("first_doc").alias("doc_id"), F.col("first_key").alias("text_key"), F.col("first_line").alias("line_no"))
    stay = kept.groupBy("doc_id", "text_key").agg(F.collect_list("line_no").alias("stay"))
    joined = keyed.alias("d").join(stay.alias("s"), F.col("d.doc_id").eqNullSafe(F.col("s.doc_id"))
                                   & (F.col("d.text_key") == F.col("s.text_key")), "left")
    every = F.split("d.text", "\n")
    none = F.array().cast("array<int>")
    split = joined.select("d.doc_id", "d.other", "d.text", every.alias("all_lines"),
                          F.coalesce("s.stay", none).alias("stay"))
    short = F.filter(F.transform("all_lines", lambda line, i: F.when(
        F.length(F.btrim(line, F.lit(SPACES))) < least_chars, i)), lambda i: i.isNotNull())
    numbered = split.withColumn("left_lines", F.array_sort(F.concat("stay", F.coalesce(short, none))))
    n_lines, n_left = F.coalesce(F.size("all_lines"), F.lit(0)), F.size("left_lines")
    rest = F.array_join(F.transform("left_lines", lambda i: F.get(F.col("all_lines"), i)), "\n")
    found = F.col("text").isNotNull()
    return numbered.withColumns({
        "n_lines": F.when(found, n_lines).otherwise(0), "n_dropped": F.when(found, n_lines - n_left).otherwise(0),
        "text": F.when(n_left == n_lines, F.col("text")).when(found, rest),
    }).select(*unpacked(columns, "doc_id", "text"), "n_lines", "n_dropped")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its text without repeated lines, and how many lines it had and lost."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")
