"""Scan texts for secrets and let a random forest trained on reviewed findings drop the false alarms."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import words_of, written

#: A candidate is a run of at least twelve key characters with a digit among them.  It is looked for only
#: where a run begins, so long runs without digits are read once.
CANDIDATE = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z0-9+/_\-]{12})[A-Za-z+/_\-]*+[0-9][A-Za-z0-9+/_\-]*+"
#: Words of 4 to 8 letters that make up at least this share of all words are the dictionary, so it has
#: at most 1 / SHARE entries.
SHARE = 1e-5
WORD_LETTERS = (4, 8)
#: Reviewed findings that the forest is trained on at most.
SAMPLE = 20_000

_NUMBERS = ["length", "digits", "capitals", "signs", "transitions", "variety", "coverage", "in_test_path"]


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per possible secret in ``docs`` (doc_id, text, source): value, near words and path.

    A word can hold several, as in compact JSON or a URL.  ``neighbours`` holds
    the two words before, the word after and what stands before the value in its
    own word, back to the value before it, in lower case.
    """
    suspect = docs.where(F.col("text").rlike(CANDIDATE)).withColumn("words", words_of(F.col("text")))

    def described(word: Column, i: Column) -> Column:
        near = F.array(F.get(F.col("words"), i - 2), F.get(F.col("words"), i - 1), F.get(F.col("words"), i + 1))
        return F.when(word.rlike(CANDIDATE), F.struct(i.alias("word_no"), word.alias("word"), near.alias("near")))

    found = suspect.select("doc_id", F.col("source").alias("path"), F.explode(
        F.filter(F.transform("words", described), lambda x: x.isNotNull())).alias("f"))
    parts = F.arrays_zip(F.regexp_extract_all("f.word", F.lit(CANDIDATE), F.lit(0)).alias("value"),
                         F.split("f.word", CANDIDATE).alias("before"))
    found = found.select("doc_id", "path", F.col("f.word_no").alias("word_no"), F.col("f.near").alias("near"),
                         F.explode(parts).alias("part")).where("part.value is not null")
    near = F.concat("near", F.array("part.before"))
    plain = F.transform(near, lambda w: F.regexp_replace(F.lower(F.coalesce(w, F.lit(""))), r"[^\p{L}=:]+", ""))
    return found.select("doc_id", "path", "word_no", F.col("part.value").alias("value"), plain.alias("neighbours"))


def dictionary(docs: DataFrame) -> DataFrame:
    """Frequent words of the corpus: (entry)."""
    words = docs.select(F.explode(words_of(F.lower("text"))).alias("entry"))
    counts = written(words.groupBy("entry").agg(F.count(F.lit(1)).alias("n")), "dictionary")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    low, high = WORD_LETTERS
    return counts.where((F.col("n") >= max(2, SHARE * total)) & F.col("entry").rlike(rf"^\p{{L}}{{{low},{high}}}$")).select(
        "entry")


def with_features(findings: DataFrame, entries: DataFrame) -> DataFrame:
    """Numbers that describe the value of each finding, and the words near it and in its path.

    ``coverage`` is the share of the value's characters inside dictionary words,
    worked out once per different value.
    """
    low, high = WORD_LETTERS
    # What follows each character, up to the longest word, so that no row carries a whole value.
    ahead = F.regexp_extract_all(F.lower("value"), F.lit(f"(?=(.{{{low},{high}}}))"), F.lit(1))
    values = findings.groupBy(F.sha2("value", 256).alias("value_key")).agg(F.first("value").alias("value"))
    places = values.select("value_key", F.posexplode(ahead).alias("at", "ahead"))
    parts = places.select("value_key", "at", F.explode(F.sequence(F.lit(low), F.length("ahead"))).alias("width"),
                          "ahead").withColumn("entry", F.col("ahead").substr(F.lit(1), F.col("width")))
    covered = parts.join(entries, "entry").select(
        "value_key", F.explode(F.sequence("at", F.col("at") + F.col("width") - 1)).alias("at")).distinct().groupBy(
        "value_key").agg(F.count(F.lit(1)).alias("covered"))
    size = F.greatest(F.length("value"), F.lit(1))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        "value", "[a-z]+", "a"), "[A-Z]+", "b"), "[0-9]+", "c"), r"[+/_\-]+", "d")

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace("value", pattern, "")) / size

    path = F.lower(F.coalesce("path", F.lit("")))
    return findings.withColumn("value_key", F.sha2("value", 256)).join(covered, "value_key", "left").withColumns({
        "length": F.length("value").cast("double"),
        "digits": share("[^0-9]"), "capitals": share("[^A-Z]"), "signs": share(r"[^+/_\-]"),
        "transitions": (F.length(kinds) - 1) / size,
        "variety": F.size(F.array_distinct(F.split("value", ""))) / size,
        "coverage": F.coalesce("covered", F.lit(0)) / size,
        "in_test_path": path.rlike("test|example|sample|fixture|mock|doc").cast("double"),
        "path_words": F.filter(F.split(path, r"[^\p{L}]+"), lambda w: w != ""),
    }).drop("covered", "value_key")


def train_forest(reviewed: DataFrame, entries: DataFrame, seed: int = 5) -> PipelineModel | None:
    """A forest that tells secrets from false alarms; None if ``reviewed`` lacks one of the two.

    ``reviewed`` has path, value, neighbours and is_secret.  At most SAMPLE rows,
    chosen by hash, are used.
    """
    labelled = reviewed.where(F.col("is_secret").isNotNull() & F.col("value").isNotNull())
    sample = labelled.orderBy(F.xxhash64("value", "path", F.lit(seed)), "value").limit(SAMPLE)
    rows = written(with_features(sample, entries).withColumn("label", F.col("is_secret").cast("double")), "reviewed")
    if rows.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="neighbours", outputCol="near_words", numFeatures=128, binary=True),
        HashingTF(inputCol="path_words", outputCol="path_hash", numFeatures=16, binary=True),
        VectorAssembler(inputCols=[*_NUMBERS, "near_words", "path_hash"], outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=8, featureSubsetStrategy="onethird", seed=seed),
    ]).fit(rows)


def scan_secrets(docs: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Possible secrets in ``docs`` (doc_id, text, source) with the forest's verdict.

    One row per finding: doc_id, path, word_no (place among the words), value,
    probability and is_secret.  Texts without candidates, null ones included,
    give no rows; repeated rows give repeated findings.  Unless ``reviewed``
    holds both secrets and false alarms, nothing can be ruled out: every finding
    counts as a secret, with a null probability.
    """
    entries = written(dictionary(docs), "dictionary-entries")
    model = train_forest(reviewed, entries)
    if model is None:
        return find_candidates(docs).select("doc_id", "path", "word_no", "value", F.lit(None).cast("double").alias(
            "probability"), F.lit(True).alias("is_secret"))
    scored = model.transform(with_features(find_candidates(docs), entries))
    chance = F.element_at(vector_to_array("probability"), 2)
    return scored.select("doc_id", "path", "word_no", "value", chance.alias("probability"),
                         (chance >= 0.5).alias("is_secret"))
