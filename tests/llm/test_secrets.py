"""Secret findings in extreme texts; all texts and values are made up for the test."""

import re

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import secrets

DOCS = "doc_id long, text string, source string"
REVIEWED = "doc_id long, path string, word_no int, value string, neighbours array<string>, is_secret boolean"
LONG = 1_000_000


def test_candidates_equal_a_plain_search(spark):
    texts = ["ab12cd34ef56", "short1 ab12cd34ef5", '{"id":"20240101123456","key":"Zx9Zx9Zx9Zx9Zx9"}', "onlylettersandnothingelse",
             "a=lettersfirstthen1;b=1thenletters", "é123456789012é", None, "", "////////////1", "x" * 11 + "1!" + "y" * 12]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], DOCS)
    found = sorted((r.doc_id, r.value) for r in secrets.find_candidates(docs).collect())
    runs = [(i, run) for i, text in enumerate(texts) for run in re.findall(r"[A-Za-z0-9+/_\-]+", text or "")]
    assert found == sorted((i, run) for i, run in runs if len(run) >= 12 and re.search("[0-9]", run))


def test_coverage_equals_a_plain_count(spark):
    entries = ["data", "base", "database", "word", "pass"]
    values = ["databaseword12", "DATAxxbase99999", "passwordpass1", "1234567890123", "xdat1abasedat"]
    findings = spark.createDataFrame([(v, "a", [""]) for v in values * 2], "value string, path string, neighbours array<string>")
    table = spark.createDataFrame([(e,) for e in entries], "entry string")
    found = {(r.value, round(r.coverage, 9)) for r in secrets.with_features(findings, table).collect()}

    def share(value):
        inside = {m.start() + i for e in entries for m in re.finditer(f"(?={e})", value.lower()) for i in range(len(e))}
        return round(len(inside) / len(value), 9)

    assert found == {(v, share(v)) for v in values}


@pytest.mark.parametrize("texts", [[], ["x" * LONG, "ab1/" * (LONG // 4), None]])
def test_extreme_texts_without_reviewed_findings(spark, texts):
    docs = spark.createDataFrame([(i, text, "web") for i, text in enumerate(texts)], DOCS)
    found = secrets.scan_secrets(docs, spark.createDataFrame([], REVIEWED)).collect()
    assert [(r.doc_id, len(r.value), r.probability, r.is_secret) for r in found] == ([(1, LONG, None, True)] if texts else [])


def test_a_long_value_is_described(spark):
    findings = spark.createDataFrame([("ab1/" * (LONG // 4), "a", [""])], "value string, path string, neighbours array<string>")
    row = secrets.with_features(findings, spark.createDataFrame([("word",)], "entry string")).select(
        "coverage", "digits", F.length("value").alias("n")).first()
    assert (row.coverage, row.digits, row.n) == (0.0, 0.25, LONG)
