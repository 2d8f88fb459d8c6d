"""Piece encoding, language identification, secret findings and vectors; all rows are made up for the test."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import languages, near_vectors, pieces, secrets

TEXTS = [None, "", "Hello  world, this is\nnew", "ñandú ▁ x   ", "中文 test  🎉", "a" * 300, "   ", "<s> </s> <0x41>"]


@pytest.fixture(scope="module")
def model_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.default_model()


def test_pieces_give_the_text_back(spark, model_file):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("piece_ids", F.lit(1))
    rows = pieces.decode_texts(pieces.encode_texts(docs, model_file), model_file).collect()
    assert {r.doc_id: r.decoded for r in rows} == dict(enumerate(TEXTS))
    assert pieces.encode_texts(docs.limit(0), model_file).count() == 0


def test_segmentation_is_the_best_one(model_file):
    vocabulary = pieces.load_pieces(model_file)
    plain = {t: i for i, t in enumerate(vocabulary.text) if t and i not in set(vocabulary.single)}
    for text in filter(None, TEXTS):
        data = text.encode()
        ids, cuts = pieces.encode(vocabulary, np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        data, best = b" " + data, [0.0]
        for end in range(1, len(data) + 1):
            options = [best[end - 1] + vocabulary.score[vocabulary.single[data[end - 1]]]]
            options += [best[k] + vocabulary.score[plain[data[k:end]]]
                        for k in range(max(0, end - 48), end) if data[k:end] in plain]
            best.append(max(options))
        assert vocabulary.score[ids].sum() == pytest.approx(best[-1])
        assert cuts.tolist() == [0, len(ids)]


def test_languages_of_held_out_texts(spark):
    words = {"aa": "kato lumi sora niva", "bb": "brugh strend klompf zwart", "cc": "xi qua jiao zhe"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[lang].split(), 12)), lang) for i in range(150) for lang in [list(words)[i % 3]]]
    odd = [(200, None, "aa"), (201, "", "aa"), (202, "123 !!", None), (203, "kato lumi kato", None), (None, "kato", None)]
    found = {r.doc_id: r for r in languages.identify_languages(
        spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows if found[i].held_out)
    assert [found[i].lang_pred for i in (200, 201, 202, 203)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    unlabelled = spark.createDataFrame([(1, "kato", None)], "doc_id long, text string, lang string")
    assert languages.identify_languages(unlabelled).first().lang_pred == "und"


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.08).tolist(), int(i % 30) % 2) for i in range(600)]
    rows += [(1000 + i, rows[3][1], 1) for i in range(40)]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, rows[3][1], None),
           (2004, [None] * 16, 1), (2005, [], 1)]
    found = {r.vec_id: r for r in near_vectors.near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    got = np.array([found[r[0]].n_links for r in rows])
    assert (got <= links.sum(axis=1)).all()
    assert got.sum() >= 0.97 * links.sum() > 0
    assert all(found[i].n_links == 0 and found[i].kept for i, _, _ in odd)
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_links_inside_a_large_group_of_near_copies(spark, monkeypatch):
    # As many pivots as a table of some ten thousand vectors has.
    monkeypatch.setattr(near_vectors, "PIVOTS", (128, 4096))
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(900, 32))
    rows[::3] = rows[0] + rng.normal(size=(300, 32)) * 0.09
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    found = near_vectors.near_vectors(spark.createDataFrame(
        [(i, row.tolist(), 1) for i, row in enumerate(rows)], "vec_id long, embedding array<double>, label int"))
    assert links.sum() > 300 * 100
    assert {r.vec_id: r.n_links for r in found.collect()} == dict(enumerate(links.tolist()))


def test_every_candidate_in_a_word_is_found(spark):
    # The keys are made up for the test.
    docs = spark.createDataFrame([
        (1, "see https://api.example.com/v1/users/12345?token=0f3c9a7be1d24c6f8a5b now", "a"),
        (2, '{"id":"20240101123456","api_key":"9b1d0f3c7be1d24c6f8a"}', "a"),
    ], "doc_id long, text string, source string")
    found = {(r.doc_id, r.word_no, r.value): r.neighbours[3] for r in secrets.find_candidates(docs).collect()}
    assert found == {
        (1, 1, "com/v1/users/12345"): "https:apiexample", (1, 1, "0f3c9a7be1d24c6f8a5b"): "token=",
        (2, 0, "20240101123456"): "id:", (2, 0, "9b1d0f3c7be1d24c6f8a"): "apikey:"}


def test_secrets_are_told_from_false_alarms(spark):
    key = F.sha2(F.col("id").cast("string"), 256)
    made = spark.range(300).select(
        F.col("id").alias("doc_id"), F.lit("src/app").alias("source"),
        F.when(F.col("id") % 2 == 0, F.concat(F.lit("the token = "), F.substring(key, 1, 32))).otherwise(
            F.concat(F.lit("see chapter_"), F.col("id"), F.lit("_of_the_manual"))).alias("text"),
        (F.col("id") % 2 == 0).alias("is_secret"))
    reviewed = secrets.find_candidates(made).join(made.select("doc_id", "is_secret"), "doc_id")
    docs = spark.createDataFrame([
        (1, "x token = 0f3c9a7be1d24c6f8a5b0e9d7c6b5a41 end", "a"), (2, "see chapter_9_of_the_manual", "a"), (3, None, None),
        (4, "", "a")], "doc_id long, text string, source string")
    found = {r.doc_id: r.is_secret for r in secrets.scan_secrets(docs, reviewed).collect()}
    assert found == {1: True, 2: False}
