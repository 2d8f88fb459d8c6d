"""Text operators against brute force on small rows; all texts are made up for the test."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import language_model, lines, mixing, near_copies, quality, repeated_text

ODD = [None, "", "   \n\t ", "one", "é ñ 中文 🎉", "word " * 3000, "x" * 5000, "\n\n\n"]
SCHEMA = "doc_id long, text string, lang string, source string, n long, other string, before int, row string"


def sentences(rng, n):
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 8))) for _ in range(60)]
    return [" ".join(rng.choice(words) for _ in range(rng.randint(4, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = sentences(rng, 40)
    made = ["\n".join(rng.choice(base) for _ in range(rng.randint(1, 6))) for _ in range(120)]
    near = []
    for text in made[:40]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    return made + near + ODD + made[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 1, "o", 2, "r") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], None, None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().lower().split()


def test_near_copies_match_an_exact_join(docs, empty, texts):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[g] == g for g in group):
            break
    found = {r.doc_id: r for r in near_copies.near_copies(docs).collect()}
    assert found[None].kept
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [
        (len(s), g) for s, g in zip(sets, group)]
    assert near_copies.near_copies(empty).count() == 0


def test_repeated_text_matches_brute_force(docs, empty, texts, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 5000)
    first = {}
    raw = [(t or "").encode() for t in texts]
    for i, t in enumerate(raw):
        for at in range(len(t) - 49):
            first.setdefault(t[at:at + 50], i)
    found = {r.doc_id: r for r in repeated_text.remove_repeated_text(docs).collect()}
    for i, t in enumerate(raw):
        gone = bytearray(len(t))
        for at in range(len(t) - 49):
            if first[t[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        assert tuple(found[i])[1:] == (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    assert repeated_text.remove_repeated_text(empty).count() == 0


def test_merge_knows_prefixes():
    rng = random.Random(2)

    def shared(keys):
        return [0, *(next((i for i in range(6) if a[i] != b[i]), 6) for a, b in zip(keys, keys[1:]))][:len(keys)]

    runs = [sorted(bytes(rng.choice(b"ab") for _ in range(6)) for _ in range(rng.randint(0, 30))) for _ in range(5)]
    order, lengths = repeated_text.merge_runs(
        [[int.from_bytes(k, "big") for k in r] for r in runs], [shared(r) for r in runs], 6)
    rest = [iter(r) for r in runs]
    merged = [next(rest[r]) for r in order]
    assert merged == sorted(k for r in runs for k in r)
    assert lengths == shared(merged)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_lines_match_brute_force(spark, empty, edits):
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(18, 34))) for _ in range(25)]

    def changed(line, n):
        for _ in range(n):
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice(["", "x", line[at] + "y"]) + line[at + 1:]
        return line

    rows = [(i, "\n".join([*(changed(rng.choice(base), rng.randint(0, 4)) for _ in range(4)), "short"]), "x")
            for i in range(60)] + [(60, None, None), (61, "", None)]
    seen, want = [], {}
    for i, text, _ in rows:
        kept = []
        for line in (text or "").split("\n"):
            if len(line.strip()) < 20 or not any(
                    abs(len(line) - len(s)) <= edits and distance(line, s) <= edits for s in seen):
                kept.append(line)
            if len(line.strip()) >= 20:
                seen.append(line)
        want[i] = None if text is None else "\n".join(kept)
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, stay string"), edits)
    assert found.columns == ["doc_id", "text", "stay", "n_lines", "n_dropped"]
    assert {r.doc_id: r.text for r in found.collect()} == want
    assert lines.drop_repeated_lines(empty, edits).count() == 0


@pytest.mark.parametrize("edits", [1, 2])
def test_lines_with_a_common_half_meet_only_near_ones(spark, edits, monkeypatch):
    monkeypatch.setattr(lines, "CROWD", 5)
    rng = random.Random(9)
    shared = "all of these begin alike: "
    made = sorted({shared + "".join(rng.choice("abcdefghijklmnop") for _ in range(26)) for _ in range(300)})
    near = [line[:at] + rng.choice(["", "#", line[at] + "#"]) + line[at + 1:] for line in made[::10] for at in (30, 45)]
    every = sorted({*made, *near})
    table = spark.createDataFrame(list(enumerate(every)), "line_hash long, line string").withColumn(
        "counts", lines.letter_counts(F.col("line")))
    pairs = {(r.a, r.b) for r in lines.close_pairs(table, edits).collect()}
    want = {(i, j) for j, b in enumerate(every) for i, a in enumerate(every[:j])
            if abs(len(a) - len(b)) <= edits and distance(a, b) <= edits}
    assert len(want) >= 60 and want <= pairs
    assert len(pairs) < 20 * len(every)


def test_base_scores_are_exact_and_pairs_help(docs, empty, texts):
    tokens = [[*words(t), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    count = Counter(t for ts, h in zip(tokens, held) if not h for t in ts)
    count.update([*words(texts[0]), None])
    total = sum(count.values())
    found = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    for i, ts in enumerate(tokens):
        r = found[i]
        base = sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in ts)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[i], len(ts), sum(count[t] > 0 for t in ts), total)
        assert r.base_score == pytest.approx(base)
    assert sum(r.score for r in found.values() if r.held_out) > sum(r.base_score for r in found.values() if r.held_out)
    assert language_model.score_texts(empty).count() == 0


def test_rare_pairs_count_in_a_large_corpus(spark, monkeypatch):
    # With this share only the commonest words and pairs are frequent, as in a corpus of millions of words.
    monkeypatch.setattr(language_model, "SHARE", 0.02)
    rng = random.Random(4)
    names = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(3000)]
    texts = [" ".join(names[k:k + 20]) for k in range(0, 3000, 20)]
    tokens = [[None, *t.split(), None] for t in texts]
    learned = [ts for i, ts in enumerate(tokens) if zlib.crc32(str(i).encode()) % 7 != 2]
    count = Counter(t for ts in learned for t in ts[1:])
    pairs = {p: n for p, n in Counter(p for ts in learned for p in zip(ts, ts[1:])).items() if n >= 2}
    given = Counter()
    for (h, _), n in pairs.items():
        given[h] += n
    space = sum(count.values()) + len(count) + 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(docs).collect()}
    for i, ts in enumerate(tokens):
        want = sum(math.log10(pairs.get((h, w), 0) / (count[h] + 2) + (1 - given[h] / (count[h] + 2)) * (count[w] + 1) / space)
                   for h, w in zip(ts, ts[1:]))
        assert found[i] == pytest.approx(want)


def test_mix_meets_its_targets(docs, empty, texts):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts) + 1
    assert all(0 <= r.mix_copies <= 2 for r in rows)
    assert rows[0].other == "o" or rows[0].other is None
    target = {r.source: r.mix_target for r in rows}
    size = {r.source: r.mix_source_size for r in rows}
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 for s in size)
    again = mixing.mix_sources(docs).collect()
    assert sorted((str(r.doc_id), r.mix_copies) for r in rows) == sorted((str(r.doc_id), r.mix_copies) for r in again)
    assert mixing.mixed_documents(docs).count() == sum(r.mix_copies for r in rows)
    assert mixing.mix_sources(empty).count() == 0


def test_quality_counts_match_brute_force(docs, empty, texts):
    found = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        w = (text or "").encode().split()
        runs = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        twice = {k + d for k in range(len(w) - 7) if runs[tuple(w[k:k + 8])] > 1 for d in range(8)}
        full = [x for x in (text or "").split("\n") if x.strip()]
        r = found[i]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(w), len(twice), len(full) - len(set(full)))
        assert r.base_failed == (len(w) < 20 or 100 * len(twice) > 30 * len(w))
        assert not (r.kept and r.base_failed)
    assert quality.judge_quality(empty).count() == 0


def test_filters_keep_clashing_columns(spark):
    rows = [(1, " ".join(f"word{i}" for i in range(40)), "en", "s", 7, 8), (2, "too short", "en", "s", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, bad_id long, bad_key long")
    assert [tuple(r) for r in quality.good_documents(docs).collect()] == rows[:1]
    copies = docs.union(docs.where("doc_id = 1").withColumn("doc_id", F.lit(3).cast("long"))).withColumnRenamed("bad_id", "gone_id")
    assert sorted(r.doc_id for r in near_copies.without_near_copies(copies).collect()) == [1, 2]
