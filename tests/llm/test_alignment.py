"""Token alignment against a plain walk over the bytes; all texts are made up for the test."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import alignment

LETTERS = "abcdefg hij\nklmno   pqrstuvwxyzäé中🎉0123.,'"


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.default_tokenizers()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    plain = ["The quick brown fox jumps over the lazy dog. Überraschung am Nachmittag!", "<|endoftext|> and <s> </s>",
             "don't ▁ stop", " leading", "trailing  ", "\x00\t\r\n", "word " * 20_000, "x" * 30_000, " " * 250_000, "▁"]
    made = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(1, 200))) for _ in range(60)]
    return [*plain, *made, made[0], None, ""]


def walked(texts, tokenizers):
    """Per text, what a walk over all byte ends gives."""
    a, b = tokenizers
    slow = Tokenizer.from_str(a.config)
    slow.encode_special_tokens = True
    rows, total = [], Counter()
    for text in texts:
        a_ids, b_ids = (slow.encode(" " + text, add_special_tokens=False).ids, b.encode([text])[0]) if text else ([], [])
        whole = (" " + text).encode() if text else b""
        if b"".join(b.vocabulary[i] for i in b_ids) != whole:
            a_ids, b_ids = [], []
        a_end = {int(e): i for i, e in enumerate(np.cumsum([len(a.vocabulary[i]) for i in a_ids]))}
        b_end = {int(e): i for i, e in enumerate(np.cumsum([len(b.vocabulary[i]) for i in b_ids]))}
        links, groups, i, j = Counter(), [], 0, 0
        for end in sorted(a_end.keys() & b_end.keys()):
            links[a_ids[a_end[end]], b_ids[b_end[end]]] += 1
            groups.append((a_ids[i:a_end[end] + 1], b_ids[j:b_end[end] + 1]))
            i, j = a_end[end] + 1, b_end[end] + 1
        total += links
        rows.append((len(a_ids), len(b_ids), groups, links))
    most = {}
    for (_, y), n in total.items():
        most[y] = max(n, most.get(y, 0))
    for n_a, n_b, groups, links in rows:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (n_a, n_b, len(groups), links.total(), sum(n for p, n in links.items() if total[p] == most[p[1]]),
               sum(n * total[p] for p, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_documents_equal_a_walk(spark, texts, tokenizers, tmp_path):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r)[1:] for r in alignment.document_alignment(spark, str(tmp_path)).collect()}
    assert [found[i] for i in range(len(texts))] == list(walked(texts, tokenizers))


def test_all_outputs_and_clashing_columns(spark, tokenizers):
    rows = [(1, "Straßenbahn fahren", "x"), (1, None, "y"), (None, "a", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, groups string").withColumnRenamed("groups", "n_a")
    long, none, short = alignment.align_tokens(df, tokenizers).collect()
    a, b = tokenizers
    a_bytes, b_bytes = ([t.vocabulary[i] for i in ids] for t, ids in ((a, long.a_ids), (b, long.b_ids)))
    assert b"".join(a_bytes) == b"".join(b_bytes) == " Straßenbahn fahren".encode()
    over = Counter()
    for x, y in zip((i for i, t in enumerate(a_bytes) for _ in t), (i for i, t in enumerate(b_bytes) for _ in t)):
        over[x, y] += 1
    assert {(o.a, o.b): o.bytes for o in long.overlaps} == over
    sizes = [[len(side.split(",")) for side in g.split("|")] for g in long.groups.split(";")]
    assert long.n_group_links == sum(x * y for x, y in sizes)
    assert (none.n_a, none.a_ids, none.groups, none.overlaps, none.pairs) == (0, [], "", [], [])
    assert short.n_links == 1
    assert alignment.common_partners(alignment.align_tokens(df.limit(0), tokenizers)).count() == 0


def test_products_of_any_incidence_matrices():
    rng = np.random.default_rng(3)
    a, b = rng.random((7, 9)) < 0.4, rng.random((9, 8)) < 0.4
    rows = [alignment.Incidence(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1]) for m in (a, b)]
    i, j, n = alignment.row_products(*rows)
    found = np.zeros((7, 8), dtype=int)
    found[i, j] = n
    assert (found == a.astype(int) @ b.astype(int)).all() and (n > 0).all()


def test_byte_pairs_equal_the_file_s_own_tokenizer(tokenizers):
    rng = random.Random(8)
    slow = Tokenizer.from_str(tokenizers[0].config)
    slow.encode_special_tokens = True
    texts = ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0xD7FF), rng.randrange(0xE000, 0x1FFFF)]))
                     for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    assert tokenizers[0].encode(texts) == [slow.encode(" " + t, add_special_tokens=False).ids for t in texts]
