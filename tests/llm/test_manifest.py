"""The manifest against a plain Merkle tree built in memory; all rows are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import manifest

SCHEMA = "tree string, id long, leaf string, root string, start int"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, fanout):
    """Top of a list of nodes, and the siblings of each on the way up."""
    paths, place, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        runs = [level[i:i + fanout] for i in range(0, len(level), fanout)]
        for path, at in zip(paths, place):
            path += [x for k, x in enumerate(runs[at // fanout]) if k != at % fanout]
        place, level = [at // fanout for at in place], [H(*run) for run in runs]
    return level[0], paths


def expected(rows, fanout):
    """{(tree, id, leaf): [(subroot, root, digest of all siblings), ...]} for rows of (tree, id, leaf)."""
    trees = {}
    for tree, key, leaf in rows:
        trees.setdefault((tree is not None, (tree or "").encode(), tree), []).append((key is not None, key or 0, leaf, key))
    names = sorted(trees)
    tops = {name: climb([x[2] for x in sorted(trees[name])], fanout) for name in names}
    root, trunk = climb([tops[name][0] for name in names], fanout)
    found = {}
    for name, above in zip(names, trunk):
        for (_, _, leaf, key), path in zip(sorted(trees[name]), tops[name][1]):
            found.setdefault((name[2], key, leaf), []).append((tops[name][0], root, H(*path, *above)))
    return {k: sorted(v) for k, v in found.items()}


def proved(df, fanout):
    out = manifest.merkle_manifest(df, fanout).withColumns({
        "proof": manifest.proof_digest(F.col("steps")), "folded": manifest.fold_proof(F.col("leaf"), F.col("steps"))})
    found = {}
    for r in out.collect():
        assert r.folded == r.root
        found.setdefault((r.tree, r.id, r.leaf), []).append((r.subroot, r.root, r.proof))
    return {k: sorted(v) for k, v in found.items()}


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_equal_a_plain_tree(spark, fanout, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK", 16)
    ids = [*range(0, 300, 3), 70_000, 70_001, 1 << 22, (1 << 40) + 5, (1 << 62), -5, -70]
    rows = [("en", i, H(str(i))) for i in ids]
    rows += [(None, i, H("n", str(i))) for i in range(17)] + [("é", 4, H("one"))] + [("zz", i, H("z", str(i))) for i in (9, 2)]
    df = spark.createDataFrame([(*r, "old", 1) for r in rows], SCHEMA).repartition(5)
    assert proved(df, fanout) == expected(rows, fanout)


def test_repeated_null_and_missing_ids(spark):
    rows = [("en", 5, H("a")), ("en", 5, H("a")), ("en", 5, H("b")), ("en", 4, H("c")), ("en", None, H("d")), ("en", 900, H("e")),
            ("en", None, H("f"))]
    assert proved(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), 2) == expected(rows, 2)
    one = spark.createDataFrame([(None, None, H("a"), "x", 1)], SCHEMA)
    assert proved(one, 2) == {(None, None, H("a")): [(H("a"), H("a"), H())]}
    assert proved(one.limit(0), 2) == {}


def test_documents_and_tampering(spark, tmp_path):
    docs = [(i, t, "en" if i % 4 else None, None if i % 5 == 0 else "s", None if i % 3 == 0 else i)
            for i, t in enumerate([None, "", "é 中", "x" * 9000, *map(str, range(40))])]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    assert len(found) == len(docs)
    import zlib
    for i, text, lang, source, n_chars in docs:
        parts = ["-" if x is None else f"{len(str(x).encode())}:{x}" for x in (i, source, lang, n_chars, text)]
        assert found[i].leaf == H(*parts)
        assert found[i].verified == (zlib.crc32(str(i).encode()) % 7 != 0 or n_chars is None)
        assert found[i].verified == (found[i].folded_root == found[i].root)
