"""Align the tokens of two tokenizers over the same texts."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import corpus_table, written
from shelfwise.llm.hashing import text_chunks
from shelfwise.llm.pieces import default_model, ragged

CHUNK_BYTES = 1 << 20
#: The fast encoder gives up on very long runs of spaces, so longer texts go to the other one.
LONG_TEXT = 200_000
#: How byte-level tokenizers cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_OUTPUTS = {
    "n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "n_group_links": "bigint",
    "a_ids": "array<int>", "b_ids": "array<int>", "groups": "string",
    "overlaps": "array<struct<a:int,b:int,bytes:int>>", "pairs": "array<struct<a:int,b:int,n:int>>",
}


@dataclass
class Incidence:
    """A 0/1 matrix in compressed rows: ``columns[starts[i]:starts[i + 1]]`` are the ones of row i, in order."""

    starts: np.ndarray
    columns: np.ndarray


def row_products(a: Incidence, b: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nonzero entries of A B as (row, column, value), by Gustavson's method.

    Row i of the product is the sum of the rows of B that row i of A names.
    """
    width = np.diff(b.starts)[a.columns]
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), width)
    columns = b.columns[ragged(b.starts[a.columns], width)]
    if len(rows) and np.any((np.diff(columns) < 0) & (np.diff(rows) == 0)):
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
    new = np.ones(len(rows) + 1, dtype=bool)
    new[1:-1] = (np.diff(rows) != 0) | (np.diff(columns) != 0)
    first = np.flatnonzero(new)
    return rows[first[:-1]], columns[first[:-1]], np.diff(first)


def tokens_by_bytes(lengths: np.ndarray) -> Incidence:
    """Which bytes each token covers, for tokens that follow each other without gaps."""
    starts = np.concatenate([[0], np.cumsum(lengths)])
    return Incidence(starts, np.arange(starts[-1]))


def bytes_by_tokens(lengths: np.ndarray) -> Incidence:
    """The transpose: the token over each byte."""
    return Incidence(np.arange(int(lengths.sum()) + 1), np.repeat(np.arange(len(lengths)), lengths))


def group_rows(a_group: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Product of the two token-group incidence matrices: for each A token, the B tokens of its group.

    The tokens of a group follow each other, so each row of the product is one
    run.  It is given as the first B token and their number; the links of a
    group with many tokens on both sides are never spelled out.
    """
    first = np.searchsorted(b_group, a_group)
    return first, np.searchsorted(b_group, a_group, side="right") - first


def byte_vocabulary(tokens: dict[str, int]) -> list[bytes]:
    """Bytes of each id of a byte-level vocabulary.

    Such vocabularies write a byte as its Latin-1 character if that is visible,
    and as the next free character from 256 on if not.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in visible)
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    found = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        if all(c in byte_of for c in token):
            found[i] = bytes(byte_of[c] for c in token)
    return found


@dataclass
class BytePairs:
    """A byte-level BPE tokenizer, from the text of its JSON file.  Special tokens are plain text."""

    config: str

    @cached_property
    def _slow(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.config)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def vocabulary(self) -> list[bytes]:
        return byte_vocabulary(json.loads(self.config)["model"]["vocab"])

    @cached_property
    def _fast(self):
        import tiktoken

        special = {t["content"] for t in json.loads(self.config)["added_tokens"]}
        ranks = {t: i for i, t in enumerate(self.vocabulary) if t and t.decode("latin-1") not in special}
        return tiktoken.Encoding("byte-pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text with a space before it."""
        return [self._fast.encode_ordinary(" " + t) if len(t) < LONG_TEXT
                else self._slow.encode(" " + t, add_special_tokens=False).ids for t in texts]


@dataclass
class PieceModel:
    """A SentencePiece tokenizer, from the bytes of its model file."""

    proto: bytes

    @cached_property
    def _model(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.proto)

    @cached_property
    def vocabulary(self) -> list[bytes]:
        model = self._model
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        return [bytes([int(name[3:-1], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
                for i, name in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; the model adds the space."""
        return self._model.encode(texts, num_threads=1)


def load_tokenizers(a_file: str, b_file: str) -> tuple[BytePairs, PieceModel]:
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        return BytePairs(a.read()), PieceModel(b.read())


def exact_ids(tokenizer: BytePairs | PieceModel, texts: list[str], wanted: list[bytes]) -> list[list[int]]:
    """Ids of each text, or none where their bytes don't give back what is ``wanted``."""
    piece = tokenizer.vocabulary.__getitem__
    return [ids if b"".join(map(piece, ids)) == want else [] for ids, want in zip(tokenizer.encode(texts), wanted)]


def group_texts(a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray,
                a_cuts: np.ndarray, b_cuts: np.ndarray, names: list[str], n_a: int) -> list[str]:
    """``a1,a2|b1;a3|b2,b3``: the ids of each group, for every text between the cuts.

    ``names`` has each A id with a comma and with a bar, then each B id with a
    comma and with a semicolon.
    """
    a_last = np.append(np.diff(a_group) != 0, True)
    b_last = np.append(np.diff(b_group) != 0, True)
    codes = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
    codes[np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)] = a_ids * 2 + a_last
    codes[np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, side="right")] = 2 * n_a + b_ids * 2 + b_last
    cuts = (a_cuts + b_cuts).tolist()
    return ["".join(map(names.__getitem__, codes[i:j].tolist()))[:-1] for i, j in zip(cuts[:-1], cuts[1:])]


def _lists(cuts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), values)


def _structs(**columns: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in columns.values()], names=list(columns))


def _aligner(shared, outputs: tuple[str, ...]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def aligned(texts: list[str | None], a_names: list[str], a, b) -> dict[str, pa.Array]:
        some = [t or "" for t in texts]
        wanted = [b" " + t.encode() if t else b"" for t in some]
        b_lists = exact_ids(b, some, wanted)
        a_lists = exact_ids(a, some, [want if ids else b"" for want, ids in zip(wanted, b_lists)])
        b_lists = [ids if other else [] for ids, other in zip(b_lists, a_lists)]
        a_cuts, b_cuts = (np.cumsum([0, *map(len, lists)]) for lists in (a_lists, b_lists))
        a_ids, b_ids = (np.fromiter((i for ids in lists for i in ids), np.int64, cuts[-1])
                        for lists, cuts in ((a_lists, a_cuts), (b_lists, b_cuts)))
        a_size, b_size = (np.array([len(v) for v in t.vocabulary])[ids] for t, ids in ((a, a_ids), (b, b_ids)))
        a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
        over_a, over_b, shared_bytes = row_products(tokens_by_bytes(a_size), bytes_by_tokens(b_size))
        together = a_end[over_a] == b_end[over_b]
        link_a, link_b = over_a[together], over_b[together]
        ends = a_end[link_a]
        a_group, b_group = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end)
        link_cuts = np.searchsorted(link_a, a_cuts)
        found = {"n_a": np.diff(a_cuts), "n_b": np.diff(b_cuts), "n_groups": np.diff(link_cuts), "n_links": np.diff(link_cuts)}
        if "n_group_links" in outputs:
            totals = np.concatenate([[0], np.cumsum(group_rows(a_group, b_group)[1])])
            found["n_group_links"] = np.diff(totals[a_cuts])
        found = {k: pa.array(v.astype(np.int64)) for k, v in found.items()}
        found |= {"a_ids": _lists(a_cuts, pa.array(a_ids.astype(np.int32))), "b_ids": _lists(b_cuts, pa.array(b_ids.astype(np.int32)))}
        if "groups" in outputs:
            found["groups"] = pa.array(group_texts(a_ids, b_ids, a_group, b_group, a_cuts, b_cuts, a_names, len(a.vocabulary)))
        if "overlaps" in outputs:
            text = np.searchsorted(a_cuts, over_a, side="right") - 1
            found["overlaps"] = _lists(np.searchsorted(over_a, a_cuts), _structs(
                a=over_a - a_cuts[text], b=over_b - b_cuts[text], bytes=shared_bytes))
        if "pairs" in outputs:
            text = np.searchsorted(a_cuts, link_a, side="right") - 1
            n_b = len(b.vocabulary)
            keys, counts = np.unique((text * len(a.vocabulary) + a_ids[link_a]) * n_b + b_ids[link_b], return_counts=True)
            found["pairs"] = _lists(np.searchsorted(keys, np.arange(len(texts) + 1) * len(a.vocabulary) * n_b), _structs(
                a=keys // n_b % len(a.vocabulary), b=keys % n_b, n=counts))
        return found

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = shared.value
        names = [f"{i}{mark}" for i in range(len(a.vocabulary)) for mark in ",|"]
        names += [f"{i}{mark}" for i in range(len(b.vocabulary)) for mark in ",;"]
        for batch in batches:
            texts = batch.column("text")
            for row, _, offsets in text_chunks(texts, CHUNK_BYTES):
                part = batch.slice(row, len(offsets) - 1)
                found = aligned(part.column("text").to_pylist(), names, a, b)
                rest = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), *(found[c] for c in outputs)],
                                                 names=[*rest, *outputs])

    return run


def align_tokens(docs: DataFrame, tokenizers: tuple[BytePairs, PieceModel], outputs: tuple[str, ...] = tuple(_OUTPUTS)) -> DataFrame:
    """Encode every ``text`` with both tokenizers and say which tokens meet.

    Both cover the same bytes, a space and the text.  ``outputs`` names the
    columns that replace ``text``:

    - ``a_ids``, ``b_ids``, ``n_a``, ``n_b``: the tokens and their numbers.
    - ``overlaps``: pairs of tokens, by place, that share bytes, and how many.
    - ``n_links``, ``pairs``: overlapping tokens that end at the same byte, and
      how often each pair of ids does in the text.
    - ``groups``, ``n_groups``: the shortest runs of tokens that cover the same
      bytes on both sides, written as ``a1,a2|b1;a3|b2,b3``.
    - ``n_group_links``: pairs of tokens that share a group.

    Null and empty texts, and those that a tokenizer can't give back exactly,
    have no tokens: zeros, empty lists and an empty string.  Other columns stay;
    those named like an output are replaced.
    """
    plain = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in outputs])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema if f.name != "text"),
                        *(f"{c} {_OUTPUTS[c]}" for c in outputs)])
    return plain.mapInArrow(_aligner(docs.sparkSession.sparkContext.broadcast(tokenizers), outputs), schema)


def common_partners(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs`` by ``n_best`` and ``count_sum``, which weigh each link by its pair's count in all rows.

    ``n_best`` counts the links to the A id that the B id is most often linked
    with, ties included; ``count_sum`` adds up the counts of all links.

    Tokens that end together are each other's suffixes, so there are no more
    different pairs than bytes in both vocabularies, and the counts can go to
    every task.
    """
    plain = [c for c in aligned.columns if c != "pairs"]
    kept = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    pairs = kept.select("row", F.inline("pairs"))
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = counts.groupBy(F.col("b").alias("most_b")).agg(F.max("count").alias("most"))
    known = written(counts.join(most, F.col("b") == F.col("most_b")).select("a", "b", "count", "most"), "id-pairs")
    sums = pairs.join(F.broadcast(known), ["a", "b"]).groupBy(F.col("row").alias("sums_row")).agg(
        F.sum(F.when(F.col("count") == F.col("most"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return kept.join(sums, F.col("row") == F.col("sums_row"), "left").select(
        *[F.col(f"`{c}`") for c in plain], F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"))


def default_tokenizers() -> tuple[BytePairs, PieceModel]:
    return load_tokenizers(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), default_model())


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how its tokens under two public tokenizers line up, with a digest of all groups."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, default_tokenizers(), ("n_a", "n_b", "n_groups", "n_links", "groups", "pairs"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    slim = aligned.withColumn("groups_sha256", digest).drop("groups")
    return common_partners(slim).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
