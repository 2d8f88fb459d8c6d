"""SentencePiece encoding and decoding: an Aho-Corasick automaton drives a single-pass Viterbi search."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import corpus_table
from shelfwise.llm.hashing import mixed, powers, text_chunks

CHUNK_BYTES = 1 << 22
_SPACE = 32
_BASE = 0xD1342543DE82EF95


@dataclass
class Pieces:
    """A piece vocabulary and its automaton over bytes.

    State 0 is the root.  ``step[state * 256 + byte]`` is the next state.
    ``piece[state]`` is the piece that ends there or -1, and ``link[state]`` the
    state of the next shorter piece that ends there too, or 0.
    """

    text: list[bytes]
    score: np.ndarray
    single: np.ndarray
    step: np.ndarray
    piece: np.ndarray
    link: np.ndarray

    @property
    def length(self) -> np.ndarray:
        return np.array([len(t) for t in self.text], dtype=np.int64)


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model that falls back to bytes.

    Scores are the model's own if they are log-probabilities.  A model built by
    merges only ranks its pieces; their probabilities then follow Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    texts, scores, single = [b""] * n, np.full(n, -np.inf), np.full(256, -1, dtype=np.int64)
    plain = []
    for i in range(n):
        if model.is_byte(i):
            byte = int(model.id_to_piece(i)[3:-1], 16)
            texts[i], single[byte] = bytes([byte]), i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            texts[i] = model.id_to_piece(i).replace("▁", " ").encode()
            scores[i] = model.get_score(i)
            plain.append(i)
    if np.array_equal(scores[plain], np.round(scores[plain])):
        scores[plain] = -np.log(1.0 - scores[plain]) - math.log(math.log(len(plain)) + 1)
    if (single < 0).any():
        raise ValueError("the model has no pieces for single bytes")
    scores[single] = scores[plain].min() - 10.0
    return build_automaton(texts, scores, single, plain)


def build_automaton(texts: list[bytes], scores: np.ndarray, single: np.ndarray, plain: list[int]) -> Pieces:
    children: list[dict[int, int]] = [{}]
    ends: list[int] = [-1]
    for i in plain:
        state = 0
        for byte in texts[i]:
            following = children[state].get(byte)
            if following is None:
                following = children[state][byte] = len(children)
                children.append({})
                ends.append(-1)
            state = following
        if ends[state] < 0 or scores[i] > scores[ends[state]]:
            ends[state] = i
    piece = np.array(ends, dtype=np.int32)
    step = np.zeros((len(children), 256), dtype=np.int32)
    fail, link = np.zeros(len(children), dtype=np.int32), np.zeros(len(children), dtype=np.int32)
    level = [0]
    while level:
        below = []
        for state in level:
            if state:
                back = fail[state]
                step[state] = step[back]
                link[state] = back if piece[back] >= 0 else link[back]
            for byte, following in children[state].items():
                fail[following] = step[state, byte] if state else 0
                step[state, byte] = following
                below.append(following)
        level = below
    return Pieces(texts, scores, single, step.ravel(), piece, link)


def best_pieces(pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """The best segmentation of each span of ``data``: all piece ids in order, and how many each span has.

    All spans advance together, one byte at a time.  At each place the output
    links list every piece that ends there, and each relaxes the best score.
    """
    order = np.argsort(starts - ends, kind="stable")
    begin, size = starts[order], (ends - starts)[order]
    base = np.concatenate([[0], np.cumsum(size + 1)])[:-1]
    best = np.zeros(int((size + 1).sum()))
    chosen = np.zeros(len(best), dtype=np.int32)
    length, score, byte_score = pieces.length, pieces.score, pieces.score[pieces.single]
    state = np.zeros(len(size), dtype=np.int64)
    for at in range(1, int(size[0]) + 1 if len(size) else 0):
        live = int(np.searchsorted(-size, -at, side="right"))
        byte = data[begin[:live] + (at - 1)]
        here = base[:live] + at
        state = pieces.step[state[:live] * 256 + byte].astype(np.int64)
        top = best[here - 1] + byte_score[byte]
        pick = pieces.single[byte].astype(np.int32)
        row = np.arange(live)
        output = np.where(pieces.piece[state] >= 0, state, pieces.link[state])
        while True:
            more = output > 0
            if not more.all():
                row, output = row[more], output[more]
            if not len(row):
                break
            ending = pieces.piece[output]
            reached = best[here[row] - length[ending]] + score[ending]
            better = reached > top[row]
            top[row[better]], pick[row[better]] = reached[better], ending[better]
            output = pieces.link[output]
        best[here], chosen[here] = top, pick
    found, spans, places = [], [], []
    row, at, place = np.arange(len(size)), size.copy(), 0
    while True:
        row = row[at[row] > 0]
        if not len(row):
            break
        ids = chosen[base[row] + at[row]]
        found.append(ids)
        spans.append(order[row])
        places.append(np.full(len(row), place, dtype=np.int64))
        at[row] -= length[ids]
        place += 1
    if not found:
        return np.zeros(0, np.int32), np.zeros(len(size), np.int64)
    ids, span, place = np.concatenate(found), np.concatenate(spans), np.concatenate(places)
    counts = np.bincount(span, minlength=len(size))
    out = np.empty(len(ids), dtype=np.int32)
    out[np.cumsum(counts)[span] - 1 - place] = ids
    return out, counts


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of each run, all in one array."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def encode(pieces: Pieces, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of some texts given as bytes: all ids, and the offsets of each text in them.

    As SentencePiece does, a text begins with an added space.  Pieces hold
    spaces only in front, so each word with the spaces before it is solved on
    its own, and equal words once.
    """
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], _SPACE)
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    space = data == _SPACE
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(mixed(data + np.uint64(1)) * powers(len(data), _BASE), out=sums[1:])
    keys = mixed((sums[cuts[1:]] - sums[cuts[:-1]]) * powers(len(data), pow(_BASE, -1, 1 << 64))[cuts[:-1]])
    _, first, same = np.unique(keys, return_index=True, return_inverse=True)
    ids, counts = best_pieces(pieces, data, cuts[first], cuts[first + 1])
    begin = np.cumsum(counts) - counts
    per_word = counts[same]
    every = ids[ragged(begin[same], per_word)]
    totals = np.concatenate([[0], np.cumsum(per_word)])
    return every, totals[np.searchsorted(cuts, offsets)]


def _encoder(shared) -> object:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at)
            for row, data, offsets in text_chunks(texts, CHUNK_BYTES):
                part = batch.slice(row, len(offsets) - 1)
                ids, cuts = encode(pieces, data, offsets)
                lists = pa.ListArray.from_arrays(
                    pa.array(cuts.astype(np.int32), mask=np.append(part.column(at).is_null().to_numpy(False), False)),
                    pa.array(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*batch.schema.names, "piece_ids"])

    return run


def _decoder(shared) -> object:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        length = pieces.length
        store = np.frombuffer(b"".join(pieces.text), dtype=np.uint8)
        begin = np.cumsum(length) - length
        for whole in batches:
            for low in range(0, whole.num_rows, 256):
                batch = whole.slice(low, 256)
                column = batch.column("piece_ids")
                ids = column.flatten().to_numpy()
                per_text = np.asarray(column.value_lengths().fill_null(0), dtype=np.int64)
                sizes = np.concatenate([[0], np.cumsum(length[ids])])
                cuts = sizes[np.concatenate([[0], np.cumsum(per_text)])]
                data = store[ragged(begin[ids], length[ids])]
                added = cuts[:-1][per_text > 0]
                data = np.delete(data, added)
                cuts = cuts - np.concatenate([[0], np.cumsum(per_text > 0)])
                texts = pa.LargeStringArray.from_buffers(
                    len(batch), pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
                texts = pa.array(texts.to_pylist(), mask=column.is_null().to_numpy(False), type=pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return run


def _schema_with(df: DataFrame, name: str, kind: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields), f"{name} {kind}"])


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``piece_ids``, the best-scoring pieces of ``text``.  Null texts have null, empty ones no pieces.

    An existing column of that name is replaced.  The vocabulary, of fixed
    size, is sent to every worker.
    """
    plain = docs.drop("piece_ids")
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    return plain.mapInArrow(_encoder(shared), _schema_with(plain, "piece_ids", "array<int>"))


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``piece_ids`` stand for: exactly the text that was encoded."""
    plain = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    return plain.mapInArrow(_decoder(shared), _schema_with(plain, "decoded", "string"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its piece ids, their number, and whether decoding them gives the text back exactly."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode_texts(encode_texts(docs, default_model()), default_model())
    return decoded.select("doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"), "piece_ids",
                          F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))
