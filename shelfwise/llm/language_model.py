"""Score texts with a model of words and word pairs whose weights are dealt over the workers by key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import corpus_table, written
from shelfwise.llm.hashing import mixed, text_chunks, word_hashes, word_spans

CHUNK_BYTES = 1 << 22
#: The end of a text, counted like a word.
END = np.uint64(0x51ED270B)
#: Words and pairs with at least this share of all tokens are frequent.  No more than 1 / SHARE of
#: either can exist, which bounds what is sent to every worker.  All others are dealt into shards.
SHARE = 1e-6
#: Pairs seen at least this often have a weight, however large the corpus is.
LEAST_PAIRS = 2
#: Number of shards: at least SHARDS, and one for every SHARD_TOKENS tokens, which bounds their size.
SHARDS = 256
SHARD_TOKENS = 1 << 21
#: Weight, in tokens, that the word frequencies have in every context.
PRIOR = 2.0

_SCORED = ("shard int, row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
           "score double")


@dataclass
class Weights:
    """What words and pairs add to the scores, by sorted key.  Only words add to the base score."""

    keys: np.ndarray
    base: np.ndarray
    score: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, shift: int = 0) -> Weights:
        keys = table.column("key").to_numpy().view(np.uint64) >> np.uint64(shift)
        order = np.argsort(keys)
        return cls(keys[order], table.column("base").to_numpy()[order], table.column("score").to_numpy()[order])

    def sums(self, at: np.ndarray, texts: np.ndarray, n: int) -> list[np.ndarray]:
        """Known words, base score and score of ``n`` texts, from the places of their keys."""
        base = self.base[at]
        return [np.bincount(texts, base > 0, n).astype(np.int64), np.bincount(texts, base, n),
                np.bincount(texts, self.score[at], n)]


def places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted key among the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1, dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of some texts, each text closed by END, and the offset of each text."""
    starts, ends, firsts = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    return np.insert(words, firsts[1:], END), firsts + np.arange(len(firsts))


def words_before(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The token before each token; the first word of a text follows the end of another one."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[offsets[:-1]] = END
    return before


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(before ^ mixed(words + np.uint64(1)))


def _five_bytes(values: np.ndarray) -> np.ndarray:
    """Unsigned numbers below 2 ** 40 as rows of five bytes."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]


def _from_five_bytes(data: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(data), np.uint8).reshape(-1, 5)
    return np.pad(rows, ((0, 0), (0, 3))).view("<u8").ravel()


def _dealt(shard: np.ndarray, shards: int, *columns: np.ndarray) -> list[list[bytes]]:
    """The bytes of each column's rows in every shard."""
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    return [[c[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for c in (column[order] for column in columns)]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(token_hashes(data, offsets)[0], return_counts=True)
                 for _, data, offsets in text_chunks(batch.column(0), CHUNK_BYTES)]
        if found:
            keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            total = np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(total)], names=["key", "n"])


def _added_up(before: np.ndarray, words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different pairs with their keys and total counts."""
    keys, first, place = np.unique(pair_keys(before, words), return_index=True, return_inverse=True)
    return keys, before[first], words[first], np.bincount(place, n, len(keys)).astype(np.int64)


def _deal_pairs(shared, shards: int) -> object:
    """Counts of the pairs in each batch by shard.  Pairs of two frequent words travel as five bytes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for batch in batches:
            found = []
            for _, data, offsets in text_chunks(batch.column(0), CHUNK_BYTES):
                tokens, cuts = token_hashes(data, offsets)
                found.append(_added_up(words_before(tokens, cuts), tokens, np.ones(len(tokens)))[1:])
            if not found:
                continue
            keys, before, words, n = _added_up(*map(np.concatenate, zip(*found)))
            shard, n = (keys % np.uint64(shards)).astype(np.int64), n.astype(np.int32)
            first, second = places(frequent, before), places(frequent, words)
            short = (first >= 0) & (second >= 0)
            ids = (first * len(frequent) + second)[short].astype(np.uint64)
            columns = [*_dealt(shard[short], shards, _five_bytes(ids), n[short]),
                       *_dealt(shard[~short], shards, before[~short], words[~short], n[~short])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(shards, dtype=np.int32)), *(pa.array(c, pa.binary()) for c in columns)],
                names=["shard", "ids", "ids_n", "before", "word", "n"])

    return run


def _count_pairs(shared) -> object:
    """The pairs of one shard that are seen often enough."""

    def run(table: pa.Table) -> pa.Table:
        frequent = shared.value

        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

        ids = _from_five_bytes(table.column("ids").to_pylist()).astype(np.int64)
        size = max(len(frequent), 1)
        _, before, words, n = _added_up(
            np.concatenate([frequent[ids // size], joined("before", np.uint64)]),
            np.concatenate([frequent[ids % size], joined("word", np.uint64)]),
            np.concatenate([joined("ids_n", np.int32), joined("n", np.int32)]))
        kept = n >= LEAST_PAIRS
        before, words, n = before[kept], words[kept], n[kept]
        return pa.table({
            "key": pair_keys(before, words).view(np.int64), "before": before.view(np.int64), "word": words.view(np.int64),
            "before_frequent": places(frequent, before) >= 0, "word_frequent": places(frequent, words) >= 0, "pair_n": n})

    return run


def is_held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that is kept from training; rows without id do not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def _with_counts(pairs: DataFrame, name: str, words: DataFrame, least: float) -> DataFrame:
    """``pairs`` with the count and the rest of the word in column ``name``.

    Frequent words, which can be in very many pairs, are sent to every worker.
    """
    facts = words.select(F.col("key").alias(name), F.col("n").alias(f"{name}_n"), F.col("rest").alias(f"{name}_rest"))
    frequent, many = F.col(f"{name}_frequent"), F.col(f"{name}_n") >= least
    return pairs.where(frequent).join(F.broadcast(facts.where(many)), name).unionByName(
        pairs.where(~frequent).join(facts.where(~many), name))


def train(texts: DataFrame) -> tuple[DataFrame, float, int, int]:
    """Weights of all words and repeated pairs of ``texts`` (text): (key, n, base, score).

    Also gives the count from which they are frequent, and the numbers of tokens and of different ones.
    """
    counts = written(texts.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")),
                     "word-counts")
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least = max(2.0, SHARE * tokens)
    frequent = np.sort(counts.where(F.col("n") >= least).select("key").toArrow().column(0).to_numpy().view(np.uint64))
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    dealt = texts.mapInArrow(_deal_pairs(shared, shards_for(tokens)), (
        "shard int, ids binary, ids_n binary, before binary, word binary, n binary"))
    pairs = written(dealt.groupBy("shard").applyInArrow(_count_pairs(shared), (
        "key long, before long, word long, before_frequent boolean, word_frequent boolean, pair_n long")), "pair-counts")
    given = pairs.groupBy(F.col("before").alias("key")).agg(F.sum("pair_n").alias("given"))
    rest = 1 - F.coalesce("given", F.lit(0)) / (F.col("n") + PRIOR)
    words = written(counts.join(given, "key", "left").select("key", "n", rest.alias("rest")), "word-weights")
    alone = F.col("before_rest") * (F.col("word_n") + 1) / (tokens + types + 1.0)
    gain = F.log10(1 + F.col("pair_n") / (F.col("before_n") + PRIOR) / alone)
    both = _with_counts(_with_counts(pairs, "before", words, least), "word", words, least)
    own = F.log10(F.col("n") + 1)
    return words.select("key", "n", own.alias("base"), (own + F.log10("rest")).alias("score")).union(
        both.select("key", "pair_n", F.lit(0.0), gain)), least, tokens, types


def shards_for(tokens: int) -> int:
    return max(SHARDS, -(-tokens // SHARD_TOKENS))


def _score(shared, shards: int, space: float) -> object:
    """Sums per text over its frequent words and pairs, and by shard the keys of all others."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for whole in batches:
            for low in range(0, whole.num_rows, 1 << 16):
                batch = whole.slice(low, 1 << 16)
                for row, data, offsets in text_chunks(batch.column("text"), CHUNK_BYTES):
                    tokens, cuts = token_hashes(data, offsets)
                    n, sizes = len(cuts) - 1, np.diff(cuts)
                    keys = np.concatenate([tokens, pair_keys(words_before(tokens, cuts), tokens)])
                    texts = np.tile(np.repeat(np.arange(n, dtype=np.uint16), sizes), 2)
                    at = places(weights.keys, keys)
                    known, base, score = weights.sums(at[at >= 0], texts[at >= 0], n)
                    part = batch.slice(row, n)
                    rows = part.column("row").to_numpy()
                    yield pa.RecordBatch.from_arrays([
                        pa.array((rows % shards).astype(np.int32)), *part.drop_columns("text").columns, pa.array(sizes),
                        pa.array(known), pa.array(base - sizes * space), pa.array(score - sizes * space),
                        pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary()),
                    ], names=names)
                    keys, texts = keys[at < 0], texts[at < 0]
                    asked = _dealt((keys % np.uint64(shards)).astype(np.int64), shards, texts,
                                   _five_bytes(keys >> np.uint64(24)))
                    # Row numbers rise by one inside a partition, so the first one gives all.
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.arange(shards, dtype=np.int32)), pa.array(np.full(shards, rows[0])),
                        *(pa.nulls(shards, kind) for kind in (pa.int64(), pa.bool_(), *[pa.int64()] * 2, *[pa.float64()] * 2)),
                        *(pa.array(c, pa.binary()) for c in asked),
                    ], names=names)

    names = [c.split()[0] for c in _SCORED.split(", ")] + ["texts", "keys"]
    return run


def _look_up(asked: pa.Table, stored: pa.Table) -> pa.Table:
    """The scored texts of one shard as they are, and what the keys asked for add to their texts."""
    plain = pc.is_null(asked.column("keys"))
    done, asked = asked.filter(plain).drop_columns(["texts", "keys"]), asked.filter(pc.invert(plain))
    weights = Weights.of(stored, 24)
    at = places(weights.keys, _from_five_bytes(asked.column("keys").to_pylist()))
    texts = [np.frombuffer(t, np.uint16) for t in asked.column("texts").to_pylist()]
    rows = np.repeat(asked.column("row").to_numpy(), [len(t) for t in texts]) + np.concatenate(
        [np.zeros(0, np.uint16), *texts])
    rows, place = np.unique(rows[at >= 0], return_inverse=True)
    known, base, score = weights.sums(at[at >= 0], place, len(rows))
    more = {"row": rows, "n_known": known, "base_score": base, "score": score}
    return pa.concat_tables([done, pa.table([
        pa.array(more[f.name], f.type) if f.name in more else pa.nulls(len(rows), f.type) for f in done.schema],
        schema=done.schema)])


def score_texts(docs: DataFrame, parts: int = 7, part: int = 2) -> DataFrame:
    """Log10 probability of each text under word frequencies alone and under the pair model.

    ``docs`` has doc_id and text, one result row for each row.  The model learns
    from all documents but those whose crc32(doc_id) leaves ``part`` modulo
    ``parts``.  A text is its words, A-Z lower-cased, and an end; null texts are
    empty.  ``base_score`` adds one to all word counts and leaves room for one
    unknown word.  ``score`` mixes it with the counts of word pairs:

        p(w | h) = count(h w) / (count(h) + PRIOR) + rest(h) * p(w)

    where rest(h) is what the pairs leave, so that probabilities add up to one.
    Every pair seen LEAST_PAIRS times counts.

    The logarithm of p(w | h) is a sum of one weight for each word and one for
    the pair.  Frequent ones, whose number is bounded, are looked up where the
    text is; the keys of all others go to the shard that holds their weights.
    Words are told apart by 64-bit hash.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        is_held_out(F.col("doc_id"), parts, part).alias("held_out"), "text")
    weights, least, tokens, types = train(rows.where(~F.col("held_out")).select("text"))
    weights = written(weights, "weights")
    frequent = F.col("n") >= least
    shared = docs.sparkSession.sparkContext.broadcast(
        Weights.of(weights.where(frequent).select("key", "base", "score").toArrow()))
    shards = shards_for(tokens)
    asked = rows.mapInArrow(_score(shared, shards, float(np.log10(tokens + types + 1.0))),
                            f"{_SCORED}, texts binary, keys binary")
    # The shard is the key as an unsigned number modulo the number of shards.
    high, low = F.shiftrightunsigned("key", 32), F.col("key").bitwiseAND(0xFFFFFFFF)
    shard = (((high % shards) * ((1 << 32) % shards) + low) % shards).cast("int")
    stored = weights.where(~frequent).select(shard.alias("shard"), "key", "base", "score")
    scored = asked.groupBy("shard").cogroup(stored.groupBy("shard")).applyInArrow(_look_up, _SCORED)
    return scored.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"), F.sum("base_score").alias("base_score"), F.sum("score").alias("score"),
    ).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
             "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its log10 probability under a model learned from the documents that are not held out."""
    return score_texts(corpus_table(spark, tables_dir, "documents"))
