"""Remove text that an earlier document already holds, by merging sorted suffixes.

Texts are packed into blocks.  A suffix matters only if it starts at an anchor:
every 50-byte window picks the 20 bytes in it with the least hash, so equal
windows pick equal anchors.  Three exchanges follow, each of sorted runs, one
per block and bucket:

1. fingerprints of anchors tell which of them other blocks have too;
2. the suffixes at those anchors, front-coded, are merged by a loser tree, and
   each run gets back which windows around its suffixes start earlier elsewhere;
3. each block, with its answers, removes the bytes that those windows cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import corpus_table, group_tables, written
from shelfwise.llm.hashing import mixed, powers, text_chunks

WINDOW = 50
ANCHOR = 20
#: Windows that can pick the same anchor; also the bytes kept before an anchor, plus one.
REACH = WINDOW - ANCHOR + 1
BLOCK_BYTES = 1 << 23
CHUNK_BYTES = 1 << 20
#: Stands for bytes outside the text; UTF-8 never has it.
OUTSIDE = 255
KEY_BYTES = WINDOW + REACH - 1
_BASE = 0xA0761D6478BD642F
_NO_ID = np.iinfo(np.int64).max


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack texts into compressed blocks with the ids and lengths of their documents."""
    ids, sizes, parts, held = [], [], [], 0

    def packed() -> pa.RecordBatch:
        data = b"".join(parts)
        return pa.RecordBatch.from_arrays([
            pa.array([np.concatenate(ids).tobytes()], pa.binary()),
            pa.array([np.concatenate(sizes).astype(np.int64).tobytes()], pa.binary()),
            pa.array([pa.compress(data, "zstd", asbytes=True)], pa.binary()), pa.array([len(data)], pa.int64()),
        ], names=["ids", "sizes", "data", "n_bytes"])

    for batch in batches:
        keys = batch.column(0).fill_null(_NO_ID).to_numpy()
        for row, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
            ids.append(keys[row:row + len(offsets) - 1])
            sizes.append(np.diff(offsets))
            parts.append(data.tobytes())
            held += len(data)
            if held >= BLOCK_BYTES:
                yield packed()
                ids, sizes, parts, held = [], [], [], 0
    if ids:
        yield packed()


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all anchors, and a hash of the bytes at each."""
    places, hashes, doc = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    while doc < len(offsets) - 1:
        end = max(doc + 1, int(np.searchsorted(offsets, offsets[doc] + CHUNK_BYTES, side="right")) - 1)
        low, high = int(offsets[doc]), int(offsets[end])
        inner, doc = offsets[doc:end + 1] - low, end
        if high - low < WINDOW:
            continue
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[data[low:high]] * powers(high - low, _BASE), out=sums[1:])
        hashed = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * powers(
            high - low - ANCHOR + 1, pow(_BASE, -1, 1 << 64)))
        least = (hashed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashed), dtype=np.uint64)
        for step in (1, 2, 4, 8):
            least = np.minimum(least[:-step], least[step:])
        least = np.minimum(least[:len(least) - (REACH - 16)], least[REACH - 16:])
        change = np.zeros(high - low + 1, dtype=np.int32)
        long = np.diff(inner) >= WINDOW
        change[inner[:-1][long]] += 1
        change[inner[1:][long] - WINDOW + 1] -= 1
        picked = (least[np.flatnonzero(np.cumsum(change)[:len(least)])] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        if len(picked):
            picked = picked[np.concatenate([[True], picked[1:] != picked[:-1]])]
            places.append(picked + low)
            hashes.append(hashed[picked])
    return np.concatenate(places), np.concatenate(hashes)


class Block:
    """One block of texts with its anchors, worked out again in each step."""

    def __init__(self, row: dict, buckets: int):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(np.frombuffer(row["sizes"], np.int64))])
        self.data = np.frombuffer(pa.decompress(row["data"], row["n_bytes"], "zstd"), np.uint8)
        self.places, hashes = anchors(self.data, self.offsets)
        self.docs = np.searchsorted(self.offsets, self.places, side="right") - 1
        self.bucket = (hashes >> np.uint64(40)).astype(np.int64) % buckets
        self.prints = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        # Different fingerprints in order of bucket, and whether two documents of this block have one.
        joined = self.bucket << 32 | self.prints
        self.different, first, self.same = np.unique(joined, return_index=True, return_inverse=True)
        doc = self.ids[self.docs]
        self.shared_here = np.bincount(self.same, doc != doc[first][self.same], len(self.different)) > 0

    def keep_shared(self, elsewhere: np.ndarray) -> None:
        """Keep the anchors that another document may have, and sort their suffixes."""
        use = (self.shared_here | elsewhere)[self.same]
        self.places, self.docs, self.bucket = self.places[use], self.docs[use], self.bucket[use]
        keys = np.empty((len(self.places), 8 + KEY_BYTES), dtype=np.uint8)
        keys[:, :8] = self.bucket.astype(">i8").view(np.uint8).reshape(-1, 8)
        last = len(self.data) - 1
        for low in range(0, len(keys), 1 << 14):
            part = slice(low, low + (1 << 14))
            after = self.places[part, None] + np.arange(WINDOW)
            before = self.places[part, None] - np.arange(1, REACH)
            keys[part, 8:8 + WINDOW] = np.where(
                after < self.offsets[self.docs[part] + 1][:, None], self.data[np.minimum(after, last)], OUTSIDE)
            keys[part, 8 + WINDOW:] = np.where(
                before >= self.offsets[self.docs[part]][:, None], self.data[np.maximum(before, 0)], OUTSIDE)
        strings, first, self.entry = np.unique(
            keys.view(f"S{keys.shape[1]}").ravel(), return_index=True, return_inverse=True)
        self.keys, self.entry_bucket = keys[first][:, 8:], self.bucket[first]
        self.least_doc = np.full(len(first), _NO_ID)
        np.minimum.at(self.least_doc, self.entry, self.ids[self.docs])


def _runs(bucket: np.ndarray) -> Iterator[tuple[int, slice]]:
    if len(bucket):
        cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
        for low, high in zip(cuts[:-1], cuts[1:]):
            yield int(bucket[low]), slice(int(low), int(high))


def _fingerprint_runs(buckets: int) -> object:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, buckets)
                rows = [(b, (block.different[s] & 0xFFFFFFFF).astype(np.uint32).tobytes())
                        for b, s in _runs(block.different >> 32)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]] * len(rows), pa.int64()), pa.array([b for b, _ in rows], pa.int64()),
                    pa.array([p for _, p in rows], pa.binary())], names=["block", "bucket", "run"])

    return run


def _buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    for table in group_tables(batches, "bucket"):
        rows, bucket = table.to_pylist(), np.asarray(table.column("bucket"))
        for _, s in _runs(bucket):
            yield rows[s]


def _shared_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run, one bit per fingerprint: whether another block has it."""
    for rows in _buckets(batches):
        prints = [np.frombuffer(r["run"], np.uint32) for r in rows]
        _, place, count = np.unique(np.concatenate(prints), return_inverse=True, return_counts=True)
        shared = np.split(count[place] > 1, np.cumsum([len(p) for p in prints])[:-1])
        yield pa.RecordBatch.from_arrays([
            pa.array([r["block"] for r in rows], pa.int64()), pa.array([r["bucket"] for r in rows], pa.int64()),
            pa.array([np.packbits(s).tobytes() for s in shared], pa.binary())], names=["block", "bucket", "answer"])


def front_coded(keys: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Length of the prefix that each sorted key shares with the one before it, and all remaining bytes."""
    shared = np.zeros(len(keys), dtype=np.uint8)
    if len(keys) > 1:
        shared[1:] = (keys[1:] != keys[:-1]).argmax(axis=1)
    return shared, keys[np.arange(keys.shape[1]) >= shared[:, None]].tobytes()


def from_front_coded(shared: np.ndarray, rest: bytes, width: int) -> np.ndarray:
    own = np.arange(width) >= shared[:, None]
    place = np.cumsum(own.ravel(), dtype=np.int32).reshape(own.shape) - 1
    row = np.maximum.accumulate(np.where(own, np.arange(len(shared), dtype=np.int32)[:, None], 0), axis=0)
    return np.frombuffer(rest, np.uint8)[place[row, np.arange(width)]]


def merge_runs(runs: list[list[int]], shared: list[list[int]], width: int) -> tuple[list[int], list[int]]:
    """Merge sorted runs of ``width``-byte keys, given as numbers, with a loser tree that knows prefixes.

    ``shared`` has the prefix length that each key has in common with the one
    before it in its run.  Every waiting key remembers the length it shares with
    the last key that left the tree; the longer one is smaller, and only equal
    lengths need a comparison, which starts behind the known prefix.  Returns
    the run of each key in merged order, and its shared prefix length.
    """
    n = 1
    while n < len(runs):
        n *= 2
    bits, done = width * 8, 1 << (width * 8 + 8)
    at = [0] * n
    key = [r[0] if r else done for r in runs] + [done] * (n - len(runs))
    known = [0 if r else -1 for r in runs] + [-1] * (n - len(runs))
    losers = [0] * n

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs; the loser then knows what it shares with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        first, second = (a, b) if key[a] <= key[b] else (b, a)
        known[second] = (bits - (key[a] ^ key[b]).bit_length()) // 8
        return first, second

    winners = [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if n > 1 else 0
    order, lengths = [], []
    while known[best] >= 0:
        order.append(best)
        lengths.append(known[best])
        at[best] += 1
        place, own = at[best], runs[best]
        if place < len(own):
            key[best], known[best] = own[place], shared[best][place]
        else:
            key[best], known[best] = done, -1
        node = (best + n) >> 1
        while node:
            other = losers[node]
            a, b = known[best], known[other]
            if a < b:
                best, losers[node] = other, best
            elif a == b and a >= 0:
                x, y = key[best], key[other]
                length = (bits - (x ^ y).bit_length()) >> 3
                if y < x:
                    known[best] = length
                    best, losers[node] = other, best
                else:
                    known[other] = length
            node >>= 1
    return order, lengths


def earlier_windows(keys: np.ndarray, shared: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For sorted suffixes, a bit for each window around the anchor that starts in an earlier document.

    Bit k stands for the window that starts k bytes before the anchor: the first
    WINDOW - k bytes after it and k bytes before it.
    """
    bits = np.zeros(len(keys), dtype=np.uint32)
    group = np.cumsum(shared < ANCHOR) - 1
    use = np.flatnonzero(np.bincount(group)[group] > 1)
    if not len(use):
        return bits
    after, before = keys[use, :WINDOW], np.ascontiguousarray(keys[use, WINDOW:])
    n_after, n_before = (after != OUTSIDE).sum(axis=1), (before != OUTSIDE).sum(axis=1)
    # Suffixes left out between two used ones share less with either than an anchor has.
    right = shared[use].astype(np.int64)
    right[np.concatenate([[True], np.diff(use) > 1])] = 0
    lefts, left = np.unique(before.view(f"S{REACH - 1}").ravel(), return_inverse=True)
    table = np.frombuffer(lefts.tobytes(), np.uint8).reshape(len(lefts), -1)
    same = np.full(len(lefts), 0)
    differs = table[1:] != table[:-1]
    same[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), REACH)
    own, found = docs[use], np.zeros(len(use), dtype=np.uint32)
    for k in range(REACH):
        fits = np.flatnonzero((n_before >= k) & (n_after >= WINDOW - k))
        window = (np.cumsum(right < WINDOW - k) * (len(lefts) + 1) + np.cumsum(same < k)[left])[fits]
        order = np.argsort(window)
        begins = np.flatnonzero(np.concatenate([[True], np.diff(window[order]) != 0])) if len(order) else order
        if len(order):
            least = np.minimum.reduceat(own[fits][order], begins)
            first = np.repeat(least, np.diff(np.append(begins, len(order))))
            found[fits[order]] |= (first < own[fits][order]).astype(np.uint32) << np.uint32(k)
    bits[use] = found
    return bits


def _answers(row: dict, kind: int) -> np.ndarray:
    given = sorted((a["bucket"], bytes(a["answer"])) for a in row["answers"] or [] if a["kind"] == kind)
    return [a for _, a in given]


def _shared_elsewhere(block: Block, row: dict) -> np.ndarray:
    sizes = [s.stop - s.start for _, s in _runs(block.different >> 32)]
    bits = [np.unpackbits(np.frombuffer(a, np.uint8), count=n) for a, n in zip(_answers(row, 1), sizes, strict=True)]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)


def _suffix_runs(buckets: int) -> object:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, buckets)
                if not len(block.places):
                    continue
                block.keep_shared(_shared_elsewhere(block, row))
                rows = [(b, *front_coded(block.keys[s]), block.least_doc[s]) for b, s in _runs(block.entry_bucket)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]] * len(rows), pa.int64()), pa.array([r[0] for r in rows], pa.int64()),
                    pa.array([r[1].tobytes() for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.binary()),
                    pa.array([r[3].tobytes() for r in rows], pa.binary())],
                    names=["block", "bucket", "shared", "rest", "docs"])

    return run


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run, the windows around each suffix that start in an earlier document."""
    for rows in _buckets(batches):
        shared = [np.frombuffer(r["shared"], np.uint8) for r in rows]
        keys = [from_front_coded(s, r["rest"], KEY_BYTES) for s, r in zip(shared, rows)]
        numbers = [[int.from_bytes(k, "big") for k in map(bytes, part)] for part in keys]
        order, lengths = merge_runs(numbers, [s.tolist() for s in shared], KEY_BYTES)
        # The keys of one run keep their order, so sorting by run gives their places back.
        place = np.argsort(np.array(order), kind="stable")
        docs, merged = np.concatenate([np.frombuffer(r["docs"], np.int64) for r in rows]), np.empty(len(order), int)
        merged[place] = np.arange(len(order))
        bits = earlier_windows(np.concatenate(keys)[merged], np.array(lengths), docs[merged])
        answers = np.split(bits[place], np.cumsum([len(s) for s in shared])[:-1])
        yield pa.RecordBatch.from_arrays([
            pa.array([r["block"] for r in rows], pa.int64()), pa.array([r["bucket"] for r in rows], pa.int64()),
            pa.array([a.tobytes() for a in answers], pa.binary())], names=["block", "bucket", "answer"])


def covered_bytes(block: Block, bits: np.ndarray) -> np.ndarray:
    """Which bytes of a block lie in a window that starts in an earlier document."""
    starts = np.zeros(len(block.data) + 1, dtype=np.int32)
    later = block.ids[block.docs] > block.least_doc[block.entry]
    before = block.places - block.offsets[block.docs]
    after = block.offsets[block.docs + 1] - block.places
    own = bits[block.entry]
    for k in range(REACH):
        hit = (later | ((own >> np.uint32(k)) & 1 == 1)) & (before >= k) & (after >= WINDOW - k)
        starts[block.places[hit] - k + 1] = 1
    total = np.cumsum(starts)
    before = np.zeros(len(block.data), dtype=total.dtype)
    before[WINDOW - 1:] = total[:max(0, len(block.data) - WINDOW + 1)]
    return total[1:] > before


def _cut(buckets: int, with_text: bool) -> object:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, buckets)
                gone = np.zeros(len(block.data), dtype=bool)
                if len(block.places):
                    block.keep_shared(_shared_elsewhere(block, row))
                    bits = np.frombuffer(b"".join(_answers(row, 2)), np.uint32)
                    gone = covered_bytes(block, bits)
                kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:])]
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                inner = block.offsets[:-1][np.diff(block.offsets) > 0]
                begins[inner] = gone[inner]
                spans = np.concatenate([[0], np.cumsum(begins)])[block.offsets]
                sizes = np.diff(block.offsets)
                ids = pa.array(block.ids, mask=block.ids == _NO_ID)
                columns = [ids, pa.array(sizes), pa.array(sizes - np.array([len(k) for k in kept], dtype=np.int64)),
                           pa.array(np.diff(spans)), pa.array([hashlib.sha256(k).hexdigest() for k in kept])]
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
                if with_text:
                    columns, names = [*columns, pa.array(kept, pa.binary())], [*names, "kept"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def remove_repeated_text(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Remove each byte that lies in a 50-byte string which also starts in a document with a smaller doc_id.

    ``docs`` has doc_id and text, one result row for each row.  Strings are
    judged on the texts as given, as UTF-8, and never cross documents.  Returns
    n_bytes, n_removed, n_spans (maximal removed runs) and the SHA-256 of what is
    left; ``with_text`` adds the remaining bytes as ``kept``.  Null texts are
    empty.  Rows without doc_id come after all others, and rows with equal
    doc_id remove nothing from each other.

    The texts move twice, compressed, to meet the answers about their block.  A
    passage that many documents share is one suffix per block, however many
    copies the block has.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    packed = plain.mapInArrow(_blocks, "ids binary, sizes binary, data binary, n_bytes long")
    blocks = written(packed.withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    buckets = 1 << min(16, max(4, blocks.count().bit_length()))

    def by_bucket(runs: DataFrame) -> DataFrame:
        return runs.repartition("bucket").sortWithinPartitions("bucket")

    def with_answers(*answers: DataFrame) -> DataFrame:
        every = answers[0] if len(answers) == 1 else answers[0].unionByName(answers[1])
        of_block = every.groupBy("block").agg(F.collect_list(F.struct("kind", "bucket", "answer")).alias("answers"))
        return blocks.join(of_block, "block", "left")

    prints = blocks.mapInArrow(_fingerprint_runs(buckets), "block long, bucket long, run binary")
    shared = written(by_bucket(prints).mapInArrow(
        _shared_fingerprints, "block long, bucket long, answer binary").withColumn("kind", F.lit(1)), "shared-anchors")
    suffixes = with_answers(shared).mapInArrow(
        _suffix_runs(buckets), "block long, bucket long, shared binary, rest binary, docs binary")
    earlier = by_bucket(suffixes).mapInArrow(_merge, "block long, bucket long, answer binary").withColumn(
        "kind", F.lit(2))
    kept = ", kept binary" if with_text else ""
    return with_answers(shared, earlier).mapInArrow(_cut(buckets, with_text), (
        f"doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string{kept}"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how much of it earlier documents hold, and the hash of what is left."""
    return remove_repeated_text(corpus_table(spark, tables_dir, "documents"))
