"""Vectorised hashes of the words in a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as UTF-8 bytes: (first row, bytes, offsets).

    A run holds about ``chunk_bytes``, or one text that is longer.  Null texts
    are empty.
    """
    binary = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(binary.buffers()[1], dtype=np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(binary):
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(binary))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the MurmurHash3 finalizer)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the index of its first word (one more at the end)."""
    word = ~_SPACE[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = ~word[:-1] | ~word[1:]
    edge[offsets] = True
    starts = np.flatnonzero(word & edge[:-1])
    ends = np.flatnonzero(word & edge[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased.

    Running sums of byte x power give the hash of any span; multiplying by the
    inverse power makes it independent of the place.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    values = mixed(np.arange(1, 257, dtype=np.uint64))[_LOWER[data]]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(data)), out=sums[1:])
    inverse = powers(len(data), pow(_BASE, -1, 1 << 64))
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words in each text, and the text of each run.

    A text with fewer words gives its whole sequence as one run; one without
    words gives none.
    """
    n_words = np.diff(firsts)
    texts = np.repeat(np.arange(len(n_words)), n_words)
    if not len(words):
        return words, texts
    factor = powers(width + 1)
    place = np.arange(len(words)) - firsts[texts]
    reach = np.minimum(n_words[texts], width)
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        inside = np.arange(k, len(words))
        step = np.where(reach[:len(inside)] > k, words[inside] * factor[k], np.uint64(0))
        total[:len(inside)] += step
    starts = place <= n_words[texts] - reach
    return mixed(total + reach.astype(np.uint64))[starts], texts[starts]
