"""Word shingles of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

A word is a run of characters other than space and the control characters 9 to 13; A-Z count as
a-z. A text's shingles are its runs of ``k`` words; a text with fewer words has one shingle, the
whole sequence. Texts are hashed in slices cut between words, so memory does not grow with a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_M = np.uint64(0x9E3779B97F4A7C15)


def _random_words(n: int, seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE = _random_words(256, 1)
_BYTE[65:91] = _BYTE[97:123]
_STEP = _random_words(64, 2)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts behind one another, and the n+1 offsets that part them (null: empty)."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _powers(n: int) -> np.ndarray:
    """Odd multipliers for the byte positions in a word of up to ``n`` bytes."""
    if n <= len(_STEP):
        return _STEP
    return np.concatenate([_STEP, mix(np.arange(len(_STEP), n, dtype=np.uint64) * _M) | np.uint64(1)])


def _hash_slice(data: np.ndarray, is_word: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    value = _BYTE[data[is_word]] * _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(value, first))


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where the words of one text begin."""
    is_word = ~_SPACE[data]
    return np.flatnonzero(is_word & ~np.concatenate([[False], is_word[:-1]]))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts, in order, and each text's number of words."""
    is_word = ~_SPACE[data]
    starting, ending = is_word.copy(), is_word.copy()
    starting[1:] &= ~is_word[:-1]
    ending[:-1] &= ~is_word[1:]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starting[inner] = is_word[inner]
    ending[inner - 1] = is_word[inner - 1]
    starts, ends = np.flatnonzero(starting), np.flatnonzero(ending) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        part = slice(starts[at], ends[to - 1])
        out[at:to] = _hash_slice(data[part], is_word[part], starts[at:to], ends[at:to])
        at = to
    return out, counts


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """The shingles of one text, repeats included."""
    n = min(k, len(words))
    if not n:
        return words
    total = np.full(len(words) - n + 1, n, np.uint64)
    for j in range(n):
        total = total * _M + words[j:len(words) - n + 1 + j]
    return mix(total)


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """Each text's set of shingles, sorted."""
    words, counts = word_hashes(*text_bytes(column))
    at = 0
    for n in counts.tolist():
        yield np.unique(shingle_hashes(words[at:at + n], k))
        at += n
