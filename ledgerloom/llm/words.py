"""Words of whole texts as numpy arrays, for operators that hash or count them.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Those bytes never occur inside a multi-byte UTF-8
character, so words can be cut from the encoded text. All arithmetic is on
64-bit unsigned integers and wraps around.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = np.random.default_rng(20_011).integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(10_007).integers(1, 1 << 63, 256, np.uint64)
    if lower:
        values[65:91] = values[97:123]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of some texts, in order.

    data holds the texts' bytes without gaps; text i spans bounds[i] to
    bounds[i + 1] and owns the words first[i] to first[i + 1]. Word j spans
    start[j] to end[j] in data.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; lower folds A-Z to a-z first."""
        sums = np.empty(len(self.data) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(_VALUES[lower][self.data] * _powers_of(_BASE, len(self.data)), out=sums[1:])
        return mixed((sums[self.end] - sums[self.start]) * _powers_of(_BASE_INVERSE, len(self.data) + 1)[self.start])

    def word(self, j: int) -> bytes:
        return self.data[self.start[j]:self.end[j]].tobytes()


def words_of(texts: pa.Array, spaces: bytes = WHITE_SPACE) -> Words:
    """Cuts an Arrow string array into words; a null counts as an empty text."""
    in_word = np.ones(256, bool)
    in_word[list(spaces)] = False
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = texts.buffers()[2]
    data = np.frombuffer(whole, np.uint8)[offsets[0]:offsets[-1]] if whole is not None and len(texts) else np.empty(0, np.uint8)
    bounds = (offsets - offsets[0]).astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    inside = in_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    first_bytes, last_bytes = bounds[:-1][filled], bounds[1:][filled] - 1
    starts[first_bytes] = inside[first_bytes]
    ends[last_bytes] = inside[last_bytes]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, bounds, start, end, np.searchsorted(start, bounds))


def shingles_of(words: np.ndarray, first: np.ndarray, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of five words in each text, repeats included.

    words holds word hashes, text i owning first[i] to first[i + 1]. A text of
    one to four words gives one shingle of all its words, unless short is
    false; a text without words gives none. Returns (shingles, first shingle
    of each text).
    """
    n = np.diff(first)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    counts = np.maximum(n - SHINGLE_WORDS + 1, 0)
    total = np.zeros(len(words), np.uint64)
    for j, place in enumerate(_PLACES):
        total += padded[j:j + len(words)] * place
    keep = np.zeros(len(words) + 1, np.int64)
    full = counts > 0
    np.add.at(keep, first[:-1][full], 1)
    np.add.at(keep, first[:-1][full] + counts[full], -1)
    brief = np.flatnonzero((n > 0) & ~full) if short else np.empty(0, np.int64)
    for i in brief:
        own = words[first[i]:first[i + 1]]
        total[first[i]] = (own * _PLACES[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    keep = np.cumsum(keep[:-1]) > 0
    keep[first[brief]] = True
    counts[brief] = 1
    return mixed(total[keep]), np.concatenate([[0], np.cumsum(counts)])


def in_blocks(batches: Iterator[pa.RecordBatch], text: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that each holds about `most` bytes of text.

    Working arrays are several times the text, so this bounds a task's memory;
    a longer text makes a block of its own.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string())
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def parts_of(words: Words) -> Words:
    """Cuts each text in front of every run of white space instead.

    A part is such a run with the word after it; white space at a text's end
    is a part of its own. The parts of a text make up the whole text.
    """
    bounds, first, n = words.bounds, words.first, len(words.start)
    start = np.concatenate([[0], words.end])
    filled = np.diff(first) > 0
    start[first[:-1][filled]] = bounds[:-1][filled]
    last = np.where(filled, np.append(words.end, 0)[np.maximum(first[1:], 1) - 1] if n else 0, bounds[:-1])
    rest = last < bounds[1:]
    start, end = np.insert(start[:n], first[1:][rest], last[rest]), np.insert(words.end, first[1:][rest], bounds[1:][rest])
    return Words(words.data, bounds, start, end, first + np.concatenate([[0], np.cumsum(rest)]))


class Numbering:
    """Numbers distinct 64-bit keys from 0, in an open hash table of fixed size."""

    def __init__(self, most: int):
        self.most, self.size = most, 0
        bits = max(4, (2 * most).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys, self._numbers = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, or -1."""
        slots = (keys >> self._shift).astype(np.int64)
        found = self._numbers[slots]
        wrong = np.flatnonzero((found >= 0) & (self._keys[slots] != keys))
        while len(wrong):
            slots[wrong] = (slots[wrong] + 1) & self._mask
            found[wrong] = self._numbers[slots[wrong]]
            wrong = wrong[(found[wrong] >= 0) & (self._keys[slots[wrong]] != keys[wrong])]
        return found

    def add(self, keys: np.ndarray) -> None:
        """Numbers new, distinct keys in their order."""
        slots, numbers = (keys >> self._shift).astype(np.int64), np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        while len(keys):
            free = self._numbers[slots] < 0
            self._keys[slots[free]] = keys[free]
            placed = free & (self._keys[slots] == keys)
            self._numbers[slots[placed]] = numbers[placed]
            keys, numbers, slots = keys[~placed], numbers[~placed], (slots[~placed] + 1) & self._mask


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each run, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
