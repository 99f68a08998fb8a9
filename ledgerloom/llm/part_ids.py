"""Token ids of whole texts from any tokenizer that splits at white space.

Such a tokenizer never joins text across the start of a run of white space, so
a text is cut there and each distinct part is encoded once per task, however
often it occurs. Long texts pass through in sections, so working memory doesn't
grow with them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.words import BLOCK_BYTES, WHITE_SPACE, Numbering, Words, parts_of, runs, words_of

MOST_PARTS = 500_000

#: Most parts that are encoded as one string.
JOINED_PARTS = 64

#: White space beyond ASCII, which some tokenizers take together with the spaces around it.
OTHER_SPACE = "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

_GAP = re.compile(r"(?<=\S)(?= \S)")


def sections(text: str, most: int = BLOCK_BYTES) -> Iterator[str]:
    """Cuts a text in front of single spaces, about every `most` characters."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + most) if at + most < len(text) else None
        to = gap.start() if gap else len(text)
        yield text[at:to]
        at = to


def _with_tail(values: np.ndarray, at: int, tail: np.ndarray) -> np.ndarray:
    """Puts tail into an array from place `at` on; the array grows if it must."""
    if at + len(tail) > len(values):
        values = np.concatenate([values[:at], np.empty(at + len(tail), values.dtype)])
    values[at:at + len(tail)] = tail
    return values


class PartEncoder:
    """Encodes texts part by part, keeping the ids of the first MOST_PARTS parts by their hash.

    encode gives the ids of a list of strings. spaces are the bytes in front of
    which a text may be cut; texts that match `whole` are only cut at single
    spaces between other characters.

    Most of the time for a short string goes into the call itself. With a mark,
    a rare character that has a token id of its own, new parts are encoded many
    at a time with the mark between them, and its id tells them apart.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spaces: bytes = WHITE_SPACE, whole: str | None = None,
                 mark: str | None = None):
        self._encode, self._spaces, self._whole = encode, spaces, whole
        self._between = f" {mark}".encode()
        mark_ids = encode([f" {mark}"])[0] if mark else []
        self._mark_id = mark_ids[0] if len(mark_ids) == 1 else None
        self._known = Numbering(MOST_PARTS)
        self._ids, self._starts, self._sizes = np.empty(0, np.int32), np.zeros(1, np.int64), np.empty(0, np.int64)

    def _flat(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._encode(strings)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())), sizes

    def _flat_parts(self, parts: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts with these numbers in a row, and how many each has."""
        if self._mark_id is None:
            return self._flat([parts.word(j).decode() for j in which.tolist()])
        start, end = parts.start[which], parts.end[which]
        # What follows in a string must start with white space, and what is only white space must not go on.
        is_space = np.isin(np.arange(256), list(self._spaces))
        opens = ~is_space[parts.data[start]] | (np.arange(len(which)) % JOINED_PARTS == 0)
        opens[1:] |= is_space[parts.data[end[:-1] - 1]]
        # Every part has the mark in front of it, unless it opens a string.
        data = np.concatenate([parts.data, np.frombuffer(self._between, np.uint8)])
        starts = np.stack([np.full(len(which), len(parts.data)), start], axis=1)
        sizes = np.stack([np.where(opens, 0, len(self._between)), end - start], axis=1)
        whole, first = data[runs(starts.reshape(-1), sizes.reshape(-1))].tobytes(), np.flatnonzero(opens)
        cuts = np.append(0, np.cumsum(sizes.sum(axis=1)))[np.append(first, len(which))].tolist()
        ids, counts = self._flat([whole[i:j].decode() for i, j in zip(cuts[:-1], cuts[1:], strict=True)])
        marks = np.flatnonzero(ids == self._mark_id)
        if len(marks) != len(which) - len(first):
            # A part holds the mark itself.
            return self._flat([parts.word(j).decode() for j in which.tolist()])
        at = np.empty(len(which), np.int64)
        at[opens], at[~opens] = np.cumsum(counts) - counts, marks - np.arange(len(marks))
        at[opens] -= np.searchsorted(marks, at[opens])
        return np.delete(ids, marks), np.diff(at, append=len(ids) - len(marks))

    def _by_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = parts_of(words_of(texts, self._spaces))
        keys = parts.hashes()
        which = self._known.find(keys)
        if (missing := np.flatnonzero(which < 0)).size:
            new, where, number = np.unique(keys[missing], return_index=True, return_inverse=True)
            ids, sizes = self._flat_parts(parts, missing[where])
            # Frequent parts are met early. Once the table is full, new parts serve these texts only.
            n = self._known.size
            end = int(self._starts[n])
            which[missing] = n + number
            self._ids, self._sizes = _with_tail(self._ids, end, ids), _with_tail(self._sizes, n, sizes)
            self._starts = _with_tail(self._starts, n + 1, end + np.cumsum(sizes))
            self._known.add(new[:MOST_PARTS - n])
        sizes = self._sizes[which]
        return self._ids[runs(self._starts[which], sizes)], np.concatenate([[0], np.cumsum(sizes)])[parts.first]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start and end."""
        texts = texts.cast(pa.large_string()).fill_null("")
        alone = pc.greater(pc.binary_length(texts), 2 * BLOCK_BYTES)
        if self._whole:
            alone = pc.or_(alone, pc.match_substring_regex(texts, self._whole))
        ids, cuts = self._by_parts(pc.if_else(alone, "", texts))
        if not pc.any(alone).as_py():
            return ids, cuts
        found = np.split(ids, cuts[1:-1])
        for i in np.flatnonzero(alone.to_numpy(zero_copy_only=False)).tolist():
            text = texts[i].as_py()
            parts = [self._flat([s])[0] if self._whole and re.search(self._whole, s) else self._by_parts(pa.array([s], pa.large_string()))[0] for s in sections(text)]
            found[i] = np.concatenate(parts)
        return np.concatenate(found), np.concatenate([[0], np.cumsum([len(x) for x in found])])
