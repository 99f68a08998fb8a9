"""SentencePiece encoding and decoding of whole texts with numpy.

The ids equal those of the sentencepiece library for byte-pair models with
byte fallback and without normalisation. A text is cut in front of every run
of spaces, where no piece can reach across, and each distinct word is encoded
once per task.

New words are encoded together, equal lengths at a time, from left to right.
Very long words, such as text without spaces, are cut into overlapping chunks
that advance together and are joined at a piece that both neighbours have.
For every end position the program looks up all substrings that are pieces and
keeps a pointer to the one start from which the merges really arrive there: a
path is the merges' own result exactly if each two neighbouring pieces on it
are what the merges make of those two alone. That test takes the place of the
sum of scores by which a unigram model would choose among the paths, since
adding scores doesn't reproduce byte-pair merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import WHITE_SPACE, Numbering, in_blocks, mixed, parts_of, runs, words_of

SPACE = "▁"
#: What a worker remembers, and the text it takes at a time: both stay in its memory between tasks.
MOST_WORDS = 200_000
MOST_PAIRS = 250_000
BLOCK_BYTES = 1 << 19
#: Longer words are encoded in chunks. Text that repeats itself falls alike in
#: every chunk if its period divides their distance.
CHUNK_CHARS = 240
OVERLAP_CHARS = 80
CHUNKS_AT_ONCE = 1_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _code_hash(codes: np.ndarray) -> np.ndarray:
    return mixed(codes.astype(np.uint64) + np.uint64(7))


class PieceTable:
    """The pieces of one model, with what the two directions need to know."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        n = source.get_piece_size()
        self.names = [source.id_to_piece(i) for i in range(n)]
        self.byte_ids = np.array([source.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        special = [source.is_unknown(i) or source.is_control(i) or source.is_byte(i) or source.is_unused(i) for i in range(n)]
        self.ids = {name: i for i, name in enumerate(self.names) if not special[i]}
        #: Merges happen in the order of the scores, the highest first.
        order = sorted(self.ids.values(), key=lambda i: -source.get_score(i))
        self.rank = np.full(n + 1, -1, np.int64)
        self.rank[order] = np.arange(len(order))
        self.left, self.right = np.full(n + 1, -1, np.int64), np.full(n + 1, -1, np.int64)
        self.longest = max(map(len, self.ids), default=1)
        whole = [name for name in self.ids if self._split(name)]
        hashes = np.array([self._hash(name) for name in whole], np.uint64)
        by_hash = np.argsort(hashes)
        self.keys = hashes[by_hash]
        self.key_ids = np.array([self.ids[name] for name in whole], np.int64)[by_hash]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True
        self._ranks, self._lefts, self._rights = self.rank.tolist(), self.left.tolist(), self.right.tolist()
        self._pairs, self._apart = Numbering(MOST_PAIRS), np.zeros(MOST_PAIRS, bool)
        raw = [bytes([int(name[3:5], 16)]) if source.is_byte(i) else b"" if special[i] else name.replace(SPACE, " ").encode()
               for i, name in enumerate(self.names)]
        self.raw_sizes = np.array([len(r) for r in raw], np.int64)
        self.raw_starts = np.concatenate([[0], np.cumsum(self.raw_sizes)[:-1]])
        self.raw = np.frombuffer(b"".join(raw), np.uint8)

    @staticmethod
    def _hash(name: str) -> int:
        codes = np.array([ord(c) for c in name])
        return int((_code_hash(codes) * _powers(_STEP, len(codes))[:-1]).sum(dtype=np.uint64))

    def _split(self, name: str) -> bool:
        """Finds the last merge that makes a piece; false if none does."""
        parts = list(name)
        while len(parts) > 1:
            ranks = [(self.rank[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.ids]
            if not ranks:
                return False
            _, i = min(ranks)
            if len(parts) == 2:
                self.left[self.ids[name]], self.right[self.ids[name]] = self.ids.get(parts[0], -1), self.ids.get(parts[1], -1)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return True

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """The piece of each substring hash, or -1."""
        found = np.full(len(hashes), -1, np.int64)
        if len(self.keys):
            likely = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1)
            hit = self.keys[at] == hashes[likely]
            found[likely[hit]] = self.key_ids[at[hit]]
        return found

    def _stays_apart(self, first: int, second: int) -> bool:
        """Whether merging the characters of two pieces gives those two again.

        Undoes the merges from the latest back; they would differ if a merge
        across the border came before the merge that is undone.
        """
        names, ids, rank, lefts, rights = self.names, self.ids, self._ranks, self._lefts, self._rights
        limit = len(rank)
        while True:
            joined = ids.get(names[first] + names[second])
            if joined is not None and rank[joined] < limit:
                return False
            a = rank[first] if rights[first] >= 0 else -1
            b = rank[second] if lefts[second] >= 0 else -1
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, first = a, rights[first]
            else:
                # On the right of the border, a merge of equal rank comes later.
                limit, second = b + 1, lefts[second]

    def apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """_stays_apart for arrays of pieces; each pair is worked out once."""
        pairs = first * len(self.names) + second
        keys = mixed(pairs.astype(np.uint64))
        at = self._pairs.find(keys)
        if (missing := np.flatnonzero(at < 0)).size:
            new, where = np.unique(keys[missing], return_index=True)
            if self._pairs.size + len(new) > MOST_PAIRS:
                self._pairs = Numbering(MOST_PAIRS)
                return self.apart(first, second)
            answers = [self._stays_apart(*divmod(p, len(self.names))) for p in pairs[missing[where]].tolist()]
            self._apart[self._pairs.size:self._pairs.size + len(new)] = answers
            self._pairs.add(new)
            at[missing] = self._pairs.find(keys[missing])
        return self._apart[at]

    def encode_equal(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of one length, one after another, and each word's count.

        Words may also differ in length; the shorter ones are then filled up,
        as pointers depend only on what stands before them.
        """
        lengths = np.array([len(w) for w in words])
        length, n = int(lengths.max()), len(words)
        words = [w.ljust(length, "\0") for w in words]
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(n, length)
        sums = np.zeros((length + 1, n), np.uint64)
        np.cumsum((_code_hash(codes) * _powers(_STEP, length)[:-1]).T, axis=0, out=sums[1:])
        back = _powers(_STEP_BACK, length)
        piece, start = np.full((length + 1, n), -1, np.int64), np.zeros((length + 1, n), np.int32)
        for end in range(1, length + 1):
            open_ = np.arange(n)
            for begin in range(max(0, end - self.longest), end):
                found = self.look_up((sums[end, open_] - sums[begin, open_]) * back[begin])
                if begin == end - 1:
                    fits = np.ones(len(open_), bool)
                else:
                    fits = found >= 0
                    before = piece[begin, open_[fits]]
                    joined = before >= 0
                    tried = np.flatnonzero(fits)[joined]
                    if len(tried):
                        fits[tried] = self.apart(before[joined], found[tried])
                piece[end, open_[fits]], start[end, open_[fits]] = found[fits], begin
                open_ = open_[~fits]
                if not len(open_):
                    break
        return self._traced(codes, piece, start, lengths)

    def _traced(self, codes: np.ndarray, piece: np.ndarray, start: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follows the pointers back; characters that are no piece become bytes."""
        n = len(codes)
        at, rows, ids, places = lengths.copy(), [], [], []
        live = np.arange(n)
        while len(live):
            end = at[live]
            own, begin = piece[end, live], start[end, live]
            known = own >= 0
            rows.append(live[known]), ids.append(own[known]), places.append(begin[known] * 4)
            for word, place in zip(live[~known].tolist(), begin[~known].tolist(), strict=True):
                data = chr(codes[word, place]).encode("utf-8", "replace")
                rows.append(np.full(len(data), word)), ids.append(self.byte_ids[list(data)]), places.append(place * 4 + np.arange(len(data)))
            at[live] = begin
            live = live[begin > 0]
        row, flat, place = map(np.concatenate, (rows, ids, places))
        return flat[np.lexsort((place, row))].astype(np.int32), np.bincount(row, minlength=n)

    def encode_long(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """encode_equal for words of more than CHUNK_CHARS characters.

        Neighbouring chunks are joined at a piece that stands at the same place
        in both. Each two neighbours on the joined path stay apart, so it is
        the whole word's encoding.
        """
        starts = [range(0, max(1, len(w) - OVERLAP_CHARS), CHUNK_CHARS) for w in words]
        chunks = [w[a:a + CHUNK_CHARS + OVERLAP_CHARS] for w, own in zip(words, starts, strict=True) for a in own]
        parts = []
        for a in range(0, len(chunks), CHUNKS_AT_ONCE):
            ids, counts = self.encode_equal(chunks[a:a + CHUNKS_AT_ONCE])
            parts += np.split(ids, np.cumsum(counts)[:-1])
        left = iter(parts)
        joined = [self._joined(w, own, [next(left) for _ in own]) for w, own in zip(words, starts, strict=True)]
        return np.concatenate(joined), np.array([len(x) for x in joined])

    def _joined(self, word: str, starts: range, parts: list[np.ndarray]) -> np.ndarray:
        """One word's ids from those of its chunks."""
        data = word.replace(SPACE, " ").encode()
        out, rest, begin, origin, again = [], parts[0], 0, 0, {}
        for start, part in zip(starts[1:], parts[1:], strict=True):
            origin += len(word[start - CHUNK_CHARS:start].replace(SPACE, " ").encode())
            shared = self._shared(rest, begin, part, origin)
            if shared is None:
                # Text that repeats itself falls differently here. From a border of the chunk before, it falls alike.
                borders = begin + np.cumsum(self.raw_sizes[rest])
                border = next((b for b in borders[borders >= origin].tolist() if b < len(data) and data[b] & 0xC0 != 0x80), origin)
                text = data[border:origin + int(self.raw_sizes[part].sum())].decode().replace(" ", SPACE)
                if text not in again:
                    again[text] = self.encode_equal([text])[0]
                part = again[text]
                shared = self._shared(rest, begin, part, border)
            if shared is None:
                return self.encode_equal([word])[0]
            i, j, begin = shared
            out.append(rest[:i + 1])
            rest = part[j + 1:]
        return np.concatenate([*out, rest])

    def _shared(self, first: np.ndarray, begin: int, second: np.ndarray, origin: int) -> tuple[int, int, int] | None:
        """The first piece that two chunks have at the same place: its number in each, and its end."""
        ends, here, there = np.intersect1d(begin + np.cumsum(self.raw_sizes[first]), origin + np.cumsum(self.raw_sizes[second]), return_indices=True)
        same = np.flatnonzero(first[here] == second[there])
        return (int(here[same[0]]), int(there[same[0]]), int(ends[same[0]])) if len(same) else None

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for, without the space put in front."""
        sizes = self.raw_sizes[ids]
        return self.raw[runs(self.raw_starts[ids], sizes)].tobytes()[1:]


class Encoder:
    """Encodes texts, keeping the ids of up to MOST_WORDS words by their hash."""

    def __init__(self, table: PieceTable):
        if any(SPACE in name.lstrip(SPACE) for name in table.ids):
            raise ValueError("pieces that reach across a space aren't supported")
        #: Where a text may be cut: no piece joins these to what stands before them.
        self.spaces = bytes(c for c in WHITE_SPACE if not any(chr(c) in name[1:] for name in table.ids))
        self.table = table
        self.forget()

    def forget(self) -> None:
        self.known = Numbering(MOST_WORDS)
        self.ids, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        lengths = np.minimum([len(w) for w in words], CHUNK_CHARS + 1)
        order = np.argsort(lengths, kind="stable")
        cuts = np.flatnonzero(np.diff(lengths[order])) + 1
        ids, sizes = [self.ids], [self.sizes]
        for group in np.split(order, cuts):
            encode = self.table.encode_long if lengths[group[0]] > CHUNK_CHARS else self.table.encode_equal
            more, counts = encode([words[i] for i in group.tolist()])
            ids.append(more), sizes.append(counts)
        self.known.add(keys[order])
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start and end."""
        texts = texts.cast(pa.large_string()).fill_null("")
        begun = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " ").cast(pa.large_string()), texts, pa.scalar("", pa.large_string()))
        parts = parts_of(words_of(begun, self.spaces))
        keys = parts.hashes()
        which = self.known.find(keys)
        if (missing := np.flatnonzero(which < 0)).size:
            new, where = np.unique(keys[missing], return_index=True)
            if self.known.size + len(new) > MOST_WORDS and self.known.size:
                self.forget()
                return self.encode(texts)
            self._learn(new, [parts.word(j).decode().replace(" ", SPACE) for j in missing[where].tolist()])
            which[missing] = self.known.find(keys[missing])
        sizes = self.sizes[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[runs(self.starts[which], sizes)], ends[parts.first]


@lru_cache(maxsize=2)
def encoder_for(model: bytes) -> Encoder:
    return Encoder(PieceTable(model))


def encoded(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, the text's piece ids, their number, and `decodes_back`,
    whether decoding the ids gives the text again.

    NULL and empty texts have no ids. A text that holds the piece alphabet's
    own space sign decodes to a space there, as in the library.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(model)
        for batch in in_blocks(batches, "text", BLOCK_BYTES):
            texts = batch.column(1)
            ids, cuts = encoder.encode(texts)
            back = [encoder.table.decode(ids[a:b]) == (t or b"") for t, a, b in zip(texts.cast(pa.binary()).to_pylist(), cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids)), pa.array(np.diff(cuts)), pa.array(back, pa.bool_())],
                ["doc_id", "ids", "n_tokens", "decodes_back"])

    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, "doc_id long, ids array<int>, n_tokens long, decodes_back boolean")


def decoded(encodings: DataFrame, model_path: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The texts that piece ids stand for: doc_id and text; no ids give an
    empty text, and bytes that are no UTF-8 become replacement characters."""
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = encoder_for(model).table
        for batch in batches:
            texts = [table.decode(np.array(own or [], np.int64)).decode("utf-8", "replace") for own in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encodings.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(ids).alias("ids")).mapInArrow(run, "doc_id long, text string")
