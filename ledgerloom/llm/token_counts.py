"""Exact token counts of texts of any length, by the tokenizers library.

Ordinary texts are cut in front of every run of white space. Tokenizers that
split words before they merge never join text across such a place, so the
counts of the parts add up; each distinct part is encoded once per task.

A huge text is encoded in overlapping chunks. Two neighbouring chunks are
spliced at a place inside the overlap where both have a token border and where
white space begins after other text: what follows is then encoded alike
whatever came before. If an overlap has no such place, it is widened to where
white space begins next.

NULL and empty texts have no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.words import Numbering, in_blocks, parts_of, words_of

HUGE_CHARS = 1 << 16
CHUNK_CHARS = 1 << 14
OVERLAP_CHARS = 128
MOST_PARTS = 2_000_000

#: White space beyond ASCII, and control characters that only some libraries count as white space.
_RARE_SPACE = r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_STABLE = re.compile(r"(?<=\S)[ \t-\r]")


class Counter:
    """Counts tokens with one tokenizer, remembering up to MOST_PARTS parts by their hash."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.forget()

    def forget(self) -> None:
        self.known, self.sizes = Numbering(MOST_PARTS), np.zeros(MOST_PARTS, np.int32)

    def _borders(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.array(self.tokenizer.encode(text, add_special_tokens=False).offsets, np.int64).reshape(-1, 2)
        return offsets[:, 0], offsets[:, 1]

    def count_huge(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
        """Tokens of a text, from overlapping chunks."""
        total, done, at = 0, 0, 0
        starts, ends = self._borders(text[:chunk + overlap])
        reach = chunk + overlap
        while reach < len(text):
            after = reach - overlap
            next_starts, next_ends = self._borders(text[after:reach + chunk])
            splice = self._common_border(text, after, reach, at + ends, after + next_starts)
            if splice is None:
                space = _STABLE.search(text, reach)
                reach = min(len(text), space.start() + overlap // 2) if space else len(text)
                starts, ends = self._borders(text[at:reach])
                continue
            total += int(((at + starts >= done) & (at + ends <= splice)).sum())
            at, done, starts, ends, reach = after, splice, next_starts, next_ends, min(len(text), reach + chunk)
        return total + int((at + starts >= done).sum())

    @staticmethod
    def _common_border(text: str, after: int, reach: int, ends: np.ndarray, starts: np.ndarray) -> int | None:
        shared = np.intersect1d(ends, starts)
        stable = [m.start() for m in _STABLE.finditer(text, after + 1, reach - 1)]
        found = np.intersect1d(shared, np.array(stable, np.int64))
        return int(found[0]) if len(found) else None

    def _count_all(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _count_parts(self, texts: pa.Array) -> np.ndarray:
        parts = parts_of(words_of(texts))
        keys = parts.hashes()
        which = self.known.find(keys)
        if (missing := np.flatnonzero(which < 0)).size:
            new, where = np.unique(keys[missing], return_index=True)
            if self.known.size + len(new) > MOST_PARTS:
                if not self.known.size:
                    return np.array(self._count_all(texts.to_pylist()))
                self.forget()
                return self._count_parts(texts)
            self.sizes[self.known.size:self.known.size + len(new)] = self._count_all([parts.word(j).decode() for j in missing[where].tolist()])
            self.known.add(new)
            which[missing] = self.known.find(keys[missing])
        return np.diff(np.concatenate([[0], np.cumsum(self.sizes[which], dtype=np.int64)])[parts.first])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        texts = texts.fill_null("")
        huge = pc.greater(pc.utf8_length(texts), HUGE_CHARS)
        whole = pc.or_(huge, pc.match_substring_regex(texts, _RARE_SPACE))
        counts = self._count_parts(pc.if_else(whole, "", texts))
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
            text = texts[i].as_py()
            counts[i] = self.count_huge(text) if huge[i].as_py() else self._count_all([text])[0]
        return counts


@lru_cache(maxsize=2)
def counter_for(definition: str) -> Counter:
    return Counter(Tokenizer.from_str(definition))


def counted(docs: DataFrame, tokenizer_path: str, limit: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8), n_tokens, and whether they exceed limit."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(definition)
        for batch in in_blocks(batches, "text"):
            counts = pa.array(counter.count(batch.column(2)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], ["doc_id", "n_bytes", "n_tokens"])

    size = F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_bytes")
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), size, F.col(text).alias("text"))
    return narrow.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
