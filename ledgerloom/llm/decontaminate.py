"""Finds benchmark passages in documents by greedy string tiling.

Runs of five words that a document shares with a test item are the seeds,
found by a rolling hash. Seeds on one diagonal make up a match. The longest
match is marked as a tile, what is left of the others is kept, and so on until
no match of five words is left. Tiles may lie in any order, so a passage whose
sentences were moved is found as well. An item counts as leaked if its tiles
cover enough of its words.

NULL and empty texts, and items of under five words, match nothing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import SHINGLE_WORDS, in_blocks, runs, shingles_of, words_of

LEAST_COVERAGE = 0.5
#: Test items are sent to the executors in blocks of about this many bytes.
ITEM_BLOCK_BYTES = 16 << 20
#: Pairs of equal runs that are listed at a time.
MOST_PAIRS = 1_000_000


class Tiling(NamedTuple):
    covered: int
    tiles: int


class Matches(NamedTuple):
    """Runs of equal five-word runs: the first place in item and text, and how many follow each other."""

    item: np.ndarray
    text: np.ndarray
    seeds: np.ndarray


def joined_seeds(item_places: np.ndarray, text_places: np.ndarray) -> Matches:
    """Joins single seeds, given by their places, that lie on one diagonal."""
    order = np.lexsort((item_places, text_places - item_places))
    item, text = item_places[order], text_places[order]
    cuts = np.concatenate([[0], np.flatnonzero((np.diff(item) != 1) | (np.diff(text) != 1)) + 1])
    return Matches(item[cuts], text[cuts], np.diff(np.append(cuts, len(item))))


def matches_by_place(item: np.ndarray, text: np.ndarray, order: np.ndarray) -> Matches:
    """The same matches from the seeds' hashes, without listing every pair.

    Goes through the item's places and carries the runs that reach each of
    them. Memory thus follows the text's length where both repeat themselves.
    order sorts text.
    """
    ordered = text[order]
    low, high = np.searchsorted(ordered, item, "left"), np.searchsorted(ordered, item, "right")
    ended: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    places, seeds = np.empty(0, np.int64), np.empty(0, np.int64)
    for i in range(len(item) + 1):
        now = np.sort(order[low[i]:high[i]]) if i < len(item) else np.empty(0, np.int64)
        _, went, goes = np.intersect1d(places + 1, now, assume_unique=True, return_indices=True)
        stops = np.ones(len(places), bool)
        stops[went] = False
        if stops.any():
            ended.append((i - seeds[stops], places[stops] + 1 - seeds[stops], seeds[stops]))
        longer = np.ones(len(now), np.int64)
        longer[goes] += seeds[went]
        places, seeds = now, longer
    return Matches(*map(np.concatenate, zip(*ended, strict=True)))


def tiled(matches: Matches) -> Tiling:
    """Greedy tiling from all matches of an item and a text."""
    lengths = matches.seeds + SHINGLE_WORDS - 1
    queue = list(zip((-lengths).tolist(), matches.text.tolist(), matches.item.tolist(), strict=True))
    heapq.heapify(queue)
    in_item, in_text = np.zeros(int((matches.item + lengths).max()), bool), np.zeros(int((matches.text + lengths).max()), bool)
    tiles, full = 0, False
    while queue and not full:
        length, at, start = heapq.heappop(queue)
        taken = in_item[start:start - length] | in_text[at:at - length]
        if not taken.any():
            in_item[start:start - length] = in_text[at:at - length] = True
            tiles += 1
            full = bool(in_item.all())
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]])))
        for a, b in edges.reshape(-1, 2).tolist():
            if b - a >= SHINGLE_WORDS:
                heapq.heappush(queue, (a - b, at + a, start + a))
    return Tiling(int(in_item.sum()), tiles)


class Items:
    """Test items with an index of their five-word runs."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = words_of(pa.array(texts, pa.string()))
        shingles, first = shingles_of(words.hashes(lower=True), words.first, short=False)
        self.ids, self.sizes = ids, words.counts
        self.shingles, self.first = shingles, first
        order = np.argsort(shingles, kind="stable")
        self.seeds = shingles[order]
        self.item = np.repeat(np.arange(len(ids)), np.diff(first))[order]
        self.place = (np.arange(len(shingles)) - np.repeat(first[:-1], np.diff(first)))[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.seeds >> np.uint64(42)] = True

    def leaks(self, texts: pa.Array, least: float) -> Iterator[tuple[int, int, int, Tiling]]:
        """(text, item id, words of the item, tiling) for each leaked item."""
        words = words_of(texts)
        shingles, first = shingles_of(words.hashes(lower=True), words.first, short=False)
        likely = np.flatnonzero(self.maybe[shingles >> np.uint64(42)])
        low, high = (np.searchsorted(self.seeds, shingles[likely], side) for side in ("left", "right"))
        hit = high > low
        likely, low, sizes = likely[hit], low[hit], (high - low)[hit]
        cuts = np.searchsorted(likely, first)
        pairs = np.concatenate([[0], np.cumsum(sizes)])[cuts]
        text = 0
        while text < len(texts):
            # As many texts as keep the list of pairs short; a text beyond that goes item by item.
            to = max(text + 1, int(np.searchsorted(pairs, pairs[text] + MOST_PAIRS, "right")) - 1)
            own = slice(cuts[text], cuts[to])
            if pairs[to] - pairs[text] > MOST_PAIRS:
                found = self._repetitive(shingles[first[text]:first[to]], text, least)
            else:
                found = self._listed(likely[own], low[own], sizes[own], first, least)
            for of, item, tiling in found:
                if tiling.covered >= least * self.sizes[item]:
                    yield of, self.ids[item], int(self.sizes[item]), tiling
            text = to

    def _listed(self, at: np.ndarray, low: np.ndarray, sizes: np.ndarray, first: np.ndarray, least: float) -> Iterator[tuple[int, int, Tiling]]:
        """Tilings of some texts from the list of all their seeds."""
        seed, at = runs(low, sizes), np.repeat(at, sizes)
        text = np.searchsorted(first, at, "right") - 1
        order = np.lexsort((self.item[seed], text))
        seed, at, text = seed[order], at[order], text[order]
        item = self.item[seed]
        cuts = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(seed)], strict=True):
            # Few seeds can't cover enough: each adds one word, each tile four more.
            if b > a and (b - a) * SHINGLE_WORDS >= least * self.sizes[item[a]]:
                yield int(text[a]), int(item[a]), tiled(joined_seeds(self.place[seed[a:b]], at[a:b] - first[text[a]]))

    def _repetitive(self, shingles: np.ndarray, text: int, least: float) -> Iterator[tuple[int, int, Tiling]]:
        """Tilings of one text, an item at a time."""
        present = np.isin(self.seeds, shingles)
        hits = np.bincount(self.item[present], minlength=len(self.ids))
        order = np.argsort(shingles, kind="stable")
        for item in np.flatnonzero((hits > 0) & (hits * SHINGLE_WORDS >= least * self.sizes)).tolist():
            yield text, item, tiled(matches_by_place(self.shingles[self.first[item]:self.first[item + 1]], shingles, order))


def _sent_items(benchmark: DataFrame, item_id: str, item_text: str) -> Iterator[Broadcast]:
    """The benchmark's ids and texts, sent to the executors in blocks of bounded size."""
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).filter("text is not null")
    blocks = int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(([r.id for r in rows], [r.text for r in rows]))


def leaked_items(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and test item that it gives away: doc_id, item_id,
    item_words, covered_words, tiles and coverage.

    A benchmark of several blocks takes as many passes over the documents.
    """
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = None
    for sent in _sent_items(benchmark, item_id, item_text):
        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = Items(*sent.value)
            for batch in in_blocks(batches, "text"):
                leaks = list(index.leaks(batch.column(1), least))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([x[0] for x in leaks], pa.int64())),
                    *(pa.array(list(column), pa.int64()) for column in (zip(*((x[1], x[2], *x[3]) for x in leaks), strict=True) if leaks else [[]] * 4)),
                ], ["doc_id", "item_id", "item_words", "covered_words", "tiles"])

        own = narrow.mapInArrow(run, "doc_id long, item_id long, item_words long, covered_words long, tiles long")
        found = own if found is None else found.union(own)
    return found.withColumn("coverage", F.col("covered_words") / F.col("item_words"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of docs, unchanged, whose text gives away no test item.

    Each row is judged where it is read, so no text is shuffled.
    """
    for sent in _sent_items(benchmark, item_id, item_text):
        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = Items(*sent.value)
            for batch in in_blocks(batches, text):
                clean = np.ones(len(batch), bool)
                clean[[leak[0] for leak in index.leaks(batch.column(batch.schema.get_field_index(text)), least)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
