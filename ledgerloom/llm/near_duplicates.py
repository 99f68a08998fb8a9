"""Groups of near-duplicate documents by a Hamming join of MinHash signatures.

A document is the set of its five-word runs. Each of many hash functions keeps
its least value over the set; two documents agree in a place with a probability
equal to their similarity, so similar documents have a small Hamming distance.

The first symbols of the signature are cut into chunks. Two signatures within
the distance of the index agree, in at least one chunk, in all symbols but one
(pigeonhole), so each document is filed under every chunk with each of its
symbols left out in turn; documents that share no such key can't be close.
Documents that share one are compared by their whole signatures, and what
remains is confirmed on the full sets.

Copies are dealt with in steps that keep the work in proportion:

1. Documents with equal sets become one.
2. Under each key, only the closest pairs that hold its documents together are
   confirmed. That settles groups of copies without looking at all their pairs.
3. Only keys whose documents are still in different groups are compared in
   full, and only across groups, so no link between groups is missed. Here the
   sets travel, as short hashes, with all but long documents, so pairs that are
   merely alike are ruled out on the spot, and a link within a group just found
   is not reported again.

Documents that are much alike meet under many keys. Of keys that hold the same
documents one is enough.

Texts, sets and signatures grow with the corpus, as do the ids and pairs that
they are joined with. So these joins shuffle and merge both sides at any size,
and their cost per document stays the same.

NULL and empty texts are linked with nothing. A row without an id stands alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.components import component_roots
from ledgerloom.llm.frames import by_batch, stored
from ledgerloom.llm.words import in_blocks, mixed, shingles_of, words_of

PERCENT = 75
#: A pair of exactly 75 % similarity shares no key once in 10 million pairs.
CHUNKS, CHUNK_SYMBOLS = 12, 4
INDEX_SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Symbols of one byte each: those for a first comparison, and the rest.
FIRST_SYMBOLS, LAST_SYMBOLS = 48, 320
ALL_SYMBOLS = INDEX_SYMBOLS + FIRST_SYMBOLS + LAST_SYMBOLS
#: A pair of exactly 75 % similarity differs in 104 of the 416 symbols on
#: average, with a deviation of 8.8; more than 144 happen once in 200,000 pairs.
MOST_DIFFERENT = 144
#: Of the first 96, for pairs worth confirming before all others.
SURELY_CLOSE = 29
#: Sets of up to this many shingles travel with their documents to the last
#: comparison; pairs with a longer one are told apart by `_confirmed` alone.
#: They travel as 32-bit hashes: two of the longest seem to share one shingle too
#: many once in 4,000 pairs, so pairs that one shingle decides are left to it too.
MOST_CARRIED = 1024
#: Largest number of documents compared with each other in one piece.
BLOCK = 2048

_FACTORS = np.random.default_rng(5).integers(1, 1 << 62, ALL_SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1)
_KEY_FACTORS = np.random.default_rng(6).integers(1, 1 << 62, (CHUNKS, CHUNK_SYMBOLS), np.uint64) * np.uint64(2) + np.uint64(1)
_SLOTS = np.arange(INDEX_SYMBOLS, dtype=np.uint64)


def _sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of a batch and their cuts; distinct ones and their cuts."""
    words = words_of(batch.column(1))
    shingles, first = shingles_of(words.hashes(lower=True), words.first)
    own = [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return shingles, first, np.concatenate([*own, np.empty(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int64)


def _signatures(shingles: np.ndarray, first: np.ndarray, places: int) -> tuple[pa.Array, pa.Array]:
    """The symbols of each set in the first `places` places: four bytes each in the index, then one."""
    filled = np.flatnonzero(np.diff(first))
    least = np.zeros((len(first) - 1, places), np.uint64)
    if len(filled):
        for k, factor in enumerate(_FACTORS[:places]):
            least[filled, k] = np.minimum.reduceat(shingles * factor, first[filled])
    symbols = mixed(least)
    return _binary((symbols[:, :INDEX_SYMBOLS] >> np.uint64(32)).astype(np.uint32)), _binary((symbols[:, INDEX_SYMBOLS:] >> np.uint64(56)).astype(np.uint8))


def _sketch(batch: pa.RecordBatch) -> dict[str, object]:
    _, _, distinct, cuts = _sets(batch)
    index, more = _signatures(distinct, cuts, INDEX_SYMBOLS + FIRST_SYMBOLS)
    filled = np.flatnonzero(np.diff(cuts))
    sums = np.zeros((2, len(batch)), np.uint64)
    if len(filled):
        sums[0, filled] = np.add.reduceat(distinct, cuts[filled])
        sums[1, filled] = np.add.reduceat(mixed(distinct ^ np.uint64(0x5DEECE66D)), cuts[filled])
    return {
        "doc_id": batch.column(0), "n_shingles": np.diff(cuts), "set_a": sums[0].view(np.int64), "set_b": sums[1].view(np.int64),
        "index": index, "more": more,
    }


def _carried(batch: pa.RecordBatch) -> dict[str, object]:
    """Whole signatures of stored sets, and the sets themselves unless they are long."""
    cuts = np.concatenate([[0], np.cumsum(batch.column(1).value_lengths().to_numpy())]).astype(np.int64)
    distinct = batch.column(1).flatten().to_numpy().view(np.uint64)
    index, more = _signatures(distinct, cuts, ALL_SYMBOLS)
    short = (distinct >> np.uint64(32)).astype(np.uint32)
    carried = [short[a:b].tobytes() if b - a <= MOST_CARRIED else b"" for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return {"doc_id": batch.column(0), "n_shingles": np.diff(cuts), "index": index, "more": more, "carried": pa.array(carried, pa.binary())}


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(rows)], pa.binary())


def _symbols(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _keys(batch: pa.RecordBatch) -> dict[str, object]:
    """One row per document, chunk and symbol left out; the key's remainder tells which."""
    parts = _symbols(batch.column(1), np.uint32).astype(np.uint64).reshape(-1, CHUNKS, CHUNK_SYMBOLS) * _KEY_FACTORS
    keys = mixed(parts.sum(2, dtype=np.uint64)[:, :, None] - parts).reshape(-1, INDEX_SYMBOLS)
    # Two bits less keep keys positive as signed numbers, whose remainder is the slot.
    keys = (keys >> np.uint64(2)) // np.uint64(INDEX_SYMBOLS) * np.uint64(INDEX_SYMBOLS) + _SLOTS
    return {"doc_id": np.repeat(batch.column(0).to_numpy(), INDEX_SYMBOLS), "key": keys.reshape(-1).view(np.int64)}


def _full_sets(batch: pa.RecordBatch) -> dict[str, object]:
    _, _, distinct, cuts = _sets(batch)
    return {"doc_id": batch.column(0), "shingles": pa.ListArray.from_arrays(cuts.astype(np.int32), distinct.view(np.int64))}


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return in_blocks(batches, "text")


class _Files:
    """The documents filed under one key."""

    def __init__(self, table: pa.Table):
        self.ids = table["doc_id"].to_numpy()
        self.sizes = table["n_shingles"].to_numpy()
        self.groups = table["group"].to_numpy().copy()
        self.sides = table["side"].to_numpy()
        self.index = _symbols(table["index"], np.uint32)
        self.more = _symbols(table["more"], np.uint8)
        self.slot = table["key"][0].as_py() % INDEX_SYMBOLS
        self.sets = [np.frombuffer(x, np.uint32) for x in table["carried"].to_pylist()] if "carried" in table.column_names else []

    def distances(self, i: int, others: slice | np.ndarray) -> np.ndarray:
        """Differing symbols; all of them if the sizes alone rule a link out."""
        apart = np.count_nonzero(self.index[others] != self.index[i], axis=1) + np.count_nonzero(self.more[others] != self.more[i], axis=1)
        low, high = np.minimum(self.sizes[others], self.sizes[i]), np.maximum(self.sizes[others], self.sizes[i])
        return np.where(100 * low >= PERCENT * high, apart, ALL_SYMBOLS + 1)

    def linked(self, i: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Others that are linked with i by their sets, and those that only the full sets can tell."""
        own = self.sets[i]
        known = others[self.sizes[others] <= MOST_CARRIED] if len(own) else others[:0]
        if not len(known):
            return known, others
        sets = [self.sets[j] for j in known]
        values = np.concatenate(sets)
        found = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
        common = np.add.reduceat(found, np.cumsum([0, *map(len, sets[:-1])]), dtype=np.int64)
        near, sure = (100 * n >= PERCENT * (self.sizes[known] + self.sizes[i] - n) for n in (common, common - 1))
        return known[sure], np.concatenate([known[near & ~sure], others[self.sizes[others] > MOST_CARRIED]])


def _closest(files: _Files) -> Iterator[tuple[int, int]]:
    """Pairs that join the documents of one key into trees, closest first."""
    left = np.arange(1, len(files.ids))
    nearest, by = files.distances(0, left), np.zeros(len(left), np.int64)
    while len(left):
        k = int(np.argmin(nearest))
        node = int(left[k])
        if nearest[k] <= SURELY_CLOSE:
            yield int(files.ids[node]), int(files.ids[by[k]])
        keep = np.arange(len(left)) != k
        left, nearest, by = left[keep], nearest[keep], by[keep]
        if len(left):
            own = files.distances(node, left)
            closer = own < nearest
            nearest, by = np.where(closer, own, nearest), np.where(closer, node, by)


def _across(files: _Files) -> Iterator[tuple[int, int]]:
    """Close pairs from different groups, each under its first common key only."""
    split = len(np.unique(files.sides)) > 1
    for i in range(len(files.ids) - 1):
        others = np.arange(i + 1, len(files.ids))
        others = others[(files.groups[others] != files.groups[i]) & ((files.sides[others] != files.sides[i]) | (not split))]
        others = others[files.distances(i, others) <= MOST_DIFFERENT] if len(others) else others
        if len(others):
            same = (files.index[others] == files.index[i]).reshape(-1, CHUNKS, CHUNK_SYMBOLS)
            shared = (same.sum(2)[:, :, None] - same == CHUNK_SYMBOLS - 1).reshape(-1, INDEX_SYMBOLS)
            sure, open_ones = files.linked(i, others[shared.argmax(1) == files.slot])
            for j in open_ones.tolist():
                yield int(files.ids[i]), int(files.ids[j])
            for j in sure.tolist():
                if files.groups[j] != files.groups[i]:
                    yield int(files.ids[i]), int(files.ids[j])
                    files.groups[files.groups == files.groups[j]] = files.groups[i]


def _pairs_by_key(filed: DataFrame, choose: Callable[[_Files], Iterator[tuple[int, int]]]) -> DataFrame:
    """Runs `choose` on the documents of each key and piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table) -> pa.RecordBatch:
            keys, pieces = table["key"].to_numpy(), table["piece"].to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero((np.diff(keys) != 0) | (np.diff(pieces) != 0)) + 1, [len(keys)]])
            pairs = [p for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b - a > 1 for p in choose(_Files(table.slice(a, b - a)))]
            both = np.array(pairs, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(both.max(1, initial=-1 << 63)), pa.array(both.min(1, initial=(1 << 63) - 1))], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            key, piece = (batch.column(i).to_numpy() for i in (0, 1))
            tail = int(np.flatnonzero((key != key[-1]) | (piece != piece[-1]))[-1] + 1) if (key[0], piece[0]) != (key[-1], piece[-1]) else 0
            if tail or (held and (held[-1].column(0)[-1].as_py(), held[-1].column(1)[-1].as_py()) != (key[0], piece[0])):
                yield found(pa.Table.from_batches([*held, batch.slice(0, tail)]))
                held = []
            held.append(batch.slice(tail))
        if held:
            yield found(pa.Table.from_batches(held))

    ordered = filed.select("key", "piece", *[c for c in filed.columns if c not in ("key", "piece")]).repartition("key", "piece")
    return ordered.sortWithinPartitions("key", "piece").mapInArrow(run, "a long, b long").filter("a > b").distinct()


def _confirmed(sets: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    pairs = stored(pairs, name)
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = sets.join(wanted, "doc_id", "left_semi")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")).hint("merge"), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")).hint("merge"), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(100 * common >= PERCENT * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _telling_keys(shared: DataFrame) -> DataFrame:
    """Of all keys that hold the same documents, the one of the least slot.

    A pair's first common key is always kept: an earlier key with the same
    documents would be a common key as well.
    """
    digest = F.xxhash64("doc_id")
    held = ["filed", "low", "high", "digest_a", "digest_b"]
    members = shared.groupBy("key", "filed").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        F.sum(F.shiftright(digest, 32)).alias("digest_a"), F.sum(digest.bitwiseAND(F.lit((1 << 32) - 1))).alias("digest_b"))
    first = members.groupBy(*held).agg(F.min(F.struct(F.pmod("key", F.lit(INDEX_SYMBOLS)), "key")).alias("first"))
    return shared.join(first.select("first.key").hint("merge"), "key", "left_semi")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (the least id of its group) and
    kept, which holds for that one document."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(by_batch(docs, _sketch, "doc_id long, n_shingles long, set_a long, set_b long, index binary, more binary", _blocks), "sketches")
    same_set = ["set_a", "set_b", "n_shingles"]
    sets = sketches.filter("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("first"))
    firsts = sketches.select("doc_id", "index").join(sets.select(F.col("first").alias("doc_id")).hint("merge"), "doc_id", "left_semi")

    keys = by_batch(firsts, _keys, "doc_id long, key long")
    shared = keys.withColumn("filed", F.count("*").over(Window.partitionBy("key"))).filter("filed > 1")
    filed = stored(_telling_keys(stored(shared, "shared-keys")), "telling-keys")

    # Texts that share a key are read once more; all later steps read their sets.
    wanted = filed.select("doc_id").distinct().hint("merge")
    sets_of = stored(by_batch(docs.join(wanted, "doc_id", "left_semi").select("doc_id", "text"), _full_sets, "doc_id long, shingles array<long>", _blocks), "shingle-sets")

    blocks = F.ceil(F.col("filed") / BLOCK).cast("int")
    own_block = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    alone = filed.select("key", "doc_id", own_block.alias("piece"), F.lit(0).alias("side"), F.lit(0).cast("long").alias("group"))
    links = _confirmed(sets_of, _pairs_by_key(alone.join(sketches.select("doc_id", "n_shingles", "index", "more").hint("merge"), "doc_id"), _closest), "closest-pairs")
    roots = component_roots(links)

    grouped = filed.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("group", F.coalesce("root", "doc_id"))
    unsettled = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("key")
    # A key with many documents is compared block by block: every document goes
    # to each pair of blocks that its own is part of.
    spread = stored(grouped.join(unsettled, "key", "left_semi").withColumn("side", own_block)
                    .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                    .select("key", "doc_id", (F.least("side", "other") * blocks + F.greatest("side", "other")).alias("piece"), "side", "group"), "unsettled-keys")
    whole = by_batch(sets_of, _carried, "doc_id long, n_shingles long, index binary, more binary, carried binary")
    more = _confirmed(sets_of, _pairs_by_key(spread.join(whole.hint("merge"), "doc_id"), _across), "pairs-across")
    roots = component_roots(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    groups = sets.join(roots, F.col("first") == F.col("node"), "left").select(*same_set, F.coalesce("root", "first").alias("least"))
    return (sketches.select("doc_id", *same_set).join(groups, same_set, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
