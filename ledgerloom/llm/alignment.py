"""How the tokens of two tokenizers line up, over a whole corpus.

Both tokenizers cut the same bytes: a space and the text. Where both end a
token at the same byte, they agree; the tokens between two such places form a
group. Two tokens are linked if they have a byte in common.

Repeated texts are tokenised once. The texts are shuffled in full, so equal
ones meet; each distinct text is encoded and aligned, and its links count as
often as it occurs. The measures then return to the documents by the text's
hash. Frequent pairs of tokens are few and travel to all tasks; all others are
joined, so no count is left out.

NULL and empty texts, and texts that a tokenizer doesn't give back byte for
byte, have no tokens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import stored
from ledgerloom.llm.part_ids import OTHER_SPACE, PartEncoder
from ledgerloom.llm.words import in_blocks, runs

#: Pairs of tokens whose counts every task gets: 17 bytes each.
MOST_FREQUENT = 1 << 20
#: A text that makes up more than this share of all rows meets its documents
#: by a broadcast; there can't be more such texts than its inverse.
HOT_SHARE = 0.001


@dataclass
class Side:
    """One tokenizer: how it encodes, and the bytes that each id stands for."""

    encoder: PartEncoder
    raw: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, encoder: PartEncoder, entries: list[bytes]) -> Side:
        return cls(encoder, np.frombuffer(b"".join(entries), np.uint8), np.array([len(e) for e in entries], np.int64))

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        return self.raw[runs((np.cumsum(self.sizes) - self.sizes)[ids], self.sizes[ids])]


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it is printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_side(definition: str) -> Side:
    """A byte-level tokenizer of the tokenizers library; special tokens in texts are plain text."""
    from tokenizers import Tokenizer

    tokenizer, letters = Tokenizer.from_str(definition), _byte_letters()
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    entries = [bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode() for name in names]
    return Side.of(PartEncoder(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], whole=OTHER_SPACE), entries)


@lru_cache(maxsize=2)
def piece_side(model: bytes) -> Side:
    """A SentencePiece model that puts a space in front of a text."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError("pieces that reach across a space aren't supported")
    entries = [bytes([int(name[3:5], 16)]) if library.is_byte(i) else b"" if library.is_control(i) or library.is_unknown(i) else name.replace("▁", " ").encode()
               for i, name in enumerate(names)]
    # Every part starts with a space, which the library adds itself, except to nothing.
    space = [library.piece_to_id("▁")]
    return Side.of(PartEncoder(lambda parts: [own or space for own in library.encode([p[1:] for p in parts], num_threads=1)], spaces=b" "), entries)


def _equal_texts(data: np.ndarray, bounds: np.ndarray, own: np.ndarray, own_bounds: np.ndarray) -> np.ndarray:
    """Which texts have the same bytes on both sides."""
    if len(data) == len(own) and np.array_equal(bounds, own_bounds) and np.array_equal(data, own):
        return np.ones(len(bounds) - 1, bool)
    return np.array([np.array_equal(data[a:b], own[c:d]) for a, b, c, d in zip(bounds, bounds[1:], own_bounds, own_bounds[1:], strict=False)], bool)


@dataclass
class Aligned:
    """The alignment of several texts in a row; cuts give where each text's part starts and ends."""

    ids: tuple[np.ndarray, np.ndarray]
    cuts: tuple[np.ndarray, np.ndarray]
    pairs: np.ndarray
    link_cuts: np.ndarray
    #: For each token of either side, the number of its group.
    groups: tuple[np.ndarray, np.ndarray]
    group_cuts: np.ndarray


def aligned(texts: pa.Array, first: Side, second: Side) -> Aligned:
    """Encodes and aligns texts; a pair is first id * size of the second vocabulary + second id."""
    texts = texts.cast(pa.large_string()).fill_null("")
    sides = first, second
    while True:
        begun = pc.if_else(pc.equal(texts, ""), pa.scalar("", pa.large_string()), pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())))
        bounds = np.concatenate([[0], np.cumsum(pc.binary_length(begun).to_numpy().astype(np.int64))])
        data = np.frombuffer("".join(begun.to_pylist()).encode(), np.uint8)
        ids, cuts = zip(*(side.encoder.encode(begun) for side in sides), strict=True)
        ends = [np.concatenate([[0], np.cumsum(side.sizes[own])]) for side, own in zip(sides, ids, strict=True)]
        same = np.logical_and(*(_equal_texts(data, bounds, side.bytes_of(own), end[cut]) for side, own, end, cut in zip(sides, ids, ends, cuts, strict=True)))
        if same.all():
            break
        texts = pc.if_else(pa.array(same), texts, pa.scalar("", pa.large_string()))
    marks = np.zeros((2, len(data) + 1), bool)
    for mark, end in zip(marks, ends, strict=True):
        mark[end[1:]] = True
    # A link is the stretch between two places where either side ends a token.
    links, meets = np.flatnonzero(marks[0] | marks[1]), np.flatnonzero(marks[0] & marks[1])
    places = [np.searchsorted(end[1:], links) for end in ends]
    pairs = ids[0][places[0]].astype(np.int64) * len(second.sizes) + ids[1][places[1]]
    return Aligned(ids, cuts, pairs, np.searchsorted(links, bounds, "right"), tuple(np.searchsorted(meets, end[1:]) for end in ends), np.searchsorted(meets, bounds, "right"))


def _written_groups(found: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """The groups as text, `a1,a2|b1;a3|b2,b3;`, and where each document's part starts."""
    n = [len(own) for own in found.ids]
    groups = np.concatenate(found.groups)
    # Within a group the first side's tokens come before the second's.
    order = np.argsort(2 * groups + np.repeat([0, 1], n), kind="stable")
    ids, keys = np.concatenate(found.ids)[order], (2 * groups + np.repeat([0, 1], n))[order]
    digits = [b"%d," % i for i in range(int(ids.max(initial=0)) + 1)]
    sizes = np.array([len(d) for d in digits], np.int64)
    out = np.frombuffer(b"".join(digits), np.uint8)[runs((np.cumsum(sizes) - sizes)[ids], sizes[ids])].copy()
    ends = np.cumsum(sizes[ids])
    last = np.flatnonzero(np.diff(keys, append=-1))
    out[ends[last] - 1] = np.where(keys[last] % 2, ord(";"), ord("|"))
    return out, np.concatenate([[0], ends])[found.cuts[0] + found.cuts[1]]


def _measured(texts: pa.Array, first: Side, second: Side) -> dict[str, pa.Array]:
    found = aligned(texts, first, second)
    written, at = _written_groups(found)
    n_links = np.diff(found.link_cuts)
    digests = [hashlib.sha256(written[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(at, at[1:], strict=False)]
    # Distinct pairs of each text, and how often it has them.
    text = np.repeat(np.arange(len(texts), dtype=np.int64), n_links)
    order = np.lexsort((found.pairs, text))
    pairs, text = found.pairs[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(pairs) != 0) | (np.diff(text) != 0)]) if len(pairs) else np.empty(0, bool))
    cuts = pa.array(np.searchsorted(text[new], np.arange(len(texts) + 1)), pa.int32())
    return {"n_a": pa.array(np.diff(found.cuts[0])), "n_b": pa.array(np.diff(found.cuts[1])), "n_groups": pa.array(np.diff(found.group_cuts)), "n_links": pa.array(n_links),
            "groups_sha256": pa.array(digests), "pairs": pa.ListArray.from_arrays(cuts, pa.array(pairs[new])),
            "times": pa.ListArray.from_arrays(cuts, pa.array(np.diff(new, append=len(pairs)).astype(np.int32)))}


_MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _digest(text: str | Column) -> Column:
    return F.unhex(F.sha2(F.col(text) if isinstance(text, str) else text, 256))


def aligned_texts(docs: DataFrame, byte_level_path: str, piece_path: str, text: str = "text") -> DataFrame:
    """Each distinct text once: its digest, its number of copies, its measures,
    and its distinct pairs of linked tokens with the times it has them."""
    with open(byte_level_path, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level_side(definition), piece_side(model)
        for batch in in_blocks(batches, "text"):
            made = _measured(batch.column(2), first, second)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made.values()], ["digest", "copies", *made])

    texts = docs.select(F.col(text).alias("text")).filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    return texts.select(_digest("text").alias("digest"), "copies", "text").mapInArrow(run, f"digest binary, copies long, {_MEASURES}, pairs array<long>, times array<int>")


def pair_counts(texts: DataFrame, second_size: int) -> DataFrame:
    """Per pair of linked tokens: documents, how many have it, and best, whether no pair of its first token is in more."""
    counts = stored(texts.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("documents")), "pair-counts")
    first = F.expr(f"pair div {second_size}")
    # One row per entry of the first vocabulary at most.
    most = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("most"))
    return counts.join(F.broadcast(most), first == F.col("first")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _frequent(counts: DataFrame, most: int) -> pa.Table:
    """The pairs in the most documents, at most `most`, and all of any count that is included."""
    level = F.floor(F.log2("documents") * 8)
    total, least = 0, float("inf")
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("pairs")).orderBy(F.desc("level")).collect():
        total += row.pairs
        if total > most:
            break
        least = row.level
    return counts.filter(level >= least).orderBy("pair").toArrow()


def _weighed(texts: DataFrame, counts: DataFrame, most_frequent: int) -> DataFrame:
    """Per text digest: n_best and count_sum over its links."""
    known = _frequent(counts, most_frequent)
    sent = texts.sparkSession.sparkContext.broadcast(tuple(np.append(known[c].to_numpy(), last) for c, last in (("pair", np.int64((1 << 63) - 1)), ("documents", 0), ("best", False))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, documents, best = sent.value
        for batch in batches:
            pairs, times = batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy().astype(np.int64)
            cuts = np.concatenate([[0], np.cumsum(batch.column(1).value_lengths().to_numpy())]).astype(np.int64)
            at = np.searchsorted(keys, pairs)
            found = keys[at] == pairs
            sums = [np.concatenate([[0], np.cumsum(np.where(found, times * x[at], 0))])[cuts] for x in (best, documents)]
            rest = pa.array(np.concatenate([[0], np.cumsum(~found)])[cuts], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(np.diff(s)) for s in sums), pa.ListArray.from_arrays(rest, pa.array(pairs[~found])), pa.ListArray.from_arrays(rest, pa.array(times[~found]))],
                ["digest", "n_best", "count_sum", "pairs", "times"])

    looked_up = texts.select("digest", "pairs", "times").mapInArrow(run, "digest binary, n_best long, count_sum long, pairs array<long>, times array<long>")
    if counts.count() == len(known):
        return looked_up.select("digest", "n_best", "count_sum")
    looked_up = stored(looked_up, "frequent-links")
    rare = looked_up.select("digest", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("digest", "link.pairs", "link.times")
    rare = (rare.join(counts.hint("merge"), F.col("pairs") == F.col("pair"))
            .select("digest", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("documents")).alias("count_sum")))
    return looked_up.select("digest", "n_best", "count_sum").union(rare).groupBy("digest").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(docs: DataFrame, byte_level_path: str, piece_path: str, doc_id: str = "doc_id", text: str = "text",
                      most_frequent: int = MOST_FREQUENT) -> DataFrame:
    """Per row: doc_id, the tokens of each side, groups, links, and over the links
    n_best (those whose pair is in as many documents as any of its first token)
    and count_sum (the documents that have the pair), and the digest of the groups."""
    with open(piece_path, "rb") as file:
        second_size = len(piece_side(file.read()).sizes)
    texts = stored(aligned_texts(docs, byte_level_path, piece_path, text), "aligned-texts")
    weights = _weighed(texts, stored(pair_counts(texts, second_size), "best-pairs"), most_frequent)
    measures = stored(texts.drop("pairs", "times").join(weights, "digest"), "text-measures")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), _digest(text).alias("digest"))
    hot = F.col("copies") > HOT_SHARE * (measures.agg(F.sum("copies")).first()[0] or 0)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    measures = measures.select("digest", "copies", *columns, "groups_sha256")
    often = F.broadcast(measures.filter(hot).drop("copies"))
    result = (rows.join(often, "digest").unionByName(rows.join(often, "digest", "left_anti").join(measures.filter(~hot).drop("copies"), "digest", "left")))
    return result.select("doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in columns), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
