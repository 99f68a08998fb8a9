"""A hashed maximum-entropy language model, trained and applied by Spark tasks.

The probability of a token is that of its class given the words before it,
times that of the token within its class. Classes are word endings, so unseen
words have one too. The first factor is a softmax over classes whose weights
are looked up by hashes of the previous word, the previous two, and the words
two and three places back. The second comes from the tokens' counts, with the
share of unseen words estimated from those seen once or twice.

Training is synchronous: the training documents fall into slices, and for each
slice the tasks sum the gradient at the current weights and the driver takes
one step. Counts cover all training documents. Tokens are known by 64-bit
hashes. The most frequent ones reach every task in a table of fixed size; the
counts of all others are joined to the documents that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import stored
from ledgerloom.llm.words import Numbering, in_blocks, mixed, words_of

CLASSES, OWN_CLASSES = 32, 24
ROWS = 1 << 13
TEMPLATES = 4
SLICES = 3
FREQUENT = 1 << 19
PIECES = 8
BATCH = 1 << 15
SMOOTHING = 0.1

_END = np.uint64(0xE0D0E0D0E0D0E0D1)
_BEFORE = np.uint64(0xB0B0B0B0B0B0B0B1)
_END_CODE = 1 << 16
_SALTS = np.random.default_rng(77).integers(1, 1 << 62, TEMPLATES + 1, np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Tokens:
    """Tokens of some texts, each text closed by an end token."""

    keys: np.ndarray
    codes: np.ndarray
    first: np.ndarray

    def features(self) -> np.ndarray:
        """The weight rows that each token's history selects, one column a template."""
        n = len(self.keys)
        place = np.arange(n) - np.repeat(self.first[:-1], np.diff(self.first))
        back = [np.concatenate([np.full(min(k, n), _BEFORE), self.keys[:max(n - k, 0)]]) for k in (1, 2, 3)]
        for k, keys in enumerate(back, 1):
            keys[place < k] = _BEFORE
        one, two, three = back
        rows = (one * _SALTS[0], one * _SALTS[1] + two * _SALTS[2], two * _SALTS[3], three * _SALTS[4])
        return np.column_stack([(mixed(r) >> np.uint64(51)).astype(np.int64) + t * ROWS for t, r in enumerate(rows)])


def tokens_of(texts: pa.Array) -> Tokens:
    words = words_of(texts)
    ends = words.first[1:]
    lower = np.arange(256, dtype=np.int64)
    lower[65:91] += 32
    last = lower[words.data[words.end - 1]] if len(words.end) else np.empty(0, np.int64)
    before = np.where(words.end - words.start > 1, lower[words.data[np.maximum(words.end - 2, 0)]], 0) if len(words.end) else last
    return Tokens(np.insert(words.hashes(lower=True), ends, _END), np.insert(last * 256 + before, ends, _END_CODE), words.first + np.arange(len(words.first)))


def _token_counts(docs: DataFrame) -> DataFrame:
    """(key, code, n) over all tokens; each task sums its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def summed() -> np.ndarray:
            rows = np.concatenate(held)
            keys, where, which = np.unique(rows["key"], return_index=True, return_inverse=True)
            out = rows[where]
            out["n"] = np.bincount(which, rows["n"], len(keys))
            return out

        kind = np.dtype([("key", np.int64), ("code", np.int32), ("n", np.int64)])
        for batch in in_blocks(batches, "text"):
            tokens = tokens_of(batch.column(0))
            keys, where, n = np.unique(tokens.keys.view(np.int64), return_index=True, return_counts=True)
            own = np.empty(len(keys), kind)
            own["key"], own["code"], own["n"] = keys, tokens.codes[where], n
            held.append(own)
            if sum(map(len, held)) > 4_000_000:
                held[:] = [summed()]
                if len(held[0]) > 2_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(held[0][c].copy()) for c in kind.names], list(kind.names))
                    held.clear()
        if held:
            out = summed()
            yield pa.RecordBatch.from_arrays([pa.array(out[c].copy()) for c in kind.names], list(kind.names))

    return docs.select("text").mapInArrow(run, "key long, code int, n long").groupBy("key").agg(F.min("code").alias("code"), F.sum("n").alias("n"))


@dataclass
class ClassModel:
    """Everything a task needs to score, all of fixed size.

    class_of: each word ending's class. totals, discount: per class, for the
    probability of a token within it. weights: rows of class weights.
    """

    class_of: np.ndarray
    totals: np.ndarray
    discount: np.ndarray
    unseen: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    n: int
    distinct: int

    @classmethod
    def from_endings(cls, endings: pd.DataFrame) -> ClassModel:
        """Frequent endings get a class each, the rest share some; the end token has its own."""
        words = endings[endings.code != _END_CODE].sort_values(["n", "code"], ascending=[False, True])
        class_of = (np.arange(_END_CODE + 1) % (CLASSES - 1 - OWN_CLASSES)) + OWN_CLASSES
        class_of[words.code.to_numpy()[:OWN_CLASSES]] = np.arange(min(OWN_CLASSES, len(words)))
        class_of[_END_CODE] = CLASSES - 1
        sums = np.zeros((4, CLASSES))
        for row, column in zip(sums, ("n", "types", "once", "twice"), strict=True):
            np.add.at(row, class_of[endings.code.to_numpy(np.int64)], endings[column].to_numpy(float))
        n, types, once, twice = sums
        discount = np.clip((once + 0.5) / (once + 2 * twice + 1), 0.05, 0.95)
        unseen = np.where(n > 0, discount * types / np.maximum(n, 1), 1.0)
        discount[-1], unseen[-1] = 0.0, 1.0
        share = (n + 0.1) / (n.sum() + 0.1 * CLASSES)
        return cls(class_of, np.maximum(n, 1), discount, unseen, np.log(share).astype(np.float32), np.zeros((TEMPLATES * ROWS, CLASSES), np.float32), int(n.sum()), int(types.sum()))

    def log_classes(self, rows: np.ndarray) -> np.ndarray:
        """Log probabilities of all classes for each history."""
        scores = self.weights[rows[:, 0]] + self.bias
        for t in range(1, TEMPLATES):
            scores += self.weights[rows[:, t]]
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def gradient(self, tokens: Tokens, into: np.ndarray, uses: np.ndarray) -> None:
        """Adds observed less expected class counts per weight row, and its uses."""
        rows, classes = tokens.features(), self.class_of[tokens.codes]
        for a in range(0, len(rows), BATCH):
            own, y = rows[a:a + BATCH], classes[a:a + BATCH]
            miss = -np.exp(self.log_classes(own))
            miss[np.arange(len(own)), y] += 1
            for t in range(TEMPLATES):
                order = np.argsort(own[:, t])
                at, cuts = np.unique(own[order, t], return_index=True)
                into[at] += np.add.reduceat(miss[order], cuts, axis=0)
                uses[at] += np.diff(np.append(cuts, len(own)))

    def stepped(self, gradient: np.ndarray, uses: np.ndarray) -> None:
        """One step uphill, each weight by its own curvature; templates share it."""
        share = np.exp(self.bias)
        self.weights += np.clip(gradient / (uses[:, None] * share * (1 - share) + 4.0), -4, 4) * (1.5 / TEMPLATES)

    def token_logs(self, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """log10 of each token's probability within its class."""
        return np.log10(np.where(counts > 0, (counts - self.discount[classes]) / self.totals[classes], self.unseen[classes]))


def _summed(parts: DataFrame, by: list[str]) -> DataFrame:
    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(len(group.sums.iloc[0]) // 4, np.float32)
        for own in group.sums:
            total += np.frombuffer(own, np.float32)
        return group.iloc[:1].assign(sums=[total.tobytes()])

    return parts.groupBy(*by).applyInPandas(add, "piece int, part int, sums binary")


def _step(model: ClassModel, docs: DataFrame) -> None:
    """Sums the gradient over docs in tasks, then in a tree, and moves the weights."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gradient, uses, part = np.zeros_like(sent.value.weights), np.zeros(TEMPLATES * ROWS, np.float32), 0
        for batch in in_blocks(batches, "text"):
            sent.value.gradient(tokens_of(batch.column(0)), gradient, uses)
            part = (part * 31 + len(batch)) % 32
        if uses.any():
            pieces = np.split(np.column_stack([gradient, uses]).astype(np.float32), PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([part] * PIECES, pa.int32()), pa.array([p.tobytes() for p in pieces], pa.binary())], ["piece", "part", "sums"])

    parts = docs.select("text").mapInArrow(run, "piece int, part int, sums binary")
    sums = _summed(_summed(parts, ["piece", "part"]), ["piece"]).orderBy("piece").collect()
    if sums:
        total = np.concatenate([np.frombuffer(r.sums, np.float32) for r in sums]).reshape(-1, CLASSES + 1)
        model.stepped(total[:, :CLASSES], total[:, CLASSES])
    sent.unpersist()


def _frequent(counts: DataFrame, most: int) -> pa.Table:
    """The tokens above the least count that at most `most` tokens reach."""
    level = F.floor(F.log2("n") * 8)
    sizes = sorted(((r.level, r.tokens) for r in counts.groupBy(level.alias("level")).agg(F.count("*").alias("tokens")).collect()), reverse=True)
    total, least = 0, float("inf")
    for value, tokens in sizes:
        total += tokens
        if total > most:
            break
        least = value
    return counts.filter(level >= least).select("key", "n").toArrow()


def scored_texts(docs: DataFrame, held_out: Column, slice_key: Column, doc_id: str = "doc_id", text: str = "text",
                 frequent_tokens: int = FREQUENT) -> DataFrame:
    """Trains on the rows that aren't held out and scores all rows.

    slice_key is a whole number that spreads the training rows over the steps.
    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (a
    smoothed unigram model, for comparison) and score, both log10 of the text's
    probability. NULL and empty texts consist of the end token; repeated rows
    are learned from and scored as often as they occur.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.pmod(F.coalesce(slice_key, F.lit(0)), F.lit(SLICES)).alias("slice"))
    training = docs.filter(~F.col("held_out"))
    counts = stored(_token_counts(training), "token-counts")
    endings = counts.groupBy("code").agg(F.sum("n").alias("n"), F.count("*").alias("types"), F.sum((F.col("n") == 1).cast("long")).alias("once"),
                                         F.sum((F.col("n") == 2).cast("long")).alias("twice")).toArrow().to_pandas()
    model = ClassModel.from_endings(endings)
    for k in range(SLICES):
        _step(model, training.filter(F.col("slice") == k))

    frequent = _frequent(counts, frequent_tokens)
    sent = spark.sparkContext.broadcast((model, frequent["key"].to_numpy(), frequent["n"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, keys, known = sent.value
        table = Numbering(max(len(keys), 8))
        table.add(keys.view(np.uint64))
        known = np.append(known, 0)
        floor = np.log10(model.n + SMOOTHING * (model.distinct + 1)) if model.n else np.log10(SMOOTHING)
        for batch in in_blocks(batches, "text"):
            tokens = tokens_of(batch.column(1))
            rows, classes, n_texts = tokens.features(), model.class_of[tokens.codes], len(batch)
            logs = np.concatenate([np.empty(0), *(model.log_classes(rows[a:a + BATCH])[np.arange(len(rows[a:a + BATCH])), classes[a:a + BATCH]] for a in range(0, len(rows), BATCH))]) / np.log(10)
            found = table.find(tokens.keys)
            count, text_of = known[found], np.repeat(np.arange(n_texts), np.diff(tokens.first))
            seen = found >= 0
            per_text = lambda values: np.bincount(text_of, values, n_texts)
            logs[seen] += model.token_logs(count[seen], classes[seen])
            base = np.where(seen, np.log10(count + SMOOTHING), 0.0) - floor
            order = np.flatnonzero(~seen)
            order = order[np.lexsort((tokens.keys[order], text_of[order]))]
            new = np.ones(len(order), bool)
            new[1:] = (tokens.keys[order][1:] != tokens.keys[order][:-1]) | (text_of[order][1:] != text_of[order][:-1])
            starts = np.flatnonzero(new)
            rare = pa.StructArray.from_arrays([pa.array(tokens.keys[order][starts].view(np.int64)), pa.array(classes[order][starts].astype(np.int32)),
                                               pa.array(np.diff(np.append(starts, len(order))).astype(np.int64))], ["key", "class", "times"])
            cuts = np.searchsorted(text_of[order][starts], np.arange(n_texts + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(np.diff(tokens.first)), pa.array(per_text(seen).astype(np.int64)),
                                              pa.array(per_text(base)), pa.array(per_text(logs)), pa.ListArray.from_arrays(cuts, rare)],
                                             ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    scores = stored(docs.select("doc_id", "text", "held_out").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<struct<key long, class int, times long>>")
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")

    constants = [F.array(*(F.lit(float(x)) for x in values)) for values in (model.discount, model.totals, model.unseen)]
    discount, total, unseen = (F.element_at(c, F.col("class") + 1) for c in constants)
    n, times = F.coalesce("n", F.lit(0)), F.col("times")
    rare = (scores.select("row", F.inline("rare")).join(counts.select("key", "n"), "key", "left").groupBy("row").agg(
        F.sum(F.when(n > 0, times).otherwise(0)).alias("more_known"), F.sum(times * F.log10(n + SMOOTHING)).alias("more_base"),
        F.sum(times * F.log10(F.when(n > 0, (n - discount) / total).otherwise(unseen))).alias("more_score")))
    return scores.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(model.n).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
