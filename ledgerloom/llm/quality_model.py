"""Document quality from the text itself and from the site it comes from.

A logistic model scores each text on what its characters and words look like.
Its scores, averaged per site, tell how good a site's documents usually are.
Sites are shrunk twice: a host towards the rate of all documents, and a path
towards its host, each by as much as the hosts and paths differ from one
another, so a site with few documents hardly moves anything. A document's own
log-odds are then shifted by those of its site.

The text model is fitted on at most MOST_LABELS labelled documents; everything
else covers all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import by_batch, stored
from ledgerloom.llm.words import in_blocks, mixed, words_of

MOST_LABELS = 20_000

_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!?", b".,;:", b"\n", b"\"'()[]{}=_/\\+-@~^`"]
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)
for _i, _chars in enumerate(_CLASSES):
    _CLASS_OF[list(_chars)] = _i


def features(texts: pa.Array) -> np.ndarray:
    """Shares of character classes, repeated words and lengths, per text."""
    words = words_of(texts)
    n, n_texts = np.maximum(words.counts, 1), len(words.bounds) - 1
    size = np.maximum(np.diff(words.bounds), 1)
    kinds = _CLASS_OF[words.data]
    text_of_byte = np.repeat(np.arange(n_texts), np.diff(words.bounds))
    shares = np.bincount(text_of_byte * 10 + kinds, minlength=n_texts * 10).reshape(-1, 10) / size[:, None]
    hashes, text = words.hashes(), words.text_of_word()
    again = np.bincount(text[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])], minlength=n_texts) / n
    _, first = np.unique(hashes ^ mixed(text.astype(np.uint64) + np.uint64(1)), return_index=True)
    distinct = np.bincount(text[first], minlength=n_texts) / n
    rare = np.sqrt(shares[:, 1:])
    return np.column_stack([shares, rare, again, np.sqrt(again), distinct, np.log1p(words.counts), size / n / 10])


@dataclass(frozen=True)
class TextModel:
    """Weights of standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fitted(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> TextModel:
        """Maximum likelihood with a small penalty, by Newton steps."""
        mean, scale = x.mean(0), x.std(0) + 1e-6
        z = np.column_stack([np.ones(len(x)), np.clip((x - mean) / scale, -8, 8)])
        w, penalty = np.zeros(z.shape[1]), ridge * np.eye(z.shape[1])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty, z.T @ (y - p) - penalty @ w)
        return cls(mean, scale, w)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.weights[0] + np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights[1:], -12, 12)


def fitted_text_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                      most: int = MOST_LABELS) -> TextModel:
    """Fits the text model on labelled documents, by hash at most `most` of them."""
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("double").alias("label")).dropna()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(list(features(batch.column(0)))), batch.column(1)], ["x", "label"])

    table = rows.mapInArrow(run, "x array<double>, label double").toPandas()
    if table.empty:
        n = features(pa.array([""])).shape[1]
        return TextModel(np.zeros(n), np.ones(n), np.zeros(n + 1))
    return TextModel.fitted(np.stack(table["x"]), table["label"].to_numpy())


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _shrunk(groups: DataFrame, prior: Column, name: str) -> DataFrame:
    """Adds `name`: the group's rate drawn towards `prior`.

    The prior counts as many documents as fit the spread of the groups' rates
    beyond chance, estimated over all groups.
    """
    rate = F.col("good") / F.col("docs")
    noise = F.avg(prior * (1 - prior))
    row = groups.agg(noise.alias("noise"), (F.avg((rate - prior) ** 2) - F.avg(prior * (1 - prior) / F.col("docs"))).alias("spread")).first()
    weight = min(max((row["noise"] or 0.0) / max(row["spread"] or 0.0, 1e-6) - 1, 1.0), 1e6)
    return groups.withColumn(name, (F.col("good") + weight * prior) / (F.col("docs") + weight))


def scored_documents(docs: DataFrame, model: TextModel, doc_id: str = "doc_id", text: str = "text", host: str = "source", path: str = "lang",
                     least: float = 0.5) -> DataFrame:
    """Per row: doc_id, host, path, text_probability (from the text alone),
    host_rate, path_rate, probability (all evidence) and kept.

    A NULL text counts as empty, a NULL host or path as one of its own.
    """
    def score(batch: pa.RecordBatch) -> dict[str, object]:
        return {"doc_id": batch.column(0), "host": batch.column(1), "path": batch.column(2), "evidence": model.log_odds(features(batch.column(3)))}

    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((host, "host"), (path, "path"))), F.col(text).alias("text"))
    scores = stored(by_batch(narrow, score, "doc_id long, host string, path string, evidence double", lambda b: in_blocks(b, "text")), "text-scores")
    scores = scores.withColumn("text_probability", 1 / (1 + F.exp(-F.col("evidence"))))
    paths = scores.groupBy("host", "path").agg(F.count("*").alias("docs"), F.sum("text_probability").alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("docs").alias("docs"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("good") / F.sum("docs")).first()[0]
    overall = min(max(total if total is not None else 0.5, 1e-4), 1 - 1e-4)
    hosts = _shrunk(hosts, F.lit(overall), "host_rate").select("host", "host_rate")
    sites = _shrunk(paths.join(hosts, "host"), F.col("host_rate"), "path_rate").select("host", "path", "host_rate", "path_rate")
    site = F.greatest(F.least("path_rate", F.lit(1 - 1e-4)), F.lit(1e-4))
    joined = scores.join(sites, ["host", "path"]).withColumn("probability", 1 / (1 + F.exp(-(F.col("evidence") + _log_odds(site) - _log_odds(F.lit(overall))))))
    return joined.select("doc_id", "host", "path", "text_probability", "host_rate", "path_rate", "probability", (F.col("probability") >= least).alias("kept"))
