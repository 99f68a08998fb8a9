"""Rule-based document filter with verdicts on whole hosts.

Every document is measured once. Documents that break a rule are counted per
host, and each host's failure rate is shrunk towards the rate that is usual
among hosts, so a host with three pages isn't condemned for one of them.
Documents of a host whose shrunken rate is high must keep to half of each
limit; clean documents therefore stay whatever their host.

Missing values: a NULL text has no words and fails; a NULL host is a host of
its own; repeated rows are measured and returned as often as they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import by_batch, stored
from ledgerloom.llm.words import SHINGLE_WORDS, Words, in_blocks, mixed, shingles_of, words_of

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True
_NEWLINE = 10

MEASURES = "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class Limits:
    """Bounds that a document must keep to."""

    fewest_words: int = 10
    repeat_share: float = 0.20
    symbols_per_word: float = 0.10
    dup_line_share: float = 0.50
    longest_mean_word: float = 20.0
    worst_host_rate: float = 0.50


def _per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines that hold a word, and those of them equal to an earlier line."""
    data, bounds = words.data, words.bounds
    n_texts = len(bounds) - 1
    cuts = np.union1d(np.flatnonzero(data == _NEWLINE) + 1, bounds)
    start, end = cuts[:-1], cuts[1:]
    end = end - (data[end - 1] == _NEWLINE) if len(end) else end
    own = np.searchsorted(words.start, np.append(start, len(data)))
    filled = np.diff(own) > 0
    start, end = start[filled], end[filled]
    text = np.searchsorted(bounds, start, "right") - 1
    spans = Words(data, bounds, start, end, np.empty(0, np.int64))
    keys = mixed(spans.hashes() + np.uint64(0x9E37) * (end - start).astype(np.uint64)) ^ mixed(text.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(keys, return_index=True)
    lines = np.bincount(text, minlength=n_texts)
    return lines, lines - np.bincount(text[first], minlength=n_texts)


def _repeated_words(words: Words) -> np.ndarray:
    """Per text: words inside a run of five words that the text holds twice or more."""
    runs, first = shingles_of(words.hashes(), words.first, short=False)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys = runs ^ mixed(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    at = at - first[text[at]] + words.first[text[at]]
    marks = np.bincount(at, minlength=len(words.start) + 1) - np.bincount(at + SHINGLE_WORDS, minlength=len(words.start) + 1)
    return _per_text(np.cumsum(marks)[:-1] > 0, words.first)


def _measure(batch: pa.RecordBatch) -> dict[str, object]:
    words = words_of(batch.column(1))
    total = np.concatenate([[0], np.cumsum(words.end - words.start)])
    trailing = np.flatnonzero((words.data & 0xC0) == 0x80)
    lines, dup_lines = _lines(words)
    return {
        "doc_id": batch.column(0), "host": batch.column(2), "n_words": words.counts,
        "word_chars": np.diff(total[words.first]) - np.diff(np.searchsorted(trailing, words.bounds)),
        "n_symbols": _per_text(_SYMBOLS[words.data], words.bounds),
        "n_lines": lines, "n_dup_lines": dup_lines, "n_repeat_words": _repeated_words(words),
    }


def measured(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row of counts per document, over its whole text."""
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.col(host).cast("string").alias("host"))
    return by_batch(narrow, _measure, MEASURES, lambda batches: in_blocks(batches, "text"))


def _breaks(limits: Limits, share: float):
    """Whether a document breaks a rule when each limit is cut to `share` of it."""
    return ((F.col("n_symbols") > share * limits.symbols_per_word * F.col("n_words"))
            | (F.col("n_dup_lines") > share * limits.dup_line_share * F.col("n_lines"))
            | (F.col("n_repeat_words") > share * limits.repeat_share * F.col("n_words"))
            | (F.col("word_chars") > limits.longest_mean_word * F.col("n_words")))


def host_rates(judged: DataFrame) -> DataFrame:
    """Failure rate per host, shrunk towards the usual rate of hosts.

    The beta prior is fitted to the hosts by moments: the spread of their
    rates beyond what chance alone gives each host's number of documents.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("host_docs"), F.sum(F.col("rule_failed").cast("long")).alias("host_failed"))
    rate = F.col("host_failed") / F.col("host_docs")
    row = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("host_docs")).alias("chance")).first()
    mean = min(max(row["mean"] or 0.0, 1e-6), 1 - 1e-6)
    noise = mean * (1 - mean)
    spread = max((row["spread"] or 0.0) - noise * (row["chance"] or 0.0), noise / 1e4)
    weight = max(noise / spread - 1, 1.0)
    return hosts.withColumn("host_rate", (F.col("host_failed") + F.lit(mean * weight)) / (F.col("host_docs") + F.lit(weight)))


def judged_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                     limits: Limits = Limits()) -> DataFrame:
    """Every document's counts, its host's shrunken failure rate and the verdict.

    base_failed: too few words, or too many inside repeated runs of words.
    kept: neither that nor a rule is broken, by the limits that hold for the
    document's host.
    """
    words = F.col("n_words")
    base = (words < limits.fewest_words) | (100 * F.col("n_repeat_words") > round(100 * limits.repeat_share) * words)
    counts = stored(measured(docs, doc_id, text, host).withColumn("base_failed", base), "document-measures")
    judged = counts.withColumn("rule_failed", F.col("base_failed") | _breaks(limits, 1.0))
    hosts = host_rates(judged)
    # Few hosts are bad, so this side is tiny in practice; a hot host is a
    # skewed key of a plain join, which adaptive execution splits.
    bad = hosts.filter(F.col("host_rate") > limits.worst_host_rate).select(F.col("host").alias("bad_host"), "host_rate")
    return (judged.join(bad, F.col("host").eqNullSafe(F.col("bad_host")), "left")
            .withColumn("host_rejected", F.col("host_rate").isNotNull())
            .withColumn("kept", ~F.col("rule_failed") & ~(F.col("host_rejected") & _breaks(limits, 0.5)))
            .drop("bad_host", "host_rate"))
