"""The corpus jobs: each takes a session and a data folder, reads whole tables
and returns an operator's result with the columns that reports compare."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import alignment, interleave, main_text, personal_data, pieces, quality_model, quality_rules, token_counts, token_files, whitening
from ledgerloom.llm.decontaminate import leaked_items
from ledgerloom.llm.frames import documents
from ledgerloom.llm.language_model import scored_texts
from ledgerloom.llm.near_duplicates import near_duplicate_groups
from ledgerloom.workspace import fresh_dir


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, rule failures and the verdict of every document."""
    judged = quality_rules.judged_documents(documents(spark, data_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "rule_failed", "host_rejected", "host")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest and all spans."""
    found = personal_data.found_spans(documents(spark, data_dir))
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *counts, "base_sha256", listed.alias("spans"), F.array_min(F.transform("spans", lambda s: s.score)).alias("least_score"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document in 16 shards of the same mixture."""
    placed = interleave.interleaved(documents(spark, data_dir), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and which one stays."""
    return near_duplicate_groups(documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that gives away a benchmark item, with the item."""
    return leaked_items(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's language section."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return quality_model.scored_documents(docs, quality_model.fitted_text_model(docs, labels))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document and whether they decode to its text."""
    return pieces.encoded(documents(spark, data_dir), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number of tokens of every document and whether it exceeds 1,024."""
    return token_counts.counted(documents(spark, data_dir), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of them is not learned from."""
    number = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return scored_texts(documents(spark, data_dir), held_out=number % 10 == 0, slice_key=F.floor(number / 10))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return main_text.main_texts(pages, main_text.learned_scores(pages))


def token_archive(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, folder: str | None = None) -> DataFrame:
    """Writes the token ids of all documents to binary files and lists, from the
    files, where each document's ids are and their checksum."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_back(token_files.written(documents(spark, data_dir), path, folder or fresh_dir(spark, "token-archive"), end_id=2))


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary line up on every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment.aligned_documents(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whitening.whitened(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
