"""Cleans a document corpus and encodes it, one stage after another.

Each stage takes the session, the documents that the stage before it kept, and
the data folder. All but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontaminate import without_leaks
from ledgerloom.llm.frames import documents, stored
from ledgerloom.llm.near_duplicates import near_duplicate_groups
from ledgerloom.llm.personal_data import redacted
from ledgerloom.llm.pieces import encoded
from ledgerloom.llm.quality_rules import judged_documents


def drop_rejected(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that break the quality rules; a row without an id stays."""
    # Stored, the ids have a known size, and few of them meet the texts without a shuffle.
    rejected = stored(judged_documents(docs).filter("not kept").select("doc_id").distinct(), "rejected-documents")
    return docs.join(rejected, "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates, once if its row is repeated."""
    groups = stored(near_duplicate_groups(docs), "duplicate-groups")
    gone = stored(groups.filter("not kept").select("doc_id").distinct(), "duplicate-documents")
    kept = docs.join(gone, "doc_id", "left_anti")
    repeated = groups.filter("kept and doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that give away a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return without_leaks(docs, benchmark)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind and brings n_chars up to date."""
    return redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The SentencePiece ids of each document that is left."""
    return encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", drop_rejected),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table, storing what each one keeps."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
