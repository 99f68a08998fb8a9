"""Storing intermediate tables and passing Arrow batches, shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.workspace import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes df once to the cluster's shared folder and reads it back.

    Later steps then neither compute it again nor lose it with an executor.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def by_batch(df: DataFrame, make: Callable[[pa.RecordBatch], dict[str, object]], schema: str,
             blocks: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None) -> DataFrame:
    """Runs `make` on every Arrow batch; it returns the new columns by name."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches) if blocks else batches:
            made = make(batch)
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in (made[n] for n in names)], names)

    return df.mapInArrow(run, schema)
