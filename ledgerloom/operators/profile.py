"""Data checks over whole tables: column profiles, samples and stage counts.

These replace looking at a handful of rows by eye: each runs over every
row, as one aggregation job, and returns a small result.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the approximate distinct counter.
# At 2% the estimate is within 5% of the truth for about 99% of columns.
APPROX_RSD = 0.02

# Columns whose estimate falls below this bound get an exact distinct
# count in a second pass; true counts below 1,000 thus come out exact.
EXACT_BELOW = 2_000


def _profile_rows(df: DataFrame, rows_col, non_null, distinct) -> DataFrame:
    """Turns one wide row of per-column figures into one row per column."""
    pieces = []
    for i, f in enumerate(df.schema.fields):
        pieces.append(F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.lit(i).alias("_pos"),
            non_null[i].alias("non_null"),
            distinct[i].alias("distinct")))
    wide = df.agg(rows_col.alias("rows"), F.array(*pieces).alias("_cols"))
    return (wide.select("rows", F.inline("_cols"))
            .select("column", "type", F.col("rows").cast("bigint").alias("rows"),
                    F.col("non_null").cast("bigint").alias("non_null"),
                    (F.col("rows") - F.col("non_null")).cast("bigint").alias("nulls"),
                    F.col("distinct").cast("bigint").alias("distinct"), "_pos")
            .orderBy("_pos").drop("_pos"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column, in schema order: type, rows, non-NULL, NULL and distinct.

    ``distinct`` counts distinct non-NULL values exactly, text compared as
    is. All columns are profiled in one job.
    """
    cols = [F.col(f"`{f.name}`") for f in df.schema.fields]
    return _profile_rows(df, F.count(F.lit(1)), [F.count(c) for c in cols],
                         [F.count_distinct(c) for c in cols])


def approx_column_profile(df: DataFrame, rsd: float = APPROX_RSD,
                          exact_below: int = EXACT_BELOW) -> DataFrame:
    """As ``column_profile`` with estimated distinct counts.

    One pass estimates every column with HyperLogLog++. Columns whose
    estimate is under ``exact_below`` are then counted exactly in a second
    pass over those columns only; a small distinct set is cheap to count.
    """
    names = [f.name for f in df.schema.fields]
    cols = [F.col(f"`{n}`") for n in names]
    est = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"_{i}")
                   for i, c in enumerate(cols)]).first()
    small = [i for i in range(len(names)) if est[f"_{i}"] < exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(cols[i]).alias(f"_{i}") for i in small]).first()
        exact = {i: row[f"_{i}"] for i in small}
    distinct = [F.lit(exact.get(i, est[f"_{i}"])) for i in range(len(names))]
    return _profile_rows(df, F.count(F.lit(1)), [F.count(c) for c in cols], distinct)


def audit_sample(df: DataFrame, n: int = 5, seed: int | None = None,
                 key: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement.

    Each row gets a pseudo-random rank from a seeded hash of its content,
    so the same seed draws the same rows on the same data whatever the
    partitioning; equal ranks are broken by the row's columns. The smallest
    ``n`` ranks are kept with a per-partition top-n, never a full sort.
    Without a seed a fresh one is drawn.
    """
    if seed is None:
        seed = random.SystemRandom().randrange(1 << 31)
    cols = list(key) if key else df.columns
    rank = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (df.withColumn("_rank", rank)
            .orderBy("_rank", *cols).limit(n).drop("_rank"))


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named stage with its row count, computed in one job.

    Stages that share a sub-plan (the ledger join feeds several) reuse its
    shuffle output inside the single plan.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("stage"), "rows") for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
