"""Loads into the warehouse tables the statements and the dashboard read.

Each load computes its rows lazily, writes them as a new version of a
published table and publishes only when the whole write succeeded, so a
rerun or a restart after a stop ends with the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.periods import year_month
from ledgerloom.schemas import ADJUSTMENTS, MONEY, MOVEMENTS_BY_MONTH
from ledgerloom.sinks.published import (
    Staged, commit, publish, publish_all, read_current, replace_parts, stage,
)


def conform(df: DataFrame, schema) -> DataFrame:
    """``df`` with the target's columns by name; missing ones are NULL."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in schema.fields])


def replace_adjustments(postings: DataFrame, target: str,
                        allow_empty: bool = False) -> Staged:
    """Replaces the whole adjustments table with ``postings``.

    Empty postings raise and leave the table as it was, unless
    ``allow_empty``.
    """
    return publish(conform(postings, ADJUSTMENTS), target, allow_empty=allow_empty)


def append_adjustments(spark: SparkSession, postings: DataFrame, target: str) -> Staged:
    """Adds postings to the adjustments table, matched by column name.

    Every stored row stays; columns the postings lack are NULL.
    """
    current = conform(read_current(spark, target, ADJUSTMENTS), ADJUSTMENTS)
    return publish(current.unionByName(conform(postings, ADJUSTMENTS)), target,
                   allow_empty=True)


def movements_with_month(movements: DataFrame) -> DataFrame:
    """Movements with their yyyymm key, the partition column of the table."""
    return conform(movements.withColumn("year_month", year_month(F.col("period_start"))),
                   MOVEMENTS_BY_MONTH)


def write_movements_table(movements: DataFrame, target: str) -> Staged:
    """Replaces the movements table, partitioned by ``year_month``."""
    return publish(movements_with_month(movements), target,
                   partition_by=["year_month"], allow_empty=True)


def read_movements_table(spark: SparkSession, target: str) -> DataFrame:
    """The current rows of a movements table."""
    return conform(read_current(spark, target, MOVEMENTS_BY_MONTH), MOVEMENTS_BY_MONTH)


def upsert_movements_for_periods(spark: SparkSession, target: str,
                                 movements_now: DataFrame,
                                 changed_starts: DataFrame) -> Staged:
    """Replaces the rows of the changed months; files of other months stay as they are.

    ``changed_starts`` lists period starts (NULL included) and ``movements_now``
    all current movements of those months; a key that no longer exists in a
    changed month disappears.
    """
    # At most one row per month, whatever the size of the ledger.
    months = changed_starts.select(year_month(F.col("period_start")).alias("m")).distinct().collect()
    gone = [f"year_month={'__HIVE_DEFAULT_PARTITION__' if r.m is None else r.m}" for r in months]
    return replace_parts(movements_with_month(movements_now), target, "year_month", gone)


def refresh_dimensions(dim3: DataFrame, dim4: DataFrame, target3: str,
                       target4: str) -> list[Staged]:
    """Replaces both dimension tables in one step; readers never see just one new."""
    return publish_all([(dim3, target3), (dim4, target4)], allow_empty=True)


def export_reports(summary: DataFrame, detail: DataFrame, out_root: str,
                   fmt: str = "csv") -> list[tuple[str, Staged]]:
    """Writes the summary and the detail for review, replacing earlier outputs.

    CSV files carry a header row; decimals are written as exact text.
    """
    root = out_root.rstrip("/")
    staged = [("summary", stage(summary, f"{root}/summary", fmt=fmt, allow_empty=True)),
              ("detail", stage(detail, f"{root}/detail", fmt=fmt, allow_empty=True))]
    commit(summary.sparkSession, *[s for _, s in staged])
    return staged


def written_counts(spark: SparkSession, items: Sequence[tuple[str, Staged]]) -> DataFrame:
    """One row per written output: its name and the rows written."""
    return spark.createDataFrame([(n, s.rows) for n, s in items], "name string, rows bigint")


def amount_money(df: DataFrame) -> DataFrame:
    """``amount`` as money, floating-point values rounded to cents first."""
    if dict(df.dtypes).get("amount") in ("double", "float"):
        return df.withColumn("amount", F.round("amount", 2).cast(MONEY))
    return df.withColumn("amount", F.col("amount").cast(MONEY))
