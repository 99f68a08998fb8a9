"""Tables and queries of a database reached over JDBC (the ERP or the warehouse).

Two ways to read:

* ``scan_table`` reads a whole table in parallel. Given a numeric column it
  first asks the source for that column's minimum and maximum (one small
  pushed-down query) and splits the range into ``num_partitions`` reads,
  so a large table is fetched by many tasks at once.
* ``scan_query`` sends a query to the source and reads back only its
  result. It suits joined and summed queries whose result is far smaller
  than their inputs, such as the ledger movements: the database does the
  joins next to the data and Spark fetches one row per account and month.

``append_by_name`` writes rows into an existing table, matching columns by
name and batching inserts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Rows fetched per round trip, and rows per insert batch.
FETCH_SIZE = 10_000
INSERT_BATCH = 500


@dataclass(frozen=True)
class JdbcSource:
    """Where a database is and how to log in: URL plus driver properties."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)

    def options(self, **extra: object) -> dict[str, str]:
        """Reader or writer options: the URL, the properties, then ``extra``."""
        opts = {"url": self.url, "fetchsize": str(FETCH_SIZE)}
        opts.update({k: str(v) for k, v in self.properties.items()})
        opts.update({k: str(v) for k, v in extra.items() if v is not None})
        return opts


def scan_query(spark: SparkSession, source: JdbcSource, query: str) -> DataFrame:
    """The result of ``query``, run at the source, as a DataFrame."""
    return spark.read.format("jdbc").options(**source.options(query=query)).load()


def column_bounds(spark: SparkSession, source: JdbcSource, table: str,
                  column: str) -> tuple[object, object]:
    """Minimum and maximum of ``column`` in ``table``, computed at the source."""
    row = scan_query(spark, source,
                     f"select min({column}) as lo, max({column}) as hi from {table}").first()
    return row["lo"], row["hi"]


def scan_table(spark: SparkSession, source: JdbcSource, table: str,
               partition_column: str | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Every row of ``table``, read by ``num_partitions`` parallel range reads.

    Without a partition column the table is read by one task, which is
    meant for small lookups such as the chart of accounts.
    """
    if partition_column is None or not num_partitions or num_partitions < 2:
        return (spark.read.format("jdbc")
                .options(**source.options(dbtable=table)).load())
    lo, hi = column_bounds(spark, source, table, partition_column)
    if lo is None:
        return (spark.read.format("jdbc")
                .options(**source.options(dbtable=table)).load())
    return (spark.read.format("jdbc")
            .options(**source.options(dbtable=table, partitionColumn=partition_column,
                                      lowerBound=lo, upperBound=hi,
                                      numPartitions=num_partitions))
            .load())


def append_by_name(df: DataFrame, source: JdbcSource, table: str,
                   columns: list[str] | None = None) -> None:
    """Inserts the rows of ``df`` into ``table``, batched.

    ``columns`` names the target's columns; those ``df`` lacks are left out
    of the insert, so the target's defaults (usually NULL) fill them.
    """
    out = df if columns is None else df.select(*[c for c in columns if c in df.columns])
    (out.write.format("jdbc")
     .options(**source.options(dbtable=table, batchsize=INSERT_BATCH))
     .mode("append").save())
