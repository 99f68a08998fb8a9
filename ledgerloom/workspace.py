"""Shared storage and join-size helpers.

Jobs that must write (loads, published tables, stream checkpoints) put their
files under the shared folder the cluster names in ``spark.checkpoint.dir``;
nothing is written to a machine-local folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Largest estimated size, in bytes, of a join side shipped to every
# executor on the strength of the optimizer's size estimate. Parquet scans of
# the chart, periods, hierarchies and mapping sheet are far below it; their
# in-memory form may be several times larger than the estimate.
BROADCAST_MAX_BYTES = 32 * 1024 * 1024

# Largest row count of a side that is broadcast after being counted.
BROADCAST_MAX_ROWS = 2_000_000


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one job run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/ledgerloom/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Points the SparkContext at the shared folder if it has none yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def _size(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, without running it."""
    try:
        return _size(df._jdf.queryExecution().optimizedPlan())
    except Exception:
        return None


def input_bytes(df: DataFrame) -> int | None:
    """Total estimated size of the scans and literal rows ``df`` is computed from.

    Joins make the optimizer's estimate of a derived side far larger than
    the side can be (it multiplies the sizes of the join inputs); the size
    of the inputs tells instead whether computing the side is cheap.
    """
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        return sum(_size(leaves.apply(i)) for i in range(leaves.size()))
    except Exception:
        return None


def tasks_for(df: DataFrame, bytes_per_task: int) -> int:
    """Number of tasks that take about ``bytes_per_task`` of the inputs of ``df`` each.

    At least one per core; rows that don't come from files have no known size.
    """
    stored = input_bytes(df) or 0
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, stored // bytes_per_task if stored < 1 << 60 else 0)


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES,
                      max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast only when its size is known to be small.

    * A side whose estimated size is within ``max_bytes`` is marked.
    * A side computed only from inputs within ``max_bytes`` (a dimension
      built from the chart, hierarchies and mappings) is cheap to compute,
      so its rows are counted, stopping at ``max_rows + 1``; it is marked
      when the count proves it within ``max_rows``.
    * Any other side is computed from large inputs and is returned
      unmarked: the join shuffles, and adaptive execution turns it into a
      broadcast at run time only if the side's measured shuffle output is
      below ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
    """
    est = estimated_bytes(df)
    if est is not None and est <= max_bytes:
        return F.broadcast(df)
    inputs = input_bytes(df)
    if inputs is not None and inputs <= max_bytes:
        n = df.limit(max_rows + 1).count()
        if n <= max_rows:
            return F.broadcast(df)
    return df


def literal_rows(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A few fixed rows as a DataFrame whose size the optimizer knows.

    Built from a one-row range, so joins against it are planned from an
    exact size instead of the unknown size of a parallelized collection.
    """
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name)
                          for v, f in zip(row, schema.fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
