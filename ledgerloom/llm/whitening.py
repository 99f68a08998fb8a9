"""Embedding whitening with distributed block matrices.

The vectors are centred, numbered and laid out in blocks of rows. The blocks'
transpose times the blocks gives the scatter matrix, whose eigenvectors are
found on the driver, where only this square matrix ever is. Multiplied by them,
each divided by the root of its eigenvalue, the blocks become rows whose
components are uncorrelated and have a variance of one.

Vectors that are NULL or hold NULL or non-finite entries are left out, and so
are those of another length than most have.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import stored

BLOCK_ROWS = 1024
#: Eigenvalues below this share of the largest are rounding errors of zero.
LEAST_SHARE = 1e-12


@dataclass
class Components:
    """The leading eigenvectors of a covariance, as columns, and their eigenvalues."""

    vectors: np.ndarray
    values: np.ndarray
    total: float

    @classmethod
    def of(cls, covariance: np.ndarray, most: int) -> Components:
        values, vectors = np.linalg.eigh(covariance)
        order = np.argsort(-values, kind="stable")[:most]
        order = order[values[order] > LEAST_SHARE * max(values.max(initial=0.0), 0.0)]
        return cls(vectors[:, order], values[order], float(np.trace(covariance)))


def usable(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """vec_id and x, the vector in whole steps of 1 / scale from -shift / scale on, for vectors with nothing but numbers."""
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + shift)
    return embeddings.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & sound).select(F.col(vec_id).cast("long").alias("vec_id"), x.alias("x"))


def numbered(rows: DataFrame) -> DataFrame:
    """Adds `row`, from 0 without gaps, in the order of the stored partitions."""
    placed = rows.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    before, total = [], 0
    for part, n in sorted(tuple(r) for r in placed.groupBy("part").count().collect()):
        before += [0] * (part - len(before)) + [total]
        total += n
    starts = F.array(*[F.lit(b).cast("long") for b in before or [0]])
    return placed.withColumn("row", F.get(starts, F.col("part")) + F.col("place")).drop("part", "place")


def block_matrix(rows: DataFrame, vector: str, n: int, size: int) -> BlockMatrix:
    """Rows of doubles, numbered by `row`, as blocks of BLOCK_ROWS rows."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(vector).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, size).toBlockMatrix(BLOCK_ROWS, size)


def _product(left: BlockMatrix, right: BlockMatrix, parts: int) -> BlockMatrix:
    """left times right, summed in `parts` parts: a tall matrix's scatter would else form in one task."""
    made = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(made, left.rowsPerBlock, right.colsPerBlock)


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times the matrix."""
    parts = max(1, min(blocks.numRowBlocks, 4 * blocks.blocks.getNumPartitions()))
    return _product(blocks.transpose(), blocks, parts).toLocalMatrix().toArray()


def whitened(embeddings: DataFrame, components: int = 8, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per usable vector and leading component: vec_id, component (from 1), n (the
    number of vectors), deviation (the exact sum over dimensions of (n * x - S)^2,
    S being the dimension's sum; NULL beyond the range of a long), whitened,
    explained (the component's share of the variance) and identity_error (how far
    the whitened covariance is from the identity at most).

    x are the vectors in whole steps. Components without variance are left out,
    so vectors that are all equal, or a single one, give no rows.
    """
    spark = embeddings.sparkSession
    rows = stored(usable(embeddings, vec_id, vector), "usable-vectors")
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, n = (sizes[0], sizes[1]) if sizes else (1, 0)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not n:
        return spark.createDataFrame([], schema)
    rows = stored(numbered(rows.filter(F.size("x") == size)), "numbered-vectors")
    sums = [int(s) for s in rows.agg(*[F.sum(F.get("x", F.lit(i)).cast("decimal(38,0)")) for i in range(size)]).first()]
    # n * x - S is exact in whole numbers; divided by n it is the centred value.
    off = F.zip_with("x", F.array(*[F.lit(s).cast("decimal(38,0)") for s in sums]), lambda x, s: x * F.lit(n).cast("decimal(19,0)") - s)
    centred = rows.select("vec_id", "row", off.alias("off"))
    blocks = block_matrix(centred.select("row", F.transform("off", lambda d: d.cast("double") / n).alias("centred")), "centred", n, size)
    found = Components.of(scatter(blocks) / n, components)
    k = len(found.values)
    if not k:
        return spark.createDataFrame([], schema)
    turn = DenseMatrix(size, k, (found.vectors / np.sqrt(found.values)).ravel("F"))
    by = BlockMatrix(spark.sparkContext.parallelize([((0, 0), turn)], 1), size, k)
    projected = _product(blocks, by, 1)
    error = float(np.abs(scatter(projected) / n - np.eye(k)).max())
    values = stored(spark.createDataFrame(
        projected.blocks.flatMap(lambda b: ((b[0][0] * BLOCK_ROWS + i, row) for i, row in enumerate(b[1].toArray().tolist()))), "row long, whitened array<double>"), "whitened-vectors")
    deviation = F.aggregate("off", F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)")).try_cast("long")
    share = F.array(*[F.lit(float(v / found.total)) for v in found.values])
    return (centred.select("vec_id", "row", deviation.alias("deviation")).join(values, "row")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(share, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
