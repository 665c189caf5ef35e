"""Whitening of vectors with distributed block matrices.

Vectors hold whole numbers, so sums and centred values are exact. The centred
rows form a distributed matrix whose product with its own transpose is the
scatter matrix. That has one row per dimension and is decomposed on Spark's
driver; a second distributed product projects all rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import numbered, shared_table

BLOCK_ROWS = 1024
# The driver keeps a few numbers per block; beyond this many, blocks get higher instead.
MOST_BLOCKS = 100_000


@dataclass
class Whitening:
    """``rows``: every row's columns with ``deviation`` and ``whitened``, one value per component.

    ``deviation`` is the squared length of ``count * vector - sum``. ``explained`` is each
    component's share of the variance, ``identity_error`` the largest
    difference between the covariance of the whitened rows and the identity.
    """

    rows: DataFrame
    count: int
    explained: list[float]
    identity_error: float


def _block_matrix(rows: DataFrame, count: int, width: int, block_rows: int) -> BlockMatrix:
    """Rows (number, values) as a distributed matrix that is one block wide."""
    vectors = rows.select(F.col("number").alias("index"), array_to_vector("values").alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), count, width)
    return matrix.toBlockMatrix(block_rows, width)


def _covariance(matrix: BlockMatrix, count: int) -> np.ndarray:
    """The matrix's transpose times itself, by ``count``; the products of the blocks are added up in parts."""
    blocks = math.ceil(count / matrix.rowsPerBlock)
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, max(1, math.isqrt(blocks))
    )
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray() / count


def _components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (columns), largest first, without those of rounding size."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(most, int((values > max(values[0], 0) * len(values) * 1e-15).sum()))
    return values[:kept], vectors[:, :kept]


def _local_matrix(spark: SparkSession, matrix: np.ndarray) -> BlockMatrix:
    rows = spark.createDataFrame(
        [(k, row.tolist()) for k, row in enumerate(matrix)], "number bigint, values array<double>"
    )
    return _block_matrix(rows, *matrix.shape, matrix.shape[0])


def whiten(vectors: DataFrame, column: str, components: int = 32, block_rows: int = BLOCK_ROWS) -> Whitening | None:
    """Project ``column`` (array of bigint) on its main components, each with variance 1.

    Null and empty vectors, those with null entries, and those of another
    length than most (the longer, on a tie) take no part. Repeated rows all
    count. Components without variance are left out, so equal vectors alone
    have none. The result is None if no vector takes part.
    """
    spark = vectors.sparkSession
    whole = vectors.where(F.col(column).isNotNull() & ~F.exists(column, lambda x: x.isNull()) & (F.size(column) > 0))
    lengths = whole.groupBy(F.size(column).alias("width")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return None
    width = common["width"]
    own = F.struct(*(F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(vectors.columns))).alias("row")
    rows = numbered(whole.where(F.size(column) == width).select(own, F.col(column).alias("x")), "vectors")
    count = common["count"]
    sums = rows.select(F.posexplode("x").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("total"))
    sums = F.lit([r.total for r in sums.orderBy("place").collect()]).cast("array<bigint>")

    moved = rows.withColumn("moved", F.zip_with("x", sums, lambda x, total: x * count - total))
    centred = moved.select("number", F.transform("moved", lambda x: x / count).alias("values"))
    block_rows = max(block_rows, math.ceil(count / MOST_BLOCKS))
    covariance = _covariance(_block_matrix(centred, count, width, block_rows), count)
    variances, directions = _components(covariance, components)
    if not len(variances):
        return Whitening(_with_deviation(moved, F.array().cast("array<double>"), vectors.columns), count, [], 0.0)

    matrix = _block_matrix(centred, count, width, block_rows)
    projected = matrix.multiply(_local_matrix(spark, directions / np.sqrt(variances)))
    indexed = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    whitened = shared_table(
        indexed.select(F.col("index").alias("number"), vector_to_array("vector").alias("values")), "whitened"
    )
    identity = _covariance(_block_matrix(whitened, count, len(variances), block_rows), count)
    return Whitening(
        _with_deviation(moved.join(whitened, "number"), F.col("values"), vectors.columns),
        count,
        (variances / np.trace(covariance)).tolist(),
        float(np.abs(identity - np.eye(len(variances))).max()),
    )


def _with_deviation(moved: DataFrame, whitened, columns: list[str]) -> DataFrame:
    """The original columns with ``deviation`` (an error, not a wrong value, beyond 64 bits) and ``whitened``."""
    squares = F.aggregate("moved", F.lit(0).cast("bigint"), lambda total, x: total + x * x)
    return moved.select(
        *(F.col(f"row.c{k}").alias(c) for k, c in enumerate(columns)),
        squares.alias("deviation"),
        whitened.alias("whitened"),
    )
