"""Whitening of embeddings with block matrices.

Whitened vectors have independent components of unit variance. Centred vectors
are laid out as the rows of a distributed block matrix. Its transpose times
itself is the scatter matrix, which is as small as a vector is long, so the
driver takes its eigenvectors. The block matrix times the scaled eigenvectors
projects every row.

Entries are read as fixed-point numbers, so counts, sums and distances from the
centre are exact whatever the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.llm.scratch import stored
from docweave.llm.vectors import entries, usable

SCALE, OFFSET = 1024, 100_000
# Entries of one block: 1.3 MB of doubles.
BLOCK_ENTRIES = 160_000
LEAST_ROWS = 64
# A component with a smaller share of the variance than this is rounding error.
LEAST_SHARE = 1e-12

PLACE = T.StructType([T.StructField("row", T.LongType()), T.StructField("column", T.LongType())])
BLOCKS = T.StructType([T.StructField("place", PLACE), T.StructField("matrix", MatrixUDT())])
MATRIX_ARROW = pa.struct(
    [
        ("type", pa.int8()),
        ("numRows", pa.int32()),
        ("numCols", pa.int32()),
        ("colPtrs", pa.list_(pa.int32())),
        ("rowIndices", pa.list_(pa.int32())),
        ("values", pa.list_(pa.float64())),
        ("isTransposed", pa.bool_()),
    ]
)


def fixed_point(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors).astype(np.int64) + OFFSET


def _totals(rows: DataFrame) -> tuple[int, int, np.ndarray]:
    """The number of vectors, that of tasks with any, and the sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = fixed_point(entries(batch.column("vector")))
                total = total + np.concatenate([[len(x), 0], x.sum(axis=0)])
        if np.ndim(total):
            total[1] = 1
            yield pa.RecordBatch.from_pydict({"totals": pa.array([total.tolist()], pa.list_(pa.int64()))})

    parts = rows.select("vector").mapInArrow(add, "totals array<long>")
    sums = parts.select(F.posexplode("totals").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).orderBy("at").collect()
    n, tasks, *rest = [row["x"] for row in sums] or [0, 0]
    return n, tasks, np.array(rest, np.int64)


def _blocks(rows: DataFrame, n: int, sums: np.ndarray, size: int) -> DataFrame:
    """Centred vectors in blocks of ``size`` rows, numbered within their task, beside their ids and deviations.

    A task's last block is filled up with rows of zeros, which add nothing to a product.
    """
    schema = T.StructType(
        [
            T.StructField("task", T.LongType()),
            T.StructField("number", T.LongType()),
            T.StructField("ids", T.ArrayType(rows.schema["id"].dataType)),
            T.StructField("deviations", T.ArrayType(T.LongType())),
            T.StructField("matrix", MatrixUDT()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in (batch.slice(start, size) for start in range(0, batch.num_rows, size)):
                away = n * fixed_point(entries(part.column("vector"))) - sums
                if (away.astype(np.float64) ** 2).sum(axis=1).max() >= 2.0**63:
                    raise OverflowError("a squared distance from the centre exceeds 64 bits")
                centred = np.zeros((size, len(sums)))
                centred[: len(away)] = away / n
                matrix = {"type": 1, "numRows": size, "numCols": len(sums), "values": centred.ravel(order="F"), "isTransposed": False}
                ids = part.column("id")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([task], pa.int64()),
                        pa.array([number], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                        pa.array([(away**2).sum(axis=1)], pa.list_(pa.int64())),
                        pa.array([matrix], MATRIX_ARROW),
                    ],
                    names=schema.names,
                )
                number += 1

    return rows.mapInArrow(cut, schema)


def _block_matrix(blocks: DataFrame, shape: tuple[int, int], n_blocks: int) -> BlockMatrix:
    """Rows of ``place`` and ``matrix`` as one distributed matrix, without a detour through Python."""
    return BlockMatrix(callMLlibFunc("createBlockMatrix", blocks, *shape, n_blocks * shape[0], shape[1]), *shape)


def _scatter(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The transpose times the matrix. Blocks are multiplied in ``splits`` tasks, and only products are added up."""
    size = matrix.colsPerBlock
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, size, size).toLocalMatrix().toArray()


def _components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Projection columns, scaled to unit variance, and the share of the variance that each explains."""
    values, vectors = np.linalg.eigh(covariance)
    total = values.sum()
    order = [i for i in np.argsort(-values)[:most] if values[i] > LEAST_SHARE * total]
    return vectors[:, order] / np.sqrt(values[order]), values[order] / total


def whiten(rows: DataFrame, row_id: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """One row per usable vector: its id, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``whitened`` holds the vector's leading components, first the one that explains most, and ``explained``
    their shares of all variance. ``deviation`` is the squared distance from the centre, times the squared
    number of vectors ``n``. ``identity_error`` tells how far the covariance of the result is from the identity.

    Missing and empty vectors and those with missing or infinite entries are left out. Repeated rows count each
    time. Dimensions without variance give no component, so equal vectors give none at all. No vectors give no
    rows. Other columns are not carried.
    """
    spark = rows.sparkSession
    results = T.StructType.fromDDL("n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
    schema = T.StructType([rows.schema[row_id], *results.fields])
    rows = rows.where(usable(vector)).select(F.col(row_id).alias("id"), F.col(vector).alias("vector"))
    n, tasks, sums = _totals(rows)
    if not n:
        return spark.createDataFrame([], schema)

    dims = len(sums)
    size = max(LEAST_ROWS, min(BLOCK_ENTRIES // dims, n // tasks))
    blocks = stored(_blocks(rows, n, sums, size), "vector-blocks")
    last = blocks.agg(F.max("task"), F.max("number"), F.count("*")).first()
    each, n_blocks = last[1] + 1, (last[0] + 1) * (last[1] + 1)
    splits = min(last[2], int(spark.conf.get("spark.sql.shuffle.partitions")))
    row = F.col("task") * each + F.col("number")

    placed = blocks.select(F.struct(row.alias("row"), F.lit(0).cast("long").alias("column")).alias("place"), "matrix")
    matrix = _block_matrix(placed, (size, dims), n_blocks)
    projection, explained = _components(_scatter(matrix, splits) / n, components)
    found = len(explained)
    if not found:
        whitened, error = blocks.select(row.alias("row"), F.array().cast("array<double>").alias("values"), F.lit(False).alias("by_row")), 0.0
    else:
        factor = spark.createDataFrame([((0, 0), DenseMatrix(dims, found, projection.ravel(order="F")))], BLOCKS)
        product = matrix.multiply(_block_matrix(factor, (dims, found), 1))
        projected = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model).toDF("place", "matrix")
        projected = stored(projected.select(F.col("place").cast(PLACE).alias("place"), "matrix"), "whitened-blocks")
        # The product of centred rows is centred.
        covariance = _scatter(_block_matrix(projected, (size, found), n_blocks), splits) / n
        error = float(np.abs(covariance - np.eye(found)).max())
        plain = spark.read.schema("place struct<row:long>, matrix struct<values:array<double>,isTransposed:boolean>").parquet(*projected.inputFiles())
        whitened = plain.select("place.row", "matrix.values", F.col("matrix.isTransposed").alias("by_row"))

    entry = lambda at, j: F.col("values")[F.when(F.col("by_row"), at * found + j).otherwise(j * size + at)]
    vectors = lambda id, at: F.struct(
        id.alias(row_id),
        F.lit(n).cast("long").alias("n"),
        F.col("deviations")[at].alias("deviation"),
        F.array(*[entry(at, j) for j in range(found)]).cast("array<double>").alias("whitened"),
    )
    joined = blocks.select(row.alias("row"), "ids", "deviations").join(whitened, "row")
    shares = F.array(*[F.lit(float(share)) for share in explained]).cast("array<double>")
    return joined.select(F.inline(F.transform("ids", vectors))).select("*", shares.alias("explained"), F.lit(error).alias("identity_error"))
