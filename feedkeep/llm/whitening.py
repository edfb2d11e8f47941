"""Whiten embeddings: turn them to their principal components, each with a variance of one.

Vectors are first reduced to whole steps of 1/256, which makes equal vectors
equal and sums exact. Each distinct vector counts once in the fit, so copies do
not pull the components towards them.

The centred vectors become blocks of an MLlib ``BlockMatrix``. Its transpose times
itself is the scatter matrix, which is as wide as a vector and is split into
eigenvectors on the driver. Another product of block matrices projects all rows. The
first product is cut along its middle dimension; without that, MLlib would bring
all blocks together in one task.

Rows whose vector is null, or holds a null or non-finite entry, take no part. Nor
do vectors of another length than most have. Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeep.sources.tables import read_table
from feedkeep.workspace import cut_lineage

STEPS = 256
COMPONENTS = 4
BLOCK_ROWS = 8192
BLOCKS_A_TASK = 4

WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def stepped(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)``: the vectors without null or non-finite entries, in whole steps of 1/256, rounded down.

    Of vectors of several lengths, those of the most frequent length stay.
    An entry beyond the range of a long becomes the nearest long.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    fine = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where(fine & (F.size("v") > 0))
    usual = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("v") == (usual["size"] if usual else 0))
    return rows.select("vec_id", F.transform("v", lambda c: F.floor(c * STEPS)).alias("x"))


def placed(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` with the block and the place within it (``at``) of each, and how many blocks there are.

    Blocks hold ``BLOCK_ROWS`` rows of one part of a written table, so they are the
    same whenever a part is read, and no row moves to get to its block.
    """
    rows = cut_lineage(rows)
    sizes = dict(rows.groupBy(F.spark_partition_id()).count().collect())
    begins = np.cumsum([0, *[-(-sizes.get(p, 0) // BLOCK_ROWS) for p in range(max(sizes, default=-1) + 1)]]).tolist()
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    first = F.get(F.lit(begins), F.spark_partition_id())
    return rows.select("*", (first + F.floor(within / BLOCK_ROWS)).cast("long").alias("block"), (within % BLOCK_ROWS).alias("at")), begins[-1]


def as_blocks(rows: DataFrame, mean: np.ndarray) -> DataFrame:
    """``(block, matrix)``: the vectors of each block less the mean, as the rows of a matrix. The last of a part may be shorter."""
    width, fields = len(mean), MatrixUDT.sqlType().names

    def matrix(block: int, vectors: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(vectors) - mean
        sparse = pa.array([None], pa.list_(pa.int32()))
        held = pa.ListArray.from_arrays(pa.array([0, values.size], pa.int32()), pa.array(values.ravel()))
        sizes = [pa.array([n], pa.int32()) for n in values.shape]
        dense = pa.StructArray.from_arrays([pa.array([1], pa.int8()), *sizes, sparse, sparse, held, pa.array([True])], fields)
        return pa.RecordBatch.from_arrays([pa.array([block]), dense], ["block", "matrix"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, vectors = None, []
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            rows = batch.column("x").flatten().to_numpy().reshape(-1, width)
            for block in np.unique(blocks).tolist():
                if vectors and block != held:
                    yield matrix(held, vectors)
                    vectors = []
                held = block
                vectors.append(rows[blocks == block])
        if vectors:
            yield matrix(held, vectors)

    schema = T.StructType([T.StructField("block", T.LongType(), False), T.StructField("matrix", MatrixUDT(), False)])
    return rows.select("block", "x").mapInArrow(fill, schema)


def _matrix(blocks: DataFrame, down: F.Column, across: F.Column, shape: tuple[int, int], width: int) -> BlockMatrix:
    places = blocks.select(F.struct(down.cast("long"), across.cast("long")), "matrix")
    return BlockMatrix(callMLlibFunc("createBlockMatrix", places, BLOCK_ROWS, width, shape[0] * BLOCK_ROWS, shape[1] * width), BLOCK_ROWS, width)


def scatter(blocks: DataFrame, count: int, width: int) -> np.ndarray:
    """The transpose of a column of blocks times the column itself, summed over groups of its blocks."""
    column = _matrix(blocks, F.col("block"), F.lit(0), (count, 1), width)
    groups = -(-count // BLOCKS_A_TASK)
    product = column.transpose()._java_matrix_wrapper.call("multiply", column._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def project(blocks: DataFrame, count: int, into: np.ndarray) -> RDD:
    """``(block, rows)``: each block times the matrix ``into``.

    MLlib deals a matrix over its tasks by a square grid. A single column of
    blocks would meet in few tasks, so the blocks form a square here, and ``into``
    is repeated along the diagonal of its counterpart.
    """
    width, used = into.shape
    side = math.isqrt(max(count - 1, 0)) + 1
    square = _matrix(blocks, F.floor(F.col("block") / side), F.col("block") % side, (side, side), width)
    values = into.ravel("F").tolist()
    diagonal = SparkSession.active().sparkContext.range(side).map(lambda i: ((i, i), Matrices.dense(width, used, values)))
    product = square.multiply(BlockMatrix(diagonal, width, used, side * width, side * used))
    return product.blocks.map(lambda b: (b[0][0] * side + b[0][1], b[1].toArray()))


def whitening_matrix(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors over the root of their eigenvalue as columns, largest eigenvalue first, and all eigenvalues.

    Directions in which nothing varies, but for rounding, have no such column; they are the last ones.
    """
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    varying = int((values > values[0] * len(values) * np.finfo(float).eps).sum()) if values[0] > 0 else 0
    used = min(components, varying)
    return vectors[:, :used] / np.sqrt(values[:used]), values


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: the whitened value, and how well the fit did.

    ``vectors`` needs the columns vec_id and embedding. ``n`` counts the distinct
    vectors and ``deviation`` is the exact squared distance of ``n`` times the vector from the
    sum of all, null where it exceeds a long. ``identity_error`` is the largest
    entry by which the covariance of the whitened distinct vectors misses the identity.
    A component in which nothing varies has null as its whitened value.
    """
    spark = vectors.sparkSession
    rows, row_blocks = placed(stepped(vectors))
    if not row_blocks:
        return spark.createDataFrame([], WHITENED)
    fit, fit_blocks = placed(rows.select("x").distinct())
    n = fit.count()
    entries = fit.select(F.posexplode("x").alias("entry", "x"))
    sums = [int(r.total) for r in entries.groupBy("entry").agg(F.sum(F.col("x").cast("decimal(20,0)")).alias("total")).orderBy("entry").collect()]
    width, mean = len(sums), np.array([s / n for s in sums])

    blocks = as_blocks(fit, mean)
    into, values = whitening_matrix(scatter(blocks, fit_blocks, width) / n, components)
    used, shown = into.shape[1], min(components, width)
    error = None
    if used:
        squares = project(blocks, fit_blocks, into).map(lambda b: b[1].T @ b[1]).treeReduce(np.add)
        error = float(np.abs(squares / n - np.eye(used)).max())
        found = project(as_blocks(rows, mean), row_blocks, into).map(lambda b: (b[0], b[1].tolist()))
        found = spark.createDataFrame(found, "block long, found array<array<double>>").select("block", F.posexplode("found").alias("at", "found"))
        rows = rows.join(found, ["block", "at"])
    else:
        rows = rows.withColumn("found", F.array().cast("array<double>"))

    if max(map(abs, sums)) < 1 << 63:
        gaps = F.zip_with("x", F.lit(sums).cast("array<long>"), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n).cast("long")), s))
        deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: F.try_add(total, F.try_multiply(gap, gap)))
    else:
        deviation = F.lit(None).cast("long")
    explained = np.maximum(values, 0) / values.sum() if values.sum() > 0 else np.zeros(width)
    listed = rows.withColumn("deviation", deviation).select("vec_id", "deviation", "found", F.explode(F.lit(list(range(1, shown + 1)))).alias("component"))
    return listed.select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation",
        F.get("found", F.col("component") - 1).alias("whitened"),
        F.element_at(F.lit(explained[:shown].tolist()), F.col("component")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
