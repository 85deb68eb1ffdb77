"""Whiten embedding vectors: uncorrelated components of unit variance.

Entries are first rounded to whole numbers (64ths, moved by a million), so that
sums and distances from the mean are exact and copies of a vector are found. Each
distinct vector counts once for mean and covariance; all rows are projected.

Centred rows become a distributed block matrix. Its product with its own
transpose is the scatter matrix, whose size depends on the dimensions alone.
Its eigenvectors, scaled, are the whitening matrix that the rows are multiplied with.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsframe.llm.corpus import read_corpus, store_step

COMPONENTS = 16
STEPS = 64
OFFSET = 1_000_000

# Rows of a block, and blocks of rows that one task multiplies.
BLOCK_ROWS = 1024
BLOCKS_MULTIPLIED = 32

# Share of the greatest variance below which a component counts as rounding error.
LEAST_VARIANCE = 1e-12


@dataclass
class Whitening:
    """Whitened rows and what they were fitted on.

    ``rows`` has the input's columns, ``deviation`` and ``whitened``, an array with
    an entry per component. ``fitted`` is the number of distinct vectors,
    ``explained`` each component's share of the variance, and ``identity_error`` the
    largest absolute entry of the whitened vectors' covariance minus the identity.
    """

    rows: DataFrame
    fitted: int
    explained: list[float]
    identity_error: float


def whole_entries(vector: Column) -> Column:
    """The vector's entries as whole numbers; null if it is null, empty or has an entry
    that is null, not finite or beyond the range of long."""
    entries = F.transform(vector, lambda c: c.cast("double") * STEPS)
    bad = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= 2.0**62))
    return F.when((F.size(vector) > 0) & ~bad, F.transform(entries, lambda c: F.floor(c) + OFFSET))


def _numbered(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` with ``index``, which counts them from 0 without gaps."""
    rows = store_step(rows.withColumn("index", F.monotonically_increasing_id()), "whitening")
    task = F.shiftright("index", 33).alias("task")
    sizes = rows.groupBy(task).agg(F.min("index").alias("first"), F.count(F.lit(1)).alias("n"))
    starts = sizes.select("task", F.col("first"), (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("start"))
    numbered = rows.withColumn("task", F.shiftright("index", 33)).join(starts, "task")
    return numbered.withColumn("index", F.expr("index - first + start")).drop("task", "first", "start")


def _blocks(rows: DataFrame, centred: Column, n_rows: int, dimensions: int) -> BlockMatrix:
    """Distributed blocks of the centred vectors, each at its row's index; indexes without a row are zero."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n_rows, dimensions).toBlockMatrix(BLOCK_ROWS, dimensions)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times the matrix. Blocks of rows are dealt to several
    tasks, whose small products are added up."""
    deals = math.ceil(matrix.numRows() / BLOCK_ROWS / BLOCKS_MULTIPLIED)
    right = matrix._java_matrix_wrapper._java_model
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", right, deals)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Whiten the vectors in ``column`` of all rows.

    Rows whose vector is null, empty or has an entry that is null or not finite are
    left out, and so are vectors of another length than most. ``deviation`` is the
    squared distance from the mean in whole numbers, times the square of ``fitted``;
    null if it exceeds a long. Components come by falling variance; those without
    variance are left out, so equal vectors have none. No vectors give no rows.
    Columns named ``deviation`` or ``whitened`` are replaced, all others pass.
    """
    spark = vectors.sparkSession
    kept = vectors.drop("deviation", "whitened")
    whole = kept.select(F.struct(*kept.columns).alias("row"), whole_entries(F.col(column)).alias("x")).where("x is not null")
    rows = store_step(_numbered(whole), "whitening")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        empty = rows.select("row.*", F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
        return Whitening(empty, 0, [], 0.0)
    dimensions = lengths.length
    n_rows = rows.count()
    rows = rows.where(F.size("x") == dimensions)

    distinct = store_step(rows.groupBy("x").agg(F.min("index").alias("index")), "whitening")
    fitted = distinct.count()
    sums = [r.total for r in distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()]
    total = F.lit(sums).cast("array<long>")
    apart = F.zip_with("x", total, lambda x, s: x * F.lit(fitted).cast("long") - s)
    centred = F.transform(apart, lambda a: a / F.lit(float(fitted)))

    sample = _blocks(distinct, centred, n_rows, dimensions)
    variances, vectors_of = np.linalg.eigh(_scatter(sample) / fitted)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > max(variances.max(), 0.0) * LEAST_VARIANCE]
    scaled = vectors_of[:, order] / np.sqrt(variances[order])
    squared = F.aggregate(apart, F.lit(0).cast("long"), lambda all_, a: F.try_add(all_, F.try_multiply(a, a)))
    facts = rows.select("index", "row", squared.alias("deviation"))
    if not len(order):
        return Whitening(facts.select("row.*", "deviation", F.array().cast("array<double>").alias("whitened")), fitted, [], 0.0)

    block = ((0, 0), DenseMatrix(dimensions, len(order), scaled.ravel(order="F").tolist()))
    whitener = BlockMatrix(spark.sparkContext.parallelize([block], 1), dimensions, len(order))
    covariance = _scatter(sample.multiply(whitener)) / fitted
    projected = _blocks(rows, centred, n_rows, dimensions).multiply(whitener).toIndexedRowMatrix()
    by_index = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    whitened = facts.join(by_index.select("index", vector_to_array("vector").alias("whitened")), "index")
    return Whitening(
        store_step(whitened.select("row.*", "deviation", "whitened"), "whitening"),
        fitted,
        (variances[order] / variances.sum()).tolist(),
        float(np.abs(covariance - np.eye(len(order))).max()),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each stored embedding and component."""
    done = whiten(read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    explained = F.lit(done.explained).cast("array<double>")
    return done.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(done.fitted).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(done.identity_error).alias("identity_error"),
    )
