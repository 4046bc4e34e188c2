"""PCA whitening for embeddings: centre the vectors and scale their principal components to unit variance.

The mean and covariance are aggregated over all rows in Spark. The covariance matrix, whose size depends only on the
vector dimension, is eigendecomposed by :mod:`tillhouse.llm.qdwh`, and the components are broadcast to whiten each row.

A vector is *valid* unless it is null or empty, or contains a null, NaN or infinite value.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillhouse.llm.arrays import list_array
from tillhouse.llm.qdwh import leading_eigenpairs
from tillhouse.llm.tasks import Batches, Fields, map_batches, make_text_udf, text_slices
from tillhouse.llm.vector_sums import sum_vectors
from tillhouse.sources.hadoop import HadoopFolder

#: Limits the covariance matrix, and therefore the broadcast model, to 128 MB.
MAX_DIMENSIONS = 4096

# Components below this fraction of the largest variance are mostly rounding error.
_MIN_VARIANCE = 1e-11
_ENTRIES_PER_SLICE = 1 << 22
_MODEL_FILE = "whitening.json"


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model.

    Attributes:
        count: Number of vectors the model was fitted on.
        sums: Element-wise sum of those vectors.
        components: Unit eigenvectors of the covariance matrix, one per column.
        variances: Corresponding eigenvalues, in descending order.
        total_variance: Trace of the covariance matrix.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (
            _centre_matrix(vectors, self.sums, self.count)
            @ self.components
            / np.sqrt(self.variances)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model losslessly, so later vectors map to the same space. Fails if ``folder`` already has one."""
        fields = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        HadoopFolder(spark, folder).publish(_MODEL_FILE, json.dumps(fields))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Whitening:
        fields = json.loads(HadoopFolder(spark, folder).read(_MODEL_FILE))
        sums = np.array(fields["sums"], object)
        variances = np.array(fields["variances"])
        components = np.reshape(fields["components"], (len(sums), len(variances)))
        return cls(
            fields["count"], sums, components, variances, fields["total_variance"]
        )


def fit_whitening(
    df: DataFrame, column: str = "embedding", n_components: int = MAX_DIMENSIONS
) -> Whitening:
    """Fit a whitening model on all valid vectors in two passes: one for the mean and one for the centred covariance.

    Uses the population covariance, and rows are not deduplicated. If dimensions differ, only vectors of the most common
    dimension are used, with ties going to the larger. Zero-variance components are dropped, so empty input or identical
    vectors produce no components. Integer vectors are summed exactly.
    """
    vectors_df = df.select(col(column).alias("vector"))
    count, sums = _count_and_sums(vectors_df)
    covariance = _compute_covariance(
        vectors_df,
        len(sums),
        lambda matrix: _centre_matrix(matrix, sums, count),
        len(sums),
    )
    if not np.isfinite(covariance).all():
        raise OverflowError(
            "the vectors are too large for their covariance to fit in a double"
        )
    variances, components = leading_eigenpairs(covariance, n_components)
    noise_floor = np.square(
        np.finfo(float).eps * (sums / max(count, 1)).astype(float)
    ).sum()
    has_variance = variances > max(
        _MIN_VARIANCE * variances.max(initial=0), noise_floor
    )
    return Whitening(
        count,
        sums,
        components[:, has_variance],
        variances[has_variance],
        float(np.trace(covariance)),
    )


def with_whitened(
    df: DataFrame,
    whitening: Whitening,
    column: str = "embedding",
    output_column: str = "whitened",
) -> DataFrame:
    """Add whitened vectors as ``output_column``, without a shuffle. Invalid or wrong-dimension vectors give null."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(whitening)

    def whiten(vectors: pa.Array) -> Fields:
        is_valid, matrix = _as_matrix(vectors, len(broadcast_model.value.sums))
        whitened = broadcast_model.value.apply(matrix)
        return {
            "whitened": list_array(
                is_valid * whitened.shape[1], whitened.ravel(), pa.array(~is_valid)
            )
        }

    whiten_udf = make_text_udf(
        df.sparkSession, whiten, "whitened ARRAY<DOUBLE>", _ENTRIES_PER_SLICE
    )
    return df.withColumn(output_column, whiten_udf(column)["whitened"])


def identity_error(
    df: DataFrame, whitening: Whitening, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    On the training data this reflects only rounding error. On new data it measures embedding drift. Returns 0 if the
    model has no components.
    """
    n_components = len(whitening.variances)
    broadcast_model = df.sparkSession.sparkContext.broadcast(whitening)
    vectors_df = df.select(col(column).alias("vector"))
    covariance = _compute_covariance(
        vectors_df,
        len(whitening.sums),
        lambda matrix: broadcast_model.value.apply(matrix),
        n_components,
    )
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def _compute_covariance(
    vectors_df: DataFrame,
    input_dim: int,
    transform: Callable[[np.ndarray], np.ndarray],
    output_dim: int,
) -> np.ndarray:
    """Compute the covariance of the valid ``input_dim`` vectors after ``transform`` maps them to ``output_dim``.

    Prepending a column of ones lets the same Gram matrix supply the row count and any residual mean.
    """

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        blocks = (
            np.insert(transform(matrix), 0, 1, axis=1)
            for matrix in _to_matrix_slices(batch["vector"], input_dim)
        )
        return sum((block.T @ block).ravel() for block in blocks)

    gram_matrix = sum_vectors(
        vectors_df, compute_gram_matrix, (output_dim + 1) ** 2
    ).reshape(output_dim + 1, output_dim + 1)
    moments = gram_matrix / max(gram_matrix[0, 0], 1)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def _count_and_sums(vectors_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the count and element-wise sum, as Python numbers, of the valid vectors of the most common dimension."""
    is_integral = vectors_df.dtypes[0][1].endswith("int>")
    sql_type, arrow_type = (
        ("DECIMAL(38,0)", pa.decimal128(38, 0))
        if is_integral
        else ("DOUBLE", pa.float64())
    )

    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in batches:
            for dim in filter(
                None, pc.unique(pc.list_value_length(batch["vector"])).to_pylist()
            ):
                for matrix in _to_matrix_slices(batch["vector"], dim):
                    sums = (
                        _exact_sums(matrix)
                        if is_integral
                        else matrix.sum(axis=0, dtype=np.float64)
                    )
                    group_keys = {"length": np.full(dim, dim), "entry": np.arange(dim)}
                    aggregates = {
                        "count": np.full(dim, len(matrix)),
                        "sum": pa.array(sums, arrow_type),
                    }
                    yield pa.record_batch(group_keys | aggregates)

    totals = (
        map_batches(
            vectors_df,
            compute_partial_sums,
            f"length BIGINT, entry BIGINT, count BIGINT, sum {sql_type}",
        )
        .groupBy("length", "entry")
        .agg(F.sum("count").alias("vectors"), F.sum("sum").alias("sum"))
        .orderBy(desc("vectors"), desc("length"), "entry")
        .take(MAX_DIMENSIONS)
    )
    count, dim = (totals[0].vectors, totals[0].length) if totals else (0, 0)
    if dim > MAX_DIMENSIONS:
        raise ValueError(f"vectors of {dim} entries are longer than {MAX_DIMENSIONS}")
    return count, np.array(
        [int(row.sum) if is_integral else row.sum for row in totals[:dim]], object
    )


def _exact_sums(matrix: np.ndarray) -> list[int]:
    """Return exact column sums. The high and low 32 bits are summed separately to avoid int64 overflow."""
    high, low = (
        half.sum(axis=0).astype(object)
        for half in np.divmod(matrix.astype(np.int64), 1 << 32)
    )
    return ((high << 32) + low).tolist()


def _centre_matrix(matrix: np.ndarray, sums: np.ndarray, count: int) -> np.ndarray:
    """Subtract the mean. Its integer part is subtracted first, which is exact, so large offsets lose no precision."""
    integer_part = np.array([int(total / count) for total in sums], object)
    return (matrix - integer_part.astype(float)) - (
        (sums - integer_part * count) / max(count, 1)
    ).astype(float)


def _to_matrix_slices(vectors: pa.Array, dim: int) -> list[np.ndarray]:
    """Return the valid vectors of dimension ``dim`` as the rows of non-empty matrices of bounded size."""
    matrices = (
        _as_matrix(vectors[row_slice], dim)[1]
        for row_slice in text_slices(vectors, _ENTRIES_PER_SLICE)
    )
    return [matrix for matrix in matrices if len(matrix)]


def _as_matrix(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the valid vectors of dimension ``dim``, and a matrix with those vectors as rows."""
    is_valid = (pc.list_value_length(vectors).fill_null(0).to_numpy() == dim) & (
        dim > 0
    )
    values = vectors.filter(is_valid).flatten()
    shape = (is_valid.sum(), dim)
    is_finite = (
        pc.is_finite(values)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
        .reshape(shape)
        .all(axis=1)
    )
    is_valid[is_valid] = is_finite
    return is_valid, values.fill_null(0).to_numpy().reshape(shape)[is_finite]
