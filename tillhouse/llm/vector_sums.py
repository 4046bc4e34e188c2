"""Distributed summation of a large vector over a DataFrame, collecting only the total to the driver."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.tasks import Batches, map_batches

_ENTRY_COLUMNS = [f"entry_{i}" for i in range(16)]


def sum_vectors(
    df: DataFrame, batch_to_vector: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``batch_to_vector`` to each batch of ``df`` and sum the resulting vectors of length ``size``.

    Each task computes a partial sum for its partition and splits it into small blocks, which Spark aggregates by block.
    """
    n_blocks = -(-size // len(_ENTRY_COLUMNS))

    def sum_partition(batches: Batches) -> Batches:
        partial_sum = np.zeros(n_blocks * len(_ENTRY_COLUMNS))
        for batch in batches:
            partial_sum[:size] += batch_to_vector(batch)
        blocks = partial_sum.reshape(n_blocks, len(_ENTRY_COLUMNS))
        nonzero_indices = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch(
            [nonzero_indices, *blocks[nonzero_indices].T],
            names=["range", *_ENTRY_COLUMNS],
        )

    schema = ", ".join(["range BIGINT", *(f"{name} DOUBLE" for name in _ENTRY_COLUMNS)])
    block_indices, *sums = (
        map_batches(df, sum_partition, schema)
        .groupBy("range")
        .sum(*_ENTRY_COLUMNS)
        .toArrow()
        .columns
    )
    total = np.zeros((n_blocks, len(_ENTRY_COLUMNS)))
    total[block_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return total.ravel()[:size]
