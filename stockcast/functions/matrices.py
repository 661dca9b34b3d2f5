"""Vectorized numpy UDFs over array columns, for the few steps that SQL cannot express."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Limits task memory regardless of the session's Arrow batch size.
ROWS_PER_CALL = 2_048

Kernel = Callable[[np.ndarray], dict[str, np.ndarray]]


def matrix_udf(
    kernel: Kernel, return_type: pa.StructType, min_length: int = 1
) -> Callable[[str], Column]:
    """Wrap a kernel that maps a matrix to named arrays as a UDF from ``array<double>`` to a struct.

    Each input array becomes one matrix row, and arrays are batched by length. Inputs that are null,
    contain non-finite values or are shorter than ``min_length`` return null and bypass the kernel,
    so they cannot affect other rows.
    """

    def apply(column: pa.Array) -> pa.Array:
        return _apply_by_length(kernel, return_type, min_length, column)

    return F.arrow_udf(apply, from_arrow_type(return_type))


def _apply_by_length(
    kernel: Kernel, return_type: pa.StructType, min_length: int, column: pa.Array
) -> pa.Array:
    lengths = _valid_lengths(column)
    # Map each input row to its result index. Index 0 holds the null result for invalid rows.
    results = [pa.nulls(1, return_type)]
    result_indices = np.zeros(len(lengths), int)
    offset = 1
    for length in np.unique(lengths[lengths >= min_length]):
        row_indices = np.flatnonzero(lengths == length)
        for batch_indices in np.split(
            row_indices, range(ROWS_PER_CALL, len(row_indices), ROWS_PER_CALL)
        ):
            outputs = kernel(
                _flatten_to_numpy(column.take(batch_indices)).reshape(
                    len(batch_indices), length
                )
            )
            arrays = [
                _to_arrow(outputs[field.name]).cast(field.type) for field in return_type
            ]
            results.append(pa.StructArray.from_arrays(arrays, type=return_type))
            result_indices[batch_indices] = offset + np.arange(len(batch_indices))
            offset += len(batch_indices)
    return pa.concat_arrays(results).take(result_indices)


def _flatten_to_numpy(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def _valid_lengths(column: pa.Array) -> np.ndarray:
    lengths = column.value_lengths().fill_null(0).to_numpy().copy()
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    lengths[parent_indices[~np.isfinite(_flatten_to_numpy(column))]] = 0
    return lengths


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    return pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1])
