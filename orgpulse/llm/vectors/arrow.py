"""Helpers for validating Spark vector columns and converting them to NumPy."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: Column) -> Column:
    """Return whether a vector of doubles is non-null with no null, NaN or infinite components."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int = 0, fill_value: int = 0
) -> np.ndarray:
    """Convert a list column to a matrix, padding rows to the longest list or ``width`` if larger."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.full(
        (len(lengths), lengths.max(initial=width)), fill_value, values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
