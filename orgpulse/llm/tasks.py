"""Helpers for running vectorised Python functions on DataFrames in size-bounded Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orgpulse.llm.arrays import counts_to_offsets
from orgpulse.operators.skew import get_shuffle_partitions
from orgpulse.sinks.scratch import temporary_folder

SLICE_BYTES = 2 << 20
SLICE_ROWS = 8192
_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package = weakref.WeakSet()

Columns = Sequence[pa.Array | np.ndarray]


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                str(path.relative_to(_PACKAGE_DIR.parent)), path.read_bytes()
            )
    temp_dir = temporary_folder(spark)
    zip_name = f"{temp_dir.path.rpartition('/')[2]}.zip"
    temp_dir.publish_bytes(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{temp_dir.path}/{zip_name}")
    _contexts_with_package.add(spark.sparkContext)


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def get_passthrough_schema(
    df: DataFrame, keep: Sequence[str], new_cols: StructType
) -> StructType:
    """Return the schema of the ``keep`` columns, excluding any that ``new_cols`` replaces."""
    return df.select(
        *[f"`{name}`" for name in keep if name.lower() not in new_cols.names]
    ).schema


def map_values(
    df: DataFrame,
    value_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply ``func`` to ``value_col`` and return the ``keep`` columns followed by its results.

    ``func`` receives string or binary values in slices of up to ``slice_rows`` rows and about
    ``SLICE_BYTES``, and returns one column per field of ``schema``. An oversized value is passed
    intact in its own slice.
    """
    ship_package(df.sparkSession)
    new_cols = StructType.fromDDL(schema)
    passthrough = get_passthrough_schema(df, keep, new_cols)
    types = [to_arrow_type(field.dataType) for field in new_cols]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, slice_rows):
                *columns, values = chunk.columns
                results = [
                    pa.array(*args) for args in zip(func(values), types, strict=True)
                ]
                yield pa.record_batch(
                    [*columns, *results], names=passthrough.names + new_cols.names
                )

    selected = df.select(*[f"`{name}`" for name in passthrough.names], value_col)
    renamed = selected.toDF(*(f"column_{i}" for i in range(len(passthrough) + 1)))
    return renamed.mapInArrow(map_batches, StructType([*passthrough, *new_cols]))


def repartition_and_group(df: DataFrame, *key: str) -> GroupedData:
    """Group by ``key`` with a fixed partition count, so AQE cannot coalesce CPU-heavy UDF tasks."""
    ship_package(df.sparkSession)
    # Re-alias the columns so that both sides of a cogroup can come from the same DataFrame.
    df = df.toDF(*df.columns)
    return df.repartition(get_shuffle_partitions(df.sparkSession), *key).groupBy(*key)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and its value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting the raw bytes of ``data`` at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * data.itemsize),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def slice_batch(
    batch: pa.RecordBatch, max_rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Yield slices bounded by row count and the byte size of the last (string or binary) column."""
    offsets = counts_to_offsets(pc.binary_length(batch.columns[-1]).to_numpy())
    start = 0
    while start < len(batch):
        rows_in_budget = (
            np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1 - start
        )
        num_rows = min(max(rows_in_budget, 1), max_rows)
        yield batch.slice(start, num_rows)
        start += num_rows
