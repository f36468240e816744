"""Helpers for processing Arrow record batches in Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_columns_in_batches(
    df: DataFrame,
    drop_cols: Sequence[str],
    new_cols_ddl: str,
    compute: Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, list[pa.Array]]]
    ],
) -> DataFrame:
    """Replace columns with derived columns, computed one Arrow batch at a time.

    Args:
        df: A batch or streaming DataFrame.
        drop_cols: Columns to drop from the result.
        new_cols_ddl: Schema of the new columns, as a DDL string.
        compute: Takes a task's batches and yields each batch, or each slice of it, paired with
            its new columns.
    """
    passthrough_fields = [field for field in df.schema if field.name not in drop_cols]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(new_cols_ddl)])
    passthrough_cols = [field.name for field in passthrough_fields]
    output_cols = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, new_arrays in compute(batches):
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *new_arrays],
                names=output_cols,
            )

    return df.mapInArrow(map_batches, schema)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so `column` holds about `target_size` bytes or list elements.

    Spark sizes batches by row count, but memory usage depends on document length.
    """
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_fn(values).fill_null(0).to_numpy()
        offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
        # Python workers are reused across tasks, so Arrow would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def index_in(values: pa.Array | np.ndarray, known: pa.Array) -> np.ndarray:
    """Return the index of each value in `known`, or -1 if it is not found."""
    return pc.index_in(values, value_set=known).fill_null(-1).to_numpy()


def group_into_lists(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. `row_indices` must be sorted in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def to_matrix(lists: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists of length `width` to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
