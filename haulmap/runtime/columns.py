"""Convert columns between Arrow and NumPy within a task."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

Columns = dict[str, np.ndarray | pa.Array | pa.ChunkedArray | list]


def to_numpy_arrays(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [table.column(name).to_numpy(zero_copy_only=False) for name in names]


def to_complex_keys(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Combine two arrays into one complex array, which NumPy sorts and compares by ``primary``, then ``secondary``."""
    pairs = np.empty(np.broadcast(primary, secondary).shape, dtype=complex)
    pairs.real, pairs.imag = primary, secondary
    return pairs


def factorize_keys(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign IDs to the distinct rows of ``keys`` in sorted order. Return each row's ID and one row index per ID."""
    order = np.lexsort(keys[::-1])
    is_run_start = mark_run_starts(*(key[order] for key in keys))
    ids = np.empty(len(order), dtype=np.int64)
    ids[order] = np.cumsum(is_run_start) - 1
    return ids, order[is_run_start]


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal rows in the sorted ``keys``."""
    is_run_start = np.ones(len(keys[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def runs(*keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal rows in the sorted ``keys``."""
    boundaries = [*np.flatnonzero(mark_run_starts(*keys)).tolist(), len(keys[0])]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def build_list_array(
    lengths: Sequence[int] | np.ndarray, values: pa.Array | np.ndarray | Columns
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``. A dict of columns produces lists of structs."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(list(values.values()), names=list(values))
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def concat_columns(*parts: Columns) -> Columns:
    """Union ``parts`` by column name, filling missing columns with nulls."""
    table = pa.concat_tables(map(pa.table, parts), promote_options="permissive")
    return table_to_columns(table)


def table_to_columns(table: pa.Table | pa.RecordBatch) -> Columns:
    """Return a table's columns as a dict keyed by name."""
    return dict(zip(table.column_names, table.columns))
