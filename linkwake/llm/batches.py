"""Arrow and NumPy helpers for vectorized processing of text columns in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 16


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    output_ddl: str,
    compute_fn: Callable[[Iterator[pa.Array]], Iterator[Sequence]],
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns declared in `output_ddl` using an Arrow UDF, without a shuffle.

    `compute_fn` is called once per task. For each chunk of `input_col`, it yields one array or list per output field.
    The other columns stay in the JVM.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute_fn(
            batch[part]
            for batch in batches
            for part in chunk_slices(batch, chunk_bytes)
        ):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # The generator blocks predicate pushdown, so filtering on a new column does not re-evaluate the UDF.
    return df.select(
        *columns_except(df, schema.names), F.inline(F.array(compute_udf(input_col)))
    )


def columns_except(df: DataFrame, exclude: Iterable[str] = ()) -> list[Column]:
    """Return all columns not in `exclude`, quoting their names to handle special characters."""
    return [
        F.col("`" + name.replace("`", "``") + "`") for name in df.drop(*exclude).columns
    ]


def chunk_slices(values: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about `chunk_bytes` each. Oversized values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    chunk_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, dtype=np.int64)
        // chunk_bytes
    )
    return [
        slice(start, end)
        for start, end in pairwise([*run_starts(chunk_ids).tolist(), len(values)])
    ]


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a buffer and offsets. Inverse of `to_byte_buffer`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def iter_strings(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Yield each text as a Python string. Nulls become empty strings and invalid UTF-8 is replaced with U+FFFD."""
    data, offsets = to_byte_buffer(texts)
    return (
        data[start:end].decode(errors="replace")
        for start, end in pairwise(offsets.tolist())
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment between consecutive offsets. The last offset must equal `len(values)`."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent half-open spans within each row. Rows must cover disjoint, ascending ranges."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    row_ids = row_ids[order]
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (starts[1:] > max_ends[:-1]) | (row_ids[1:] != row_ids[:-1])
    return starts[is_start], max_ends[np.roll(is_start, -1)], row_ids[is_start]


def build_struct_lists(
    row_ids: np.ndarray, num_rows: int, **fields: np.ndarray
) -> pa.ListArray:
    """Group entries into one list of structs per row. The entries must be sorted by row id."""
    entries = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32), entries
    )
