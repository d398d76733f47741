"""Helpers for processing bounded-size Arrow batches in Python workers."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_rows(
    df: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[str],
    output_ddl: str,
    rows_at_once: int = 256,
    keep_inputs: bool = False,
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols``, replacing them with the ``output_ddl`` columns.

    Strings are passed as UTF-8 bytes and numeric arrays as NumPy arrays. At most ``rows_at_once``
    rows are converted to Python objects at a time. Set ``keep_inputs`` to retain the input columns.
    """
    retained_fields = [
        field for field in df.schema if keep_inputs or field.name not in input_cols
    ]
    output_schema = StructType.fromDDL(output_ddl)
    retained_cols = [f.name for f in retained_fields]
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows_at_once):
                chunk = batch.slice(start, rows_at_once)
                results = zip(
                    *map(func, *(_to_python_values(chunk[name]) for name in input_cols))
                )
                columns = [pa.array(*args) for args in zip(results, arrow_schema.types)]
                yield pa.record_batch(
                    [*(chunk[name] for name in retained_cols), *columns],
                    [*retained_cols, *arrow_schema.names],
                )

    return df.mapInArrow(map_batches, StructType([*retained_fields, *output_schema]))


def _to_python_values(column: pa.Array) -> list:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return list(column.to_numpy(zero_copy_only=False))
    is_string = pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
    return (column.cast(pa.large_binary()) if is_string else column).to_pylist()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, emitting a block once its ``text`` size reaches ``block_bytes``."""
    chunks, remaining = [], block_bytes
    for batch in batches:
        # Add a fixed per-row overhead so that a run of empty strings also fills a block.
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 16, dtype=np.int64
        )
        start = 0
        while start < len(batch):
            start_offset = end_offsets[start - 1] if start else 0
            stop = min(
                int(np.searchsorted(end_offsets, start_offset + remaining)) + 1,
                len(batch),
            )
            chunks.append(batch.slice(start, stop - start))
            remaining = remaining - (end_offsets[stop - 1] - start_offset)
            start = stop
            if remaining <= 0:
                block = pa.concat_batches(chunks)
                chunks = []
                remaining = block_bytes
                yield block
    if chunks:
        yield pa.concat_batches(chunks)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: each element's start, then the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def to_offsets_and_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffer of a string or binary array, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data. Inverse of ``to_offsets_and_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concatenate_entries(
    entries: pa.ListArray, indices: pa.Array, row_offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate each row's selected ``entries``. ``row_offsets`` splits ``indices`` into rows."""
    selected = entries.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(row_offsets), selected.values)
