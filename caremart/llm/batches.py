"""Vectorized processing of text columns, in slices small enough to fit in task memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**20
# Just below the upper limit of glibc malloc's dynamic mmap threshold; see mallopt(3).
_MALLOC_WARMUP_BYTES = 30 * 2**20


def sanitize_text(col_name: str) -> Column:
    """Normalize text input for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``text_col`` and ``extra_cols``, returning a ``return_type`` column.

    ``func`` receives about ``slice_bytes`` of text per call; a single longer text is never split. Columns
    not passed to the UDF stay in the JVM.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        raise_malloc_threshold()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in text_slices(columns[0], slice_bytes):
                yield func(*(column[row_slice] for column in columns))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitize_text(text_col), *extra_cols
    )


def raise_malloc_threshold() -> None:
    """Raise malloc's thresholds so temporary arrays reuse memory instead of requesting new pages from the OS.

    glibc retains free memory up to twice the size of the largest block freed so far. The pages allocated
    here are never touched, so the cost is negligible. Other allocators are unaffected.
    """
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices with about ``slice_bytes`` of text each."""
    return slice_by_size(np.diff(get_utf8_buffers(texts)[1]), slice_bytes)


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into consecutive slices. Each may exceed ``target_size`` by less than its last item's size."""
    slice_ids = sizes_to_offsets(sizes)[:-1] // target_size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return [slice(*bounds) for bounds in pairwise(boundaries)]


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into an Arrow binary array. ``offsets`` are in elements, not bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a flattened array, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every item."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the parent index of each element in a flattened array of items with the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)
