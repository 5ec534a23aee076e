"""Split and coalesce Arrow batches within a task to keep memory usage bounded."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

from panelflow.llm import arrays

# Small enough that NumPy's temporary arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = 2**18


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `max_bytes` of `text` each. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in arrays.slice_by_size(
            arrays.get_lengths(batch["text"]) + 8, max_bytes
        ):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches, flushing as soon as the buffer reaches `target_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            batch = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield batch
    if buffer:
        yield pa.concat_batches(buffer)


def release_memory() -> None:
    """Release unused memory held by Arrow's memory pool and the C allocator to the OS."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def with_memory_release(
    func: Callable[..., Iterator[pa.RecordBatch]], *args
) -> Callable:
    """Wrap ``func(batches, *args)`` for `mapInArrow`, calling `release_memory` before and after.

    Python workers are reused across tasks and would otherwise stay at their peak memory usage.
    """

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from func(batches, *args)
        release_memory()

    return wrapper


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
