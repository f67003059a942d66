"""NumPy helpers for Arrow string batches, used by operators that run Python on executors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from pulsemart import llm


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(llm)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row of a ragged array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and offsets for an array of non-null strings."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    _, offsets = to_utf8_buffer(texts)
    start = 0
    while start < len(texts):
        stop_at_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        )
        stop = max(start + 1, int(stop_at_limit))
        yield slice(start, stop)
        start = stop


def dictionary_encode_parts(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the strings delimited by ``offsets`` and return (dictionary, indices)."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
