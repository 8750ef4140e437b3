"""Ragged arrays that store a batch of texts or token sequences as two flat arrays for vectorized NumPy operations."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[bounds[i] : bounds[i + 1]]`` and ``bounds[0]`` is 0."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, array: pa.Array, dtype: str = "u1") -> RaggedArray:
        """View the bytes of a string or binary array as ``dtype`` values. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        bounds, remainders = np.divmod(offsets - offsets[0], np.dtype(dtype).itemsize)
        if remainders.any():
            raise ValueError(f"a row's bytes are no whole number of {dtype} values")
        return cls(np.frombuffer(data[offsets[0] : offsets[-1]], dtype), bounds)

    def joined(self, row_offsets: np.ndarray) -> RaggedArray:
        """Concatenate consecutive rows: output row ``i`` combines rows ``row_offsets[i] : row_offsets[i + 1]``."""
        return RaggedArray(self.values, self.bounds[row_offsets])

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array holding the bytes of each row."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
