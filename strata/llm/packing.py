"""Columns of whole numbers as one compressed value, to move many small rows as one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(*columns: np.ndarray, dtype: str = "<u8") -> bytes:
    """The columns' values with bytes of like weight side by side, which compress well."""
    table = np.ascontiguousarray(np.vstack([c.astype(dtype) for c in columns]))
    planes = table.view(np.uint8).reshape(*table.shape, table.itemsize).transpose(0, 2, 1)
    return pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def unpack(data: bytes, columns: int, size: int, dtype: str = "<u8") -> np.ndarray:
    """The columns that ``pack`` was given, ``size`` values each."""
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data, columns * width * size, "zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, width, size).transpose(0, 2, 1)).view(dtype).reshape(columns, size)
