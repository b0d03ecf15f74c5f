"""Conversion of Arrow arrays to native Python values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def python_values(column: pa.Array) -> list:
    """Return the same result as ``column.to_pylist()``, several times faster for flat types."""
    if pa.types.is_nested(column.type) or getattr(column.type, "tz", None):
        return column.to_pylist()
    values = np.full(len(column), None, dtype=object)
    non_null_mask = column.is_valid().to_numpy(zero_copy_only=False)
    values[non_null_mask] = (
        column.drop_null().to_numpy(zero_copy_only=False).astype(object)
    )
    return values.tolist()
