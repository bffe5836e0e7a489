"""Find runs of consecutive equal keys in sorted Arrow data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_run_starts(keys: pa.RecordBatch) -> list[int]:
    """Return the start index of each run of equal keys. ``keys`` must not contain nulls."""
    change_masks = [
        pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        for column in keys.columns
    ]
    return [0, *(np.flatnonzero(np.any(change_masks, axis=0)) + 1).tolist()]
