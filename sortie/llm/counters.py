"""Arrays of counts that every task fills for its rows, summed over all tasks.

The arrays have a fixed size however many rows there are, so their sum may come
to the driver and travel to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Counts travel in parts of so many, each with as few bytes a count as it needs.
PART = 1 << 14


def summed(rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum of the arrays that ``count`` returns for the batches of each task.
    They hold ``size`` whole numbers from 0, ``size`` a multiple of ``PART``."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = count(batches).reshape(-1, PART)
        most = cut.max(1)
        used = np.flatnonzero(most)
        packed = [cut[k].astype(np.min_scalar_type(int(most[k]))).tobytes() for k in used]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(packed, pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                total = totals.setdefault(part, np.zeros(PART, np.int64))
                total += np.frombuffer(packed, f"u{len(packed) // PART}").astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["part", "counts"])

    schema = "part long, counts binary"
    sums = rows.mapInArrow(parts, schema).repartition("part").mapInArrow(add, schema).toArrow()
    result = np.zeros((size // PART, PART), np.int64)
    for part, total in zip(sums["part"].to_pylist(), sums["counts"].to_pylist()):
        result[part] = np.frombuffer(total, np.int64)
    return result.reshape(-1)
