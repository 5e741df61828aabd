"""Vectors as whole numbers: exact to compare, compact to move."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabscore.llm.text import small_batches

#: Squared lengths stay below this, so that scores and squared distances fit 64 bits.
LONGEST = 2.0**61


def _scaled(column: pa.Array, scale: int, width: int | None) -> tuple[np.ndarray, pa.Array]:
    """Which rows are usable, and those rows' floor(scale * x) as little-endian 32-bit numbers."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    row = np.repeat(np.arange(len(lengths)), lengths)
    with np.errstate(over="ignore", invalid="ignore"):
        squares = np.bincount(row, values * values, len(lengths))
    good = column.is_valid().to_numpy(zero_copy_only=False) & (squares < LONGEST)  # false for NaN
    if width is not None:
        good &= lengths == width
    data = values[good[row]].astype("<i4")
    ends = np.concatenate([[0], np.cumsum(4 * lengths[good])]).astype(np.int32)
    return good, pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])


def whole_vectors(rows: DataFrame, scale: int, width: int | None = None) -> DataFrame:
    """``rows`` with floor(scale * x) for every component x of ``vector``, as binary; other columns stay.

    Left out are vectors that are null, hold a null or non-finite component, have another number of
    components than ``width``, or are so long (2^30 after scaling) that exact distances don't fit 64 bits.
    """
    kept = rows.select(*[c for c in rows.columns if c != "vector"], "vector")
    others = len(kept.columns) - 1
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, vectors = _scaled(batch.column(others), scale, width)
            rest = [column.filter(pa.array(good)) for column in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*rest, vectors], batch.schema.names)

    return kept.transform(small_batches).mapInArrow(convert, f"{schema}, vector binary")


def matrix(vectors: Iterable[bytes], width: int = 0) -> np.ndarray:
    """A row of 64-bit numbers for each vector, filled up with zeros to the longest or to ``width``."""
    vectors = list(vectors)
    longest = max(map(len, vectors), default=0) // 4
    data = b"".join(v if len(v) == 4 * longest else v.ljust(4 * longest, b"\0") for v in vectors)
    out = np.zeros((len(vectors), max(longest, width)), np.int64)
    out[:, :longest] = np.frombuffer(data, "<i4").reshape(len(vectors), longest)
    return out
