"""Words of many texts at once: positions and 64-bit hashes computed on whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabscore.functions.hashing import mix as mix
from tabscore.session import small_batches as small_batches

PIECE_BYTES = 1_000_000
PIECE_TEXTS = 1 << 16
_BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Texts:
    """Consecutive texts of a batch: UTF-8 bytes end to end, with one offset more than texts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words in order; ``per_text[i]`` is where text i's words begin in the other arrays."""

    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``frame`` has it in any case."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[Texts]:
    """Cuts a string column into runs of whole texts, of about ``size`` bytes at most; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = min(row + PIECE_TEXTS, max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1))
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def find_words(texts: Texts) -> Words:
    """Maximal runs of bytes other than blank, tab, line feed, vertical tab, form feed and return."""
    n = len(texts.data)
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = ~_WHITE[texts.data]
    cut = np.zeros(n + 1, bool)
    cut[texts.offsets] = True
    starts = np.flatnonzero(solid[1:] & (cut | ~solid[:-1]))
    ends = np.flatnonzero(solid[:-1] & (cut | ~solid[1:]))
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < length:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(length, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table)
    return _powers[0], _powers[1]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of the byte spans, which are in order and don't overlap.

    ``fold_case`` treats A-Z as a-z.  Works through the bytes in blocks, so that temporary arrays
    stay small however long a text is.
    """
    values, out = _FOLDED if fold_case else _VALUES, np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, "right")))
        lo, hi = int(starts[i]), int(ends[j - 1])
        up, down = _power_tables(max(_BLOCK, hi - lo) + 1)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[data[lo:hi]] * up[:hi - lo], out=sums[1:])
        a, b = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of the ``size`` bytes from each place on."""
    n = len(data) - size + 1
    out = np.empty(max(0, n), np.uint64)
    up, down = _power_tables(_BLOCK + size + 1)
    for lo in range(0, n, _BLOCK):
        part = data[lo:lo + _BLOCK + size - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * up[:len(part)], out=sums[1:])
        out[lo:lo + _BLOCK] = (sums[size:] - sums[:-size]) * down[:len(part) - size + 1]
    return mix(out)
