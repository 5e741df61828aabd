"""Deterministic, layout-independent pseudo-randomness from MD5 of (seed, key).

Every draw is a function of the seed and the row's own key, so the same input gives the same
choice however the table is split into files or partitions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabscore.functions.columns import as_col

__all__ = ["seeded_md5", "unit_uniform", "row_fingerprint", "mix"]


def seeded_md5(seed: int | str, key: str | Column) -> Column:
    """Lowercase hex MD5 of '<seed>:' + key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), as_col(key).cast("string")))


def unit_uniform(seed: int | str, key: str | Column) -> Column:
    """A uniform draw in (0, 1) from the first 32 bits of the seeded MD5."""
    h = F.conv(F.substring(seeded_md5(seed, key), 1, 8), 16, 10).cast("long")
    return (h + F.lit(0.5)) / F.lit(float(2**32))


def row_fingerprint(columns: list[str]) -> Column:
    """A text image of a whole row (nulls and NaN included), equal for equal rows."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
