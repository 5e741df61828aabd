"""Cleaning: non-finite values, constant fill, float casts and median imputation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tabscore.functions.columns import finite_or_null


def sanitize_non_finite(df: DataFrame, columns: list[str]) -> DataFrame:
    """NaN, +inf and -inf become null in ``columns``; other columns are untouched."""
    return df.withColumns({c: finite_or_null(c) for c in columns})


def fill_constant(df: DataFrame, columns: list[str], value: float = 0.0,
                  boolean_columns: tuple[str, ...] = ()) -> DataFrame:
    """Missing (null, NaN, infinite) values of ``columns`` become ``value`` and the columns become doubles.

    Boolean columns listed in ``boolean_columns`` get ``false`` for null.  Columns not listed,
    such as the label, are left alone.
    """
    exprs = {c: F.coalesce(finite_or_null(F.col(c).cast("double")), F.lit(float(value))) for c in columns}
    exprs.update({c: F.coalesce(F.col(c), F.lit(False)) for c in boolean_columns})
    return df.withColumns(exprs)


def cast_to_float(df: DataFrame, columns: list[str]) -> DataFrame:
    """Booleans (as 1/0), integers and doubles become 32-bit floats; null, NaN and infinities are kept."""
    exprs = {}
    for c in columns:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, BooleanType):
            col = col.cast("int")
        exprs[c] = col.cast("float")
    return df.withColumns(exprs)


def _usable(c: str):
    return finite_or_null(F.col(c).cast("double"))


def approximate_medians(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> dict[str, float | None]:
    """Per column, a median of the non-missing values with rank error at most N / ``accuracy``.

    One pass of ``percentile_approx``; the result is always one of the column's values.
    """
    row = df.agg(*[F.percentile_approx(_usable(c), 0.5, accuracy).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def exact_medians(df: DataFrame, columns: list[str], collect_limit: int = 50_000,
                  accuracy: int = 10_000, buckets: int = 1024, max_rounds: int = 8) -> dict[str, float | None]:
    """Exact median of the non-missing values of each column (mean of the middle two for an even count).

    The table is never sorted or gathered.  A first pass counts the values and brackets the
    middle ranks with ``percentile_approx``; equal-width histogram passes narrow a bracket that
    still holds more than ``collect_limit`` values; a last pass gathers only the distinct values
    inside each bracket with their counts.  Every pass is one aggregate over the table.
    """
    data = df.select(*[_usable(c).alias(c) for c in columns])
    eps = 3.0 / accuracy
    first = data.agg(
        *[F.count(c).alias(f"n_{i}") for i, c in enumerate(columns)],
        *[F.percentile_approx(c, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias(f"q_{i}")
          for i, c in enumerate(columns)],
        *[F.min(c).alias(f"min_{i}") for i, c in enumerate(columns)],
        *[F.max(c).alias(f"max_{i}") for i, c in enumerate(columns)],
    ).first()

    result: dict[str, float | None] = {}
    state: dict[str, dict] = {}
    for i, c in enumerate(columns):
        n = first[f"n_{i}"]
        if not n:
            result[c] = None
            continue
        q = first[f"q_{i}"]
        state[c] = {"i": i, "ranks": ((n - 1) // 2, n // 2), "lo": q[0], "hi": q[1],
                    "min": first[f"min_{i}"], "max": first[f"max_{i}"], "n": n}
    if not state:
        return result

    def count_brackets() -> None:
        row = data.agg(*[
            agg for c, s in state.items() for agg in (
                F.count_if(F.col(c) < s["lo"]).alias(f"below_{s['i']}"),
                F.count_if(F.col(c).between(s["lo"], s["hi"])).alias(f"inside_{s['i']}"))
        ]).first()
        for s in state.values():
            s["below"], s["inside"] = row[f"below_{s['i']}"], row[f"inside_{s['i']}"]

    count_brackets()
    for s in state.values():
        k1, k2 = s["ranks"]
        if not (s["below"] <= k1 and s["below"] + s["inside"] > k2):
            s.update(lo=s["min"], hi=s["max"], below=0, inside=s["n"])

    for _ in range(max_rounds):
        wide = {c: s for c, s in state.items() if s["inside"] > collect_limit and s["hi"] > s["lo"]}
        if not wide:
            break
        entries = []
        for c, s in wide.items():
            width = (s["hi"] - s["lo"]) / buckets
            entries.append(F.when(F.col(c).between(s["lo"], s["hi"]), F.struct(
                F.lit(c).alias("col"),
                F.least(F.floor((F.col(c) - s["lo"]) / width).cast("int"), F.lit(buckets - 1)).alias("bucket"))))
        hist: dict[str, dict[int, int]] = {}
        for r in (data.select(F.explode(F.array(*entries)).alias("h")).where(F.col("h").isNotNull())
                  .groupBy("h.col", "h.bucket").count().collect()):
            hist.setdefault(r["col"], {})[r["bucket"]] = r["count"]
        for c, s in wide.items():
            width = (s["hi"] - s["lo"]) / buckets
            k1, k2 = s["ranks"]
            seen, b1, b2 = s["below"], None, buckets - 1
            for b in range(buckets):
                cnt = hist.get(c, {}).get(b, 0)
                if b1 is None and seen + cnt > k1:
                    b1 = b
                if seen + cnt > k2:
                    b2 = b
                    break
                seen += cnt
            b1 = b2 if b1 is None else b1
            # One bucket of margin on each side absorbs rounding at the bucket edges.
            b1, b2 = max(b1 - 1, 0), min(b2 + 1, buckets - 1)
            new_lo = s["lo"] + b1 * width
            new_hi = s["hi"] if b2 == buckets - 1 else s["lo"] + (b2 + 1) * width
            if (new_lo, new_hi) == (s["lo"], s["hi"]):
                s["inside"] = 0  # cannot narrow further: gather what is there
                continue
            s["lo"], s["hi"] = new_lo, new_hi
            s["below"] += sum(cnt for b, cnt in hist.get(c, {}).items() if b < b1)
            s["inside"] = sum(cnt for b, cnt in hist.get(c, {}).items() if b1 <= b <= b2)

    count_brackets()
    gathered: dict[str, list[tuple[float, int]]] = {}
    entries = [F.when(F.col(c).between(s["lo"], s["hi"]), F.struct(F.lit(c).alias("col"), F.col(c).alias("v")))
               for c, s in state.items()]
    for r in (data.select(F.explode(F.array(*entries)).alias("x")).where(F.col("x").isNotNull())
              .groupBy("x.col", "x.v").count().collect()):
        gathered.setdefault(r["col"], []).append((r["v"], r["count"]))
    for c, s in state.items():
        k1, k2 = s["ranks"]
        seen, picked = s["below"], {}
        for v, cnt in sorted(gathered.get(c, [])):
            for k in (k1, k2):
                if k not in picked and seen <= k < seen + cnt:
                    picked[k] = v
            seen += cnt
        result[c] = (picked[k1] + picked[k2]) / 2.0
    return result


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Missing (null, NaN, infinite) values of each column become its given value; all become doubles."""
    out = {}
    for c, v in values.items():
        clean = finite_or_null(F.col(c).cast("double"))
        out[c] = clean if v is None or (isinstance(v, float) and math.isnan(v)) else F.coalesce(clean, F.lit(float(v)))
    return df.withColumns(out)


def impute_median(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill each column's missing values with its exact median over ``df``."""
    return fill_with(df, exact_medians(df, columns))


def impute_median_approx(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Fill each column's missing values with an approximate median (rank error <= N / accuracy)."""
    return fill_with(df, approximate_medians(df, columns, accuracy))


__all__ = [
    "sanitize_non_finite",
    "fill_constant",
    "cast_to_float",
    "approximate_medians",
    "exact_medians",
    "fill_with",
    "impute_median",
    "impute_median_approx",
]
