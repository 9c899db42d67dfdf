"""Join helpers that broadcast a side only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that is ever shipped to every executor.
DEFAULT_BROADCAST_ROWS = 200_000
# Below this estimated plan size (Catalyst statistics, from the input files)
# a side is broadcast without counting its rows first.
TINY_PLAN_BYTES = 1 << 20


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of the optimized plan, or None."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`broadcast(df)` when it has at most `max_rows` rows, else `df` itself.

    The count runs on the small side only. Above the bound the caller's join
    falls back to the shuffle join Catalyst picks, so the plan never ships an
    unbounded table to every executor.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether `df` has at most `max_rows` rows: a tiny size estimate settles
    it, otherwise at most max_rows + 1 rows are counted."""
    est = estimated_bytes(df)
    if est is not None and est <= TINY_PLAN_BYTES:
        return True
    return df.limit(max_rows + 1).count() <= max_rows
