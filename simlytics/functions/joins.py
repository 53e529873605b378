"""Join helpers.

Small dimension tables (products, networks, rules, aliases) are joined to large
facts by broadcast, but only after their size is proven: a bounded count runs on
the (already projected and deduplicated) side, and beyond the bound the join is
left to the planner, which picks a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check is cheap even when
    the side turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` (NULLs first, as in min of a struct).

    Implemented as a grouped ``min`` over a struct, which aggregates partially
    before the shuffle and so tolerates hot keys.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)
