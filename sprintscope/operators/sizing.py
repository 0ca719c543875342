"""Size-checked broadcast.

A side is broadcast only after a bounded count proves it holds at most
``max_rows`` rows; otherwise the join is left to adaptive execution, which
measures the shuffled side at runtime and picks broadcast, shuffled hash or
sort-merge (with skew splitting) by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``broadcast(df)`` when its row count is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def small_table(df: DataFrame, max_rows: int = 100_000) -> DataFrame | None:
    """A local copy of ``df``, marked for broadcast, when it has at most ``max_rows`` rows; else None.

    It is computed once, so no later plan repeats the work behind it.
    """
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        return None
    return F.broadcast(df.sparkSession.createDataFrame(table, df.schema))
