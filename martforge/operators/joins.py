"""Size-checked broadcast joins.

A table is broadcast only when a row count proves it small; otherwise the join stays a
shuffle join, which adaptive execution can still split where one key is hot. Spark's
own planning estimate for a left join multiplies its children's sizes, so lookups built
from a few small joins are never broadcast by the planner even when tiny; the count is
the explicit check that lets them be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast lookup row is a few longs and names; two million rows stay near 100-200 MB
# of hashed relation per executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, size_source: DataFrame | None = None,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when ``size_source`` (default ``df``) has at most
    ``max_rows`` rows. Pass the base table a lookup is derived from as ``size_source`` so
    the count reads file metadata instead of running the lookup's joins."""
    rows = (size_source if size_source is not None else df).count()
    return F.broadcast(df) if rows <= max_rows else df
