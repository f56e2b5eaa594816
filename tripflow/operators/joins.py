"""Joins against small dimension tables, broadcast only behind a size check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger table is returned
    unmarked, so the join falls back to a shuffle join planned by Spark.
    """
    seen = small.limit(max_rows + 1).count()
    return F.broadcast(small) if seen <= max_rows else small


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner",
                   broadcast_right: bool = False) -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; keys appear once in the output.

    ``broadcast_right`` is for a right side whose size the caller has bounded.
    """
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    if broadcast_right:
        r = F.broadcast(r)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
