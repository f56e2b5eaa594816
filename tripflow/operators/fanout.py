"""Time-pair fan-out weights.

In the trip-grain star schema every cleaned trip joins every time row with
the same pickup and dropoff times, so a pair shared by k trips yields k*k fact
rows, and each trip counts k times in every mart.  The marts only need sums
weighted by k, which this module computes without building the k*k rows:

1. trips are aggregated per (time pair, pickup location, party size); the
   partial aggregation collapses a hot pair map-side before any shuffle;
2. k is the sum of trips per time pair, a window over those cells, whose
   partitions hold at most (locations x party sizes) rows per pair.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.parsing import money_sum
from tripflow.schemas import TIME_PAIR


def pair_weighted_cells(cleaned: DataFrame, keys=("pu_location_id", "passenger_count")) -> DataFrame:
    """One row per (pickup, dropoff, *keys) with ``trips``, their ``amount`` and ``k``.

    ``k`` is the number of cleaned trips sharing the cell's time pair.
    """
    cells = cleaned.groupBy(*TIME_PAIR, *keys).agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("total_amount").alias("amount"),
    )
    k = F.sum("trips").over(Window.partitionBy(*TIME_PAIR))
    return cells.withColumn("k", k.cast("long"))


def pair_sizes(cleaned: DataFrame) -> DataFrame:
    """Trips per (pickup, dropoff) pair; pre-aggregated map-side."""
    return cleaned.groupBy(*TIME_PAIR).agg(F.count(F.lit(1)).cast("long").alias("trips"))
