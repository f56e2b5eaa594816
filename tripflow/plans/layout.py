"""Trips laid out in files so that filters on time or place skip most of them."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.timeparts import epoch_seconds
from tripflow.session import saved


def cluster_by_time_and_place(cleaned: DataFrame, files: int = 64) -> DataFrame:
    """The trips dealt to ``files`` partitions along a curve over pickup time and location.

    Pickup times are cut into about ``sqrt(files)`` slabs of equal numbers of
    trips.  The curve runs through the locations of one slab, then back through
    those of the next one, and is cut into equal pieces.  A date or a location
    thus meets its own share of the files and at most the border pieces of a row
    or a column of them.  Trips at equal times or places are told apart by
    chance, so a location with a third of all trips fills a third of the files.
    The trips are computed and stored once, since finding the slabs, finding the
    borders of the pieces and dealing out the trips each read them.
    """
    cleaned = saved(cleaned, "trips-to-cluster")
    slabs = max(1, round(math.sqrt(files)))
    seconds = epoch_seconds("pick_up_datetime").cast("double")
    # The same seed gives a row the same fraction whenever its input is read.
    timed = cleaned.select("*", (seconds + F.rand(7)).alias("_time"))
    cuts = timed.agg(F.percentile_approx("_time", [i / slabs for i in range(1, slabs)], 10_000)).first()[0]
    slab = sum([(F.col("_time") > F.lit(cut)).cast("int") for cut in cuts or []], F.lit(0))
    forth = F.when(slab % 2 == 0, 1).otherwise(-1)
    placed = timed.select(
        *cleaned.columns, slab.alias("_slab"),
        (F.coalesce("pu_location_id", F.lit(0)).cast("double") * forth + F.rand(11)).alias("_along"),
    )
    return placed.repartitionByRange(files, "_slab", "_along").drop("_slab", "_along")


def file_ranges(trips: DataFrame) -> DataFrame:
    """Per file of a stored trip table, its trips and their ranges of pickup time and location."""
    return trips.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("pick_up_datetime").alias("min_pick_up_datetime"), F.max("pick_up_datetime").alias("max_pick_up_datetime"),
        F.min("pu_location_id").alias("min_pu_location_id"), F.max("pu_location_id").alias("max_pu_location_id"),
    )
