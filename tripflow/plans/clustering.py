"""Clustering pickup locations by the hourly shape of their demand.

Each location's profile is the share of its trips in each hour of the day.
Spark ML's k-means (k-means|| start, fixed seed) gives the first centres;
Lloyd steps then run as DataFrame expressions until no location changes
cluster, so the result is a fixed point: every location sits in a cluster
whose centre, the mean of its members, is nearest to it.  Distances are
computed with array expressions against the k centres, which are a k x 24
literal (bounded by k), so no join pairs locations with centres.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import materialize

HOURS = 24


def hourly_profiles(cleaned: DataFrame, min_trips: int = 30) -> DataFrame:
    """``(pu_location_id, profile)``: 24 hourly trip shares, ids with enough trips."""
    rides = cleaned.filter(F.col("pu_location_id").isNotNull())
    per_hour = rides.groupBy("pu_location_id", F.hour("pick_up_datetime").alias("h")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_id = per_hour.groupBy("pu_location_id").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("h", "n"))).alias("by_hour")
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS - 1)),
        lambda h: F.coalesce(F.element_at("by_hour", h), F.lit(0)).cast("double") / F.col("total"),
    )
    return per_id.filter(F.col("total") >= min_trips).select("pu_location_id", profile.alias("profile"))


def _nearest(profile: Column, centres: list) -> Column:
    """Index of the nearest centre (first on ties) as an expression."""
    dists = [
        F.aggregate(
            F.zip_with(profile, F.array(*[F.lit(float(x)) for x in c]), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        for c in centres
    ]
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        better = dists[i] < best_d
        best = F.when(better, F.lit(i)).otherwise(best)
        best_d = F.when(better, dists[i]).otherwise(best_d)
    return best


def _centres(assigned: DataFrame, k: int) -> list:
    """Mean profile per cluster: k rows of 24 values."""
    means = assigned.groupBy("cluster").agg(
        *[F.avg(F.col("profile")[h]).alias(f"h{h}") for h in range(HOURS)]
    ).collect()
    by_cluster = {r["cluster"]: [r[f"h{h}"] for h in range(HOURS)] for r in means}
    return [by_cluster.get(i) for i in range(k)]


def demand_clusters(cleaned: DataFrame, k: int = 8, min_trips: int = 30, seed: int = 11) -> DataFrame:
    """``(pu_location_id, cluster)`` with cluster in 0..k-1, a k-means fixed point."""
    profiles = materialize(hourly_profiles(cleaned, min_trips))
    n = profiles.count()
    if n < 2:
        return profiles.select("pu_location_id", F.lit(0).cast("long").alias("cluster"))
    k_eff = min(k, n)
    model = KMeans(k=k_eff, seed=seed, maxIter=50, featuresCol="features").fit(
        profiles.select(array_to_vector("profile").alias("features"))
    )
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = materialize(profiles.withColumn("cluster", _nearest(F.col("profile"), centres)))
    # Every step lowers the summed distances, so no assignment comes back.
    while True:
        centres = _centres(assigned, len(centres))
        centres, refilled = _fill_empty(assigned, centres)
        step = materialize(profiles.withColumn("cluster", _nearest(F.col("profile"), centres)))
        moved = step.join(assigned.withColumnRenamed("cluster", "_old"), "pu_location_id").filter(
            F.col("cluster") != F.col("_old")
        ).count()
        assigned = step
        if moved == 0 and not refilled:
            break
    return assigned.select("pu_location_id", F.col("cluster").cast("long").alias("cluster"))


def _fill_empty(assigned: DataFrame, centres: list) -> tuple[list, bool]:
    """Give each empty cluster a profile far from its current centre, if one lies apart from it.

    At most one profile per empty cluster is brought to the driver.
    """
    empty = [i for i, c in enumerate(centres) if c is None]
    if not empty:
        return centres, False
    safe = [c if c is not None else [0.0] * HOURS for c in centres]
    table = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in safe])
    own = F.element_at(table, F.col("cluster") + 1)
    dist = F.aggregate(
        F.zip_with(F.col("profile"), own, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )
    far = assigned.withColumn("_d", dist).filter(F.col("_d") > 1e-12).orderBy(F.desc("_d")).limit(len(empty)).collect()
    spare = [list(r["profile"]) for r in far]
    filled = list(centres)
    for i in empty:
        filled[i] = spare.pop(0) if spare else safe[i]
    return filled, bool(far)
