"""What was known about a zone and a route at the moment a trip began."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.timeparts import epoch_micros, minute_diff
from tripflow.plans.cleaning import CLEANED_TRIPS_SQL
from tripflow.session import saved

ZONE, ROUTE = ["pu_location_id"], ["pu_location_id", "do_location_id"]
DAY = 86_400_000_000


def _with_zone_history(trips: DataFrame, ended: DataFrame, window: int) -> DataFrame:
    """``trips`` with ``zone_trips`` and ``zone_minutes`` of those that ended in the ``window`` microseconds before.

    Time is cut into cells as long as the window.  A trip that ended counts from
    then on in its own cell, and in the next one until the window has passed.  So
    no pickup looks beyond its own cell, and running totals answer all of it.
    """
    cell = F.floor(F.col("at") / window)
    ends = ended.select(*ZONE, "at", cell.alias("cell"), F.lit(1).alias("n"), "minutes")
    passed = ends.select(*ZONE, F.col("at") + window, F.col("cell") + 1, -F.col("n"), -F.col("minutes"))
    both = trips.select("*", cell.alias("cell"), F.lit(True).alias("pickup")).unionByName(
        ends.union(passed), allowMissingColumns=True
    )
    in_cell = Window.partitionBy(*ZONE, "cell")
    before = in_cell.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    def within(column):
        at_start = -F.sum(F.least(column, F.lit(0))).over(in_cell)
        return at_start + F.coalesce(F.sum(column).over(before), F.lit(0))

    found = both.withColumns({"zone_trips": within("n"), "zone_minutes": within("minutes")})
    return found.where("pickup").drop("cell", "pickup", "n", "minutes")


def _with_route_history(trips: DataFrame, ended: DataFrame) -> DataFrame:
    """``trips`` with the ``last`` trip of the route that ended before each pickup, the longest of several.

    Pickups look through their own day; one row per day carries on what ended last before it.
    """
    day = F.floor(F.col("at") / DAY).alias("day")
    ends = ended.select(*ROUTE, "at", day, F.struct("at", "minutes").alias("end"))
    both = trips.select("*", day, F.lit(True).alias("pickup")).unionByName(ends, allowMissingColumns=True)
    in_day = Window.partitionBy(*ROUTE, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*ROUTE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # Days without an end get a row too, since their pickups need what was carried on.
    days = both.groupBy(*ROUTE, "day").agg(F.max("end").alias("end"))
    carried = days.select(*ROUTE, "day", F.max("end").over(earlier).alias("carried"))
    found = both.withColumn("own", F.max("end").over(in_day)).where("pickup").drop("end", "pickup")
    return found.join(carried, [*ROUTE, "day"], "left").withColumn("last", F.coalesce("own", "carried"))


def trip_features_at_pickup(cleaned: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Each trip with what the trips that ended before its pickup had shown, and nothing later.

    ``zone_trips`` and ``zone_avg_minutes`` describe trips from the same pickup
    location that ended within ``window_minutes`` before it,
    ``route_last_minutes`` the last one on the same route.  Trips that do not end
    after they begin are no history.  Rows that differ only in their load stamp
    are one trip; a trip without a location id has no history.

    Trips are dealt out by time as well as by place, and each adds to running
    totals once, so a busy zone takes no more work per trip than a quiet one.
    """
    trips = cleaned.drop("ingestion_time").distinct().select(
        "pick_up_datetime", "dropoff_datetime", *ROUTE, "trip_distance_miles", "total_amount",
        minute_diff("pick_up_datetime", "dropoff_datetime").alias("duration_minutes"), epoch_micros("pick_up_datetime").alias("at"),
    )
    trips = saved(trips, "distinct-trips")  # else each use below would clean the raw trips again
    ended = trips.where("dropoff_datetime > pick_up_datetime").select(
        *ROUTE, F.col("duration_minutes").alias("minutes"), epoch_micros("dropoff_datetime").alias("at")
    )
    known = _with_zone_history(trips, ended.dropna(subset=ZONE), int(window_minutes) * 60_000_000)
    return _with_route_history(known, ended.dropna(subset=ROUTE)).select(
        "pick_up_datetime", "dropoff_datetime", *ROUTE, "trip_distance_miles", "total_amount", "duration_minutes",
        "zone_trips",
        F.when(F.col("zone_trips") > 0, F.col("zone_minutes") / F.col("zone_trips")).alias("zone_avg_minutes"),
        F.col("last.minutes").alias("route_last_minutes"),
    )


TRIP_FEATURES_AT_PICKUP_SQL = f"""
WITH cleaned AS ({CLEANED_TRIPS_SQL}),
trips AS (
    SELECT row_number() OVER () AS id, *, date_diff('minute', pick_up_datetime, dropoff_datetime) AS duration_minutes
    FROM (SELECT DISTINCT * EXCLUDE (ingestion_time) FROM cleaned)
),
history AS (SELECT * FROM trips WHERE dropoff_datetime > pick_up_datetime),
zones AS (
    SELECT t.id, count(*) AS zone_trips, avg(h.duration_minutes) AS zone_avg_minutes
    FROM trips t JOIN history h ON h.pu_location_id = t.pu_location_id
        AND h.dropoff_datetime < t.pick_up_datetime AND h.dropoff_datetime >= t.pick_up_datetime - INTERVAL 60 MINUTES
    GROUP BY t.id
),
routes AS (
    SELECT t.id, arg_max(h.duration_minutes, (h.dropoff_datetime, h.duration_minutes)) AS route_last_minutes
    FROM trips t JOIN history h ON h.pu_location_id = t.pu_location_id AND h.do_location_id = t.do_location_id
        AND h.dropoff_datetime < t.pick_up_datetime
    GROUP BY t.id
)
SELECT pick_up_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance_miles, total_amount,
    duration_minutes, coalesce(zone_trips, 0) AS zone_trips, zone_avg_minutes, route_last_minutes
FROM trips LEFT JOIN zones USING (id) LEFT JOIN routes USING (id)
"""
