"""Trips matched with other trips: shared rides, corrected copies, waiting taxis.

None of these joins all trips of a route or a day with each other.  Trips are
counted per instant or short slot of time before they are put in order, so a
busy route or place has few rows to order.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.timeparts import epoch_seconds
from tripflow.plans.cleaning import CLEANED_TRIPS_SQL
from tripflow.plans.operations import MONEY
from tripflow.session import saved

ROUTE = ["pu_location_id", "do_location_id"]
TIMES_AND_STAMP = ["pick_up_datetime", "dropoff_datetime", "stamp"]


def without_reloads(cleaned: DataFrame) -> DataFrame:
    """Each trip once, at its earliest load stamp; rows that differ only in the stamp are one trip."""
    trip = [c for c in cleaned.columns if c != "ingestion_time"]
    return cleaned.groupBy(*trip).agg(F.min("ingestion_time").alias("ingestion_time"))


def _hour(column: str) -> Column:
    return F.floor(epoch_seconds(column) / 3600).alias("_hour")


def ride_pooling_potential(cleaned: DataFrame, max_wait_minutes: int = 5) -> DataFrame:
    """Per route, the trips that could have shared a taxi and the rides that would save.

    Two trips of a route can share if their pickups are at most
    ``max_wait_minutes`` apart.  In order of pickup, trips form runs in which
    each starts at most that long after the one before.  Trips of different
    runs cannot share, and a run of n trips allows n // 2 pairs of neighbours,
    which is the most there can be.
    """
    minutes = int(max_wait_minutes)
    wait = F.expr(f"INTERVAL {minutes} MINUTES")
    trips = without_reloads(cleaned).dropna(subset=ROUTE)
    # Trips of one slot start less than the wait apart, so they are in the same
    # run, and a route has few slots however many trips it has.
    slot = F.floor(epoch_seconds("pick_up_datetime") / (60 * minutes)) if minutes > 0 else F.col("pick_up_datetime")
    slots = trips.groupBy(*ROUTE, slot.alias("_slot")).agg(
        F.count(F.lit(1)).alias("n"), F.min("pick_up_datetime").alias("first"), F.max("pick_up_datetime").alias("last")
    )
    in_route = Window.partitionBy(*ROUTE).orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_route) > wait, F.lit(False)).cast("long")
    marked = slots.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(in_route))
    runs = marked.groupBy(*ROUTE, "_run").agg(F.sum("n").alias("n"))
    return runs.groupBy(*ROUTE).agg(
        F.sum("n").alias("trips"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("shareable_trips"),
        F.sum(F.floor(F.col("n") / 2)).alias("saved_trips"),
    )


def fewest_taxis_needed(cleaned: DataFrame) -> DataFrame:
    """Per date and location, the fewest taxis that must stand there when the date begins.

    A taxi takes its next trip where it dropped off the last one, at that
    instant or later.  The taxis needed at the start are then the greatest
    number by which pickups ever outrun dropoffs.  Trips that do not end after
    they begin, and trips without both location ids, are left out.
    """
    trips = without_reloads(cleaned).dropna(subset=ROUTE).where("dropoff_datetime > pick_up_datetime")
    ends = F.array(
        F.struct(F.col("pu_location_id").alias("location_id"), F.col("pick_up_datetime").alias("at"), F.lit(1).alias("pickup")),
        F.struct(F.col("do_location_id").alias("location_id"), F.col("dropoff_datetime").alias("at"), F.lit(0).alias("pickup")),
    )
    instants = trips.select(F.explode(ends).alias("end")).select("end.*").groupBy("location_id", "at").agg(
        F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs")
    )
    place = ["trip_date", "location_id"]
    in_hour = Window.partitionBy(*place, "_hour").orderBy("at")
    short = F.sum(F.col("pickups") - F.col("dropoffs")).over(in_hour)
    hours = instants.select("*", F.to_date("at").alias("trip_date"), _hour("at")).withColumn("short", short).groupBy(
        *place, "_hour"
    ).agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.max("short").alias("short"))
    # What earlier hours of the date left short or over adds to each hour's own peak.
    earlier = Window.partitionBy(*place).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum(F.col("pickups") - F.col("dropoffs")).over(earlier), F.lit(0))
    days = hours.withColumn("short", F.col("short") + carried).groupBy(*place).agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"),
        F.greatest(F.max("short"), F.lit(0)).alias("taxis_at_start"),
    )
    return days.withColumn("taxis_at_end", F.col("taxis_at_start") - F.col("pickups") + F.col("dropoffs"))


def find_corrected_trips(cleaned: DataFrame, max_shift_minutes: int = 2) -> DataFrame:
    """Pairs of trips of which the later loaded one looks like a correction of the other.

    Both have the same two location ids, pickups and dropoffs at most
    ``max_shift_minutes`` apart, different load stamps and some different
    amount.  Trips are dealt to cells of ten shifts by ten shifts, so most of
    them are close to the trips of one cell only.  A trip meets the earlier
    loaded ones of each cell that it is close to.
    """
    width = int(max_shift_minutes) * 60
    shift, side = F.expr(f"INTERVAL {width} SECONDS"), max(600, 10 * width)
    trips = without_reloads(cleaned).dropna(subset=ROUTE).withColumnRenamed("ingestion_time", "stamp")
    trips = saved(trips.select(*ROUTE, *TIMES_AND_STAMP, *MONEY), "distinct-trips")

    def cell_of(column, seconds=0):
        return F.floor((epoch_seconds(column) + seconds) / side)

    def cells_near(column):
        return F.explode(F.sequence(cell_of(column, -width - 1), cell_of(column, width + 1)))

    def named(df, name):
        return df.withColumnsRenamed({c: f"{name}_{c}" for c in (*TIMES_AND_STAMP, *MONEY)})

    cell = [*ROUTE, "_pc", "_dc"]
    earlier = named(trips.withColumns({"_pc": cell_of("pick_up_datetime"), "_dc": cell_of("dropoff_datetime")}), "earlier")
    later = named(trips.withColumn("_pc", cells_near("pick_up_datetime")).withColumn("_dc", cells_near("dropoff_datetime")), "later")
    # Trips of a cell with a single load stamp, however many, are not compared.
    stamps = later.groupBy(*cell).agg(F.min("later_stamp").alias("_first"), F.max("later_stamp").alias("_last"))
    earlier = earlier.join(stamps, cell).where("earlier_stamp < _last")
    candidates = later.join(earlier, cell).where("_first < later_stamp AND earlier_stamp < later_stamp")

    def close(column):
        apart = F.col(f"later_{column}") - F.col(f"earlier_{column}")
        return (apart <= shift) & (apart >= -shift)

    other = reduce(Column.__or__, [~F.col(f"earlier_{m}").eqNullSafe(F.col(f"later_{m}")) for m in MONEY])
    found = candidates.where(close("pick_up_datetime") & close("dropoff_datetime") & other)
    shown = [
        F.col(f"{side}_{c}").alias(f"{side}_{'ingestion_time' if c == 'stamp' else c}")
        for side in ("earlier", "later") for c in ("pick_up_datetime", "dropoff_datetime", "total_amount", "stamp")
    ]
    return found.select(*ROUTE, *shown)


# Reference SQL (DuckDB dialect), stated over all trips of a route or place at once.
_TRIPS = f"""trips AS (
    SELECT *, ROW_NUMBER() OVER () AS n FROM (SELECT DISTINCT * EXCLUDE (ingestion_time) FROM ({CLEANED_TRIPS_SQL}))
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
)"""

RIDE_POOLING_POTENTIAL_SQL = f"""
WITH {_TRIPS}, gaps AS (
    SELECT *, pick_up_datetime - LAG(pick_up_datetime) OVER in_order <= INTERVAL 5 MINUTES AS goes_on
    FROM trips WINDOW in_order AS (PARTITION BY pu_location_id, do_location_id ORDER BY pick_up_datetime, n)
), marked AS (
    SELECT pu_location_id, do_location_id, COUNT(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (
        PARTITION BY pu_location_id, do_location_id ORDER BY pick_up_datetime, n ROWS UNBOUNDED PRECEDING) AS run
    FROM gaps
), runs AS (SELECT *, COUNT(*) AS trips FROM marked GROUP BY ALL)
SELECT pu_location_id, do_location_id, CAST(SUM(trips) AS BIGINT) AS trips,
    CAST(SUM(CASE WHEN trips > 1 THEN trips ELSE 0 END) AS BIGINT) AS shareable_trips,
    CAST(SUM(trips // 2) AS BIGINT) AS saved_trips
FROM runs GROUP BY pu_location_id, do_location_id
"""

FEWEST_TAXIS_NEEDED_SQL = f"""
WITH {_TRIPS}, moves AS (
    SELECT pu_location_id AS location_id, pick_up_datetime AS moved_at, 1 AS pickup FROM trips WHERE dropoff_datetime > pick_up_datetime
    UNION ALL
    SELECT do_location_id, dropoff_datetime, 0 FROM trips WHERE dropoff_datetime > pick_up_datetime
), short AS (
    SELECT *, CAST(moved_at AS DATE) AS trip_date,
        SUM(2 * pickup - 1) OVER (PARTITION BY location_id, CAST(moved_at AS DATE) ORDER BY moved_at) AS missing
    FROM moves
)
SELECT trip_date, location_id, CAST(SUM(pickup) AS BIGINT) AS pickups, CAST(SUM(1 - pickup) AS BIGINT) AS dropoffs,
    CAST(GREATEST(MAX(missing), 0) AS BIGINT) AS taxis_at_start,
    CAST(GREATEST(MAX(missing), 0) - SUM(2 * pickup - 1) AS BIGINT) AS taxis_at_end
FROM short GROUP BY 1, 2
"""

FIND_CORRECTED_TRIPS_SQL = f"""
WITH trips AS (
    SELECT * EXCLUDE (ingestion_time), MIN(ingestion_time) AS ingestion_time FROM ({CLEANED_TRIPS_SQL}) GROUP BY ALL
)
SELECT a.pu_location_id, a.do_location_id, a.pick_up_datetime AS earlier_pick_up_datetime,
    a.dropoff_datetime AS earlier_dropoff_datetime, a.total_amount AS earlier_total_amount,
    a.ingestion_time AS earlier_ingestion_time, b.pick_up_datetime AS later_pick_up_datetime,
    b.dropoff_datetime AS later_dropoff_datetime, b.total_amount AS later_total_amount,
    b.ingestion_time AS later_ingestion_time
FROM trips a JOIN trips b ON a.pu_location_id = b.pu_location_id AND a.do_location_id = b.do_location_id
    AND a.ingestion_time < b.ingestion_time
    AND abs(epoch_us(a.pick_up_datetime) - epoch_us(b.pick_up_datetime)) <= 120000000
    AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 120000000
    AND ({" OR ".join(f"a.{m} IS DISTINCT FROM b.{m}" for m in MONEY)})
"""
