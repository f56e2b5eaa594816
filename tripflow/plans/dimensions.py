"""The vendor, trip-time and location dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import parsing as P
from tripflow.functions import timeparts as TP
from tripflow.operators.keys import require_keys, with_file_row_id
from tripflow.schemas import TIME_PAIR, TRIP_TIME_COLUMNS
from tripflow.session import saved
from tripflow.plans.cleaning import CLEANED_TRIPS_SQL
from tripflow.sources.lookup import RAW_LOOKUP_SQL, load_lookup_lines


def dim_vendor(cleaned: DataFrame, check: bool = True) -> DataFrame:
    """Each vendor id seen among cleaned trips, with its name.

    Fails when a cleaned trip has a NULL vendor id, since the key is required.
    """
    vendors = cleaned.select("vendor_id").distinct()
    out = vendors.select("vendor_id", P.vendor_name("vendor_id").alias("vendor_name"))
    return require_keys(out, "vendor_id", "dim_vendor") if check else out


def time_parts(df: DataFrame) -> DataFrame:
    """Calendar parts of both trip ends and the duration, for each row."""
    pick, drop = F.col("pick_up_datetime"), F.col("dropoff_datetime")
    return df.select(
        "*",
        TP.day_name(pick).alias("pick_up_day"),
        TP.month_name(pick).alias("pick_up_month"),
        TP.hour_of_day(pick).alias("pick_up_hour"),
        TP.day_name(drop).alias("dropoff_day"),
        TP.month_name(drop).alias("dropoff_month"),
        TP.hour_of_day(drop).alias("dropoff_hour"),
        TP.minute_diff(pick, drop).alias("duration_minutes"),
    )


def dim_trip_time(cleaned_with_id: DataFrame) -> DataFrame:
    """Trip grain: one time row per cleaned trip, repeats included."""
    return time_parts(cleaned_with_id.select("trip_time_id", *TIME_PAIR)).select(
        *TRIP_TIME_COLUMNS
    )


def dim_trip_time_pairs(cleaned: DataFrame) -> DataFrame:
    """Pair grain: one time row per distinct (pickup, dropoff) pair."""
    pairs = saved(cleaned.select(*TIME_PAIR).distinct(), "time-pairs")
    numbered = with_file_row_id(pairs, "trip_time_id")
    return time_parts(numbered).select(*TRIP_TIME_COLUMNS)


def dim_locations_from_raw(raw_lookup: DataFrame) -> DataFrame:
    """Typed lookup rows with every double quote removed; repeats stay."""
    return raw_lookup.select(
        P.to_integer("LocationID", "LocationID").alias("location_id"),
        P.strip_quotes("Borough").alias("borough"),
        P.strip_quotes("Zone").alias("zone"),
        P.strip_quotes("service_zone").alias("service_zone"),
    )


def dim_locations(lookup_lines: DataFrame) -> DataFrame:
    """The location dimension from the lines of the zone lookup file."""
    return dim_locations_from_raw(load_lookup_lines(lookup_lines))


# Reference SQL (DuckDB dialect) for the location dimension over ``zone_lookup``.
DIM_LOCATIONS_SQL = f"""
SELECT CAST(ROUND(CAST(LocationID AS DOUBLE)) AS BIGINT) AS location_id,
    REPLACE(Borough, '"', '') AS borough,
    REPLACE(Zone, '"', '') AS zone,
    REPLACE(service_zone, '"', '') AS service_zone
FROM ({RAW_LOOKUP_SQL})
"""

# Reference SQL for the vendor dimension.
DIM_VENDOR_SQL = f"""
SELECT DISTINCT vendor_id,
    CASE WHEN vendor_id = 1 THEN 'Creative Mobile Technologies'
         WHEN vendor_id = 2 THEN 'VeriFone Inc.' ELSE 'unknown' END AS vendor_name
FROM ({CLEANED_TRIPS_SQL})
"""
