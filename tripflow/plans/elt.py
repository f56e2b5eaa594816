"""The whole pipeline: one raw trip batch and the zone file to ten tables.

Each layer is written to the catalog and read back before the next layer is
built, so a failure stops the run with every earlier table complete and no
later table touched.  Reading a written layer also cuts the lineage, and the
written tables are what id generation numbers.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.keys import with_file_row_id
from tripflow.plans import dimensions as D
from tripflow.plans import facts as FT
from tripflow.plans import marts as M
from tripflow.plans.cleaning import clean_trips
from tripflow.schemas import RAW_TRIP_COLUMNS
from tripflow.session import saved
from tripflow.sources.csv_files import scan_lookup_csv, scan_trip_csv
from tripflow.sources.tablestore import ensure_database, qualified, replace_table

PUBLISHED_TABLES = [
    "raw_taxi_trips",
    "taxi_trips_cleaned",
    "dim_vendor",
    "dim_trip_time",
    "dim_locations",
    "fct_taxi_trips",
    "fct_taxi_trips_final",
    "most_profitable_zones",
    "passenger_counts_per_zone",
    "most_profitable_hour_per_zone",
]


def run_elt(
    spark: SparkSession,
    raw_trips: DataFrame,
    raw_lookup: DataFrame,
    database: str = "taxi_trips",
    location: str = None,
    grain: str = "trip",
) -> DataFrame:
    """Publish all ten tables and return ``(table_name, row_count)`` for each.

    ``raw_trips`` is one batch of raw string rows (19 columns); it replaces the
    raw table rather than appending to it.  ``grain='trip'`` reproduces the
    star schema's fan-out (one time row per trip); ``grain='pair'`` keeps one
    time row per distinct time pair and one fact row per trip.  ``raw_lookup``
    holds the tolerantly loaded lookup rows (``LocationID``, ``Borough``,
    ``Zone``, ``service_zone`` as text, quotes kept).
    """
    ensure_database(spark, database, location)

    def publish(df, table):
        replace_table(df, qualified(database, table))
        return spark.table(qualified(database, table))

    build_tables(raw_trips, raw_lookup, grain, publish)
    return table_row_counts(spark, database)


def build_tables(raw_trips: DataFrame, raw_lookup: DataFrame, grain: str, publish,
                 require_vendor: bool = True) -> dict[str, DataFrame]:
    """Build the ten tables in order; returns each as ``publish`` stored it.

    ``publish(df, table)`` writes a table as Parquet and returns it read back.
    A cleaned trip without a vendor id stops the run if ``require_vendor``.
    """
    if grain not in ("trip", "pair"):
        raise ValueError("grain must be 'trip' or 'pair'")
    built = {}

    def add(table, df):
        built[table] = publish(df, table)
        return built[table]

    cleaned = add("taxi_trips_cleaned", clean_trips(add("raw_taxi_trips", raw_trips.select(*RAW_TRIP_COLUMNS))))
    add("dim_vendor", D.dim_vendor(cleaned, check=require_vendor))
    # Written tables are numbered from file metadata, the same on every read, so
    # the time dimension and the fact tables agree without copies of their own.
    if grain == "trip":
        with_id = with_file_row_id(cleaned, "trip_time_id")
        add("dim_trip_time", D.dim_trip_time(with_id))
        fact = FT.fct_taxi_trips(with_id)
        zone_totals = M.zone_totals
        marts = [M.most_profitable_zones, M.passenger_counts_per_zone, M.most_profitable_hour_per_zone]
    else:
        times = add("dim_trip_time", D.dim_trip_time_pairs(cleaned))
        fact = FT.fct_taxi_trips_pairs(cleaned, times)
        zone_totals = M.zone_totals_pairs
        marts = [M.most_profitable_zones_pairs, M.passenger_counts_per_zone_pairs, M.most_profitable_hour_per_zone_pairs]
    locations = add("dim_locations", D.dim_locations_from_raw(raw_lookup))
    add("fct_taxi_trips_final", with_file_row_id(add("fct_taxi_trips", fact), "trip_id"))
    totals = saved(zone_totals(cleaned, locations), "zone-totals")
    for table, mart in zip(PUBLISHED_TABLES[-len(marts):], marts):
        add(table, mart(cleaned, locations, totals))
    return built


def table_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """``(table_name, row_count)`` of the ten published tables, read lazily."""
    parts = [
        spark.table(qualified(database, t)).agg(
            F.lit(t).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count")
        )
        for t in PUBLISHED_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def run_elt_from_files(spark: SparkSession, trips_uri, zones_uri, database: str = "taxi_trips",
                       location: str = None, grain: str = "trip") -> DataFrame:
    """The pipeline from landed files: stamped trip CSV and the zone lookup CSV.

    Both are read tolerantly with fixed all-string schemas; the raw table is
    written with all 19 columns, so malformed lines are judged on whole rows.
    """
    return run_elt(spark, scan_trip_csv(spark, trips_uri), scan_lookup_csv(spark, zones_uri),
                   database, location, grain)
