"""Runnable jobs: each takes a session and the folder holding the input tables.

The input folder holds one Parquet table per name: ``trip_records`` (raw
string trip rows), ``landed_lines`` (lines of landed trip files),
``file_arrivals`` (arrival notices) and ``zone_lookup`` (lines of the zone
lookup file).  Every job returns a DataFrame; jobs that publish or land data
write it first and return what they wrote.
"""

import functools
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.keys import with_file_row_id
from tripflow.operators.spread import spread_rows
from tripflow.plans import analytics as AN
from tripflow.plans import anomalies as ANOM
from tripflow.plans import audits as AU
from tripflow.plans import clustering as CL
from tripflow.plans import dimensions as D
from tripflow.plans import drift as DR
from tripflow.plans import features as FE
from tripflow.plans import files as FI
from tripflow.plans import graph as GR
from tripflow.plans import operations as OP
from tripflow.plans import incremental as INC
from tripflow.plans import facts as FT
from tripflow.plans import layout as LA
from tripflow.plans import marts as M
from tripflow.plans import matching as MA
from tripflow.plans import models as ML
from tripflow.plans.cleaning import clean_trips as _clean
from tripflow.plans.cleaning import cleaning_audit as _cleaning_audit
from tripflow.plans.dependencies import column_dependencies as _column_dependencies
from tripflow.plans.elt import run_elt as _run_elt
from tripflow.plans.publishing import publish_checked
from tripflow.plans.warehouse import warehouse_tables
from tripflow.schemas import RAW_LINES_SCHEMA, RAW_TRIP_COLUMNS, TIME_PAIR
from tripflow.session import saved, scratch_path
from tripflow.sources import csv_files as CSV
from tripflow.sources import landed as L
from tripflow.sources import tables
from tripflow.sources.lookup import load_lookup_lines
from tripflow.sources.tablestore import (
    append_rows,
    create_table,
    ensure_database,
    put_in_place,
    qualified,
    replace_table,
    rewrite_table,
    widen_table,
)
from tripflow.streaming import aggregates as SA
from tripflow.streaming import arrivals as SR
from tripflow.streaming.warehouse import start_warehouse_sync


def cleaned_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned trips of the source folder's raw trip table."""
    return _clean(tables.trip_records(spark, source_dir))


def location_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension built from the source folder's zone lookup lines."""
    return D.dim_locations(tables.zone_lookup(spark, source_dir))


def publishes(table: str, sort=None):
    """A job that replaces ``table`` in ``database`` in full and returns it read back.

    The job's function gets the database too, for the layers that it builds on.
    Without a ``database`` a new one is made in the shared folder, so that runs
    over different sources do not replace each other's tables.  ``sort``
    orders what is returned, since a stored table has no order.
    """

    def wrap(build):
        @functools.wraps(build)
        def job(spark, source_dir, database=None):
            name = open_database(spark, database)
            replace_table(build(spark, source_dir, name), qualified(name, table))
            published = spark.table(qualified(name, table))
            return sort(published) if sort else published

        return job

    return wrap


def open_database(spark: SparkSession, database: str = None) -> str:
    """``database``, or a new one in the shared folder; created if missing."""
    name = database or f"published_{uuid.uuid4().hex[:12]}"
    ensure_database(spark, name, None if database else scratch_path(spark, "published"))
    return name


# ---- loading ----------------------------------------------------------------

def append_raw_lines(rows: DataFrame, database: str) -> None:
    """Add loaded lines to the raw table, which is created as all text but for the line number."""
    raw = qualified(database, "raw_trip_lines")
    create_table(rows.sparkSession, raw, RAW_LINES_SCHEMA)
    append_rows(rows, raw)


def load_trip_files(spark, source_dir, database=None):
    """Append every landed trip file version to the raw table as string rows.

    Lines rejected per version are counted in ``load_rejects``.
    """
    name = open_database(spark, database)
    lines = tables.landed_lines(spark, source_dir)
    append_raw_lines(L.load_trip_lines(lines), name)
    replace_table(L.reject_report(lines), qualified(name, "load_rejects"))
    return spark.table(qualified(name, "raw_trip_lines"))


@publishes("raw_zone_lookup")
def load_zone_lookup(spark, source_dir, database):
    """The zone lookup file as raw four-column rows, quotes kept."""
    return load_lookup_lines(tables.zone_lookup(spark, source_dir))


def load_reject_report(spark, source_dir):
    """Per landed file version: data lines, loaded and rejected."""
    return L.reject_report(tables.landed_lines(spark, source_dir))


def quarantine_bad_lines(spark, source_dir, database=None):
    """Set aside lines that cannot be loaded or cleaned, with the reason; load the others.

    Lines are parsed once and kept on the executors' disks until both tables are written.
    """
    name = open_database(spark, database)
    bad = qualified(name, "quarantined_lines")
    classified = L.classify_lines(tables.landed_lines(spark, source_dir)).persist(StorageLevel.DISK_ONLY)
    try:
        append_raw_lines(classified.where("reason IS NULL").select(*L.LINE_KEY, *RAW_TRIP_COLUMNS), name)
        replace_table(classified.where("reason IS NOT NULL").select(*L.LINE_KEY, "reason", "line"), bad)
    finally:
        classified.unpersist()
    return spark.table(bad)


# ---- cleaning and the star schema ------------------------------------------

@publishes("taxi_trips_cleaned")
def clean_trips(spark, source_dir, database):
    """Typed, repaired trips from the raw trip table."""
    return cleaned_trips(spark, source_dir)


def cluster_trip_files(spark, source_dir, database=None, files=64):
    """Store the cleaned trips so that filters on time or place skip files; what each file holds."""
    table = qualified(open_database(spark, database), "taxi_trips_clustered")
    replace_table(LA.cluster_by_time_and_place(cleaned_trips(spark, source_dir), files), table)
    return LA.file_ranges(spark.table(table))


def cleaning_audit(spark, source_dir):
    """Rows dropped by each cleaning rule and kept rows changed by each repair."""
    return _cleaning_audit(tables.trip_records(spark, source_dir))


@publishes("dim_vendor")
def build_dim_vendor(spark, source_dir, database):
    """Each vendor id seen among cleaned trips with its name; fails on a NULL id."""
    return D.dim_vendor(cleaned_trips(spark, source_dir))


@publishes("dim_trip_time")
def build_dim_trip_time(spark, source_dir, database):
    """One time row per cleaned trip: day, month and hour of both ends, duration and an id."""
    times = saved(cleaned_trips(spark, source_dir).select(*TIME_PAIR), "trip-times")
    return D.dim_trip_time(with_file_row_id(times, "trip_time_id"))


@publishes("dim_trip_time")
def build_dim_trip_time_pairs(spark, source_dir, database):
    """One time row per distinct (pickup, dropoff) pair of cleaned trips."""
    return D.dim_trip_time_pairs(cleaned_trips(spark, source_dir))


def build_dim_locations(spark, source_dir, database=None):
    """Typed zone lookup rows with their quotes removed; repeats kept.

    The file is loaded as text into a table that its typed form then replaces
    and that takes the dimension's place when it is complete.
    """
    name = open_database(spark, database)
    loading, table = qualified(name, "dim_locations_loading"), qualified(name, "dim_locations")
    replace_table(load_lookup_lines(tables.zone_lookup(spark, source_dir)), loading)
    rewrite_table(spark, loading, D.dim_locations_from_raw)
    put_in_place(spark, loading, table)
    return spark.table(table)


@publishes("fct_taxi_trips")
def build_fct_taxi_trips(spark, source_dir, database):
    """Cleaned trips joined to every time row with their two times (k trips give k*k rows)."""
    return FT.fct_taxi_trips(with_file_row_id(clean_trips(spark, source_dir, database), "trip_time_id"))


@publishes("fct_taxi_trips_final")
def build_fct_taxi_trips_final(spark, source_dir, database):
    """The trip-grain fact rows with a dense trip id appended."""
    return with_file_row_id(build_fct_taxi_trips(spark, source_dir, database), "trip_id")


@publishes("fct_taxi_trips_final")
def build_fct_taxi_trips_pairs(spark, source_dir, database):
    """One fact row per cleaned trip with its time pair's id and a trip id.

    Also replaces the fact table without trip ids and the time dimension that
    both refer to.
    """
    cleaned = clean_trips(spark, source_dir, database)
    times, fact = qualified(database, "dim_trip_time"), qualified(database, "fct_taxi_trips")
    replace_table(D.dim_trip_time_pairs(cleaned), times)
    replace_table(FT.fct_taxi_trips_pairs(cleaned, spark.table(times)), fact)
    return with_file_row_id(spark.table(fact), "trip_id")


def add_codes_to_fact(spark, source_dir, database=None):
    """The published fact table with each trip's rate code and payment type added.

    Starts from the tables of ``build_fct_taxi_trips_pairs``, which are built
    first if ``database`` has no fact table.
    """
    name = open_database(spark, database)
    fact, times = qualified(name, "fct_taxi_trips_final"), qualified(name, "dim_trip_time")
    if not spark.catalog.tableExists(fact):
        build_fct_taxi_trips_pairs(spark, source_dir, name)
    codes = list(FT.CODES.values())
    if not set(codes) <= set(spark.table(fact).columns):
        rows = FT.fact_with_codes(spark.table(fact), spark.table(times), tables.trip_records(spark, source_dir))
        widen_table(spark, fact, dict.fromkeys(codes, "string"), rows)
    return FT.with_times(spark.table(fact), spark.table(times))


# ---- marts -------------------------------------------------------------------

@publishes("most_profitable_zones", sort=M.by_profit)
def most_profitable_zones(spark, source_dir, database):
    """Gross revenue per pickup zone, weighted by the time-pair fan-out, largest first."""
    return M.most_profitable_zones(cleaned_trips(spark, source_dir), location_rows(spark, source_dir))


@publishes("passenger_counts_per_zone", sort=M.by_count)
def passenger_counts_per_zone(spark, source_dir, database):
    """Fact rows per pickup zone and party size (fan-out weighted), largest first."""
    return M.passenger_counts_per_zone(
        cleaned_trips(spark, source_dir), location_rows(spark, source_dir)
    )


@publishes("most_profitable_hour_per_zone", sort=M.by_hour_and_profit)
def most_profitable_hour_per_zone(spark, source_dir, database):
    """Gross revenue per pickup hour and zone (fan-out weighted), every hour listed."""
    return M.most_profitable_hour_per_zone(
        cleaned_trips(spark, source_dir), location_rows(spark, source_dir)
    )


@publishes("most_profitable_zones", sort=M.by_profit)
def most_profitable_zones_pairs(spark, source_dir, database):
    """Gross revenue per pickup zone, each trip once per matching lookup row."""
    return M.most_profitable_zones_pairs(
        cleaned_trips(spark, source_dir), location_rows(spark, source_dir)
    )


@publishes("passenger_counts_per_zone", sort=M.by_count)
def passenger_counts_per_zone_pairs(spark, source_dir, database):
    """Trips per pickup zone and party size, each trip once per matching lookup row."""
    return M.passenger_counts_per_zone_pairs(
        cleaned_trips(spark, source_dir), location_rows(spark, source_dir)
    )


@publishes("most_profitable_hour_per_zone", sort=M.by_hour_and_profit)
def most_profitable_hour_per_zone_pairs(spark, source_dir, database):
    """Gross revenue per pickup hour and zone, each trip once per lookup row."""
    return M.most_profitable_hour_per_zone_pairs(
        cleaned_trips(spark, source_dir), location_rows(spark, source_dir)
    )


# ---- whole pipeline ------------------------------------------------------------

def run_elt(spark, source_dir, database="taxi_trips", location=None):
    """Publish all ten tables in trip grain; returns each table's row count."""
    return _run_elt(
        spark,
        tables.trip_records(spark, source_dir),
        load_lookup_lines(tables.zone_lookup(spark, source_dir)),
        database=database,
        location=location or scratch_path(spark, "warehouse"),
        grain="trip",
    )


def run_elt_pairs(spark, source_dir, database="taxi_trips_pairs", location=None):
    """Publish all ten tables in pair grain; returns each table's row count."""
    return _run_elt(
        spark,
        tables.trip_records(spark, source_dir),
        load_lookup_lines(tables.zone_lookup(spark, source_dir)),
        database=database,
        location=location or scratch_path(spark, "warehouse"),
        grain="pair",
    )


def publish_checked_tables(spark, source_dir, database=None, base=None):
    """Build all ten tables aside and publish them together if they pass the checks.

    ``base`` is the folder that holds the tables of every run.
    """
    return publish_checked(
        spark,
        tables.trip_records(spark, source_dir),
        load_lookup_lines(tables.zone_lookup(spark, source_dir)),
        database or f"checked_{uuid.uuid4().hex[:12]}",
        base or scratch_path(spark, "checked"),
    )


# ---- audits --------------------------------------------------------------------

def raw_column_profile(spark, source_dir):
    """NULLs, exact distinct values, text lengths and padded values per raw column."""
    return AU.raw_column_profile(tables.trip_records(spark, source_dir))


def column_dependencies(spark, source_dir):
    """Which raw columns follow from which others, to find redundant fields and the source's rules."""
    return _column_dependencies(tables.trip_records(spark, source_dir))


def batch_drift(spark, source_dir):
    """How far each column's values and gaps moved between a loaded batch and the one before it."""
    return DR.batch_drift(tables.trip_records(spark, source_dir))


def exact_duplicate_trips(spark, source_dir):
    """Raw rows identical in all 19 columns that occur more than once, with their copies."""
    return AU.exact_duplicate_trips(tables.trip_records(spark, source_dir))


@publishes("raw_taxi_trips")
def dedupe_reloaded_batches(spark, source_dir, database):
    """Raw rows without those whose source fields recur under a later load stamp."""
    return AU.dedupe_reloaded_batches(tables.trip_records(spark, source_dir))


def time_pair_fanout_report(spark, source_dir):
    """Time pairs shared by several trips and the extra fact rows they cause."""
    return AU.time_pair_fanout_report(cleaned_trips(spark, source_dir))


def unknown_pickup_locations(spark, source_dir):
    """Pickup ids of cleaned trips that no location row names, with trips and amount."""
    return AU.unknown_pickup_locations(cleaned_trips(spark, source_dir), location_rows(spark, source_dir))


def duplicate_zone_ids(spark, source_dir):
    """Location ids listed more than once in the lookup, with their distinct zone names."""
    return AU.duplicate_zone_ids(location_rows(spark, source_dir))


def late_rows_by_batch(spark, source_dir):
    """Per load stamp: rows, rows older than the extracted month and rows from the future."""
    return AU.late_rows_by_batch(tables.trip_records(spark, source_dir))


def refunds_by_day(spark, source_dir):
    """Per pickup date: kept trips, refunds and the amount the cleaning made positive."""
    return AU.refunds_by_day(tables.trip_records(spark, source_dir))


def speed_outliers(spark, source_dir):
    """Cleaned trips with a distance but no positive duration, or faster than 100 mph."""
    return AU.speed_outliers(cleaned_trips(spark, source_dir))


def fare_outliers_by_zone(spark, source_dir):
    """Per pickup id: exact quartiles of fare per mile and trips far above them."""
    return AU.fare_outliers_by_zone(cleaned_trips(spark, source_dir))


def check_dimension_keys(spark, source_dir):
    """NULL and repeated keys of each dimension; fails on a NULL vendor id."""
    return AU.check_dimension_keys(cleaned_trips(spark, source_dir), location_rows(spark, source_dir))


# ---- reports ----------------------------------------------------------------------

def revenue_by_dropoff_zone(spark, source_dir):
    """Trips and gross revenue per dropoff zone name."""
    return AN.revenue_by_dropoff_zone(cleaned_trips(spark, source_dir), location_rows(spark, source_dir))


def revenue_by_borough_day(spark, source_dir):
    """Daily trips, revenue and tips per pickup borough."""
    return AN.revenue_by_borough_day(cleaned_trips(spark, source_dir), location_rows(spark, source_dir))


def trips_by_vendor(spark, source_dir):
    """Trips, gross revenue and mean distance per vendor, with vendor names."""
    return AN.trips_by_vendor(cleaned_trips(spark, source_dir))


def zone_to_zone_flows(spark, source_dir):
    """Trips, revenue and miles per pickup zone and dropoff zone."""
    return AN.zone_to_zone_flows(cleaned_trips(spark, source_dir), location_rows(spark, source_dir))


def trips_by_weekday_hour(spark, source_dir):
    """Trips, mean total and mean duration per pickup weekday and hour."""
    return AN.trips_by_weekday_hour(cleaned_trips(spark, source_dir))


def revenue_by_service_zone_month(spark, source_dir):
    """Monthly trips, revenue and congestion charges per pickup service zone."""
    return AN.revenue_by_service_zone_month(
        cleaned_trips(spark, source_dir), location_rows(spark, source_dir)
    )


def top_zones_per_hour(spark, source_dir):
    """The three pickup zones with the most revenue in each hour, ties kept."""
    return AN.top_zones_per_hour(cleaned_trips(spark, source_dir), location_rows(spark, source_dir))


def tip_rate_by_zone(spark, source_dir):
    """Tips as a share of fares per pickup zone."""
    return AN.tip_rate_by_zone(cleaned_trips(spark, source_dir), location_rows(spark, source_dir))


def duration_histogram(spark, source_dir):
    """Cleaned trips per five-minute duration bucket (negative and 120+ apart)."""
    return AN.duration_histogram(cleaned_trips(spark, source_dir))


def rolling_7day_revenue_by_zone(spark, source_dir):
    """Daily pickup revenue per zone with its trailing seven-day total."""
    return AN.rolling_7day_revenue_by_zone(
        cleaned_trips(spark, source_dir), location_rows(spark, source_dir)
    )


def daily_revenue_change_by_borough(spark, source_dir):
    """Day-over-day change of pickup revenue per borough."""
    return AN.daily_revenue_change_by_borough(
        cleaned_trips(spark, source_dir), location_rows(spark, source_dir)
    )


def cumulative_daily_revenue(spark, source_dir):
    """Revenue per pickup date with its running total."""
    return AN.cumulative_daily_revenue(cleaned_trips(spark, source_dir))


def load_reconciliation(spark, source_dir):
    """Lines of each landed file version followed through loading, cleaning and the fact table."""
    return OP.load_reconciliation(tables.landed_lines(spark, source_dir))


def monthly_settlement_by_vendor(spark, source_dir):
    """Fares, taxes, tolls, surcharges and tips per month and vendor, refunds subtracted."""
    return OP.monthly_settlement(tables.trip_records(spark, source_dir))


def fleet_in_use_by_hour(spark, source_dir):
    """The most taxis under way at once in each hour, for sizing the fleet."""
    return OP.fleet_in_use(cleaned_trips(spark, source_dir))


def ride_pooling_potential(spark, source_dir, max_wait_minutes=5):
    """Per route, the trips that could have shared a taxi and the rides that would save."""
    return MA.ride_pooling_potential(cleaned_trips(spark, source_dir), max_wait_minutes)


def fewest_taxis_needed(spark, source_dir):
    """Per date and location, the taxis that must stand ready and those left there at the end."""
    return MA.fewest_taxis_needed(cleaned_trips(spark, source_dir))


def find_corrected_trips(spark, source_dir, max_shift_minutes=2):
    """Trips that look like a corrected copy of one loaded earlier, side by side with it."""
    return MA.find_corrected_trips(cleaned_trips(spark, source_dir), max_shift_minutes)


def trip_features_at_pickup(spark, source_dir, window_minutes=60):
    """Each trip with what earlier trips of its zone and route had shown by its pickup."""
    return FE.trip_features_at_pickup(cleaned_trips(spark, source_dir), window_minutes)


def hourly_demand_by_zone(spark, source_dir):
    """Trips, revenue and passengers per pickup id and clock hour."""
    return AN.hourly_demand_by_zone(cleaned_trips(spark, source_dir))


def vendor_share_by_day(spark, source_dir):
    """Each vendor's share of the day's cleaned trips."""
    return AN.vendor_share_by_day(cleaned_trips(spark, source_dir))


def approx_duration_quantiles_by_zone(spark, source_dir):
    """Approximate median, p90 and p99 trip minutes per pickup id."""
    return AN.approx_duration_quantiles_by_zone(cleaned_trips(spark, source_dir))


def approx_distinct_routes_per_day(spark, source_dir):
    """Trips and an estimate of distinct pickup-dropoff id pairs per day."""
    return AN.approx_distinct_routes_per_day(cleaned_trips(spark, source_dir))


def approx_top_pickup_zones(spark, source_dir):
    """Pickup ids holding at least one percent of cleaned trips."""
    return AN.approx_top_pickup_zones(cleaned_trips(spark, source_dir))


def stratified_trip_sample(spark, source_dir):
    """About 200 cleaned trips per pickup id, drawn with a fixed seed."""
    raw = tables.trip_records(spark, source_dir).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    return AN.stratified_trip_sample(_clean(raw, keep_columns=["_file", "_row"]), ["_file", "_row"])


# ---- landing area ---------------------------------------------------------------

def latest_file_versions(spark, source_dir):
    """Per landed file key: the version announced last and notice counts."""
    return FI.latest_file_versions(tables.file_arrivals(spark, source_dir))


def rewritten_file_changes(spark, source_dir):
    """Trips added and removed by each rewritten file against its previous version."""
    return FI.rewritten_file_changes(tables.file_arrivals(spark, source_dir), tables.landed_lines(spark, source_dir))


def file_arrival_lag(spark, source_dir):
    """Per file month: how many hours after the month ends its files first arrive."""
    return FI.file_arrival_lag(tables.file_arrivals(spark, source_dir))


# ---- streams driven by arrival notices -----------------------------------------

def _notices(spark, source_dir):
    """The notice table of ``source_dir``, one file or a folder of them, read as a stream."""
    # As a pattern, the path may name a file too; a plain one must be a folder.
    return SR.notice_stream(spark, tables.table_path(source_dir, f"{{{tables.FILE_ARRIVALS}}}"))


def _run_loader(spark, source_dir):
    """Run the arrival loader over every notice present; returns its output folder."""
    base = scratch_path(spark, "arrivals")
    query = SR.start_arrival_loader(
        spark, _notices(spark, source_dir), tables.landed_lines(spark, source_dir), base
    )
    SR.run_until_idle(query)
    return base


def load_on_arrival(spark, source_dir):
    """Raw table after streaming every announced file version in once."""
    return SR.loaded_raw(spark, _run_loader(spark, source_dir))


def stream_clean_trips(spark, source_dir):
    """Cleaned table after streaming every announced version through quarantine."""
    return SR.loaded_cleaned(spark, _run_loader(spark, source_dir))


def stream_load_monitor(spark, source_dir):
    """Per streamed version: loaded, rejected, quarantined and cleaned lines."""
    return SR.load_report(spark, _run_loader(spark, source_dir))


def stream_zone_revenue(spark, source_dir):
    """Pickup-zone trips and revenue maintained as arrival notices stream in."""
    base = scratch_path(spark, "zone-revenue")
    query = SA.start_zone_revenue(
        spark, _notices(spark, source_dir), tables.landed_lines(spark, source_dir),
        location_rows(spark, source_dir), base,
    )
    SR.run_until_idle(query)
    return SA.zone_revenue(spark, base)


def stream_hourly_zone_windows(spark, source_dir):
    """Hourly pickup windows per location id with late trips dropped."""
    base = scratch_path(spark, "hourly-windows")
    query = SA.start_hourly_windows(
        spark, _notices(spark, source_dir), tables.landed_lines(spark, source_dir), base
    )
    SR.run_until_idle(query)
    return SA.hourly_windows(spark, base)


# ---- incremental maintenance -----------------------------------------------------------

def partition_cleaned_by_month(spark, source_dir, path=None):
    """Cleaned trips written to a month-partitioned folder; rows per month written."""
    target = path or scratch_path(spark, "cleaned-by-month")
    return INC.write_cleaned_by_month(spark, cleaned_trips(spark, source_dir), target)


def incremental_clean_by_stamp(spark, source_dir, base=None):
    """Clean batches newer than the stored mark."""
    base = base or scratch_path(spark, "incremental-clean")
    raw = tables.trip_records(spark, source_dir)
    return INC.clean_new_batches(spark, raw, base)


def upsert_dim_vendor(spark, source_dir, base=None):
    """Vendor dimension grown by inserting ids first seen in new batches."""
    base = base or scratch_path(spark, "vendor-upsert")
    raw = tables.trip_records(spark, source_dir)
    return INC.upsert_vendors(spark, raw, base)


def upsert_zone_revenue(spark, source_dir, base=None):
    """Pickup-zone revenue mart merged batch by batch."""
    base = base or scratch_path(spark, "zone-revenue-upsert")
    raw = tables.trip_records(spark, source_dir)
    locations = location_rows(spark, source_dir)
    return INC.upsert_zone_revenue(spark, raw, locations, base)


def append_fact_with_continuing_ids(spark, source_dir, base=None):
    """Fact rows of new batches appended with ids continuing after issued ones."""
    base = base or scratch_path(spark, "fact-append")
    raw = tables.trip_records(spark, source_dir)
    return INC.append_fact_batches(spark, raw, base)


def replace_rewritten_files(spark, source_dir, base=None):
    """Raw table holding, per file key, the lines of its last announced version."""
    base = base or scratch_path(spark, "rewrites")
    notices = tables.file_arrivals(spark, source_dir)
    lines = tables.landed_lines(spark, source_dir)
    return INC.replace_rewritten(spark, notices, lines, base)


def sync_warehouse_with_landing(spark, source_dir, base=None):
    """Keep all tables in step with the landed files; returns the hourly revenue mart.

    Notices are taken as a stream, so a run goes on where the last one on the
    same ``base`` stopped.
    """
    base = base or scratch_path(spark, "warehouse-sync")
    lines, lookup = tables.landed_lines(spark, source_dir), tables.zone_lookup(spark, source_dir)
    SR.run_until_idle(start_warehouse_sync(spark, _notices(spark, source_dir), lines, lookup, base))
    return warehouse_tables(spark, base)["most_profitable_hour_per_zone"]


# ---- landing -------------------------------------------------------------------------

def stamp_and_land(spark, source_dir, landing_uri=None):
    """Stamp the raw trip rows as one batch, land them as CSV, return the landed copy."""
    uri = landing_uri or scratch_path(spark, "landing")
    batch = tables.trip_records(spark, source_dir)
    CSV.land_csv(CSV.stamp_batch(batch), uri)
    return CSV.scan_trip_csv(spark, uri)


# ---- graphs, clusters, models and anomalies ----------------------------------------------

def zone_flow_pagerank(spark, source_dir):
    """PageRank of location ids over the trip-flow graph."""
    return GR.pagerank(cleaned_trips(spark, source_dir))


def zone_flow_components(spark, source_dir):
    """Location ids grouped into areas linked by at least 50 trips."""
    return GR.heavy_flow_components(cleaned_trips(spark, source_dir))


def zone_demand_clusters(spark, source_dir):
    """Pickup ids clustered by their hourly demand shape (k-means, k=8)."""
    return CL.demand_clusters(cleaned_trips(spark, source_dir))


def fare_amount_model(spark, source_dir):
    """Total amount predicted for March trips by a model trained on earlier ones."""
    return ML.fare_amount_model(_clean(spread_rows(tables.trip_records(spark, source_dir))))


def trip_duration_model(spark, source_dir):
    """Trip minutes predicted for March trips by a model trained on earlier ones."""
    return ML.trip_duration_model(_clean(spread_rows(tables.trip_records(spark, source_dir))))


def cleaned_with_payment(spark, source_dir):
    """Cleaned trips plus the raw payment type text."""
    raw = tables.trip_records(spark, source_dir).withColumn("_payment", F.col("payment_type"))
    return _clean(raw, keep_columns=["_payment"]).withColumnRenamed("_payment", "payment_type")


def tip_given_model(spark, source_dir):
    """Probability of a tip for March trips, from a model trained on earlier ones."""
    return ML.tip_given_model(cleaned_with_payment(spark, source_dir))


def tip_rate_by_payment_type(spark, source_dir):
    """Tips as a share of fares per raw payment type and pickup month."""
    return AN.tip_rate_by_payment_type(cleaned_with_payment(spark, source_dir))


def congestion_charge_adoption(spark, source_dir):
    """Share of each day's cleaned trips that carry a congestion charge."""
    return AN.congestion_charge_adoption(cleaned_trips(spark, source_dir))


def airport_trips_by_hour(spark, source_dir):
    """Trips and revenue per pickup hour to, from or between airport zones."""
    return AN.airport_trips_by_hour(cleaned_trips(spark, source_dir), location_rows(spark, source_dir))


def zone_hour_demand_forecast(spark, source_dir):
    """Hourly pickups per id forecast for the week from 2019-03-25."""
    return ML.zone_hour_demand_forecast(cleaned_trips(spark, source_dir))


def daily_revenue_anomalies(spark, source_dir):
    """Pickup-location days whose revenue departs from the trailing four weeks."""
    return ANOM.daily_revenue_anomalies(cleaned_trips(spark, source_dir))
