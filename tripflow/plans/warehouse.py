"""All tables kept in step with the landing area as files arrive and are rewritten.

Each call of ``sync_warehouse`` takes new arrival notices and carries only what
they change through the tables:

* lines of files new in this call are loaded, cleaned and linked to their time
  rows; those of replaced versions are no longer shown;
* of the time dimension, the pickup months with an added or removed trip are
  rewritten, with each time pair's number of trips to know when it disappears;
* the marts and the vendor dimension come from trip counts and amounts per
  vendor, pickup location, hour and party size, to which the changes are added
  and from which they are taken.  What a decimal cannot hold of an amount is
  kept per file version instead, since taking it away again would not be exact.

All of a run's rows become visible by one write (``tripflow.sources.runs``), so
a run that fails leaves every table as it was and is simply repeated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import parsing as P
from tripflow.functions import timeparts as TP
from tripflow.operators.keys import with_file_row_id
from tripflow.plans.cleaning import clean_trips, cleaned_trips_sql
from tripflow.plans.dimensions import DIM_LOCATIONS_SQL, dim_locations, time_parts
from tripflow.plans.marts import pickup_matches
from tripflow.schemas import CLEANED_COLUMNS, FACT_COLUMNS, RAW_TRIP_COLUMNS, TIME_PAIR, TRIP_TIME_COLUMNS
from tripflow.session import saved
from tripflow.sources.landed import CLASSIFIED_LINES_SQL, LINE_KEY, VERSION, classify_lines, lines_of_versions
from tripflow.sources.runs import complete, last_run, new_run, store, stored

VERSIONS_DDL = "file_key string, etag string, arrived_at timestamp_ntz, arrival_id long, loaded_in string"
MONTHS_DDL = "pickup_month string, written_in string"
ISSUED_DDL = "last_time_id long, last_trip_id long"
CELL = ["vendor_id", "pu_location_id", "pick_up_hour", "passenger_count"]
CELL_DDL = "vendor_id long, pu_location_id long, pick_up_hour long, passenger_count long"
CELLS_DDL = f"{CELL_DDL}, trips long, priced long, amount decimal(38,6)"
RESTS_DDL = f"file_key string, etag string, {CELL_DDL}, rest double"

_TYPES = {"store_and_fwd_flag": "boolean", "ingestion_time": "timestamp_ntz"} | dict.fromkeys(
    ["vendor_id", "passenger_count", "pu_location_id", "do_location_id", "trip_time_id", "trip_id", "line_no",
     "pick_up_hour", "dropoff_hour", "duration_minutes", "trips", "location_id", "count_passengers"], "long"
) | dict.fromkeys(TIME_PAIR, "timestamp_ntz") | dict.fromkeys(
    ["file_key", "etag", "reason", "line", "vendor_name", "borough", "zone", "service_zone", "pickup_month", "pick_up_zone",
     "pick_up_day", "pick_up_month", "dropoff_day", "dropoff_month"], "string"
)


def _ddl(columns, default="double") -> str:
    return ", ".join(f"`{c}` {_TYPES.get(c, default)}" for c in columns)


# Tables with the rows of single file versions: shown while the version is current.
BY_VERSION = {
    "raw_taxi_trips": _ddl(LINE_KEY) + ", " + ", ".join(f"`{c}` string" for c in RAW_TRIP_COLUMNS),
    "taxi_trips_cleaned": _ddl([*LINE_KEY, *CLEANED_COLUMNS]),
    "fct_taxi_trips_final": _ddl([*LINE_KEY, *FACT_COLUMNS, "trip_id"]),
    "quarantined_lines": _ddl([*LINE_KEY, "reason", "line"]),
}
# Small tables that every run writes anew.
WHOLE = {
    "dim_vendor": _ddl(["vendor_id", "vendor_name"]),
    "dim_locations": _ddl(["location_id", "borough", "zone", "service_zone"]),
    "most_profitable_zones": _ddl(["total_profit", "pick_up_zone"]),
    "passenger_counts_per_zone": _ddl(["passenger_count", "pick_up_zone", "count_passengers"]),
    "most_profitable_hour_per_zone": _ddl(["pick_up_hour", "pick_up_zone", "trips", "total_profit"]),
}
TIMES_DDL = _ddl([*TRIP_TIME_COLUMNS, "pickup_month", "trips"])
WRITTEN_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"


def warehouse_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Every table as the last complete run left it, by name.

    Trip tables also name the landed line that a row came from.  Generated ids
    are never reused or changed, so they have gaps where trips have left.
    """
    _, last = last_run(spark, base)
    versions = _snapshot(spark, base, "versions", VERSIONS_DDL, last)
    tables = {name: _of_versions(stored(spark, base, name, ddl), versions) for name, ddl in BY_VERSION.items()}
    tables["fct_taxi_trips"] = tables["fct_taxi_trips_final"].drop("trip_id")
    tables["dim_trip_time"] = _time_rows(spark, base, last).select(*TRIP_TIME_COLUMNS)
    return tables | {name: _snapshot(spark, base, name, ddl, last) for name, ddl in WHOLE.items()}


def _snapshot(spark, base, table, ddl, run) -> DataFrame:
    return stored(spark, base, table, ddl).where(F.col("run") == F.lit(run)).drop("run")


def _of_versions(rows: DataFrame, versions: DataFrame) -> DataFrame:
    chosen = versions.select(*VERSION, F.col("loaded_in").alias("run"))
    return rows.join(chosen, [*VERSION, "run"], "left_semi").drop("run")


def _time_rows(spark, base, run) -> DataFrame:
    months = _snapshot(spark, base, "months", MONTHS_DDL, run).withColumnRenamed("written_in", "run")
    return stored(spark, base, "dim_trip_time", TIMES_DDL).join(months, ["pickup_month", "run"], "left_semi").drop("run")


def sync_warehouse(spark: SparkSession, notices: DataFrame, lines: DataFrame, lookup_lines: DataFrame, base: str) -> None:
    """Bring all tables under ``base`` up to date with ``notices``.

    The last notice of a file names its current version; notices already taken
    and older ones change nothing.  Lines that cannot be loaded and cleaned, or
    whose times are not written in full, are set aside with the reason.  A NULL
    vendor id gets no row in the vendor dimension.
    """
    _, last = last_run(spark, base)
    run = new_run()
    current = _snapshot(spark, base, "versions", VERSIONS_DDL, last)
    versions = store(_current_versions(current, notices, run), base, "versions", run)
    added = versions.where(F.col("loaded_in") == run).select(*VERSION)
    if added.isEmpty():
        return
    replaced = current.join(versions, VERSION, "left_anti")

    classified = classify_lines(lines_of_versions(lines, added))
    unusual = F.lit(False)
    for column in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "ingestion_time"):
        unusual = unusual | F.coalesce(~F.col(column).rlike(WRITTEN_TIME), F.lit(False))
    classified = classified.withColumn("reason", F.coalesce("reason", F.when(unusual, "time_format")))
    store(classified.where("reason IS NOT NULL").select(*LINE_KEY, "reason", "line"), base, "quarantined_lines", run)
    good = classified.where("reason IS NULL").select(*LINE_KEY, *RAW_TRIP_COLUMNS)
    raw = store(good, base, "raw_taxi_trips", run)
    new = store(clean_trips(raw, keep_columns=LINE_KEY), base, "taxi_trips_cleaned", run)
    gone = _of_versions(stored(spark, base, "taxi_trips_cleaned", BY_VERSION["taxi_trips_cleaned"]), replaced)

    issued = _snapshot(spark, base, "issued_ids", ISSUED_DDL, last).first() or (0, 0)
    times, last_time_id = _changed_times(spark, base, last, new, gone, issued[0])
    times = store(times, base, "dim_trip_time", run)
    _store_months(spark, base, last, run, new, gone)
    facts = with_file_row_id(new, "trip_id", start=issued[1] + 1).join(times.select("trip_time_id", *TIME_PAIR), TIME_PAIR)
    facts = store(facts.select(*LINE_KEY, *FACT_COLUMNS, "trip_id"), base, "fct_taxi_trips_final", run)
    store(spark.createDataFrame([(last_time_id, issued[1] + facts.count())], ISSUED_DDL), base, "issued_ids", run)

    rest = P.money_parts("total_amount")[1]
    rests = _in_cells(new).withColumn("rest", rest).where("rest <> 0").select(*VERSION, *CELL, "rest")
    store(rests, base, "amount_rests", run)
    cells = store(_changed_cells(_snapshot(spark, base, "cells", CELLS_DDL, last), new, gone), base, "cells", run)
    all_rests = _of_versions(stored(spark, base, "amount_rests", RESTS_DDL), versions)
    for name, rows in _small_tables(cells, all_rests, dim_locations(lookup_lines)).items():
        store(rows, base, name, run)
    complete(spark, base, run)


def _current_versions(current: DataFrame, notices: DataFrame, run: str) -> DataFrame:
    """Each file's version named last; versions not current before are loaded in this run."""
    order = ["arrived_at", "arrival_id"]
    known = current.select("file_key", *order, "etag")
    last = known.unionByName(notices.select(*known.columns)).groupBy("file_key").agg(F.max(F.struct(*order, "etag")).alias("v"))
    named = last.select("file_key", "v.*").join(current.select(*VERSION, "loaded_in"), VERSION, "left")
    return named.select(*VERSION, *order, F.coalesce("loaded_in", F.lit(run)).alias("loaded_in"))


def _changed_times(spark, base, last, new, gone, last_id) -> tuple[DataFrame, int]:
    """The time rows of all months with an added or removed trip, and the last id given out."""
    changes = _signed(new, gone).groupBy(*TIME_PAIR).agg(F.sum("sign").alias("trips"))
    changes = changes.withColumn("pickup_month", TP.year_month("pick_up_datetime"))
    before = _time_rows(spark, base, last).join(changes.select("pickup_month").distinct(), "pickup_month", "left_semi")
    columns = ["pickup_month", *TIME_PAIR, "trips"]
    both = before.select(*columns, "trip_time_id").unionByName(changes.select(*columns), allowMissingColumns=True)
    merged = saved(
        both.groupBy("pickup_month", *TIME_PAIR).agg(F.sum("trips").alias("trips"), F.max("trip_time_id").alias("trip_time_id"))
        .where("trips > 0"),
        "time-pairs",
    )
    fresh = saved(merged.where("trip_time_id IS NULL").drop("trip_time_id"), "new-time-pairs")
    numbered = merged.where("trip_time_id IS NOT NULL").unionByName(with_file_row_id(fresh, "trip_time_id", start=last_id + 1))
    return time_parts(numbered).select(*TRIP_TIME_COLUMNS, "pickup_month", "trips"), last_id + fresh.count()


def _store_months(spark, base, last, run, new, gone) -> None:
    """Record for each month which run wrote its time rows, also if none are left."""
    changed = new.select(*TIME_PAIR).union(gone.select(*TIME_PAIR))
    changed = changed.select(TP.year_month("pick_up_datetime").alias("pickup_month")).distinct()
    before = _snapshot(spark, base, "months", MONTHS_DDL, last).join(changed, "pickup_month", "left_anti")
    store(before.unionByName(changed.withColumn("written_in", F.lit(run))), base, "months", run)


def _signed(new: DataFrame, gone: DataFrame) -> DataFrame:
    return new.withColumn("sign", F.lit(1)).unionByName(gone.withColumn("sign", F.lit(-1)))


def _in_cells(trips: DataFrame) -> DataFrame:
    return trips.withColumn("pick_up_hour", TP.hour_of_day("pick_up_datetime"))


def _changed_cells(before: DataFrame, new: DataFrame, gone: DataFrame) -> DataFrame:
    """Trips, trips with an amount and exact amounts per cell after the change."""
    sign = F.col("sign")
    exact = F.coalesce(P.money_parts("total_amount")[0], F.lit(0).cast("decimal(18,6)"))
    changes = _in_cells(_signed(new, gone)).groupBy(*CELL).agg(
        F.sum(sign).alias("trips"),
        F.sum(F.when(F.col("total_amount").isNotNull(), sign).otherwise(0)).alias("priced"),
        F.sum(F.when(sign > 0, exact).otherwise(-exact)).cast("decimal(38,6)").alias("amount"),
    )
    return before.unionByName(changes).groupBy(*CELL).agg(
        *[F.sum(c).alias(c) for c in ("trips", "priced")], F.sum("amount").cast("decimal(38,6)").alias("amount")
    ).where("trips > 0")


def _small_tables(cells: DataFrame, rests: DataFrame, locations: DataFrame) -> dict[str, DataFrame]:
    """The vendor and location dimensions and the three marts."""
    vendors = cells.select("vendor_id").dropna().distinct()
    matched = pickup_matches(cells.unionByName(rests.drop(*VERSION), allowMissingColumns=True), locations)
    matched = matched.withColumnRenamed("zone", "pick_up_zone")
    profit = F.when(
        F.sum("priced") > 0, F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("rest"), F.lit(0.0))
    ).alias("total_profit")
    return {
        "dim_vendor": vendors.select("vendor_id", P.vendor_name("vendor_id").alias("vendor_name")),
        "dim_locations": locations,
        "most_profitable_zones": matched.groupBy("pick_up_zone").agg(profit).select("total_profit", "pick_up_zone"),
        "passenger_counts_per_zone": matched.groupBy("passenger_count", "pick_up_zone").agg(
            F.sum("trips").alias("count_passengers")
        ),
        "most_profitable_hour_per_zone": matched.groupBy("pick_up_hour", "pick_up_zone").agg(
            F.sum("trips").alias("trips"), profit
        ),
    }


# Reference SQL (DuckDB dialect): the hour mart built anew from each file's last announced version.
_FULL_TIMES = " AND ".join(
    f"COALESCE(regexp_full_match(\"{c}\", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?'), TRUE)"
    for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "ingestion_time")
)
SYNCED_HOUR_MART_SQL = f"""
WITH last AS (SELECT file_key, arg_max(etag, (arrived_at, arrival_id)) AS etag FROM file_arrivals GROUP BY 1),
good AS MATERIALIZED (
    SELECT l.* FROM ({CLASSIFIED_LINES_SQL}) l JOIN last USING (file_key, etag) WHERE reason IS NULL AND {_FULL_TIMES}
)
SELECT CAST(hour(c.pick_up_datetime) AS BIGINT) AS pick_up_hour, d.zone AS pick_up_zone, COUNT(*) AS trips,
    CAST(SUM(CAST(c.total_amount AS DECIMAL(24,6))) AS DOUBLE) AS total_profit
FROM ({cleaned_trips_sql("good")}) c JOIN ({DIM_LOCATIONS_SQL}) d ON d.location_id = c.pu_location_id GROUP BY 1, 2
"""
