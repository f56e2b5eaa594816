"""Keeping published tables current as new raw batches arrive.

A batch is the set of raw trip rows sharing one ``ingestion_time`` stamp.
Every job here keeps a small ledger of what it has applied, writes each run's
output under the run's own partition (``tripflow.sources.batches``) and writes
the ledger last.  A run that fails is simply repeated: it gets the same run
number, replaces its own partial output and applies the same batches.  Per-run
work is joins and aggregations; only a run number, a mark or an id offset (a
single value each) reaches the driver.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import parsing as P
from tripflow.functions import timeparts as TP
from tripflow.operators.joins import bounded_broadcast
from tripflow.operators.keys import with_dense_id
from tripflow.plans.cleaning import CLEANED_TRIPS_SQL, clean_trips
from tripflow.plans.dimensions import DIM_LOCATIONS_SQL
from tripflow.plans.marts import pickup_matches
from tripflow.schemas import CLEANED_COLUMNS, RAW_TRIP_COLUMNS
from tripflow.session import materialize
from tripflow.sources.batches import (
    BATCH,
    latest_batch,
    next_batch_number,
    read_batches,
    write_batch_partition,
)
from tripflow.sources.landed import (
    LINE_KEY,
    LOAD_TRIP_FILES_SQL,
    VERSION,
    lines_of_versions,
    load_trip_lines,
)

STAMPS_DDL = "ingestion_time timestamp_ntz"


def _stamp() -> F.Column:
    return P.to_datetime("ingestion_time", "ingestion_time")


def pending_batches(spark: SparkSession, raw: DataFrame, ledger_path: str) -> DataFrame:
    """Stamps present in ``raw`` that the ledger has not recorded as applied."""
    stamps = raw.select(_stamp().alias("ingestion_time")).distinct()
    done = read_batches(spark, ledger_path, STAMPS_DDL).select("ingestion_time")
    return stamps.join(done, "ingestion_time", "left_anti")


def cleaned_pending(spark: SparkSession, raw: DataFrame, pending: DataFrame) -> DataFrame:
    """Cleaned trips of the pending batches only (one row per stamp to broadcast)."""
    stamped = raw.withColumn("_stamp", _stamp())
    chosen = stamped.join(
        bounded_broadcast(pending.withColumnRenamed("ingestion_time", "_stamp")), "_stamp"
    )
    return clean_trips(chosen.drop("_stamp"))


# ---- cleaned trips, cleaning only new batches --------------------------------------

def clean_new_batches(spark: SparkSession, raw: DataFrame, base: str) -> DataFrame:
    """Append the cleaned rows of batches stamped after the stored mark.

    Returns the whole cleaned table afterwards.  A run with no newer batch
    appends nothing and keeps the mark.
    """
    table, marks = os.path.join(base, "cleaned"), os.path.join(base, "marks")
    run = next_batch_number(spark, marks)
    mark = read_batches(spark, marks, STAMPS_DDL).agg(F.max("ingestion_time")).first()[0]
    stamped = raw.withColumn("_stamp", _stamp())
    fresh = stamped if mark is None else stamped.filter(F.col("_stamp") > F.lit(mark))
    write_batch_partition(clean_trips(fresh.drop("_stamp")), table, run)
    new_mark = fresh.agg(F.max("_stamp").alias("ingestion_time"))
    if mark is not None:
        new_mark = new_mark.select(F.coalesce("ingestion_time", F.lit(mark)).alias("ingestion_time"))
    write_batch_partition(new_mark, marks, run)
    return read_batches(spark, table, _cleaned_ddl()).select(*CLEANED_COLUMNS)


def _cleaned_ddl() -> str:
    types = {
        "vendor_id": "long", "pick_up_datetime": "timestamp_ntz", "dropoff_datetime": "timestamp_ntz",
        "passenger_count": "long", "store_and_fwd_flag": "boolean", "pu_location_id": "long",
        "do_location_id": "long", "ingestion_time": "timestamp_ntz",
    }
    return ", ".join(f"{c} {types.get(c, 'double')}" for c in CLEANED_COLUMNS)


# ---- vendor dimension, inserting only new ids ------------------------------------------

VENDOR_DDL = "vendor_id long, vendor_name string"


def upsert_vendors(spark: SparkSession, raw: DataFrame, base: str) -> DataFrame:
    """Insert vendor ids first seen in pending batches; returns the dimension.

    Batches apply in stamp order.  The first batch holding a NULL vendor id
    stops the run: earlier batches are applied, it and later ones are not,
    and the run fails.
    """
    table, ledger = os.path.join(base, "dim_vendor"), os.path.join(base, "applied")
    run = next_batch_number(spark, ledger)
    pending = pending_batches(spark, raw, ledger)
    cleaned = cleaned_pending(spark, raw, pending)
    first_bad = cleaned.filter(F.col("vendor_id").isNull()).agg(F.min("ingestion_time")).first()[0]
    usable = pending if first_bad is None else pending.filter(F.col("ingestion_time") < F.lit(first_bad))
    ok = cleaned if first_bad is None else cleaned.filter(F.col("ingestion_time") < F.lit(first_bad))
    existing = read_batches(spark, table, VENDOR_DDL).select("vendor_id")
    new_ids = ok.select("vendor_id").distinct().join(existing, "vendor_id", "left_anti")
    rows = materialize(new_ids.select("vendor_id", P.vendor_name("vendor_id").alias("vendor_name")))
    write_batch_partition(rows, table, run)
    write_batch_partition(materialize(usable), ledger, run)
    if first_bad is not None:
        raise ValueError(f"batch {first_bad} has a NULL vendor_id; it and later batches were not applied")
    return read_batches(spark, table, VENDOR_DDL).select("vendor_id", "vendor_name")


# ---- pickup-zone revenue mart, merged batch by batch -------------------------------------

MART_DDL = "pick_up_zone string, trips long, amount double"


def upsert_zone_revenue(spark: SparkSession, raw: DataFrame, locations: DataFrame, base: str) -> DataFrame:
    """Merge the per-zone totals of pending batches into the mart; returns it.

    Each run writes the merged mart as a new snapshot; the snapshot of the
    last complete run is the current mart.
    """
    table, ledger = os.path.join(base, "mart"), os.path.join(base, "applied")
    run = next_batch_number(spark, ledger)
    pending = pending_batches(spark, raw, ledger)
    matched = pickup_matches(cleaned_pending(spark, raw, pending), locations)
    batch_totals = matched.groupBy(F.col("zone").alias("pick_up_zone")).agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        P.money_sum("total_amount").alias("amount"),
    )
    current = latest_batch(read_batches(spark, table, MART_DDL, before=run)).drop(BATCH)
    merged = current.unionByName(batch_totals).groupBy("pick_up_zone").agg(
        F.sum("trips").cast("long").alias("trips"), P.money_sum("amount").alias("amount")
    )
    write_batch_partition(materialize(merged), table, run)
    write_batch_partition(materialize(pending), ledger, run)
    return current_zone_revenue(spark, base)


def current_zone_revenue(spark: SparkSession, base: str) -> DataFrame:
    mart = latest_batch(read_batches(spark, os.path.join(base, "mart"), MART_DDL))
    return mart.select("pick_up_zone", "trips", F.col("amount").alias("total_profit"))


# ---- fact table with ids continuing across runs --------------------------------------------

FACT_LEDGER_DDL = "ingestion_time timestamp_ntz, last_id long"


def append_fact_batches(spark: SparkSession, raw: DataFrame, base: str) -> DataFrame:
    """Append cleaned trips of pending batches with ids after those issued.

    Ids of one run are numbered batch by batch in stamp order, starting one
    past the largest id recorded in the ledger.  Returns the whole fact table.
    """
    table, ledger = os.path.join(base, "fact"), os.path.join(base, "applied")
    run = next_batch_number(spark, ledger)
    done = read_batches(spark, ledger, FACT_LEDGER_DDL)
    offset = done.agg(F.max("last_id")).first()[0] or 0
    pending = pending_batches(spark, raw, ledger)
    new = cleaned_pending(spark, raw, pending)
    numbered = with_dense_id(new, "trip_id", start=offset + 1, order_by=["ingestion_time"])
    write_batch_partition(numbered, table, run)
    written = read_batches(spark, table, _cleaned_ddl() + ", trip_id long").filter(F.col(BATCH) == run)
    last_ids = written.groupBy("ingestion_time").agg(F.max("trip_id").alias("last_id"))
    entries = pending.join(last_ids, "ingestion_time", "left")
    write_batch_partition(materialize(entries), ledger, run)
    return read_batches(spark, table, _cleaned_ddl() + ", trip_id long").select(*CLEANED_COLUMNS, "trip_id")


# ---- raw table kept in step with rewritten landed files ------------------------------------

RAW_BY_KEY_DDL = "file_key string, etag string, line_no long, " + ", ".join(
    f"{c} string" for c in RAW_TRIP_COLUMNS
)
CURRENT_DDL = "file_key string, etag string, loaded_in long"


def replace_rewritten(spark: SparkSession, notices: DataFrame, lines: DataFrame, base: str) -> DataFrame:
    """Make each key's raw rows those of the version its last notice names.

    A run appends the lines of changed versions as its own partition and then
    records, in one ledger write, which version and run stand for each key.
    Only that write changes what readers see, so a run that stops halfway
    leaves the previous table, and a new version without lines removes the old
    rows.  Superseded rows stay on disk, unread.  Returns the raw table.
    """
    table, ledger = os.path.join(base, "raw"), os.path.join(base, "current")
    run = next_batch_number(spark, ledger)
    order = F.struct("arrived_at", "arrival_id")
    target = notices.groupBy("file_key").agg(F.max_by("etag", order).alias("etag"))
    current = latest_batch(read_batches(spark, ledger, CURRENT_DDL, before=run)).drop(BATCH)
    changed = materialize(
        target.join(current.select(*VERSION), VERSION, "left_anti").withColumn("loaded_in", F.lit(run).cast("long"))
    )
    new_rows = load_trip_lines(lines_of_versions(lines, changed.select(*VERSION)))
    write_batch_partition(new_rows, table, run)
    now = current.join(changed.select("file_key"), "file_key", "left_anti").unionByName(changed)
    write_batch_partition(materialize(now), ledger, run)
    return current_rows(spark, base)


def current_rows(spark: SparkSession, base: str) -> DataFrame:
    """The raw rows of every key's current version."""
    current = latest_batch(read_batches(spark, os.path.join(base, "current"), CURRENT_DDL)).drop(BATCH)
    rows = read_batches(spark, os.path.join(base, "raw"), RAW_BY_KEY_DDL).withColumnRenamed(BATCH, "loaded_in")
    return rows.join(current, [*VERSION, "loaded_in"], "left_semi").select(*LINE_KEY, *RAW_TRIP_COLUMNS)


# ---- cleaned trips partitioned by pickup month -------------------------------------------

def write_cleaned_by_month(spark: SparkSession, cleaned: DataFrame, path: str) -> DataFrame:
    """Write cleaned trips partitioned by pickup month, replacing only those months.

    Returns, per month of the batch, the rows the folder holds afterwards.
    """
    out = cleaned.withColumn("pickup_month", TP.year_month("pick_up_datetime"))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pickup_month")
        .parquet(path)
    )
    months = bounded_broadcast(out.select("pickup_month").distinct())
    return read_cleaned_by_month(spark, path).join(months, "pickup_month").groupBy("pickup_month").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )


def read_cleaned_by_month(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_cleaned_ddl() + ", pickup_month string").parquet(path)


# ---- reference SQL (DuckDB dialect) ----------------------------------------------------

UPSERT_ZONE_REVENUE_SQL = f"""
SELECT dl.zone AS pick_up_zone, COUNT(*) AS trips,
       CAST(SUM(CAST(c.total_amount AS DECIMAL(24,6))) AS DOUBLE) AS total_profit
FROM ({CLEANED_TRIPS_SQL}) c JOIN ({DIM_LOCATIONS_SQL}) dl ON dl.location_id = c.pu_location_id
GROUP BY 1
"""

PARTITION_CLEANED_BY_MONTH_SQL = f"""
SELECT strftime(pick_up_datetime, '%Y-%m') AS pickup_month, COUNT(*) AS rows
FROM ({CLEANED_TRIPS_SQL}) GROUP BY 1
"""

REPLACE_REWRITTEN_FILES_SQL = f"""
WITH last AS (
    SELECT file_key, arg_max(etag, (arrived_at, arrival_id)) AS etag FROM file_arrivals GROUP BY 1
)
SELECT l.* FROM ({LOAD_TRIP_FILES_SQL}) l JOIN last USING (file_key, etag)
"""
