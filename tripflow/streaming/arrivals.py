"""Loading landed trip files as their arrival notices stream in.

Notices are read with Structured Streaming from a folder of notice files
(any file source works the same way).  Each micro-batch:

1. keeps, per (file_key, etag) version, its first notice in arrival order
   (``arrived_at``, then ``arrival_id``);
2. drops versions already loaded by an earlier micro-batch, using a small
   ledger of loaded versions;
3. loads the version's lines exactly as the batch loader does, splits them
   into raw rows, quarantined lines and cleaned trips, and counts them;
4. writes every output under its own ``load_batch`` partition with dynamic
   partition overwrite.

Because step 4 replaces only the partition of the micro-batch being written,
a micro-batch that is re-run after a crash or restart replaces its own
earlier, possibly partial, output instead of adding to it; with the stream
checkpoint this makes the whole load exactly-once.  Nothing is collected to
the driver: per-batch work is joins and aggregations over the notices and the
landed lines.
"""

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.joins import bounded_broadcast
from tripflow.plans.cleaning import clean_trips
from tripflow.session import materialize
from tripflow.sources.batches import BATCH, read_batches, write_batch_partition
from tripflow.schemas import ARRIVALS_SCHEMA, CLEANED_COLUMNS, RAW_TRIP_COLUMNS
from tripflow.sources.landed import (
    LINE_KEY,
    VERSION,
    classify_lines,
    field_count,
    is_data_line,
    lines_of_versions,
)


# Output folders under the job's base path.
RAW = "raw_trips"
QUARANTINE = "quarantine"
CLEANED = "cleaned_trips"
REPORT = "load_report"
LEDGER = "loaded_versions"
CHECKPOINT = "_checkpoint"


def notice_stream(spark: SparkSession, notices_dir: str, file_glob: str = None,
                  max_files_per_trigger: int = None) -> DataFrame:
    """Arrival notices as a stream from a folder of notice files."""
    reader = spark.readStream.schema(ARRIVALS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(notices_dir)


def first_notices(notices: DataFrame) -> DataFrame:
    """One row per announced version: its earliest notice."""
    order = F.struct("arrived_at", "arrival_id")
    return notices.groupBy(*VERSION).agg(
        F.min_by("arrival_id", order).alias("arrival_id"),
        F.min(order).alias("_first"),
    ).select(*VERSION, "arrival_id", F.col("_first.arrived_at").alias("first_arrived_at"))


LEDGER_DDL = "file_key string, etag string, arrival_id long, first_arrived_at timestamp_ntz"


def new_versions(spark: SparkSession, notices: DataFrame, base: str, batch_id: int) -> DataFrame:
    """Versions first announced in this micro-batch and not loaded before it."""
    firsts = first_notices(notices)
    done = read_batches(spark, os.path.join(base, LEDGER), LEDGER_DDL, before=batch_id)
    return firsts.join(done.select(*VERSION), on=VERSION, how="left_anti")


def process_notices(spark: SparkSession, notices: DataFrame, lines: DataFrame, base: str,
                    batch_id: int) -> None:
    """Load, quarantine, clean and report the versions a micro-batch announces."""
    # Checkpointed: the ledger is read here and written below.
    versions = materialize(new_versions(spark, notices, base, batch_id))
    vlines = lines_of_versions(lines, versions.select(*VERSION, "arrival_id"))
    classified = classify_lines(vlines, keep=["arrival_id"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loaded = classified.filter(F.col("reason").isNull() | (F.col("reason") != "field_count"))
        raw = loaded.select("arrival_id", *LINE_KEY, *RAW_TRIP_COLUMNS)
        bad = classified.filter(F.col("reason").isNotNull()).select(
            "arrival_id", *LINE_KEY, "reason", "line"
        )
        good = classified.filter(F.col("reason").isNull())
        cleaned = clean_trips(good, keep_columns=["arrival_id", *LINE_KEY])
        per_version_lines = vlines.groupBy(*VERSION).agg(
            F.count_if(is_data_line(F.col("line_no")) & (field_count(F.col("line")) == 19))
            .cast("long").alias("loaded_lines"),
            F.count_if(is_data_line(F.col("line_no")) & (field_count(F.col("line")) != 19))
            .cast("long").alias("rejected_lines"),
        )
        per_version_bad = bad.groupBy(*VERSION).agg(F.count(F.lit(1)).cast("long").alias("quarantined_lines"))
        per_version_clean = cleaned.groupBy(*VERSION).agg(F.count(F.lit(1)).cast("long").alias("cleaned_rows"))
        report = (
            versions.select(*VERSION, "arrival_id")
            .join(per_version_lines, VERSION, "left")
            .join(per_version_bad, VERSION, "left")
            .join(per_version_clean, VERSION, "left")
            .select(
                *VERSION,
                "arrival_id",
                *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                  for c in ("loaded_lines", "rejected_lines", "quarantined_lines", "cleaned_rows")],
            )
        )
        write_batch_partition(raw, os.path.join(base, RAW), batch_id)
        write_batch_partition(bad, os.path.join(base, QUARANTINE), batch_id)
        write_batch_partition(cleaned, os.path.join(base, CLEANED), batch_id)
        write_batch_partition(report, os.path.join(base, REPORT), batch_id)
        # The ledger goes last: a version counts as loaded only once all of
        # its outputs for this micro-batch are written.
        write_batch_partition(versions, os.path.join(base, LEDGER), batch_id)
    finally:
        classified.unpersist()


def start_arrival_loader(spark: SparkSession, notices: DataFrame, lines: DataFrame, base: str,
                         available_now: bool = True, interval: str = "30 seconds"):
    """Start the loader over a notice stream; outputs and checkpoint go under ``base``.

    ``available_now=True`` processes every notice present and stops;
    otherwise the query keeps waiting for notices, triggering every ``interval``.
    """
    writer = notices.writeStream.foreachBatch(
        lambda batch, batch_id: process_notices(spark, batch, lines, base, batch_id)
    ).option("checkpointLocation", os.path.join(base, CHECKPOINT))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_until_idle(query) -> None:
    """Block until an available-now query has taken every notice."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# ---- reading the outputs ---------------------------------------------------------

RAW_DDL = "arrival_id long, file_key string, etag string, line_no long, " + ", ".join(
    f"`{c}` string" for c in RAW_TRIP_COLUMNS
)
QUARANTINE_DDL = "arrival_id long, file_key string, etag string, line_no long, reason string, line string"
CLEANED_DDL = (
    "file_key string, etag string, line_no long, vendor_id long, pick_up_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, passenger_count long, trip_distance_miles double, store_and_fwd_flag boolean, "
    "pu_location_id long, do_location_id long, fare_amount double, extra_surcharges double, mta_tax double, "
    "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
    "congestion_surcharge double, ingestion_time timestamp_ntz"
)
REPORT_DDL = ("file_key string, etag string, arrival_id long, loaded_lines long, rejected_lines long, "
              "quarantined_lines long, cleaned_rows long")


def loaded_raw(spark: SparkSession, base: str) -> DataFrame:
    return read_batches(spark, os.path.join(base, RAW), RAW_DDL).select(
        "arrival_id", *LINE_KEY, *RAW_TRIP_COLUMNS
    )


def loaded_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return read_batches(spark, os.path.join(base, QUARANTINE), QUARANTINE_DDL).drop(BATCH)


def loaded_cleaned(spark: SparkSession, base: str) -> DataFrame:
    return read_batches(spark, os.path.join(base, CLEANED), CLEANED_DDL).select(*LINE_KEY, *CLEANED_COLUMNS)


def load_report(spark: SparkSession, base: str) -> DataFrame:
    return read_batches(spark, os.path.join(base, REPORT), REPORT_DDL).select(
        *VERSION, "arrival_id", "loaded_lines", "rejected_lines", "quarantined_lines", "cleaned_rows"
    )
