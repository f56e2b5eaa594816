"""Continuously maintained aggregates over the arrival stream.

``start_zone_revenue`` keeps pickup-zone trips and revenue: each
micro-batch reads only the lines of the file versions it announces (the
batch's keys are pushed to the landed-lines scan), cleans them, sums them per
zone and merges the sums into a snapshot written under the micro-batch's own
partition.  A replayed micro-batch rewrites that snapshot from the previous
one, so restarts never double count.

``start_hourly_windows`` keeps hourly pickup windows per location id with an
explicit per-step watermark: each file version is one step, and a row is
dropped when its pickup is older than the latest pickup of all earlier steps
minus the allowed lateness.  Open windows, closed windows and progress are
written per micro-batch like the loader's outputs, so a re-run micro-batch
replaces its own state; window state is bounded because closed windows leave it.
"""

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.parsing import money_sum
from tripflow.functions.timeparts import hour_start
from tripflow.operators.joins import bounded_broadcast
from tripflow.plans.cleaning import clean_trips
from tripflow.plans.marts import pickup_matches
from tripflow.schemas import RAW_TRIP_COLUMNS
from tripflow.session import materialize
from tripflow.sources.landed import VERSION, classify_lines, lines_of_versions
from tripflow.sources.batches import BATCH, latest_batch, read_batches, write_batch_partition
from tripflow.streaming.arrivals import CHECKPOINT, LEDGER, new_versions


ZONE_DDL = "pick_up_zone string, trips long, amount double"
ZONES = "zone_revenue"


def process_zone_revenue_batch(spark: SparkSession, notices: DataFrame, lines: DataFrame,
                               locations: DataFrame, base: str, batch_id: int) -> None:
    """Add the trips of the versions a micro-batch announces to the zone totals.

    Only the new versions' lines are read; the merged totals are written as
    this micro-batch's snapshot, so a replayed micro-batch rewrites the same
    snapshot from the same previous one and nothing is counted twice.
    """
    versions = materialize(new_versions(spark, notices, base, batch_id))
    good = classify_lines(lines_of_versions(lines, versions.select(*VERSION))).filter(
        F.col("reason").isNull()
    )
    matched = pickup_matches(clean_trips(good), locations)
    batch_totals = matched.groupBy(F.col("zone").alias("pick_up_zone")).agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        money_sum("total_amount").alias("amount"),
    )
    before = latest_batch(read_batches(spark, os.path.join(base, ZONES), ZONE_DDL, before=batch_id)).drop(BATCH)
    merged = before.unionByName(batch_totals).groupBy("pick_up_zone").agg(
        F.sum("trips").cast("long").alias("trips"), money_sum("amount").alias("amount")
    )
    write_batch_partition(merged, os.path.join(base, ZONES), batch_id)
    write_batch_partition(versions, os.path.join(base, LEDGER), batch_id)


def start_zone_revenue(spark: SparkSession, notices: DataFrame, lines: DataFrame, locations: DataFrame,
                       base: str, available_now: bool = True, interval: str = "30 seconds"):
    """Keep pickup-zone trips and revenue current as notices stream in."""
    writer = notices.writeStream.foreachBatch(
        lambda batch, batch_id: process_zone_revenue_batch(spark, batch, lines, locations, base, batch_id)
    ).option("checkpointLocation", os.path.join(base, CHECKPOINT))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def zone_revenue(spark: SparkSession, base: str) -> DataFrame:
    """The current totals: the snapshot of the last micro-batch."""
    latest = latest_batch(read_batches(spark, os.path.join(base, ZONES), ZONE_DDL))
    return latest.select("pick_up_zone", "trips", F.col("amount").alias("total_profit"))


# ---- hourly windows with a per-step watermark ---------------------------------------

OPEN = "open_windows"
CLOSED = "closed_windows"
PROGRESS = "progress"
WINDOW_DDL = "pu_location_id long, window_start timestamp_ntz, trips long, revenue double"
PROGRESS_DDL = "max_pickup timestamp_ntz"


def process_window_batch(spark: SparkSession, notices: DataFrame, lines: DataFrame, base: str,
                         batch_id: int, lateness_hours: int = 24) -> None:
    # Checkpointed: the ledger is read here and written below.
    versions = materialize(new_versions(spark, notices, base, batch_id))
    # Steps are versions in order of their first notice; one micro-batch
    # holds few versions, so numbering them in one ordered window is cheap.
    steps = versions.withColumn(
        "step", F.row_number().over(Window.orderBy("first_arrived_at", "arrival_id"))
    )
    steps = bounded_broadcast(steps.select(*VERSION, "step")).persist()
    good = classify_lines(lines_of_versions(lines, steps), keep=["step"]).filter(F.col("reason").isNull())
    # Cleaning splits and checks the whole line again wherever it names a field,
    # so the fields are stored, on disk as they grow with the micro-batch.
    rows = good.select("step", *RAW_TRIP_COLUMNS).persist(StorageLevel.DISK_ONLY)
    timely = clean_trips(rows, keep_columns=["step"]).filter(F.col("pick_up_datetime") <= F.col("ingestion_time"))

    # The watermark of step s is the latest pickup of every earlier step,
    # micro-batches before this one included (as step 0), minus the lateness.
    before = read_batches(spark, os.path.join(base, PROGRESS), PROGRESS_DDL, before=batch_id)
    carried = latest_batch(before).select(F.lit(0).alias("step"), F.col("max_pickup").alias("step_max"))
    step_max = timely.groupBy("step").agg(F.max("pick_up_datetime").alias("step_max"))
    # Checkpointed, so that one job fills the stored rows before others need them.
    all_steps = materialize(carried.unionByName(step_max.select(F.col("step").cast("int"), "step_max")))
    earlier = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    lateness = F.expr(f"INTERVAL {int(lateness_hours)} HOURS")
    marks = all_steps.select("step", (F.max("step_max").over(earlier) - lateness).alias("watermark"))
    kept = timely.join(F.broadcast(marks), on="step", how="left").filter(
        F.col("watermark").isNull() | (F.col("pick_up_datetime") >= F.col("watermark"))
    )
    batch_windows = kept.groupBy("pu_location_id", hour_start("pick_up_datetime").alias("window_start")).agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        money_sum("total_amount").alias("revenue"),
    )
    open_before = latest_batch(
        read_batches(spark, os.path.join(base, OPEN), WINDOW_DDL, before=batch_id)
    ).drop(BATCH)
    merged = open_before.unionByName(batch_windows).groupBy("pu_location_id", "window_start").agg(
        F.sum("trips").cast("long").alias("trips"), money_sum("revenue").alias("revenue")
    )
    new_max = all_steps.agg(F.max("step_max").alias("max_pickup"))
    # A one-row table joined on a constant key: the watermark after this batch.
    mark = F.broadcast(new_max.select(F.lit(1).alias("_k"), (F.col("max_pickup") - lateness).alias("_wm")))
    flagged = merged.withColumn("_k", F.lit(1)).join(mark, on="_k", how="left").withColumn(
        "_closed", F.coalesce(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.col("_wm"), F.lit(False))
    ).drop("_k", "_wm").persist(StorageLevel.DISK_ONLY)
    try:
        write_batch_partition(flagged.filter("_closed").drop("_closed"), os.path.join(base, CLOSED), batch_id)
        write_batch_partition(flagged.filter("NOT _closed").drop("_closed"), os.path.join(base, OPEN), batch_id)
        write_batch_partition(new_max, os.path.join(base, PROGRESS), batch_id)
        write_batch_partition(versions, os.path.join(base, LEDGER), batch_id)
    finally:
        for stored in (flagged, rows, steps):
            stored.unpersist()


def start_hourly_windows(spark: SparkSession, notices: DataFrame, lines: DataFrame, base: str,
                         lateness_hours: int = 24, available_now: bool = True,
                         interval: str = "30 seconds"):
    writer = notices.writeStream.foreachBatch(
        lambda batch, batch_id: process_window_batch(spark, batch, lines, base, batch_id, lateness_hours)
    ).option("checkpointLocation", os.path.join(base, CHECKPOINT))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def hourly_windows(spark: SparkSession, base: str) -> DataFrame:
    """Every window so far: those closed and those still open."""
    closed = read_batches(spark, os.path.join(base, CLOSED), WINDOW_DDL).drop(BATCH)
    still_open = latest_batch(read_batches(spark, os.path.join(base, OPEN), WINDOW_DDL)).drop(BATCH)
    return closed.unionByName(still_open).select(
        "pu_location_id", "window_start", "trips", "revenue"
    )
