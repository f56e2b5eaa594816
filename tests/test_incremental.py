"""Incremental jobs applied batch by batch equal the one-shot results."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck, rows_of
from tripflow.plans import incremental as INC
from tripflow.plans.dimensions import DIM_VENDOR_SQL, dim_locations
from tripflow.plans.cleaning import CLEANED_TRIPS_SQL
from tripflow.sources import tables


def _stamps(raw):
    return sorted(r[0] for r in raw.select("ingestion_time").distinct().collect())


def _upto(raw, stamp):
    return raw.filter(F.col("ingestion_time") <= F.lit(stamp))


def test_clean_by_stamp_in_steps(spark, small_dir, scratch):
    raw = tables.trip_records(spark, small_dir)
    stamps = _stamps(raw)
    for cut in (stamps[len(stamps) // 3], stamps[2 * len(stamps) // 3], stamps[-1], stamps[-1]):
        got = INC.clean_new_batches(spark, _upto(raw, cut), scratch)
    assert_same_rows(rows_of(got), duck(small_dir).sql(CLEANED_TRIPS_SQL).fetchall())


def test_vendor_upsert_in_steps(spark, small_dir, scratch):
    raw = tables.trip_records(spark, small_dir)
    stamps = _stamps(raw)
    INC.upsert_vendors(spark, _upto(raw, stamps[0]), scratch)
    INC.upsert_vendors(spark, raw, scratch)
    got = INC.upsert_vendors(spark, raw, scratch)
    assert_same_rows(rows_of(got), duck(small_dir).sql(DIM_VENDOR_SQL).fetchall())


def test_vendor_upsert_stops_at_null_vendor(spark, small_dir, scratch):
    raw = tables.trip_records(spark, small_dir)
    stamps = _stamps(raw)
    # The NULL vendor id in the last batch is made up for the test.
    broken = raw.withColumn(
        "VendorID", F.when(F.col("ingestion_time") == F.lit(stamps[-1]), F.lit(None)).otherwise(F.col("VendorID"))
    )
    try:
        INC.upsert_vendors(spark, broken, scratch)
        raised = False
    except ValueError:
        raised = True
    assert raised
    applied = spark.read.parquet(os.path.join(scratch, "applied")).count()
    assert applied == len(stamps) - 1


def test_zone_revenue_upsert_in_steps(spark, small_dir, scratch):
    raw = tables.trip_records(spark, small_dir)
    locations = dim_locations(tables.zone_lookup(spark, small_dir))
    stamps = _stamps(raw)
    INC.upsert_zone_revenue(spark, _upto(raw, stamps[len(stamps) // 2]), locations, scratch)
    INC.upsert_zone_revenue(spark, raw, locations, scratch)
    got = INC.upsert_zone_revenue(spark, raw, locations, scratch)
    expected = duck(small_dir).sql(INC.UPSERT_ZONE_REVENUE_SQL).fetchall()
    assert_same_rows(rows_of(got), expected)


def test_fact_ids_continue_across_runs(spark, small_dir, scratch):
    raw = tables.trip_records(spark, small_dir)
    stamps = _stamps(raw)
    INC.append_fact_batches(spark, _upto(raw, stamps[len(stamps) // 2]), scratch)
    INC.append_fact_batches(spark, raw, scratch)
    fact = INC.append_fact_batches(spark, raw, scratch)
    n = duck(small_dir).sql(f"SELECT COUNT(*) FROM ({CLEANED_TRIPS_SQL})").fetchall()[0][0]
    stats = fact.agg(F.min("trip_id"), F.max("trip_id"), F.countDistinct("trip_id"), F.count("*")).first()
    assert tuple(stats) == (1, n, n, n)
    per = fact.groupBy("ingestion_time").agg(F.min("trip_id").alias("lo"), F.max("trip_id").alias("hi"))
    spans = sorted((r.ingestion_time, r.lo, r.hi) for r in per.collect())
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))
    assert_same_rows(rows_of(fact.drop("trip_id")), duck(small_dir).sql(CLEANED_TRIPS_SQL).fetchall())


def test_rewritten_files_in_steps(spark, small_dir, scratch):
    notices = tables.file_arrivals(spark, small_dir)
    lines = tables.landed_lines(spark, small_dir)
    ordered = [r.arrival_id for r in notices.orderBy("arrived_at", "arrival_id").collect()]
    for k in range(1, len(ordered) + 1):
        got = INC.replace_rewritten(spark, notices.filter(F.col("arrival_id").isin(ordered[:k])), lines, scratch)
    got = INC.replace_rewritten(spark, notices, lines, scratch)
    assert_same_rows(rows_of(got), duck(small_dir).sql(INC.REPLACE_REWRITTEN_FILES_SQL).fetchall())


def test_new_version_without_lines_and_a_run_that_stops(spark, scratch, monkeypatch):
    """Made-up versions: a key's second one holds a header only, its third one is the first again."""
    data = ",".join(["1"] * 19)
    lines = spark.createDataFrame(
        [("k", "a", 1, "header"), ("k", "a", 2, data), ("k", "b", 1, "header"), ("j", "c", 1, "header"), ("j", "c", 2, data)],
        "file_key string, etag string, line_no long, line string",
    )

    def announced(*etags):
        rows = [(i, "j" if e == "c" else "k", e, f"2019-01-0{i + 1} 00:00:00") for i, e in enumerate(etags)]
        frame = spark.createDataFrame(rows, "arrival_id long, file_key string, etag string, arrived_at string")
        return frame.withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))

    def keys(df):
        return sorted(r.file_key for r in df.collect())

    assert keys(INC.replace_rewritten(spark, announced("a", "c"), lines, scratch)) == ["j", "k"]
    write = INC.write_batch_partition

    def stop_before_ledger(df, path, run):
        if path.endswith("current"):
            raise RuntimeError("stopped")
        write(df, path, run)

    with monkeypatch.context() as patch:
        patch.setattr(INC, "write_batch_partition", stop_before_ledger)
        with pytest.raises(RuntimeError, match="stopped"):
            INC.replace_rewritten(spark, announced("a", "c", "b"), lines, scratch)
    assert keys(INC.current_rows(spark, scratch)) == ["j", "k"]
    assert keys(INC.replace_rewritten(spark, announced("a", "c", "b"), lines, scratch)) == ["j"]
    assert keys(INC.replace_rewritten(spark, announced("a", "c", "b", "a"), lines, scratch)) == ["j", "k"]


def test_month_partitions_replace_only_batch_months(spark, small_dir, scratch):
    from tripflow.jobs import cleaned_trips

    cleaned = cleaned_trips(spark, small_dir)
    path = os.path.join(scratch, "by-month")
    INC.write_cleaned_by_month(spark, cleaned, path)
    january = cleaned.filter(F.month("pick_up_datetime") == 1).limit(5)
    got = {r.pickup_month: r.rows for r in INC.write_cleaned_by_month(spark, january, path).collect()}
    assert got == {"2019-01": 5}
    back = INC.read_cleaned_by_month(spark, path)
    others = back.filter(F.col("pickup_month") != "2019-01").count()
    assert others == cleaned.filter(F.date_format("pick_up_datetime", "yyyy-MM") != "2019-01").count()
