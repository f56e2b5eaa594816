"""Streams over notices that arrive in several files, with stops and restarts."""

import os
import shutil

from helpers import assert_same_rows, duck, rows_of
from tripflow import jobs
from tripflow.plans.dimensions import dim_locations
from tripflow.sources import tables
from tripflow.streaming import aggregates as SA
from tripflow.streaming import arrivals as SR
from tripflow.streaming import reference_sql as R


def _drip_notices(spark, source_dir, notices_dir, upto):
    """Copy the notices ranked ``upto`` (exclusive) so far into their own files."""
    notices = tables.file_arrivals(spark, source_dir).orderBy("arrived_at", "arrival_id").collect()
    for i, n in enumerate(notices[:upto]):
        target = os.path.join(notices_dir, f"notice-{i:04d}")
        if not os.path.exists(target):
            spark.createDataFrame([n], tables.file_arrivals(spark, source_dir).schema).coalesce(1).write.parquet(target)
    return len(notices)


def _stream(spark, notices_dir):
    return SR.notice_stream(spark, notices_dir + "/*", max_files_per_trigger=1)


def test_loader_survives_restarts(spark, small_dir, scratch):
    notices_dir, base = os.path.join(scratch, "notices"), os.path.join(scratch, "out")
    lines = tables.landed_lines(spark, small_dir)
    total = _drip_notices(spark, small_dir, notices_dir, 2)
    SR.run_until_idle(SR.start_arrival_loader(spark, _stream(spark, notices_dir), lines, base))
    _drip_notices(spark, small_dir, notices_dir, total)
    SR.run_until_idle(SR.start_arrival_loader(spark, _stream(spark, notices_dir), lines, base))
    # A third start with nothing new changes nothing.
    SR.run_until_idle(SR.start_arrival_loader(spark, _stream(spark, notices_dir), lines, base))
    con = duck(small_dir)
    assert_same_rows(rows_of(SR.loaded_raw(spark, base)), con.sql(R.LOAD_ON_ARRIVAL_SQL).fetchall())
    assert_same_rows(rows_of(SR.loaded_cleaned(spark, base)), con.sql(R.STREAM_CLEAN_TRIPS_SQL).fetchall())
    assert_same_rows(rows_of(SR.load_report(spark, base)), con.sql(R.STREAM_LOAD_MONITOR_SQL).fetchall())


def test_replayed_micro_batch_replaces_its_output(spark, small_dir, scratch):
    base = os.path.join(scratch, "out")
    lines = tables.landed_lines(spark, small_dir)
    notices = tables.file_arrivals(spark, small_dir)
    SR.process_notices(spark, notices, lines, base, 0)
    SR.process_notices(spark, notices, lines, base, 0)
    assert_same_rows(rows_of(SR.loaded_raw(spark, base)), duck(small_dir).sql(R.LOAD_ON_ARRIVAL_SQL).fetchall())
    # A later micro-batch announcing the same versions loads nothing.
    SR.process_notices(spark, notices, lines, base, 1)
    assert SR.loaded_raw(spark, base).count() == duck(small_dir).sql(
        f"SELECT COUNT(*) FROM ({R.LOAD_ON_ARRIVAL_SQL})").fetchall()[0][0]


def test_hourly_windows_step_by_step(spark, small_dir, scratch):
    notices_dir, base = os.path.join(scratch, "notices"), os.path.join(scratch, "out")
    lines = tables.landed_lines(spark, small_dir)
    total = _drip_notices(spark, small_dir, notices_dir, 1)
    SR.run_until_idle(SA.start_hourly_windows(spark, _stream(spark, notices_dir), lines, base))
    _drip_notices(spark, small_dir, notices_dir, total)
    SR.run_until_idle(SA.start_hourly_windows(spark, _stream(spark, notices_dir), lines, base))
    expected = duck(small_dir).sql(R.STREAM_HOURLY_ZONE_WINDOWS_SQL).fetchall()
    assert_same_rows(rows_of(SA.hourly_windows(spark, base)), expected)


def test_hourly_windows_read_each_line_once(spark, small_dir, scratch):
    lines, read = tables.landed_lines(spark, small_dir), spark.sparkContext.accumulator(0)
    stored = set(spark.sparkContext._jsc.getPersistentRDDs())

    def counted(row):
        read.add(1)
        return row

    seen = spark.createDataFrame(lines.rdd.map(counted), lines.schema)
    SA.process_window_batch(spark, tables.file_arrivals(spark, small_dir), seen, scratch, 0)
    assert read.value == lines.count()
    expected = duck(small_dir).sql(R.STREAM_HOURLY_ZONE_WINDOWS_SQL).fetchall()
    assert_same_rows(rows_of(SA.hourly_windows(spark, scratch)), expected)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= stored


def test_zone_revenue_stream_restarts_without_double_counting(spark, small_dir, scratch):
    notices_dir, base = os.path.join(scratch, "notices"), os.path.join(scratch, "out")
    lines = tables.landed_lines(spark, small_dir)
    locations = dim_locations(tables.zone_lookup(spark, small_dir))
    total = _drip_notices(spark, small_dir, notices_dir, 2)
    SR.run_until_idle(SA.start_zone_revenue(spark, _stream(spark, notices_dir), lines, locations, base))
    _drip_notices(spark, small_dir, notices_dir, total)
    SR.run_until_idle(SA.start_zone_revenue(spark, _stream(spark, notices_dir), lines, locations, base))
    # A replayed micro-batch replaces its own snapshot.
    SA.process_zone_revenue_batch(spark, tables.file_arrivals(spark, small_dir), lines, locations, base, 1)
    got = SA.zone_revenue(spark, base)
    assert_same_rows(rows_of(got), duck(small_dir).sql(R.STREAM_ZONE_REVENUE_SQL).fetchall())


def test_notice_table_may_be_a_folder_of_files(spark, small_dir, scratch):
    shutil.copy(tables.table_path(small_dir, tables.LANDED_LINES), scratch)
    notices = tables.file_arrivals(spark, small_dir)
    notices.repartition(3).write.parquet(tables.table_path(scratch, tables.FILE_ARRIVALS))
    expected = duck(small_dir).sql(R.STREAM_CLEAN_TRIPS_SQL).fetchall()
    assert expected
    assert_same_rows(rows_of(jobs.stream_clean_trips(spark, scratch)), expected)


def test_no_notices_give_an_empty_cleaned_table(spark, small_dir, scratch):
    SR.process_notices(spark, tables.file_arrivals(spark, small_dir), tables.landed_lines(spark, small_dir), scratch, 0)
    empty = SR.loaded_cleaned(spark, os.path.join(scratch, "none"))
    assert empty.count() == 0 and empty.dtypes == SR.loaded_cleaned(spark, scratch).dtypes
