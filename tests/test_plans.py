"""Physical plans of the trip jobs stay JVM-side, parallel and pruned."""

import pytest

from tripflow import jobs
from tripflow.schemas import RAW_TRIP_COLUMNS
from tripflow.sources import landed, tables

TRIP_JOBS = [
    "clean_trips", "most_profitable_zones", "passenger_counts_per_zone", "most_profitable_hour_per_zone",
    "most_profitable_zones_pairs", "passenger_counts_per_zone_pairs", "most_profitable_hour_per_zone_pairs",
    "build_dim_trip_time_pairs", "time_pair_fanout_report", "zone_to_zone_flows", "revenue_by_borough_day",
    "hourly_demand_by_zone", "exact_duplicate_trips", "dedupe_reloaded_batches", "quarantine_bad_lines",
    "load_trip_files", "speed_outliers", "rolling_7day_revenue_by_zone", "daily_revenue_anomalies",
]


def unpublished(spark, source_dir, name):
    """What the job computes, rather than the stored table that it returns."""
    if name == "load_trip_files":
        return landed.load_trip_lines(tables.landed_lines(spark, source_dir))
    job = getattr(jobs, name)
    build = getattr(job, "__wrapped__", None)
    return build(spark, source_dir, jobs.open_database(spark)) if build else job(spark, source_dir)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TRIP_JOBS)
def test_no_python_and_no_single_partition(spark, small_dir, name):
    plan = _plan(unpublished(spark, small_dir, name))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # The only single-partition exchange allowed is the one gathering the
    # row counts per partition or file that dense ids are offset by.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            counts = any(f"keys=[{key}#" in lines[i + 1] for key in ("_part", "_file"))
            assert counts and "HashAggregate" in lines[i + 1], line


def test_mart_reads_only_needed_columns(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(unpublished(spark, small_dir, "most_profitable_zones"))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "ReadSchema: struct<tpep_pickup_datetime:string,tpep_dropoff_datetime:string," \
           "passenger_count:string,PULocationID:string,total_amount:string>" in plan
    assert "BroadcastHashJoin" in plan


def test_search_for_fast_trips_is_compiled(spark, small_dir):
    """The JVM interprets methods of more than 8,000 bytes, which is many times slower."""
    stages = jobs.speed_outliers(spark, small_dir)._jdf.queryExecution().debug().codegenToSeq()
    assert stages.size() == 1 and stages.head()._3().maxMethodCodeSize() < 8000


def test_a_line_is_split_once_for_all_its_fields(spark, small_dir):
    spark.conf.set("spark.sql.maxPlanStringLength", "1000000")
    plan = _plan(landed.classify_lines(tables.landed_lines(spark, small_dir)).select(*RAW_TRIP_COLUMNS))
    spark.conf.unset("spark.sql.maxPlanStringLength")
    assert plan.count("split(") == 1
