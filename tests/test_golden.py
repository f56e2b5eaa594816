"""The eight-line trip file and five-line zone file through the whole pipeline.

The rows are made up for the test; each pins down one cleaning or modelling
rule (see the comments beside them).
"""

import os
from datetime import datetime

import pytest

from tripflow.plans.elt import run_elt
from tripflow.schemas import SOURCE_SCHEMA
from tripflow.sources import csv_files as CSV
from tripflow.sources.lookup import load_lookup_lines
from tripflow.sources.tablestore import qualified

TRIPS_CSV = """VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge
1,2019-01-07 08:00:00,2019-01-07 08:10:00,1,1.50,1,N,1,2,1,8,0.5,0.5,0.7,0,0.3,10,
2,2019-01-07 08:00:00,2019-01-07 08:10:00,2,3.10,1,Y,2,1,1,16,0.5,0.5,0.2,0,0.3,20,2.5
4,2019-01-07 09:00:59,2019-01-07 09:01:00,0,.10,1,,1,1,3,-1.2,-0.5,-0.5,0,0,-0.3,-5,-2.5
1,2019-01-07 23:55:00,2019-01-08 00:05:00,1,2.00,1,N,1,2,1,97.7,0.5,0.5,0,0,0.3,99,0
2,2019-02-01 00:05:00,2019-01-31 23:55:00,1,1.00,1,n,3,1,2,5.7,0.5,0.5,0,0,0.3,7,0
1,2019-01-07 10:00:00,2019-01-07 10:20:00,1,9.00,1,N,999,1,1,48.7,0.5,0.5,0,0,0.3,50,0
1,2019-01-07 11:00:00,,1,1.00,1,N,1,2,1,4.7,0.5,0.5,0,0,0.3,6,0
1,2019-01-07 12:00:00,truncated
"""
# Rows 1 and 2 share both times (fan-out); 3 is a refund with vendor 4, zero
# passengers and no flag; 4 crosses midnight (dropped); 5 ends before it
# starts (kept); 6 has an unknown location; 7 has no dropoff; 8 is truncated.

ZONES = [
    '"LocationID","Borough","Zone","service_zone"',
    '1,"North","Harbor","Core"',
    '2,"North","Market","Core"',
    '3,"South","Market","Outer"',
    '4,"South","Hills","Outer"',
    '5,"South"',
]


@pytest.fixture
def golden_inputs(spark, scratch):
    path = os.path.join(scratch, "trips.csv")
    with open(path, "w") as f:
        f.write(TRIPS_CSV)
    source = spark.read.schema(SOURCE_SCHEMA).options(**CSV.READ_OPTIONS).csv(path)
    landing = os.path.join(scratch, "landing")
    CSV.land_csv(CSV.stamp_batch(source, at=datetime(2019, 2, 1, 0, 0, 0, 123456)), landing)
    raw = CSV.scan_trip_csv(spark, landing)
    lines = spark.createDataFrame([(i + 1, line) for i, line in enumerate(ZONES)], "line_no long, line string")
    return raw, load_lookup_lines(lines)


def _table(spark, db, name):
    return [tuple(r) for r in spark.table(qualified(db, name)).collect()]


def test_golden_trip_grain(spark, scratch, golden_inputs):
    raw, lookup = golden_inputs
    counts = dict(
        (r.table_name, r.row_count)
        for r in run_elt(spark, raw, lookup, "golden_trip", os.path.join(scratch, "wh"), "trip").collect()
    )
    assert counts == {
        "raw_taxi_trips": 7, "taxi_trips_cleaned": 5, "dim_vendor": 3, "dim_trip_time": 5,
        "dim_locations": 4, "fct_taxi_trips": 7, "fct_taxi_trips_final": 7,
        "most_profitable_zones": 2, "passenger_counts_per_zone": 4, "most_profitable_hour_per_zone": 4,
    }
    assert sorted(_table(spark, "golden_trip", "most_profitable_zones")) == [(25.0, "Harbor"), (47.0, "Market")]
    assert sorted(_table(spark, "golden_trip", "passenger_counts_per_zone"), key=repr) == sorted(
        [(1, "Harbor", 2), (2, "Market", 2), (None, "Harbor", 1), (1, "Market", 1)], key=repr
    )
    assert sorted(_table(spark, "golden_trip", "most_profitable_hour_per_zone")) == sorted(
        [(0, "Market", 7.0), (8, "Market", 40.0), (8, "Harbor", 20.0), (9, "Harbor", 5.0)]
    )
    vendors = dict(_table(spark, "golden_trip", "dim_vendor"))
    assert vendors == {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "unknown"}
    final_ids = sorted(r[-1] for r in _table(spark, "golden_trip", "fct_taxi_trips_final"))
    assert final_ids == list(range(1, 8))
    times = spark.table(qualified("golden_trip", "dim_trip_time"))
    late = times.filter("pick_up_month = 'Feb'").collect()
    assert [(r.pick_up_day, r.dropoff_day, r.dropoff_month, r.duration_minutes) for r in late] == [
        ("Fri", "Thu", "Jan", -10)
    ]
    one_second = times.filter("pick_up_hour = 9").collect()
    assert [r.duration_minutes for r in one_second] == [1]


def test_golden_pair_grain(spark, scratch, golden_inputs):
    raw, lookup = golden_inputs
    counts = dict(
        (r.table_name, r.row_count)
        for r in run_elt(spark, raw, lookup, "golden_pair", os.path.join(scratch, "wh"), "pair").collect()
    )
    assert counts["dim_trip_time"] == 4
    assert counts["fct_taxi_trips"] == 5 and counts["fct_taxi_trips_final"] == 5
    assert sorted(_table(spark, "golden_pair", "most_profitable_zones")) == [(15.0, "Harbor"), (27.0, "Market")]
    assert sorted(_table(spark, "golden_pair", "passenger_counts_per_zone"), key=repr) == sorted(
        [(1, "Harbor", 1), (2, "Market", 1), (None, "Harbor", 1), (1, "Market", 1)], key=repr
    )
    assert sorted(_table(spark, "golden_pair", "most_profitable_hour_per_zone")) == sorted(
        [(0, "Market", 7.0), (8, "Market", 20.0), (8, "Harbor", 10.0), (9, "Harbor", 5.0)]
    )


def test_rerun_replaces_tables(spark, scratch, golden_inputs):
    raw, lookup = golden_inputs
    where = os.path.join(scratch, "wh")
    first = sorted(tuple(r) for r in run_elt(spark, raw, lookup, "golden_rerun", where).collect())
    second = sorted(tuple(r) for r in run_elt(spark, raw, lookup, "golden_rerun", where).collect())
    assert first == second


def test_header_only_file_gives_empty_tables(spark, scratch):
    path = os.path.join(scratch, "empty.csv")
    with open(path, "w") as f:
        f.write(TRIPS_CSV.splitlines()[0] + "\n")
    source = spark.read.schema(SOURCE_SCHEMA).options(**CSV.READ_OPTIONS).csv(path)
    raw = CSV.stamp_batch(source, at=datetime(2019, 2, 1))
    lookup = load_lookup_lines(
        spark.createDataFrame([(i + 1, line) for i, line in enumerate(ZONES)], "line_no long, line string")
    )
    counts = dict(
        (r.table_name, r.row_count)
        for r in run_elt(spark, raw, lookup, "golden_empty", os.path.join(scratch, "wh")).collect()
    )
    assert all(v == 0 for k, v in counts.items() if k != "dim_locations")
    assert spark.table(qualified("golden_empty", "fct_taxi_trips_final")).columns[-1] == "trip_id"


def test_hour_mart_from_published_star(spark, scratch, golden_inputs):
    from tripflow.plans.marts import hour_zone_revenue_from_star

    raw, lookup = golden_inputs
    run_elt(spark, raw, lookup, "golden_star", os.path.join(scratch, "wh"), "trip")
    got = hour_zone_revenue_from_star(
        spark.table(qualified("golden_star", "fct_taxi_trips_final")),
        spark.table(qualified("golden_star", "dim_locations")),
        spark.table(qualified("golden_star", "dim_trip_time")),
    )
    assert sorted(_table_rows(got)) == sorted(_table(spark, "golden_star", "most_profitable_hour_per_zone"))


def _table_rows(df):
    return [tuple(r) for r in df.collect()]


def test_pipeline_from_landed_files(spark, scratch):
    from tripflow.plans.elt import run_elt_from_files

    trips = os.path.join(scratch, "trips.csv")
    with open(trips, "w") as f:
        f.write(TRIPS_CSV)
    source = spark.read.schema(SOURCE_SCHEMA).options(**CSV.READ_OPTIONS).csv(trips)
    landing = os.path.join(scratch, "landing")
    CSV.land_csv(CSV.stamp_batch(source, at=datetime(2019, 2, 1)), landing)
    zones = os.path.join(scratch, "zones.csv")
    with open(zones, "w") as f:
        f.write("\n".join(ZONES) + "\n")
    counts = dict(
        (r.table_name, r.row_count)
        for r in run_elt_from_files(spark, landing, zones, "golden_files", os.path.join(scratch, "wh")).collect()
    )
    assert counts["raw_taxi_trips"] == 7 and counts["dim_locations"] == 4
    assert sorted(_table(spark, "golden_files", "most_profitable_zones")) == [(25.0, "Harbor"), (47.0, "Market")]
