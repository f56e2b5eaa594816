"""Strict parsing, safe publishing and results without caps, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tripflow import jobs
from tripflow.functions import parsing as P
from tripflow.operators.components import connected_components
from tripflow.plans.analytics import approx_distinct_routes_per_day
from tripflow.plans.cleaning import clean_trips
from tripflow.plans.clustering import demand_clusters
from tripflow.schemas import RAW_TRIP_COLUMNS
from tripflow.sources.landed import quarantine
from tripflow.sources.tablestore import ensure_database, replace_table


def test_only_decimal_numbers_and_full_dates_parse(spark):
    texts = ["5", "-.5", "6.", "1e3", " 7 ", "5d", "7F", "NaN", "Infinity", "0x1p3", "", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(P.try_number("t")).collect()] == [5.0, -0.5, 6.0, 1000.0, 7.0] + [None] * 7
    times = ["2019-01-05 07:00:00", "2019-01-05", "2019-01", "2019", "2019-02-30 10:00:00", "N/A"]
    frame = spark.createDataFrame([(t,) for t in times], "t string")
    assert [r[0] is not None for r in frame.select(P.try_datetime("t")).collect()] == [True, True, False, False, False, False]


@pytest.mark.parametrize("column, text", [
    ("passenger_count", "NaN"), ("passenger_count", "1e30"), ("fare_amount", "5d"),
    ("total_amount", "Infinity"), ("tpep_pickup_datetime", "2019-01"), ("ingestion_time", "2019-01"),
])
def test_malformed_values_fail_cleaning_and_are_quarantined(spark, column, text):
    row = {c: "1" for c in RAW_TRIP_COLUMNS}
    row.update({c: "2019-01-05 07:00:00" for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "ingestion_time")})
    row[column] = text
    raw = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row))
    with pytest.raises(Exception, match="unparsable"):
        clean_trips(raw).collect()
    lines = spark.createDataFrame([("k", "e", 2, ",".join(row.values()))], "file_key string, etag string, line_no long, line string")
    assert quarantine(lines).first().reason == column


def test_sums_keep_large_and_fine_amounts(spark):
    for values, total in (([0.1] * 10, 1.0), ([1e30, 5.0], 1e30), ([1e40, 1.0], 1e40), ([1e-7, 2e-7], 3e-7)):
        frame = spark.createDataFrame([(v,) for v in values], "v double")
        assert frame.agg(P.money_sum("v")).first()[0] == pytest.approx(total, rel=1e-12)
    assert spark.createDataFrame([(None,)], "v double").agg(P.money_sum("v")).first()[0] is None


def test_failed_write_leaves_the_old_table(spark, scratch):
    ensure_database(spark, "strictness", scratch)
    replace_table(spark.range(3), "strictness.kept")
    broken = spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("bad row"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="bad row"):
        replace_table(broken, "strictness.kept")
    assert spark.table("strictness.kept").count() == 3
    replace_table(spark.table("strictness.kept").where("id > 0"), "strictness.kept")
    assert spark.table("strictness.kept").count() == 2


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1500).select("id", (F.col("id") + 1).alias("next"))
    apart = spark.createDataFrame([(5001, 5000), (6000, 6000), (None, 1)], "id long, next long")
    found = connected_components(chain.union(apart)).groupBy("component").count().collect()
    assert {tuple(r) for r in found} == {(0, 1501), (5000, 2), (6000, 1)}


def test_null_ends_of_routes_are_values(spark):
    rows = [(None, 5), (5, None), (5, 5), (None, None)]
    trips = spark.createDataFrame(rows, "pu_location_id long, do_location_id long").withColumn(
        "pick_up_datetime", F.lit("2019-01-05 07:00:00").cast("timestamp_ntz")
    )
    assert approx_distinct_routes_per_day(trips).first().approx_routes == 4


def test_one_zone_is_one_cluster(spark):
    trips = spark.range(40).select(
        F.lit(7).cast("long").alias("pu_location_id"), F.lit("2019-01-05 07:00:00").cast("timestamp_ntz").alias("pick_up_datetime")
    )
    assert [tuple(r) for r in demand_clusters(trips).collect()] == [(7, 0)]


def test_layer_jobs_publish_their_table(spark, small_dir, scratch):
    ensure_database(spark, "layer_test", scratch)
    returned = jobs.build_dim_locations(spark, small_dir, database="layer_test")
    assert returned.count() == spark.table("layer_test.dim_locations").count() > 0
    again = jobs.build_dim_locations(spark, small_dir, database="layer_test")
    assert again.count() == spark.table("layer_test.dim_locations").count()


def test_loads_fill_the_raw_tables(spark, small_dir, scratch):
    ensure_database(spark, "load_test", scratch)
    bad = jobs.quarantine_bad_lines(spark, small_dir, database="load_test").count()
    good = spark.table("load_test.raw_trip_lines").count()
    lines = jobs.load_reject_report(spark, small_dir).agg(F.sum("data_lines")).first()[0]
    assert bad > 0 and bad + good == lines
    loaded = spark.table("load_test.raw_trip_lines").count() + jobs.load_reject_report(spark, small_dir).agg(F.sum("loaded_lines")).first()[0]
    assert jobs.load_trip_files(spark, small_dir, database="load_test").count() == loaded


def test_sample_does_not_depend_on_file_splits(spark, medium_dir):
    def sample():
        return sorted(map(tuple, jobs.stratified_trip_sample(spark, medium_dir).collect()), key=repr)

    whole = sample()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    split = sample()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert whole == split and whole
