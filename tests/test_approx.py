"""Approximate summaries and sampling stay within their stated bounds."""

import math

from pyspark.sql import functions as F

from tripflow import jobs
from tripflow.functions.timeparts import minute_diff


def test_duration_quantiles_within_rank_error(spark, medium_dir):
    cleaned = jobs.cleaned_trips(spark, medium_dir)
    durations = {}
    for r in cleaned.select("pu_location_id", minute_diff("pick_up_datetime", "dropoff_datetime").alias("d")).collect():
        durations.setdefault(r.pu_location_id, []).append(r.d)
    for r in jobs.approx_duration_quantiles_by_zone(spark, medium_dir).collect():
        values = sorted(durations[r.pu_location_id])
        n = len(values)
        assert r.trips == n
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, v in enumerate(values) if v == q]
            assert positions and min(abs(pos - p * n) for pos in positions) <= 0.01 * n + 1


def test_distinct_routes_within_five_percent(spark, medium_dir):
    cleaned = jobs.cleaned_trips(spark, medium_dir)
    exact = {
        r.d: r.n for r in cleaned.groupBy(F.to_date("pick_up_datetime").alias("d")).agg(
            F.count_distinct(F.struct(F.coalesce(F.col("pu_location_id"), F.lit(-1)),
                                      F.coalesce(F.col("do_location_id"), F.lit(-1)))).alias("n")
        ).collect()
    }
    for r in jobs.approx_distinct_routes_per_day(spark, medium_dir).collect():
        assert abs(r.approx_routes - exact[r.pickup_date]) <= max(0.05 * exact[r.pickup_date], 1)


def test_heavy_hitters(spark, medium_dir):
    cleaned = jobs.cleaned_trips(spark, medium_dir)
    n = cleaned.count()
    exact = {r.pu_location_id: r.c for r in cleaned.groupBy("pu_location_id").agg(F.count("*").alias("c")).collect()}
    got = {r.pu_location_id: r.approx_trips for r in jobs.approx_top_pickup_zones(spark, medium_dir).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_stratified_sample_bounds(spark, medium_dir):
    cleaned = jobs.cleaned_trips(spark, medium_dir)
    sample = jobs.stratified_trip_sample(spark, medium_dir)
    assert sample.exceptAll(cleaned).count() == 0
    sizes = {r.pu_location_id: r.c for r in cleaned.groupBy("pu_location_id").agg(F.count("*").alias("c")).collect()}
    kept = {r.pu_location_id: r.c for r in sample.groupBy("pu_location_id").agg(F.count("*").alias("c")).collect()}
    for k, n in sizes.items():
        got = kept.get(k, 0)
        if n <= 200:
            assert got == n
        else:
            assert abs(got - 200) <= 4 * math.sqrt(200) + 1
    again = jobs.stratified_trip_sample(spark, medium_dir)
    assert again.exceptAll(sample).count() == 0 and sample.exceptAll(again).count() == 0
