"""Properties that tie the star schema's tables to each other."""

from pyspark.sql import functions as F

from tripflow import jobs
from tripflow.plans.marts import pickup_matches


def test_marts_agree_with_each_other(spark, medium_dir):
    for zones, hours, counts in (
        (jobs.most_profitable_zones, jobs.most_profitable_hour_per_zone, jobs.passenger_counts_per_zone),
        (jobs.most_profitable_zones_pairs, jobs.most_profitable_hour_per_zone_pairs,
         jobs.passenger_counts_per_zone_pairs),
    ):
        by_zone = {r.pick_up_zone: r.total_profit for r in zones(spark, medium_dir).collect()}
        summed = hours(spark, medium_dir).groupBy("pick_up_zone").agg(F.sum("total_profit").alias("t"))
        for r in summed.collect():
            assert abs(r.t - by_zone[r.pick_up_zone]) < 1e-6
        assert set(by_zone) == {r.pick_up_zone for r in summed.collect()}
        total = counts(spark, medium_dir).agg(F.sum("count_passengers")).first()[0]
        if zones is jobs.most_profitable_zones_pairs:
            matched = pickup_matches(jobs.cleaned_trips(spark, medium_dir),
                                     jobs.location_rows(spark, medium_dir)).count()
        else:
            fact = jobs.build_fct_taxi_trips(spark, medium_dir)
            matched = pickup_matches(fact, jobs.location_rows(spark, medium_dir)).count()
        assert total == matched
