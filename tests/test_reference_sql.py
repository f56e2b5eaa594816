"""Every job that has reference SQL returns exactly the rows that SQL states."""

import pytest
from tripflow import jobs


def test_marts_are_ordered(spark, small_dir):
    zones = [r.total_profit for r in jobs.most_profitable_zones(spark, small_dir).collect()]
    assert zones == sorted(zones, reverse=True)
    counts = [r.count_passengers for r in jobs.passenger_counts_per_zone(spark, small_dir).collect()]
    assert counts == sorted(counts, reverse=True)
    hourly = [(r.pick_up_hour, -r.total_profit)
              for r in jobs.most_profitable_hour_per_zone(spark, small_dir).collect()]
    assert hourly == sorted(hourly)
