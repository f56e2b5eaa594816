"""Matched trips, file layout and file changes against brute force on small made-up trips."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from helpers import duck
from test_boundaries import raw_rows
from tripflow import jobs
from tripflow.plans import features, layout, matching
from tripflow.plans.cleaning import clean_trips
from tripflow.plans.operations import MONEY
from tripflow.session import saved


@pytest.fixture(scope="module")
def trips(spark):
    """Two in three trips share one route; times lie close to hour borders, and some rows repeat."""
    rng, rows = random.Random(5), []
    for _ in range(400):
        start = datetime(2019, 1, 7, 8) + timedelta(hours=rng.randrange(3), seconds=rng.randint(-400, 400))
        end = start + timedelta(seconds=rng.choice([0, 60, 300, 301, 3600]))
        row = {"tpep_pickup_datetime": str(start), "tpep_dropoff_datetime": str(end), "total_amount": str(rng.randint(5, 7)),
               "PULocationID": rng.choice(["1", "1", "2", None]), "DOLocationID": rng.choice(["2", "2", "1"]),
               "ingestion_time": f"2019-02-0{rng.choice([1, 1, 1, 2, 3])} 00:00:00"}
        rows += [row] * rng.choice([1, 1, 2])
    return saved(clean_trips(raw_rows(spark, *rows)), "made-up-trips")


@pytest.fixture(scope="module")
def distinct_trips(trips):
    """Each trip once with its earliest stamp."""
    first = {}
    for r in trips.collect():
        key = tuple(v for c, v in r.asDict().items() if c != "ingestion_time")
        if key not in first or r.ingestion_time < first[key].ingestion_time:
            first[key] = r
    return [r for r in first.values() if r.pu_location_id and r.do_location_id]


def most_pairs(times, wait):
    """Size of the largest matching of times at most ``wait`` apart, by trying every choice for the first one."""
    best = {}

    def solve(left):
        if len(left) < 2:
            return 0
        if left not in best:
            head, rest = left[0], left[1:]
            options = [solve(rest)]
            options += [1 + solve(rest[:i] + rest[i + 1:]) for i, t in enumerate(rest) if t - head <= wait]
            best[left] = max(options)
        return best[left]

    return solve(tuple(sorted(times)))


def test_largest_matching_is_found(spark):
    """Few trips, so that every choice of pairs can be tried."""
    rng = random.Random(3)
    starts = {str(route): [rng.randrange(0, 3000, 60) for _ in range(9)] for route in range(1, 7)}
    rows = [{"PULocationID": route, "fare_amount": str(i), "tpep_pickup_datetime": str(datetime(2019, 1, 7, 7, 40) + timedelta(seconds=s)),
             "tpep_dropoff_datetime": "2019-01-07 10:00:00"} for route, ts in starts.items() for i, s in enumerate(ts)]
    got = matching.ride_pooling_potential(clean_trips(raw_rows(spark, *rows))).collect()
    assert {str(r.pu_location_id): r.saved_trips for r in got} == {k: most_pairs(ts, 300) for k, ts in starts.items()}


def test_ride_pooling(trips, distinct_trips):
    routes = defaultdict(list)
    for r in distinct_trips:
        routes[r.pu_location_id, r.do_location_id].append(r.pick_up_datetime)
    expected = {}
    for route, times in routes.items():
        times.sort()
        near = [any(abs(t - u) <= timedelta(minutes=5) for u in times[:i] + times[i + 1:]) for i, t in enumerate(times)]
        saved_trips, i = 0, 0
        while i + 1 < len(times):
            together = times[i + 1] - times[i] <= timedelta(minutes=5)
            saved_trips, i = saved_trips + together, i + 1 + together
        expected[route] = (len(times), sum(near), saved_trips)
    got = matching.ride_pooling_potential(trips).collect()
    assert {(r.pu_location_id, r.do_location_id): (r.trips, r.shareable_trips, r.saved_trips) for r in got} == expected


@pytest.mark.parametrize("minutes, saved_trips", [(0, 2), (1, 3), (5, 4)])
def test_ride_pooling_waits(spark, minutes, saved_trips):
    """Waits of no time and of exactly the gap, also before 1970 and over midnight."""
    starts = ["1969-12-31 23:59:30", "1969-12-31 23:59:30", "1970-01-01 00:00:30", "1970-01-01 00:00:30",
              "1970-01-01 00:05:30.5", "1970-01-01 00:06:30.5", "1970-01-01 00:11:30.500001", "1970-01-01 00:16:30.500001"]
    rows = [{"fare_amount": str(i), "tpep_pickup_datetime": s, "tpep_dropoff_datetime": "1969-12-31 10:00:00"} for i, s in enumerate(starts)]
    (got,) = matching.ride_pooling_potential(clean_trips(raw_rows(spark, *rows)), minutes).collect()
    assert (got.trips, got.saved_trips) == (8, saved_trips)


def test_ride_pooling_reads_the_trips_once(trips):
    plan = matching.ride_pooling_potential(trips)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_fewest_taxis(trips, distinct_trips):
    events = defaultdict(list)
    for r in distinct_trips:
        if r.dropoff_datetime > r.pick_up_datetime:
            events[r.pu_location_id].append((r.pick_up_datetime, 1))
            events[r.do_location_id].append((r.dropoff_datetime, 0))
    expected = {}
    for place, moves in events.items():
        standing = needed = 0
        for _, pickup in sorted(moves):  # dropoffs come first among equal times
            standing += -1 if pickup else 1
            needed = max(needed, -standing)
        expected[place] = (sum(p for _, p in moves), sum(1 - p for _, p in moves), needed, needed + standing)
    got = matching.fewest_taxis_needed(trips).collect()
    assert {r.location_id: (r.pickups, r.dropoffs, r.taxis_at_start, r.taxis_at_end) for r in got} == expected


def test_corrected_trips(trips, distinct_trips):
    shift, expected = timedelta(minutes=2), Counter()
    for pair in combinations(distinct_trips, 2):
        a, b = sorted(pair, key=lambda r: r.ingestion_time)
        same = (a.pu_location_id, a.do_location_id) == (b.pu_location_id, b.do_location_id)
        close = all(abs(a[c] - b[c]) <= shift for c in ("pick_up_datetime", "dropoff_datetime"))
        if a.ingestion_time < b.ingestion_time and same and close and any(a[m] != b[m] for m in MONEY):
            expected[tuple(r[c] for r in (a, b) for c in ("pick_up_datetime", "dropoff_datetime", "total_amount", "ingestion_time"))] += 1
    got = matching.find_corrected_trips(trips).collect()
    assert Counter(tuple(r)[2:] for r in got) == expected and expected


def test_clustered_files(spark, medium_dir):
    cleaned = saved(jobs.cleaned_trips(spark, medium_dir), "cleaned")
    stored = saved(layout.cluster_by_time_and_place(cleaned), "clustered")
    assert stored.exceptAll(cleaned).isEmpty() and stored.count() == cleaned.count()
    files = layout.file_ranges(stored).collect()
    total = sum(f.trips for f in files)
    assert len(files) == 64 and max(f.trips for f in files) <= 2 * total / 64
    for value, low, high in ((F.to_date("pick_up_datetime"), "min_pick_up_datetime", "max_pick_up_datetime"),
                             (F.col("pu_location_id"), "min_pu_location_id", "max_pu_location_id")):
        for key, n in cleaned.groupBy(value).count().collect():
            def part(v):
                return v.date() if isinstance(v, datetime) else v
            read = sum(part(f[low]) <= key <= part(f[high]) for f in files)
            assert read / 64 <= n / total + 0.4


def test_changes_turn_each_version_into_the_next(spark, small_dir):
    con = duck(small_dir)
    versions = defaultdict(list)
    for key, etag in con.sql("SELECT file_key, etag FROM file_arrivals GROUP BY 1, 2 ORDER BY 1, min((arrived_at, arrival_id))").fetchall():
        versions[key].append(etag)
    rows = defaultdict(Counter)
    for key, etag, line in con.sql("SELECT file_key, etag, line FROM landed_lines WHERE line_no > 1").fetchall():
        if line.count(",") == 18:
            rows[key, etag][tuple(f or None for f in line.split(",")[:18])] += 1
    replayed = {(k, b): Counter(rows[k, a]) for k, etags in versions.items() for a, b in zip(etags, etags[1:])}
    for r in jobs.rewritten_file_changes(spark, small_dir).collect():
        replayed[r.file_key, r.etag][tuple(r)[5:]] += r.copies if r.change == "added" else -r.copies
    assert replayed and all(+counts == +rows[version] for version, counts in replayed.items())


@pytest.mark.parametrize("plan", [matching.find_corrected_trips, features.trip_features_at_pickup])
def test_trips_are_read_once(spark, trips, plan):
    """Reading them again for each part of the plan would clean the raw trips as often."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert plan(trips.mapInArrow(counted, trips.schema)).count() > 0
    assert read.value == trips.count()
