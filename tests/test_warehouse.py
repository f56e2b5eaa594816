"""Tables kept in step with landed files equal those built anew; checked tables switch together."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from test_boundaries import raw_rows
from tripflow.plans import marts, publishing, warehouse
from tripflow.plans.elt import PUBLISHED_TABLES, build_tables
from tripflow.schemas import LOOKUP_COLUMNS, RAW_TRIP_COLUMNS
from tripflow.session import saved
from tripflow.sources import tables
from tripflow.sources.landed import loadable_rows
from tripflow.sources.lookup import load_lookup_lines

IDS = {"trip_id", "trip_time_id"}


def rebuilt(current_lines, lookup_lines):
    """The ten tables built from the lines of the current versions alone."""
    raw = loadable_rows(current_lines).select(*RAW_TRIP_COLUMNS)
    return build_tables(raw, load_lookup_lines(lookup_lines), "pair", saved, require_vendor=False)


def assert_in_step(spark, base, expected):
    got = warehouse.warehouse_tables(spark, base)
    assert set(PUBLISHED_TABLES) <= set(got)
    for name in PUBLISHED_TABLES:
        columns = [c for c in expected[name].columns if c not in IDS]
        assert_same_rows(rows_of(got[name].select(*columns)), rows_of(expected[name].select(*columns)))
    fact, times = got["fct_taxi_trips_final"], got["dim_trip_time"]
    assert fact.select("trip_id").distinct().count() == fact.count() == fact.join(times, "trip_time_id").count()
    assert times.select("trip_time_id").distinct().count() == times.count()
    cleaned = got["taxi_trips_cleaned"]
    linked = fact.join(times, "trip_time_id").select("file_key", "line_no", "pick_up_datetime", "dropoff_datetime")
    assert_same_rows(rows_of(linked), rows_of(cleaned.select(*linked.columns)))


def test_files_arriving_and_rewritten(spark, small_dir, scratch):
    lines, lookup = tables.landed_lines(spark, small_dir), tables.zone_lookup(spark, small_dir)
    notices = tables.file_arrivals(spark, small_dir)
    ordered = notices.orderBy("arrived_at", "arrival_id").collect()
    cuts = [1, len(ordered) // 2, len(ordered)]
    for cut in cuts:
        taken = notices.where(F.col("arrival_id").isin([r.arrival_id for r in ordered[:cut]]))
        warehouse.sync_warehouse(spark, taken, lines, lookup, scratch)
        current = spark.createDataFrame(
            list({r.file_key: r.etag for r in ordered[:cut]}.items()), "file_key string, etag string"
        )
        assert_in_step(spark, scratch, rebuilt(lines.join(current, ["file_key", "etag"]), lookup))


def made_up_lines(spark, versions):
    """Landed lines of made-up versions: ``{(key, etag): [changes of one trip's fields, ...]}``."""
    rows = []
    for (key, etag), trips in versions.items():
        rows.append((key, etag, 1, ",".join(RAW_TRIP_COLUMNS)))
        if trips:
            for i, fields in enumerate(raw_rows(spark, *trips).collect()):
                rows.append((key, etag, i + 2, ",".join(f or "" for f in fields)))
    return spark.createDataFrame(rows, "file_key string, etag string, line_no long, line string")


def announce(spark, *versions):
    rows = [(i, *v, f"2019-01-01 00:{i:02d}:00") for i, v in enumerate(versions)]
    frame = spark.createDataFrame(rows, "arrival_id long, file_key string, etag string, arrived_at string")
    return frame.withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))


def test_odd_amounts_stops_and_emptied_files(spark, scratch, monkeypatch):
    lines = made_up_lines(spark, {
        ("k", "a"): [{"total_amount": "1e33"}, {"total_amount": "7"}, {"VendorID": None, "total_amount": None}],
        ("j", "b"): [{"total_amount": "2e15"}, {"PULocationID": "9"}, {"tpep_pickup_datetime": "2019-1-7 08:00:00"}],
        ("k", "c"): [],
    })
    lookup = spark.createDataFrame([(1, ",".join(LOOKUP_COLUMNS)), (2, '1,"B","Z","S"')], "line_no long, line string")
    steps = [("k", "a"), ("j", "b"), ("k", "c")]

    def mart():
        rows = warehouse.warehouse_tables(spark, scratch)["most_profitable_hour_per_zone"].collect()
        return [(r.pick_up_hour, r.pick_up_zone, r.trips, r.total_profit) for r in rows]

    warehouse.sync_warehouse(spark, announce(spark, *steps[:2]), lines, lookup, scratch)
    assert mart() == [(8, "Z", 4, 1e33)]
    reasons = warehouse.warehouse_tables(spark, scratch)["quarantined_lines"].collect()
    assert [(r.file_key, r.line_no, r.reason) for r in reasons] == [("j", 4, "time_format")]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "complete", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            warehouse.sync_warehouse(spark, announce(spark, *steps), lines, lookup, scratch)
    assert mart() == [(8, "Z", 4, 1e33)]
    warehouse.sync_warehouse(spark, announce(spark, *steps), lines, lookup, scratch)
    assert mart() == [(8, "Z", 1, 2e15)]
    warehouse.sync_warehouse(spark, announce(spark, *steps, ("j", "none")), lines, lookup, scratch)
    left = warehouse.warehouse_tables(spark, scratch)
    assert all(left[t].isEmpty() for t in PUBLISHED_TABLES if t != "dim_locations")


def test_checked_tables_switch_together(spark, scratch, monkeypatch):
    lookup = spark.createDataFrame([("1", "B", "Z", "S"), ("1", "B", "Y", "S")], ", ".join(f"{c} string" for c in LOOKUP_COLUMNS))

    def publish(*trips):
        found = publishing.publish_checked(spark, raw_rows(spark, *trips), lookup, "checked_tables", scratch)
        return {r.check: r.failures for r in found.collect()}, {r.published for r in found.collect()}

    def sizes():
        return {t: spark.table(f"checked_tables.{t}").count() for t in PUBLISHED_TABLES}

    found, published = publish({}, {"DOLocationID": None})
    assert published == {True}
    assert found == {"null_vendor": 0, "missing_time": 0, "unknown_pickup": 0, "unknown_dropoff": 2, "repeated_location": 1}
    before = sizes()
    assert before["raw_taxi_trips"] == before["fct_taxi_trips_final"] == 2

    found, published = publish({}, {}, {"VendorID": None})
    assert (found["null_vendor"], published) == (1, {False}) and sizes() == before
    with pytest.raises(Exception, match="unparsable"):
        publish({"fare_amount": "abc"})  # a deliberately corrupted amount
    assert sizes() == before

    build = publishing.build_tables

    def stop_late(*args, **kwargs):
        build(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(publishing, "build_tables", stop_late)
        with pytest.raises(RuntimeError, match="stopped"):
            publish({}, {}, {})
    assert sizes() == before
    assert publish({}, {}, {})[1] == {True} and sizes()["taxi_trips_cleaned"] == 3


@pytest.mark.parametrize("grain, suffix", [("trip", ""), ("pair", "_pairs")])
def test_one_pass_over_the_trips_serves_all_marts(spark, small_dir, monkeypatch, grain, suffix):
    raw, lookup = tables.trip_records(spark, small_dir), load_lookup_lines(tables.zone_lookup(spark, small_dir))
    matched, passes = marts.pickup_matches, []
    monkeypatch.setattr(marts, "pickup_matches", lambda *args: passes.append(1) or matched(*args))
    built = build_tables(raw, lookup, grain, saved, require_vendor=False)
    assert len(passes) == 1
    for name in PUBLISHED_TABLES[-3:]:
        alone = getattr(marts, name + suffix)(built["taxi_trips_cleaned"], built["dim_locations"])
        assert_same_rows(rows_of(built[name]), rows_of(alone))
