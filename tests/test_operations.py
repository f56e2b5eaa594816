"""Operations reports against brute force over the source tables."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tripflow import jobs
from tripflow.plans.operations import MONEY
from tripflow.schemas import RAW_TRIP_COLUMNS
from tripflow.sources import tables


def test_fleet_in_use(spark, small_dir):
    cleaned = jobs.cleaned_trips(spark, small_dir)
    trips = {tuple(r) for r in cleaned.select("pick_up_datetime", "dropoff_datetime", *[
        c for c in cleaned.columns if c not in ("ingestion_time", "pick_up_datetime", "dropoff_datetime")]).collect()}
    changes, hours = defaultdict(Counter), Counter()
    for begin, end, *_ in trips:
        hour = begin.replace(minute=0, second=0, microsecond=0)
        while hour < end and begin < end:
            since, until = max(begin, hour), min(end, hour + timedelta(hours=1))
            changes[hour][since] += 1
            changes[hour][until] -= 1
            hours[hour] += (until - since).total_seconds() / 3600
            hour += timedelta(hours=1)
    expected = {}
    for hour, moves in changes.items():
        level, best = 0, (0, None)
        for at in sorted(moves):
            level += moves[at]
            best = (level, at) if level > best[0] else best
        expected[hour] = best
    got = jobs.fleet_in_use_by_hour(spark, small_dir).collect()
    assert {r.hour_start: (r.peak_trips, r.peak_at) for r in got} == expected
    assert all(r.taxi_hours == pytest.approx(hours[r.hour_start]) for r in got)


def test_monthly_settlement(spark, small_dir):
    names = [c for c in RAW_TRIP_COLUMNS if c != "ingestion_time"]
    totals = Counter()
    for row in tables.trip_records(spark, small_dir).select(*names).distinct().collect():
        begin, end = row.tpep_pickup_datetime, row.tpep_dropoff_datetime
        if begin and end and end[:10] <= begin[:10]:
            for scope in (("vendor", begin[:7], row.VendorID and int(row.VendorID)), ("month", begin[:7], None), ("all", None, None)):
                totals[scope, "trips"] += 1
                for name in MONEY:
                    totals[scope, name] += float(row["extra" if name == "extra_surcharges" else name] or 0)
    got = jobs.monthly_settlement_by_vendor(spark, small_dir).collect()
    assert len(got) == len({scope for scope, _ in totals})
    for row in got:
        for name in ("trips", *MONEY):
            assert row[name] == pytest.approx(totals[(row.scope, row.pickup_month, row.vendor_id), name], abs=1e-6)


def test_load_reconciliation_agrees_with_the_single_reports(spark, small_dir):
    got = {(r.file_key, r.etag): r for r in jobs.load_reconciliation(spark, small_dir).collect()}
    report = jobs.load_reject_report(spark, small_dir).collect()
    bad = Counter((r.file_key, r.etag) for r in jobs.quarantine_bad_lines(spark, small_dir).collect())
    assert len(got) == len(report)
    for row in report:
        found = got[row.file_key, row.etag]
        assert (found.data_lines, found.loaded_rows) == (row.data_lines, row.loaded_lines)
        assert found.quarantined_lines == bad[row.file_key, row.etag]
        assert found.cleaned_trips <= found.data_lines - found.quarantined_lines and found.fact_rows >= found.cleaned_trips
