"""Every report that adds money counts very large and very small amounts."""

import pytest

from test_boundaries import raw_rows
from tripflow.plans import analytics, incremental, marts, operations
from tripflow.plans.anomalies import daily_revenue_anomalies
from tripflow.plans.cleaning import clean_trips
from tripflow.schemas import RAW_TRIP_COLUMNS, SIGN_STRIPPED_MONEY
from tripflow.streaming import aggregates

AMOUNTS = ["1e33", "0.0000004"]


def trips_of(spark, text):
    """One trip whose money fields all hold ``text``."""
    return raw_rows(spark, dict.fromkeys(SIGN_STRIPPED_MONEY, text))


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([(1, "Here"), (2, "There")], "location_id long, zone string")


@pytest.mark.parametrize("text", AMOUNTS)
def test_marts_and_reports(spark, zones, text):
    cleaned = clean_trips(trips_of(spark, text))
    value = pytest.approx(float(text), rel=1e-9)
    assert marts.most_profitable_zones(cleaned, zones).first().total_profit == value
    assert marts.most_profitable_hour_per_zone(cleaned, zones).first().total_profit == value
    rolling = analytics.rolling_7day_revenue_by_zone(cleaned, zones).first()
    assert (rolling.daily_revenue, rolling.rolling_7day_revenue) == (value, value)
    running = analytics.cumulative_daily_revenue(cleaned).first()
    assert (running.revenue, running.cumulative_revenue) == (value, value)
    assert analytics.tip_rate_by_zone(cleaned, zones).first().tip_rate == pytest.approx(1.0)
    per_payment = analytics.tip_rate_by_payment_type(clean_trips(trips_of(spark, text), keep_columns=["payment_type"]))
    assert per_payment.first().total_tips == value
    settled = operations.monthly_settlement(trips_of(spark, text)).collect()
    assert len(settled) == 3 and all(r.fare_amount == value for r in settled)


@pytest.mark.parametrize("text", AMOUNTS)
def test_zone_revenue_kept_current(spark, zones, scratch, text):
    got = incremental.upsert_zone_revenue(spark, trips_of(spark, text), zones, scratch).first()
    assert got.total_profit == pytest.approx(float(text), rel=1e-9)


@pytest.mark.parametrize("text", AMOUNTS)
def test_streams(spark, zones, tmp_path, text):
    fields = trips_of(spark, text).first()
    rows = [("k", "v", 1, ",".join(RAW_TRIP_COLUMNS)), ("k", "v", 2, ",".join(f or "" for f in fields))]
    lines = spark.createDataFrame(rows, "file_key string, etag string, line_no long, line string")
    notices = spark.sql("SELECT 1L AS arrival_id, 'k' AS file_key, 'v' AS etag, TIMESTAMP_NTZ'2019-02-01' AS arrived_at")
    value = pytest.approx(float(text), rel=1e-9)
    aggregates.process_zone_revenue_batch(spark, notices, lines, zones, str(tmp_path / "zones"), 0)
    assert aggregates.zone_revenue(spark, str(tmp_path / "zones")).first().total_profit == value
    aggregates.process_window_batch(spark, notices, lines, str(tmp_path / "hours"), 0)
    assert aggregates.hourly_windows(spark, str(tmp_path / "hours")).first().revenue == value


def test_anomaly_of_a_huge_day(spark):
    """Made-up days: ten to twenty dollars each, then one of 1e33."""
    days = [{"tpep_pickup_datetime": f"2019-01-{d:02d} 08:00:00", "tpep_dropoff_datetime": f"2019-01-{d:02d} 08:10:00",
             "total_amount": "1e33" if d == 20 else str(10 + d % 2 * 10)} for d in range(1, 21)]
    found = daily_revenue_anomalies(clean_trips(raw_rows(spark, *days))).collect()
    assert [(r.pickup_date.day, r.revenue) for r in found] == [(20, 1e33)]
