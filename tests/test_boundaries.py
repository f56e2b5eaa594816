"""Edge cases of loading, cleaning and the dimensions, on rows built here."""

import pytest

from helpers import ts
from tripflow.functions.timeparts import minute_diff
from tripflow.plans.cleaning import clean_trips
from tripflow.plans.dimensions import dim_locations, dim_vendor
from tripflow.plans.marts import most_profitable_zones_pairs
from tripflow.schemas import RAW_TRIP_COLUMNS
from tripflow.sources.landed import load_trip_lines, quarantine, reject_report

GOOD = ["1", "2019-01-07 08:00:00", "2019-01-07 08:10:00", "1", "1.50", "1", "N", "1", "2", "1",
        "8", "0.5", "0.5", "0.7", "0", "0.3", "10", None, "2019-02-01 00:00:00.000001"]


def raw_rows(spark, *changes):
    rows = []
    for change in changes:
        row = list(GOOD)
        for name, value in change.items():
            row[RAW_TRIP_COLUMNS.index(name)] = value
        rows.append(tuple(row))
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in RAW_TRIP_COLUMNS))


def test_unparsable_fare_fails_cleaning(spark):
    # 'abc' is a deliberately corrupted money value.
    with pytest.raises(Exception, match="unparsable"):
        clean_trips(raw_rows(spark, {"fare_amount": "abc"})).collect()


def test_unparsable_value_in_dropped_row_is_ignored(spark):
    # The row ends on a later date, so it is dropped before its fare is parsed.
    rows = raw_rows(spark, {"fare_amount": "abc", "tpep_dropoff_datetime": "2019-01-08 00:10:00"})
    assert clean_trips(rows).count() == 0


def test_null_vendor_cleans_but_fails_dimension(spark):
    cleaned = clean_trips(raw_rows(spark, {"VendorID": None}))
    assert cleaned.count() == 1
    with pytest.raises(ValueError, match="NULL"):
        dim_vendor(cleaned)


def test_passenger_counts_round_half_away_from_zero(spark):
    rows = raw_rows(spark, *[{"passenger_count": v} for v in ["1.0", "1.5", "0.0", "0.4", None, "9"]])
    got = [r.passenger_count for r in clean_trips(rows).collect()]
    assert got == [1, 2, None, 0, None, 9]


def test_minus_removed_as_text(spark):
    rows = raw_rows(spark, {"fare_amount": "1e-2", "total_amount": "-5", "congestion_surcharge": "-2.5"})
    r = clean_trips(rows).first()
    assert (r.fare_amount, r.total_amount, r.congestion_surcharge) == (100.0, 5.0, -2.5)


def test_flags(spark):
    flags = ["N", "Y", None, "n", " N", "N "]
    got = [r.store_and_fwd_flag for r in clean_trips(raw_rows(spark, *[{"store_and_fwd_flag": f} for f in flags])).collect()]
    assert got == [False, True, True, True, True, True]


def test_day_boundary_filter(spark):
    rows = raw_rows(
        spark,
        {"tpep_pickup_datetime": "2019-01-07 23:55:00", "tpep_dropoff_datetime": "2019-01-08 00:05:00"},
        {"tpep_pickup_datetime": "2019-02-01 00:05:00", "tpep_dropoff_datetime": "2019-01-31 23:55:00"},
        {"tpep_dropoff_datetime": None},
        {"tpep_pickup_datetime": None},
    )
    kept = clean_trips(rows).collect()
    assert [(r.pick_up_datetime, r.dropoff_datetime) for r in kept] == [
        (ts("2019-02-01 00:05:00"), ts("2019-01-31 23:55:00"))
    ]


def _lines(spark, lines, key="k", etag="e"):
    return spark.createDataFrame(
        [(key, etag, i + 1, line) for i, line in enumerate(lines)],
        "file_key string, etag string, line_no long, line string",
    )


def test_field_count_rejects_regardless_of_columns_read(spark):
    header = ",".join(RAW_TRIP_COLUMNS)
    good = ",".join(v or "" for v in GOOD)
    lines = _lines(spark, [header, good, good + ",extra", good.rsplit(",", 1)[0], "", header])
    loaded = load_trip_lines(lines)
    assert loaded.count() == 2
    assert loaded.select("VendorID").count() == 2
    assert sorted(r.line_no for r in loaded.select("line_no").collect()) == [2, 6]
    report = reject_report(lines).first()
    assert (report.data_lines, report.loaded_lines, report.rejected_lines) == (5, 2, 3)


def test_repeated_header_is_quarantined_on_vendor(spark):
    header = ",".join(RAW_TRIP_COLUMNS)
    good = ",".join(v or "" for v in GOOD)
    # '#VALUE!' and '2019-02-30' are deliberately corrupted values.
    bad_money = good.replace(",10,", ",#VALUE!,")
    bad_date = good.replace("2019-01-07 08:10:00", "2019-02-30 10:00:00")
    lines = _lines(spark, [header, good, header, bad_money, bad_date, "", "1,2"])
    got = {r.line_no: r.reason for r in quarantine(lines).collect()}
    assert got == {3: "VendorID", 4: "total_amount", 5: "tpep_dropoff_datetime", 6: "field_count",
                   7: "field_count"}


def test_quoted_comma_in_zone_is_rejected(spark):
    lines = spark.createDataFrame(
        [(1, '"LocationID","Borough","Zone","service_zone"'), (2, '7,"North","B, C","Core"'),
         (3, '8,"North","The ""Bend""","Core"'), (4, '9,"North","Birch Park ","Core"'), (5, '10,"North",,"Core"')],
        "line_no long, line string",
    )
    got = {r.location_id: r.zone for r in dim_locations(lines).collect()}
    assert got == {8: "The Bend", 9: "Birch Park ", 10: None}


def test_duplicate_location_ids_count_twice(spark):
    lines = spark.createDataFrame(
        [(1, "header"), (2, '1,"A","Harbor","Core"'), (3, '1,"A","Harbor","Core"'), (4, '2,"A","Harbor","Core"')],
        "line_no long, line string",
    )
    cleaned = clean_trips(raw_rows(spark, {}, {"PULocationID": "2"}))
    got = most_profitable_zones_pairs(cleaned, dim_locations(lines)).collect()
    assert [(r.pick_up_zone, r.total_profit) for r in got] == [("Harbor", 30.0)]


def test_minute_difference_ignores_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(ts("2024-03-10 01:50:30"), ts("2024-03-10 02:10:00")),
             (ts("2019-01-07 10:00:59"), ts("2019-01-07 10:01:00")),
             (ts("2019-01-07 10:00:00"), ts("2019-01-07 10:00:59"))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        got = [r[0] for r in df.select(minute_diff("a", "b")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [20, 1, 0]


def test_rename_filter_and_decode(spark):
    from tripflow.functions.parsing import decode_labels
    from tripflow.plans.cleaning import filter_day_span, rename_raw_columns

    renamed = rename_raw_columns(raw_rows(spark, {}))
    assert "pu_location_id" in renamed.columns and "rate_code_id" in renamed.columns
    spans = spark.createDataFrame(
        [(ts("2019-01-07 23:55:00"), ts("2019-01-08 00:05:00")), (ts("2019-01-08 00:05:00"), ts("2019-01-07 23:55:00"))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert filter_day_span(spans, "a", "b").count() == 1
    codes = spark.createDataFrame([(1,), (3,), (None,)], "c long")
    got = [r[0] for r in codes.select(decode_labels("c", {1: "one"}, "other")).collect()]
    assert got == ["one", "other", "other"]
