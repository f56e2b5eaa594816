"""Stamping and landing keep every raw value exactly."""

import os
from datetime import datetime

from tripflow.schemas import SOURCE_COLUMNS
from tripflow.sources import csv_files as CSV


def test_landed_copy_reads_back_unchanged(spark, scratch):
    # Padded, quoted, empty-looking and NULL values, made up for the test.
    odd = [" N", "N ", '"q"', "a'b", None, "#VALUE!", "1e-2", "-0.5"]
    rows = [tuple(odd[(i + j) % len(odd)] for j in range(len(SOURCE_COLUMNS))) for i in range(len(odd))]
    rows += rows[:2]
    batch = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in SOURCE_COLUMNS))
    uri = os.path.join(scratch, "landing")
    CSV.land_csv(CSV.stamp_batch(batch, at=datetime(2019, 2, 1, 2, 3, 4, 5)), uri)
    CSV.land_csv(CSV.stamp_batch(batch, at=datetime(2019, 2, 1, 2, 3, 4, 6)), uri)
    back = CSV.scan_trip_csv(spark, uri)
    assert sorted(map(tuple, back.select(*SOURCE_COLUMNS).collect()), key=repr) == sorted(rows, key=repr)
    assert [r[0] for r in back.select("ingestion_time").distinct().collect()] == ["2019-02-01 02:03:04.000006"]


def test_landing_stream_loads_each_file_once(spark, scratch):
    from tripflow.streaming.landing import start_landing_loader

    cols = ", ".join(f"`{c}` string" for c in SOURCE_COLUMNS)
    # Two made-up trips; only their count matters here.
    batch = spark.createDataFrame([tuple(str(i) for i in range(18)), tuple("x" * (i + 1) for i in range(18))], cols)
    landing, table, ckpt = (os.path.join(scratch, d) for d in ("landing", "table", "ckpt"))
    CSV.land_csv(CSV.stamp_batch(batch, at=datetime(2019, 2, 1)), os.path.join(landing, "b1"))
    for _ in range(2):
        start_landing_loader(spark, landing + "/*", table, ckpt).awaitTermination()
    assert spark.read.parquet(table).count() == 2
    CSV.land_csv(CSV.stamp_batch(batch, at=datetime(2019, 3, 1)), os.path.join(landing, "b2"))
    start_landing_loader(spark, landing + "/*", table, ckpt).awaitTermination()
    back = spark.read.parquet(table)
    assert back.count() == 4
    assert sorted(r[0] for r in back.select("ingestion_time").distinct().collect()) == [
        "2019-02-01 00:00:00.000000", "2019-03-01 00:00:00.000000"]
