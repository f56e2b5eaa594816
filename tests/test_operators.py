"""Dense ids, exact quantiles and the join helpers on data built here."""

import random

import numpy as np
from pyspark.sql import functions as F

from tripflow.operators.joins import bounded_broadcast, join_null_safe
from tripflow.operators.keys import null_and_repeated_keys, with_dense_id
from tripflow.operators.quantiles import exact_quantiles


def test_dense_ids_are_one_to_n_under_any_partitioning(spark):
    base = spark.range(0, 5000).withColumn("g", (F.col("id") % 3).cast("long"))
    for parts in (1, 7, 23):
        skewed = base.repartition(parts, F.when(F.col("id") < 4000, 0).otherwise(F.col("id")))
        got = with_dense_id(skewed, "k", start=1)
        stats = got.agg(F.min("k"), F.max("k"), F.countDistinct("k"), F.count("*")).first()
        assert tuple(stats) == (1, 5000, 5000, 5000)


def test_dense_ids_follow_group_order_and_start(spark):
    rows = spark.range(0, 3000).select(
        F.when(F.col("id") < 2000, F.lit(2)).when(F.col("id") < 2600, F.lit(0)).otherwise(F.lit(1)).alias("g"),
        "id",
    ).repartition(5)
    got = with_dense_id(rows, "k", start=101, order_by=["g"])
    per = got.groupBy("g").agg(F.min("k").alias("lo"), F.max("k").alias("hi"), F.count("*").alias("n"))
    per = sorted(tuple(r) for r in per.collect())
    assert per == [(0, 101, 700, 600), (1, 701, 1100, 400), (2, 1101, 3100, 2000)]


def test_dense_ids_first_column(spark):
    got = with_dense_id(spark.range(3).withColumnRenamed("id", "x"), "k", first=True)
    assert got.columns == ["k", "x"]


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rnd = random.Random(5)
    rows = [(0, rnd.random() * 100) for _ in range(3000)]
    rows += [(g, rnd.gauss(g, 3)) for g in range(1, 20) for _ in range(rnd.randint(1, 40))]
    rows += [(None, 1.0), (None, 3.0), (7, None)]
    df = spark.createDataFrame(rows, "g long, v double").repartition(9)
    got = {r.g: (r.q1, r.med, r.q3) for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        expected = np.percentile(vals, [25, 50, 75])
        assert np.allclose(got[g], expected, rtol=0, atol=1e-9), g


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), (2, 2)], "k long, a long")
    right = spark.createDataFrame([(None, "x"), (2, "y")], "k long, b string")
    got = sorted((tuple(r) for r in join_null_safe(left, right, ["k"]).select("k", "a", "b").collect()), key=repr)
    assert got == sorted([(None, 1, "x"), (2, 2, "y")], key=repr)


def test_bounded_broadcast_only_marks_small_tables(spark):
    small = spark.range(10)
    big = spark.range(100)
    assert "broadcast" in bounded_broadcast(small, max_rows=10)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in bounded_broadcast(big, max_rows=10)._jdf.queryExecution().logical().toString().lower()


def test_key_counts(spark):
    df = spark.createDataFrame([(None,), (None,), (1,), (1,), (2,)], "k long")
    r = null_and_repeated_keys(df, "k").first()
    assert (r.null_keys, r.repeated_keys) == (2, 1)


def test_sequence_step(spark):
    got = sorted(r.k for r in with_dense_id(spark.range(4).repartition(3), "k", start=10, step=5).collect())
    assert got == [10, 15, 20, 25]


def test_file_row_ids_are_dense_and_repeatable(spark, scratch):
    import os

    from tripflow.operators.keys import with_file_row_id

    path = os.path.join(scratch, "numbered")
    spark.range(0, 2500).repartition(7).write.parquet(path)
    scan = spark.read.parquet(path)
    first = with_file_row_id(scan, "k", start=1)
    stats = first.agg(F.min("k"), F.max("k"), F.countDistinct("k"), F.count("*")).first()
    assert tuple(stats) == (1, 2500, 2500, 2500)
    before = sorted(map(tuple, first.collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        again = with_file_row_id(spark.read.parquet(path), "k", start=1)
        assert again.rdd.getNumPartitions() > 7
        assert sorted(map(tuple, again.collect())) == before
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
