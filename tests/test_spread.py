"""Large tables are dealt to tasks of bounded size, and costly steps run once."""

import pytest

from helpers import assert_same_rows, rows_of
from tripflow import jobs
from tripflow.operators.keys import with_sorted_id
from tripflow.plans import layout
from tripflow.sources import tables


def test_clustering_computes_the_trips_once(spark, small_dir):
    cleaned = jobs.cleaned_trips(spark, small_dir)
    expected, computed = cleaned.count(), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    clustered = layout.cluster_by_time_and_place(cleaned.mapInArrow(counted, cleaned.schema), 4)
    assert_same_rows(rows_of(clustered), rows_of(cleaned))
    assert computed.value == expected


def test_sorted_ids_store_only_the_columns_kept(spark):
    rows = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "n int, code string")
    placed = with_sorted_id(rows, "place", ["n"], keep=["code"])
    assert sorted(rows_of(placed)) == [("a", 1), ("b", 2), ("c", 3)]
    assert spark.read.parquet(*placed.inputFiles()).columns == ["code"]
