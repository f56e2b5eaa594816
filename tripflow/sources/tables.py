"""Reading the stored input tables of a source folder."""

import os

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
LANDED_LINES = "landed_lines"
FILE_ARRIVALS = "file_arrivals"
ZONE_LOOKUP = "zone_lookup"


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, TRIP_RECORDS)


def landed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, LANDED_LINES)


def file_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, FILE_ARRIVALS)


def zone_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, ZONE_LOOKUP)
