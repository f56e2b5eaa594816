"""Publishing the ten tables together, and only if they fit each other.

A run builds its tables in folders of their own.  Readers use views, which
show the tables of the last published run, so one small write switches all ten
at once.  A run that fails, or whose required checks find something, is never
shown; its tables stay in the folder, where the findings can be looked into.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.joins import bounded_broadcast
from tripflow.plans.elt import build_tables
from tripflow.sources.runs import complete, last_run_sql, new_run, store, table_path
from tripflow.sources.tablestore import ensure_database, qualified


def publish_checked(spark: SparkSession, raw_trips: DataFrame, raw_lookup: DataFrame, database: str,
                    base: str, grain: str = "pair") -> DataFrame:
    """Build all ten tables under ``base`` and publish them if the required checks pass.

    Returns the checks of ``failed_checks`` with ``published``, the same in every
    row.  ``database`` has a view for each table; it must not hold tables of
    those names, and belongs to one ``base``.
    """
    run = new_run()
    built = build_tables(raw_trips, raw_lookup, grain, lambda df, table: store(df, base, table, run),
                         require_vendor=False)
    found = [tuple(r) for r in failed_checks(built).collect()]
    published = not any(required and failures for _, required, failures in found)
    if published:
        complete(spark, base, run)
        ensure_database(spark, database)
        for table, df in built.items():
            if not spark.catalog.tableExists(qualified(database, table)):
                show_last_run(spark, database, table, df.columns, base)
    return spark.createDataFrame(
        [(*row, published) for row in found], "check string, required boolean, failures long, published boolean"
    )


def show_last_run(spark: SparkSession, database: str, table: str, columns: list, base: str) -> None:
    """Create the view that shows the last published rows of ``table``."""
    names = ", ".join(f"`{c}`" for c in columns)
    spark.sql(
        f"CREATE VIEW {qualified(database, table)} AS SELECT {names} FROM parquet.`{table_path(base, table)}` "
        f"WHERE run = {last_run_sql(base)}"
    )


def failed_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows or ids break each rule that ties the tables to each other.

    Required are ``null_vendor`` (cleaned trips without a vendor id) and
    ``missing_time`` (final fact rows whose time row does not exist).  Only
    reported are ``unknown_pickup`` and ``unknown_dropoff`` (final fact rows whose
    location id is NULL or not listed) and ``repeated_location`` (location ids
    listed more than once).
    """
    fact, locations = tables["fct_taxi_trips_final"], tables["dim_locations"]

    def without(column, dimension, key):
        known = dimension.select(F.col(key).alias("_known")).dropna().distinct()
        return fact.select(column).join(bounded_broadcast(known), F.col(column) == F.col("_known"), "left_anti")

    listed = locations.where("location_id IS NOT NULL").groupBy("location_id").count()
    checks = [
        ("null_vendor", True, tables["taxi_trips_cleaned"].where("vendor_id IS NULL")),
        ("missing_time", True, without("trip_time_id", tables["dim_trip_time"], "trip_time_id")),
        ("unknown_pickup", False, without("pu_location_id", locations, "location_id")),
        ("unknown_dropoff", False, without("do_location_id", locations, "location_id")),
        ("repeated_location", False, listed.where("count > 1")),
    ]
    counts = [
        rows.agg(F.lit(name).alias("check"), F.lit(required).alias("required"), F.count(F.lit(1)).alias("failures"))
        for name, required, rows in checks
    ]
    return reduce(DataFrame.unionByName, counts)
