"""Stored tables that change together, run by run.

Each run writes its rows to folders of its own, ``<base>/<table>/run=<run>``,
and finishes by adding one row to the log of complete runs.  Only that one
write changes what readers see, so a run that stops earlier leaves every table
as it was, and rows written for it are never read.  No run touches the files
of another one; deleting those that no reader needs any more is up to the
owner of the folder.
"""

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "complete_runs"
LOG_DDL = "number long, run string"


def new_run() -> str:
    """A name for a run that no other run has; never read as a number."""
    return f"r-{uuid.uuid4().hex}"


def table_path(base: str, table: str) -> str:
    return os.path.join(base, table)


def store(df: DataFrame, base: str, table: str, run: str) -> DataFrame:
    """Write one run's rows of ``table`` and return them read back."""
    path = os.path.join(table_path(base, table), f"run={run}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(spark: SparkSession, base: str, table: str, ddl: str) -> DataFrame:
    """The rows of ``table`` from all runs, each with its ``run``; empty if there are none."""
    try:
        return spark.read.schema(f"{ddl}, run string").parquet(table_path(base, table))
    except AnalysisException:
        return spark.createDataFrame([], f"{ddl}, run string")


def last_run(spark: SparkSession, base: str) -> tuple[int, str | None]:
    """Number and name of the last complete run, ``(0, None)`` before the first one."""
    try:
        log = spark.read.schema(LOG_DDL).parquet(table_path(base, LOG))
    except AnalysisException:
        return 0, None
    last = log.agg(F.max("number"), F.max_by("run", F.struct("number", "run"))).first()
    return last[0] or 0, last[1]


def complete(spark: SparkSession, base: str, run: str) -> None:
    """Make ``run`` the one that readers see."""
    row = spark.createDataFrame([(last_run(spark, base)[0] + 1, run)], LOG_DDL)
    row.coalesce(1).write.mode("append").parquet(table_path(base, LOG))


def last_run_sql(base: str) -> str:
    """A subquery that gives the name of the last complete run."""
    return f"(SELECT max_by(run, struct(number, run)) FROM parquet.`{table_path(base, LOG)}`)"
