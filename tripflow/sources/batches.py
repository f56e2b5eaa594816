"""Tables written one numbered batch at a time, each batch replaceable.

A job that maintains a table incrementally writes each run's (or each
micro-batch's) rows under their own partition, using dynamic partition
overwrite.  Re-running the same batch number replaces only that partition,
so a run that failed halfway and is repeated leaves no duplicates.  A small
ledger written last records which batches are complete.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "load_batch"


def write_batch_partition(df: DataFrame, path: str, batch_id: int, column: str = BATCH) -> None:
    """Replace exactly this batch's partition of the table at ``path``."""
    (
        df.withColumn(column, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema_ddl: str, before: int = None,
                 column: str = BATCH) -> DataFrame:
    """Rows of every batch (or of batches before ``before``); empty if none yet."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema_ddl}, {column} long")
    return df if before is None else df.filter(F.col(column) < before)


def latest_batch(df: DataFrame, column: str = BATCH) -> DataFrame:
    """The rows of the most recent batch present in ``df``."""
    last = df.agg(F.max(column).alias("_last"))
    return df.join(F.broadcast(last), df[column] == last["_last"]).drop("_last")


def next_batch_number(spark: SparkSession, ledger_path: str, column: str = BATCH) -> int:
    """One more than the last batch the ledger records as complete."""
    ledger = read_batches(spark, ledger_path, "_unused string", column=column)
    last = ledger.agg(F.max(column)).first()[0]
    return 0 if last is None else int(last) + 1
