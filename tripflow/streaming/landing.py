"""Loading headered CSV trip files as they land in a folder.

The file source's log in the checkpoint records every file taken, so a
restart loads only files it has not seen and a file is loaded once.  Land
each batch under a new file name: a file rewritten in place under a name
already taken is not read again.
"""

from pyspark.sql import SparkSession

from tripflow.schemas import RAW_TRIP_SCHEMA
from tripflow.sources.csv_files import READ_OPTIONS


def start_landing_loader(spark: SparkSession, landing_uri: str, table_path: str, checkpoint: str,
                         available_now: bool = True, interval: str = "1 minute"):
    """Append every landed trip file's rows (malformed lines dropped) to ``table_path``.

    All 19 columns are written, so malformed lines are judged on the whole row.
    """
    rows = spark.readStream.schema(RAW_TRIP_SCHEMA).options(**READ_OPTIONS).csv(landing_uri)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
