"""Trip and lookup files as headered CSV: stamping, landing and tolerant scans.

Landed files use the raw text exactly: no quoting, escaping or trimming on
write, and quotes treated as ordinary characters on read, so a value read back
is the value written.  Reads use a fixed all-string schema, never inference,
and drop lines whose field count is wrong.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import RAW_LOOKUP_SCHEMA, RAW_TRIP_SCHEMA, SOURCE_COLUMNS

# The character used as "quote" so that no real character is ever treated as one.
NO_QUOTE = "\u0000"

STAMP_FORMAT = "%Y-%m-%d %H:%M:%S.%f"

WRITE_OPTIONS = {
    "header": "true",
    "quote": NO_QUOTE,
    "escapeQuotes": "false",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

READ_OPTIONS = {
    "header": "true",
    "quote": NO_QUOTE,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "DROPMALFORMED",
}


def stamp_batch(batch: DataFrame, at: datetime = None) -> DataFrame:
    """The 18 source columns plus one ``ingestion_time`` shared by the whole batch.

    The stamp is the wall-clock time when the batch is stamped (or ``at``),
    written 'YYYY-MM-DD HH:MM:SS.ffffff' without a zone.
    """
    stamp = (at or datetime.now()).strftime(STAMP_FORMAT)
    return batch.select(*SOURCE_COLUMNS, F.lit(stamp).alias("ingestion_time"))


def land_csv(df: DataFrame, uri: str) -> None:
    """Write ``df`` as headered CSV to ``uri``, replacing the previous copy."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(uri)


def scan_trip_csv(spark: SparkSession, paths) -> DataFrame:
    """Raw trip rows from headered CSV files, malformed lines dropped.

    Spark judges a line only on the columns a query reads; callers that count
    or filter should first write or select all 19 columns, as the loaders do.
    """
    return spark.read.schema(RAW_TRIP_SCHEMA).options(**READ_OPTIONS).csv(paths)


def scan_lookup_csv(spark: SparkSession, paths) -> DataFrame:
    """Raw zone lookup rows (quotes kept) from the headered lookup file."""
    return spark.read.schema(RAW_LOOKUP_SCHEMA).options(**READ_OPTIONS).csv(paths)
