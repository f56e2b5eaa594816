"""Cleaning: raw string trip rows to typed, repaired trips.

One filter and one projection, with no shuffle.  A trip is kept when both
times are present and the dropoff's calendar date is not after the pickup's;
a trip ending before it starts is kept.  Money columns other than congestion
lose every '-' as text before parsing, so refunds turn positive.  A value in a
kept row that does not parse fails the job rather than being published.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import parsing as P
from tripflow.functions.timeparts import day_diff
from tripflow.schemas import CLEANED_COLUMNS

# Raw column to cleaned column names.
RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pick_up_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance_miles",
    "RatecodeID": "rate_code_id",
    "store_and_fwd_flag": "store_and_fwd_flag",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "payment_type": "payment_type_id",
    "fare_amount": "fare_amount",
    "extra": "extra_surcharges",
    "mta_tax": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "improvement_surcharge": "improvement_surcharge",
    "total_amount": "total_amount",
    "congestion_surcharge": "congestion_surcharge",
    "ingestion_time": "ingestion_time",
}

SIGNED_MONEY_RAW = {
    "fare_amount": "fare_amount",
    "extra": "extra_surcharges",
    "mta_tax": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "improvement_surcharge": "improvement_surcharge",
    "total_amount": "total_amount",
}


def rename_raw_columns(raw: DataFrame) -> DataFrame:
    """The raw trip columns under their cleaned, snake-case names."""
    return raw.withColumnsRenamed({k: v for k, v in RENAMES.items() if k in raw.columns})


def filter_day_span(df: DataFrame, start: str, end: str, below: int = 1) -> DataFrame:
    """Rows whose ``end`` lies fewer than ``below`` midnights after ``start``.

    NULL times drop out; an ``end`` before ``start`` is kept.
    """
    return df.filter(day_diff(F.col(start), F.col(end)) < F.lit(below))


def pickup_time() -> Column:
    return P.to_datetime("tpep_pickup_datetime", "pickup time")


def dropoff_time() -> Column:
    return P.to_datetime("tpep_dropoff_datetime", "dropoff time")


def party_size() -> Column:
    """Passengers as an integer; zero passengers means unknown."""
    text = F.col("passenger_count")
    is_zero = F.coalesce(P.try_number(text) == F.lit(0.0), F.lit(False))
    return F.when(~is_zero, P.to_integer(text, "passenger_count"))


def clean_trips(raw: DataFrame, keep_columns=()) -> DataFrame:
    """Typed, repaired trips from raw string rows; repeats stay.

    ``keep_columns`` carries extra raw columns (such as a line key) through.
    The filter keeps trips whose two times are present and whose dropoff is
    not on a later date, failing on a time that does not parse.  Every other
    column is parsed once in the projection and fails the job on a present
    but unparsable value, so publishing the cleaned table, which computes all
    columns, never publishes a half-parsed row.
    """
    present = F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()
    same_day = F.when(present, day_diff(pickup_time(), dropoff_time()) < F.lit(1))
    money = [
        P.to_double(P.strip_minus(raw_name), raw_name).alias(name)
        for raw_name, name in SIGNED_MONEY_RAW.items()
    ]
    out = raw.filter(present & same_day).select(
        *keep_columns,
        P.to_integer("VendorID", "VendorID").alias("vendor_id"),
        P.try_datetime("tpep_pickup_datetime").alias("pick_up_datetime"),
        P.try_datetime("tpep_dropoff_datetime").alias("dropoff_datetime"),
        party_size().alias("passenger_count"),
        P.to_double("trip_distance", "trip_distance").alias("trip_distance_miles"),
        P.flag_to_boolean("store_and_fwd_flag").alias("store_and_fwd_flag"),
        P.to_integer("PULocationID", "PULocationID").alias("pu_location_id"),
        P.to_integer("DOLocationID", "DOLocationID").alias("do_location_id"),
        *money,
        P.null_to_zero(P.to_double("congestion_surcharge", "congestion_surcharge")).alias("congestion_surcharge"),
        P.to_datetime("ingestion_time", "ingestion_time").alias("ingestion_time"),
    )
    return out.select(*keep_columns, *CLEANED_COLUMNS)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows dropped by each cleaning rule and kept rows changed by each repair.

    One pass with conditional counts; the result has one row per check.
    """
    pick, drop = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    missing = pick.isNull() | drop.isNull()
    later = ~missing & (day_diff(pickup_time(), dropoff_time()) >= F.lit(1))
    kept = ~missing & ~later
    sign = F.lit(False)
    for raw_name in SIGNED_MONEY_RAW:
        sign = sign | F.coalesce(F.col(raw_name).contains("-"), F.lit(False))
    passengers = F.col("passenger_count")
    pc_value = P.to_double(passengers, "passenger_count")
    flag = F.col("store_and_fwd_flag")
    checks = [
        ("dropped_missing_time", missing),
        ("dropped_later_date", later),
        ("kept", kept),
        ("kept_dropoff_before_pickup", kept & (dropoff_time() < pickup_time())),
        ("kept_sign_removed", kept & sign),
        ("kept_passengers_null", kept & (passengers.isNull() | (pc_value == F.lit(0.0)))),
        (
            "kept_flag_forced_true",
            kept & ~flag.eqNullSafe(F.lit("N")) & ~flag.eqNullSafe(F.lit("Y")),
        ),
        ("kept_congestion_defaulted", kept & F.col("congestion_surcharge").isNull()),
    ]
    counts = raw.agg(*[F.count_if(cond).cast("long").alias(name) for name, cond in checks])
    stacked = ", ".join(f"'{name}', `{name}`" for name, _ in checks)
    return counts.selectExpr(f"stack({len(checks)}, {stacked}) as (check, rows)")


# Reference SQL (DuckDB dialect) for cleaned trips, used by the tests as an
# independent statement of the cleaning rules.  ``source`` names a relation
# with the raw columns; ``keep`` lists extra columns to carry through.
def cleaned_trips_sql(source: str = "trip_records", keep: str = "") -> str:
    return f"""
SELECT {keep}
    CAST(ROUND(CAST(VendorID AS DOUBLE)) AS BIGINT) AS vendor_id,
    CAST(tpep_pickup_datetime AS TIMESTAMP) AS pick_up_datetime,
    CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
    CAST(ROUND(NULLIF(CAST(passenger_count AS DOUBLE), 0)) AS BIGINT) AS passenger_count,
    CAST(trip_distance AS DOUBLE) AS trip_distance_miles,
    NOT (store_and_fwd_flag IS NOT DISTINCT FROM 'N') AS store_and_fwd_flag,
    CAST(ROUND(CAST(PULocationID AS DOUBLE)) AS BIGINT) AS pu_location_id,
    CAST(ROUND(CAST(DOLocationID AS DOUBLE)) AS BIGINT) AS do_location_id,
    CAST(REPLACE(fare_amount, '-', '') AS DOUBLE) AS fare_amount,
    CAST(REPLACE(extra, '-', '') AS DOUBLE) AS extra_surcharges,
    CAST(REPLACE(mta_tax, '-', '') AS DOUBLE) AS mta_tax,
    CAST(REPLACE(tip_amount, '-', '') AS DOUBLE) AS tip_amount,
    CAST(REPLACE(tolls_amount, '-', '') AS DOUBLE) AS tolls_amount,
    CAST(REPLACE(improvement_surcharge, '-', '') AS DOUBLE) AS improvement_surcharge,
    CAST(REPLACE(total_amount, '-', '') AS DOUBLE) AS total_amount,
    COALESCE(CAST(congestion_surcharge AS DOUBLE), 0.0) AS congestion_surcharge,
    CAST(ingestion_time AS TIMESTAMP) AS ingestion_time
FROM {source}
WHERE tpep_pickup_datetime IS NOT NULL
  AND tpep_dropoff_datetime IS NOT NULL
  AND CAST(CAST(tpep_dropoff_datetime AS TIMESTAMP) AS DATE)
      <= CAST(CAST(tpep_pickup_datetime AS TIMESTAMP) AS DATE)
"""


CLEANED_TRIPS_SQL = cleaned_trips_sql()

# Reference SQL for the cleaning audit.
CLEANING_AUDIT_SQL = """
WITH r AS (
    SELECT *,
        tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL AS missing,
        CAST(CAST(tpep_dropoff_datetime AS TIMESTAMP) AS DATE)
            > CAST(CAST(tpep_pickup_datetime AS TIMESTAMP) AS DATE) AS later
    FROM trip_records
), k AS (
    SELECT * FROM r WHERE NOT missing AND NOT later
)
SELECT 'dropped_missing_time' AS "check", (SELECT COUNT(*) FROM r WHERE missing) AS rows
UNION ALL SELECT 'dropped_later_date', (SELECT COUNT(*) FROM r WHERE NOT missing AND later)
UNION ALL SELECT 'kept', (SELECT COUNT(*) FROM k)
UNION ALL SELECT 'kept_dropoff_before_pickup', (SELECT COUNT(*) FROM k
    WHERE CAST(tpep_dropoff_datetime AS TIMESTAMP) < CAST(tpep_pickup_datetime AS TIMESTAMP))
UNION ALL SELECT 'kept_sign_removed', (SELECT COUNT(*) FROM k WHERE
    COALESCE(contains(fare_amount, '-'), FALSE) OR COALESCE(contains(extra, '-'), FALSE)
    OR COALESCE(contains(mta_tax, '-'), FALSE) OR COALESCE(contains(tip_amount, '-'), FALSE)
    OR COALESCE(contains(tolls_amount, '-'), FALSE)
    OR COALESCE(contains(improvement_surcharge, '-'), FALSE)
    OR COALESCE(contains(total_amount, '-'), FALSE))
UNION ALL SELECT 'kept_passengers_null', (SELECT COUNT(*) FROM k
    WHERE passenger_count IS NULL OR CAST(passenger_count AS DOUBLE) = 0)
UNION ALL SELECT 'kept_flag_forced_true', (SELECT COUNT(*) FROM k
    WHERE store_and_fwd_flag IS NULL OR store_and_fwd_flag NOT IN ('N', 'Y'))
UNION ALL SELECT 'kept_congestion_defaulted', (SELECT COUNT(*) FROM k
    WHERE congestion_surcharge IS NULL)
"""
