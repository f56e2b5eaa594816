"""Column lists and schemas of the raw, cleaned and published tables."""

from pyspark.sql import types as T

# The 18 columns of a trip file, in file order, followed by the load stamp.
SOURCE_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]
RAW_TRIP_COLUMNS = SOURCE_COLUMNS + ["ingestion_time"]

# Money columns whose minus signs are stripped as text before parsing.
SIGN_STRIPPED_MONEY = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]

# The zone lookup file's four columns.
LOOKUP_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]


def all_string(columns):
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RAW_TRIP_SCHEMA = all_string(RAW_TRIP_COLUMNS)
SOURCE_SCHEMA = all_string(SOURCE_COLUMNS)
RAW_LOOKUP_SCHEMA = all_string(LOOKUP_COLUMNS)

LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_key", T.StringType(), False),
        T.StructField("etag", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# The raw table of loaded lines: where each line stood, and its fields as text.
RAW_LINES_SCHEMA = T.StructType([*LANDED_LINES_SCHEMA.fields[:3], *RAW_TRIP_SCHEMA.fields])

ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType(), False),
        T.StructField("file_key", T.StringType(), False),
        T.StructField("etag", T.StringType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("arrived_at", T.TimestampNTZType(), False),
    ]
)

CLEANED_COLUMNS = [
    "vendor_id",
    "pick_up_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance_miles",
    "store_and_fwd_flag",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
    "extra_surcharges",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "ingestion_time",
]

# The fact table keeps the cleaned columns with the two trip times replaced by
# trip_time_id in second place.
FACT_COLUMNS = (
    ["vendor_id", "trip_time_id"]
    + [c for c in CLEANED_COLUMNS if c not in ("vendor_id", "pick_up_datetime", "dropoff_datetime")]
)
FINAL_FACT_COLUMNS = FACT_COLUMNS + ["trip_id"]

TRIP_TIME_COLUMNS = [
    "trip_time_id",
    "pick_up_datetime",
    "pick_up_day",
    "pick_up_month",
    "pick_up_hour",
    "dropoff_datetime",
    "dropoff_day",
    "dropoff_month",
    "dropoff_hour",
    "duration_minutes",
]

TIME_PAIR = ["pick_up_datetime", "dropoff_datetime"]
