"""Reports for running the business: load reconciliation, settlement, fleet size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import parsing as P
from tripflow.functions import timeparts as TP
from tripflow.plans.cleaning import clean_trips
from tripflow.schemas import RAW_TRIP_COLUMNS, SIGN_STRIPPED_MONEY
from tripflow.sources.landed import VERSION, classify_lines

TIMES = ["pick_up_datetime", "dropoff_datetime"]
MONEY = [
    "fare_amount", "extra_surcharges", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "total_amount",
]


def load_reconciliation(lines: DataFrame) -> DataFrame:
    """What became of each landed version's lines: loaded, quarantined, cleaned, fact rows.

    A trip counts in the fact table once for every cleaned trip of any version
    with both its times; those counts come from one row per version and time pair.
    """
    versions = lines.groupBy(*VERSION).agg(F.count_if(F.col("line_no") != 1).cast("long").alias("data_lines"))
    classified = classify_lines(lines)
    wrong_count = F.col("reason").eqNullSafe("field_count")
    loads = classified.groupBy(*VERSION).agg(
        F.count_if(~wrong_count).cast("long").alias("loaded_rows"),
        F.count("reason").cast("long").alias("quarantined_lines"),
    )
    good = classified.filter(F.col("reason").isNull()).select(*VERSION, *RAW_TRIP_COLUMNS)
    per_pair = clean_trips(good, keep_columns=VERSION).groupBy(*VERSION, *TIMES).agg(F.count(F.lit(1)).alias("n"))
    sharing = per_pair.groupBy(*TIMES).agg(F.sum("n").alias("k"))
    trips = per_pair.join(sharing, TIMES).groupBy(*VERSION).agg(
        F.sum("n").alias("cleaned_trips"), F.sum(F.col("n") * F.col("k")).alias("fact_rows")
    )
    return versions.join(loads, VERSION, "left").join(trips, VERSION, "left").fillna(0)


def monthly_settlement(raw: DataFrame) -> DataFrame:
    """Money per pickup month and vendor, per month and overall, with refunds subtracted.

    Rows that differ only in their load stamp are one trip.  Cleaning turns
    refunds positive, so the sign is read from the raw text.
    """
    names = dict(zip(RAW_TRIP_COLUMNS, RAW_TRIP_COLUMNS)) | {"extra": "extra_surcharges"}
    signs = {f"{names[c]}_sign": F.when(F.col(c).startswith("-"), -1).otherwise(1) for c in SIGN_STRIPPED_MONEY}
    once = raw.dropDuplicates([c for c in RAW_TRIP_COLUMNS if c != "ingestion_time"]).withColumns(signs)
    trips = clean_trips(once, keep_columns=list(signs))

    def amount(name):
        value = F.coalesce(name, F.lit(0.0))
        return value * F.col(f"{name}_sign") if f"{name}_sign" in signs else value

    per_vendor = trips.groupBy(F.date_format("pick_up_datetime", "yyyy-MM").alias("pickup_month"), "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), *[P.money_sum(amount(m)).alias(m) for m in MONEY]
    )
    level = F.grouping_id()
    scope = F.when(level == 0, "vendor").when(level == 1, "month").otherwise("all")
    totals = per_vendor.rollup("pickup_month", "vendor_id").agg(
        scope.alias("scope"), F.sum("trips").alias("trips"), *[P.money_sum(m).alias(m) for m in MONEY]
    )
    return totals.select("scope", "pickup_month", "vendor_id", "trips", *MONEY)


def fleet_in_use(cleaned: DataFrame) -> DataFrame:
    """Per clock hour the most trips under way at once, when that was, and taxi hours driven.

    A cleaned trip ends on the date it began, so it touches at most 24 hours.
    Starts and ends are counted per instant before they are put in order, which
    leaves at most one row per instant of an hour.
    """
    begin, end = TIMES
    hour = F.expr("INTERVAL 1 HOUR")
    trips = cleaned.dropDuplicates([c for c in cleaned.columns if c != "ingestion_time"]).filter(F.col(end) > F.col(begin))
    hours = F.sequence(TP.hour_start(begin), TP.hour_start(end), hour)
    parts = trips.select(begin, end, F.explode(hours).alias("hour_start")).select(
        "hour_start",
        F.greatest(begin, "hour_start").alias("since"),
        F.least(F.col(end), F.col("hour_start") + hour).alias("until"),
    ).filter("until > since")
    moves = parts.select("hour_start", F.explode(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")),
    )).alias("move")).groupBy("hour_start", "move.at").agg(F.sum("move.change").alias("change"))
    running = moves.withColumn("under_way", F.sum("change").over(Window.partitionBy("hour_start").orderBy("at")))
    # Trips times length is each change times what is left of the hour, negated for ends.
    left = TP.seconds_between(F.col("at"), F.col("hour_start") + hour)
    return running.groupBy("hour_start").agg(
        F.max("under_way").alias("peak_trips"),
        F.min_by("at", F.struct(-F.col("under_way"), "at")).alias("peak_at"),
        (F.sum(F.col("change") * left) / 3600.0).alias("taxi_hours"),
    )
