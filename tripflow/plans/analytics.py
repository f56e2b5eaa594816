"""Revenue and demand reports over cleaned trips.

Reports that name zones, boroughs or service zones match trips to every
location row with their pickup (or dropoff) id, as the marts do; the location
table is broadcast behind a size check.  Money is summed exactly as decimals.
Windows are always partitioned by a zone, borough or date whose rows are
bounded by the calendar, never by trip volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import parsing as P
from tripflow.functions import timeparts as TP
from tripflow.operators.joins import bounded_broadcast
from tripflow.plans.cleaning import CLEANED_TRIPS_SQL, cleaned_trips_sql
from tripflow.plans.dimensions import DIM_LOCATIONS_SQL
from tripflow.plans.marts import dropoff_matches, most_profitable_hour_per_zone_pairs, pickup_matches


def _count():
    return F.count(F.lit(1)).cast("long")


def revenue_by_dropoff_zone(cleaned: DataFrame, locations: DataFrame) -> DataFrame:
    m = dropoff_matches(cleaned, locations)
    return m.groupBy(F.col("zone").alias("dropoff_zone")).agg(
        _count().alias("trips"), P.money_sum("total_amount").alias("total_revenue")
    )


def revenue_by_borough_day(cleaned: DataFrame, locations: DataFrame) -> DataFrame:
    m = pickup_matches(cleaned, locations, extra=("borough",))
    return m.groupBy(F.to_date("pick_up_datetime").alias("pickup_date"), "borough").agg(
        _count().alias("trips"),
        P.money_sum("total_amount").alias("total_revenue"),
        P.money_sum("tip_amount").alias("total_tips"),
    )


def trips_by_vendor(cleaned: DataFrame) -> DataFrame:
    out = cleaned.groupBy("vendor_id").agg(
        _count().alias("trips"),
        P.money_sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance_miles").alias("avg_distance"),
    )
    return out.select(
        "vendor_id", P.vendor_name("vendor_id").alias("vendor_name"),
        "trips", "total_revenue", "avg_distance",
    )


def zone_to_zone_flows(cleaned: DataFrame, locations: DataFrame) -> DataFrame:
    picked = pickup_matches(cleaned, locations).withColumnRenamed("zone", "pick_up_zone")
    both = dropoff_matches(picked, locations).withColumnRenamed("zone", "dropoff_zone")
    return both.groupBy("pick_up_zone", "dropoff_zone").agg(
        _count().alias("trips"),
        P.money_sum("total_amount").alias("total_revenue"),
        F.sum("trip_distance_miles").alias("total_miles"),
    )


def trips_by_weekday_hour(cleaned: DataFrame) -> DataFrame:
    pick = F.col("pick_up_datetime")
    return cleaned.groupBy(
        TP.day_name(pick).alias("pick_up_day"), TP.hour_of_day(pick).alias("pick_up_hour")
    ).agg(
        _count().alias("trips"),
        (P.money_sum("total_amount") / F.count(F.lit(1))).alias("avg_total"),
        F.avg(TP.minute_diff(pick, F.col("dropoff_datetime")).cast("double")).alias(
            "avg_duration_minutes"
        ),
    )


def revenue_by_service_zone_month(cleaned: DataFrame, locations: DataFrame) -> DataFrame:
    m = pickup_matches(cleaned, locations, extra=("service_zone",))
    return m.groupBy(TP.year_month("pick_up_datetime").alias("pickup_month"), "service_zone").agg(
        _count().alias("trips"),
        P.money_sum("total_amount").alias("total_revenue"),
        P.money_sum("congestion_surcharge").alias("total_congestion"),
    )


def top_zones_per_hour(cleaned: DataFrame, locations: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` zones by revenue in each pickup hour, ties at the edge kept."""
    hourly = most_profitable_hour_per_zone_pairs(cleaned, locations).filter(
        F.col("pick_up_zone").isNotNull()
    )
    ranked = hourly.withColumn(
        "rank",
        F.rank().over(Window.partitionBy("pick_up_hour").orderBy(F.desc("total_profit"))).cast("long"),
    )
    return ranked.filter(F.col("rank") <= top).select(
        "pick_up_hour", "rank", "pick_up_zone", "total_profit"
    )


def tip_rate_by_zone(cleaned: DataFrame, locations: DataFrame) -> DataFrame:
    m = pickup_matches(cleaned, locations)
    out = m.groupBy(F.col("zone").alias("pick_up_zone")).agg(
        _count().alias("trips"),
        P.money_sum("tip_amount").alias("_tips"),
        P.money_sum("fare_amount").alias("_fares"),
    )
    rate = F.when(F.col("_fares") != 0, F.col("_tips") / F.col("_fares"))
    return out.select("pick_up_zone", "trips", rate.alias("tip_rate"))


def duration_histogram(cleaned: DataFrame) -> DataFrame:
    d = TP.minute_diff("pick_up_datetime", "dropoff_datetime")
    bucket = F.when(d < 0, F.lit(-1)).when(d >= 120, F.lit(120)).otherwise(F.floor(d / 5) * 5)
    return cleaned.groupBy(bucket.cast("long").alias("bucket_start")).agg(_count().alias("trips"))


def rolling_7day_revenue_by_zone(cleaned: DataFrame, locations: DataFrame) -> DataFrame:
    m = pickup_matches(cleaned, locations).filter(F.col("zone").isNotNull())
    daily = m.groupBy(F.col("zone").alias("pick_up_zone"), F.to_date("pick_up_datetime").alias("pickup_date")).agg(
        P.money_sum("total_amount").alias("_rev")
    )
    day_no = F.datediff(F.col("pickup_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("pick_up_zone").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "pick_up_zone",
        "pickup_date",
        F.col("_rev").alias("daily_revenue"),
        P.money_sum("_rev", over=w).alias("rolling_7day_revenue"),
    )


def daily_revenue_change_by_borough(cleaned: DataFrame, locations: DataFrame) -> DataFrame:
    daily = revenue_by_borough_day(cleaned, locations).filter(F.col("borough").isNotNull())
    w = Window.partitionBy("borough").orderBy("pickup_date")
    prev_date = F.lag("pickup_date").over(w)
    prev_rev = F.lag("total_revenue").over(w)
    return daily.select(
        "borough",
        "pickup_date",
        F.col("total_revenue").alias("revenue"),
        prev_date.alias("previous_date"),
        (F.col("total_revenue") - prev_rev).alias("change"),
    )


def cumulative_daily_revenue(cleaned: DataFrame) -> DataFrame:
    """Revenue per pickup date and its running total.

    The running total is a window over the per-date table, one row per
    calendar date, which stays small however many trips there are.
    """
    daily = cleaned.groupBy(F.to_date("pick_up_datetime").alias("pickup_date")).agg(
        _count().alias("trips"), P.money_sum("total_amount").alias("_rev")
    )
    w = Window.orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "pickup_date",
        "trips",
        F.col("_rev").alias("revenue"),
        P.money_sum("_rev", over=w).alias("cumulative_revenue"),
    )


def hourly_demand_by_zone(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(
        "pu_location_id", TP.hour_start("pick_up_datetime").alias("pickup_hour")
    ).agg(
        _count().alias("trips"),
        P.money_sum("total_amount").alias("revenue"),
        F.sum(F.coalesce(F.col("passenger_count"), F.lit(0))).cast("long").alias("passengers"),
    )


def vendor_share_by_day(cleaned: DataFrame) -> DataFrame:
    per = cleaned.groupBy(F.to_date("pick_up_datetime").alias("pickup_date"), "vendor_id").agg(
        _count().alias("trips")
    )
    day_total = F.sum("trips").over(Window.partitionBy("pickup_date"))
    return per.select("pickup_date", "vendor_id", "trips", (F.col("trips") / day_total).alias("share"))


# ---- approximate summaries ---------------------------------------------------

def approx_duration_quantiles_by_zone(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 duration per pickup id from mergeable sketches."""
    d = TP.minute_diff("pick_up_datetime", "dropoff_datetime")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    out = cleaned.groupBy("pu_location_id").agg(_count().alias("trips"), q.alias("_q"))
    return out.select(
        "pu_location_id", "trips",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_distinct_routes_per_day(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Trips and an estimate of distinct (pickup id, dropoff id) pairs per day."""
    # Hashes skip NULLs, so the flags keep (NULL, 5) apart from (5, NULL).
    ends = [F.col("pu_location_id"), F.col("do_location_id")]
    route = F.struct(*ends, *(end.isNull() for end in ends))
    return cleaned.groupBy(F.to_date("pick_up_datetime").alias("pickup_date")).agg(
        _count().alias("trips"),
        F.approx_count_distinct(route, rsd).cast("long").alias("approx_routes"),
    )


def approx_top_pickup_zones(cleaned: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pickup ids holding at least ``min_share`` of all trips, with their counts.

    Counts per id are combined map-side, so the aggregate is one row per id
    however skewed the ids are; the share needs the total over that small table.
    """
    per = cleaned.groupBy("pu_location_id").agg(_count().alias("approx_trips"))
    total = F.sum("approx_trips").over(Window.partitionBy())
    return per.withColumn("_total", total).filter(
        F.col("approx_trips") >= F.lit(min_share) * F.col("_total")
    ).select("pu_location_id", "approx_trips")


def stratified_trip_sample(trips: DataFrame, row_key, target: int = 200, seed: int = 7) -> DataFrame:
    """About ``target`` trips per pickup id, each kept independently.

    A trip is kept with probability min(1, target / n) for its id's n trips.
    The draw hashes the seed with ``row_key``, columns that name each row, so
    the same seed gives the same sample however the input is split.  The key is
    dropped from the result.
    """
    counts = trips.groupBy(F.col("pu_location_id").alias("_id")).agg(_count().alias("_n"))
    joined = trips.join(counts, trips["pu_location_id"].eqNullSafe(counts["_id"]), "inner")
    draw = F.pmod(F.xxhash64(F.lit(seed), *row_key), F.lit(1 << 53)) / F.lit(float(1 << 53))
    kept = joined.filter(draw * F.col("_n") < F.lit(float(target)))
    return kept.select(*[c for c in trips.columns if c not in row_key])


# ---- reference SQL (DuckDB dialect) ------------------------------------------

_INPUTS = f"cleaned AS ({CLEANED_TRIPS_SQL}), dl AS ({DIM_LOCATIONS_SQL})"
_DEC = "CAST(SUM(CAST({0} AS DECIMAL(24,6))) AS DOUBLE)"
_MINUTES = (
    "(date_diff('day', CAST(pick_up_datetime AS DATE), CAST(dropoff_datetime AS DATE)) * 1440"
    " + (hour(dropoff_datetime) - hour(pick_up_datetime)) * 60"
    " + minute(dropoff_datetime) - minute(pick_up_datetime))"
)

REVENUE_BY_DROPOFF_ZONE_SQL = f"""
WITH {_INPUTS}
SELECT dl.zone AS dropoff_zone, COUNT(*) AS trips, {_DEC.format('c.total_amount')} AS total_revenue
FROM cleaned c JOIN dl ON dl.location_id = c.do_location_id GROUP BY 1
"""

REVENUE_BY_BOROUGH_DAY_SQL = f"""
WITH {_INPUTS}
SELECT CAST(c.pick_up_datetime AS DATE) AS pickup_date, dl.borough, COUNT(*) AS trips,
       {_DEC.format('c.total_amount')} AS total_revenue, {_DEC.format('c.tip_amount')} AS total_tips
FROM cleaned c JOIN dl ON dl.location_id = c.pu_location_id GROUP BY 1, 2
"""

TRIPS_BY_VENDOR_SQL = f"""
WITH {_INPUTS}
SELECT vendor_id,
    CASE WHEN vendor_id = 1 THEN 'Creative Mobile Technologies'
         WHEN vendor_id = 2 THEN 'VeriFone Inc.' ELSE 'unknown' END AS vendor_name,
    COUNT(*) AS trips, {_DEC.format('total_amount')} AS total_revenue,
    AVG(trip_distance_miles) AS avg_distance
FROM cleaned GROUP BY 1
"""

ZONE_TO_ZONE_FLOWS_SQL = f"""
WITH {_INPUTS}
SELECT p.zone AS pick_up_zone, d.zone AS dropoff_zone, COUNT(*) AS trips,
       {_DEC.format('c.total_amount')} AS total_revenue, SUM(c.trip_distance_miles) AS total_miles
FROM cleaned c JOIN dl p ON p.location_id = c.pu_location_id
JOIN dl d ON d.location_id = c.do_location_id GROUP BY 1, 2
"""

TRIPS_BY_WEEKDAY_HOUR_SQL = f"""
WITH {_INPUTS}
SELECT strftime(pick_up_datetime, '%a') AS pick_up_day, CAST(hour(pick_up_datetime) AS BIGINT) AS pick_up_hour,
       COUNT(*) AS trips, {_DEC.format('total_amount')} / COUNT(*) AS avg_total,
       AVG({_MINUTES}) AS avg_duration_minutes
FROM cleaned GROUP BY 1, 2
"""

REVENUE_BY_SERVICE_ZONE_MONTH_SQL = f"""
WITH {_INPUTS}
SELECT strftime(c.pick_up_datetime, '%Y-%m') AS pickup_month, dl.service_zone, COUNT(*) AS trips,
       {_DEC.format('c.total_amount')} AS total_revenue,
       {_DEC.format('c.congestion_surcharge')} AS total_congestion
FROM cleaned c JOIN dl ON dl.location_id = c.pu_location_id GROUP BY 1, 2
"""

TOP_ZONES_PER_HOUR_SQL = f"""
WITH {_INPUTS}, h AS (
    SELECT CAST(hour(c.pick_up_datetime) AS BIGINT) AS pick_up_hour, dl.zone AS pick_up_zone,
           {_DEC.format('c.total_amount')} AS total_profit
    FROM cleaned c JOIN dl ON dl.location_id = c.pu_location_id
    WHERE dl.zone IS NOT NULL GROUP BY 1, 2
)
SELECT pick_up_hour, rank, pick_up_zone, total_profit FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY pick_up_hour ORDER BY total_profit DESC) AS BIGINT) AS rank
    FROM h) WHERE rank <= 3
"""

TIP_RATE_BY_ZONE_SQL = f"""
WITH {_INPUTS}
SELECT dl.zone AS pick_up_zone, COUNT(*) AS trips,
    CASE WHEN SUM(CAST(c.fare_amount AS DECIMAL(24,6))) <> 0
         THEN CAST(SUM(CAST(c.tip_amount AS DECIMAL(24,6))) AS DOUBLE)
              / CAST(SUM(CAST(c.fare_amount AS DECIMAL(24,6))) AS DOUBLE) END AS tip_rate
FROM cleaned c JOIN dl ON dl.location_id = c.pu_location_id GROUP BY 1
"""

DURATION_HISTOGRAM_SQL = f"""
WITH {_INPUTS}
SELECT CAST(CASE WHEN {_MINUTES} < 0 THEN -1 WHEN {_MINUTES} >= 120 THEN 120
            ELSE floor({_MINUTES} / 5) * 5 END AS BIGINT) AS bucket_start, COUNT(*) AS trips
FROM cleaned GROUP BY 1
"""

ROLLING_7DAY_REVENUE_BY_ZONE_SQL = f"""
WITH {_INPUTS}, d AS (
    SELECT dl.zone AS pick_up_zone, CAST(c.pick_up_datetime AS DATE) AS pickup_date,
           SUM(CAST(c.total_amount AS DECIMAL(24,6))) AS rev
    FROM cleaned c JOIN dl ON dl.location_id = c.pu_location_id
    WHERE dl.zone IS NOT NULL GROUP BY 1, 2
)
SELECT a.pick_up_zone, a.pickup_date, CAST(a.rev AS DOUBLE) AS daily_revenue,
       CAST((SELECT SUM(b.rev) FROM d b WHERE b.pick_up_zone = a.pick_up_zone
             AND b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date) AS DOUBLE)
           AS rolling_7day_revenue
FROM d a
"""

DAILY_REVENUE_CHANGE_BY_BOROUGH_SQL = f"""
WITH {_INPUTS}, d AS (
    SELECT dl.borough, CAST(c.pick_up_datetime AS DATE) AS pickup_date,
           {_DEC.format('c.total_amount')} AS revenue
    FROM cleaned c JOIN dl ON dl.location_id = c.pu_location_id
    WHERE dl.borough IS NOT NULL GROUP BY 1, 2
)
SELECT borough, pickup_date, revenue,
       LAG(pickup_date) OVER (PARTITION BY borough ORDER BY pickup_date) AS previous_date,
       revenue - LAG(revenue) OVER (PARTITION BY borough ORDER BY pickup_date) AS change
FROM d
"""

CUMULATIVE_DAILY_REVENUE_SQL = f"""
WITH {_INPUTS}, d AS (
    SELECT CAST(pick_up_datetime AS DATE) AS pickup_date, COUNT(*) AS trips,
           SUM(CAST(total_amount AS DECIMAL(24,6))) AS rev
    FROM cleaned GROUP BY 1
)
SELECT pickup_date, trips, CAST(rev AS DOUBLE) AS revenue,
       CAST(SUM(rev) OVER (ORDER BY pickup_date) AS DOUBLE) AS cumulative_revenue
FROM d
"""

HOURLY_DEMAND_BY_ZONE_SQL = f"""
WITH {_INPUTS}
SELECT pu_location_id, date_trunc('hour', pick_up_datetime) AS pickup_hour, COUNT(*) AS trips,
       {_DEC.format('total_amount')} AS revenue,
       CAST(SUM(COALESCE(passenger_count, 0)) AS BIGINT) AS passengers
FROM cleaned GROUP BY 1, 2
"""

VENDOR_SHARE_BY_DAY_SQL = f"""
WITH {_INPUTS}, d AS (
    SELECT CAST(pick_up_datetime AS DATE) AS pickup_date, vendor_id, COUNT(*) AS trips
    FROM cleaned GROUP BY 1, 2
)
SELECT pickup_date, vendor_id, trips,
       trips / SUM(trips) OVER (PARTITION BY pickup_date) AS share
FROM d
"""


# ---- further reports ------------------------------------------------------------------

AIRPORT_SERVICE_ZONE = "Airports"


def tip_rate_by_payment_type(cleaned_with_payment: DataFrame) -> DataFrame:
    """Per raw payment type and pickup month: trips, tips, fares and tip rate.

    ``cleaned_with_payment`` is cleaned trips with the raw ``payment_type``
    text; NULL is a payment type of its own.  The rate is NULL when fares sum to 0.
    """
    out = cleaned_with_payment.groupBy(
        "payment_type", TP.year_month("pick_up_datetime").alias("pickup_month")
    ).agg(
        _count().alias("trips"),
        P.money_sum("tip_amount").alias("_tips"),
        P.money_sum("fare_amount").alias("_fares"),
    )
    rate = F.when(F.col("_fares") != 0, F.col("_tips") / F.col("_fares"))
    return out.select(
        "payment_type", "pickup_month", "trips",
        F.col("_tips").alias("total_tips"),
        F.col("_fares").alias("total_fares"),
        rate.alias("tip_rate"),
    )


def airport_trips_by_hour(cleaned: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips and revenue per pickup hour touching an airport service zone.

    A trip counts once if its pickup id or its dropoff id has a location row
    whose service zone is 'Airports'.  ``direction`` says which end:
    'pickup', 'dropoff' or 'both'.
    """
    airports = bounded_broadcast(
        locations.filter(F.col("service_zone") == AIRPORT_SERVICE_ZONE)
        .select(F.col("location_id").alias("_airport")).distinct()
    )
    flagged = (
        cleaned.join(airports.withColumnRenamed("_airport", "_pu"),
                     cleaned["pu_location_id"] == F.col("_pu"), "left")
        .join(airports.withColumnRenamed("_airport", "_do"), F.col("do_location_id") == F.col("_do"), "left")
    )
    direction = (
        F.when(F.col("_pu").isNotNull() & F.col("_do").isNotNull(), F.lit("both"))
        .when(F.col("_pu").isNotNull(), F.lit("pickup"))
        .when(F.col("_do").isNotNull(), F.lit("dropoff"))
    )
    touching = flagged.withColumn("direction", direction).filter(F.col("direction").isNotNull())
    return touching.groupBy(TP.hour_of_day("pick_up_datetime").alias("pick_up_hour"), "direction").agg(
        _count().alias("trips"), P.money_sum("total_amount").alias("total_revenue")
    )


TIP_RATE_BY_PAYMENT_TYPE_SQL = f"""
WITH c AS ({cleaned_trips_sql(keep="payment_type,")})
SELECT payment_type, strftime(pick_up_datetime, '%Y-%m') AS pickup_month, COUNT(*) AS trips,
       {_DEC.format('tip_amount')} AS total_tips, {_DEC.format('fare_amount')} AS total_fares,
       CASE WHEN SUM(CAST(fare_amount AS DECIMAL(24,6))) <> 0
            THEN CAST(SUM(CAST(tip_amount AS DECIMAL(24,6))) AS DOUBLE)
                 / CAST(SUM(CAST(fare_amount AS DECIMAL(24,6))) AS DOUBLE) END AS tip_rate
FROM c GROUP BY 1, 2
"""

AIRPORT_TRIPS_BY_HOUR_SQL = f"""
WITH {_INPUTS}, a AS (SELECT DISTINCT location_id FROM dl WHERE service_zone = 'Airports'),
t AS (
    SELECT c.*,
        CASE WHEN c.pu_location_id IN (SELECT location_id FROM a)
              AND c.do_location_id IN (SELECT location_id FROM a) THEN 'both'
             WHEN c.pu_location_id IN (SELECT location_id FROM a) THEN 'pickup'
             WHEN c.do_location_id IN (SELECT location_id FROM a) THEN 'dropoff' END AS direction
    FROM cleaned c
)
SELECT CAST(hour(pick_up_datetime) AS BIGINT) AS pick_up_hour, direction, COUNT(*) AS trips,
       {_DEC.format('total_amount')} AS total_revenue
FROM t WHERE direction IS NOT NULL GROUP BY 1, 2
"""


def congestion_charge_adoption(cleaned: DataFrame) -> DataFrame:
    """Per pickup date: trips, trips with a non-zero congestion charge and their share.

    A missing charge was cleaned to 0.0, so it counts as no charge; refunds
    keep their negative charge and count as charged.
    """
    charged = F.col("congestion_surcharge") != F.lit(0.0)
    out = cleaned.groupBy(F.to_date("pick_up_datetime").alias("pickup_date")).agg(
        _count().alias("trips"), F.count_if(charged).cast("long").alias("charged_trips")
    )
    return out.withColumn("charged_share", F.col("charged_trips") / F.col("trips"))


CONGESTION_CHARGE_ADOPTION_SQL = f"""
WITH {_INPUTS}
SELECT CAST(pick_up_datetime AS DATE) AS pickup_date, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE congestion_surcharge <> 0) AS charged_trips,
       COUNT(*) FILTER (WHERE congestion_surcharge <> 0) / COUNT(*) AS charged_share
FROM cleaned GROUP BY 1
"""
