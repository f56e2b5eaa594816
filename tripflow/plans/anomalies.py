"""Daily revenue anomalies per pickup location.

Daily revenue counts as 0.0 on dates without trips between a location's first
and last trip date.  Rather than materialising every zero day, only dates that
can carry a non-zero window are produced: each trip date and the 28 dates
after it.  Window sums of revenue and squared revenue over those rows equal
the sums over the zero-filled series, and the number of days with a value in
the trailing 28 days follows from the first date alone.  The window is partitioned by location, whose rows are bounded by
the calendar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.parsing import money_parts, money_sum
from tripflow.plans.cleaning import CLEANED_TRIPS_SQL

LOOKBACK_DAYS = 28
MIN_DAYS = 14


def _day_number(d: F.Column) -> F.Column:
    return F.datediff(d, F.lit("1970-01-01").cast("date"))


def daily_revenue_anomalies(cleaned: DataFrame, lookback: int = LOOKBACK_DAYS,
                            min_days: int = MIN_DAYS, threshold: float = 3.0) -> DataFrame:
    rides = cleaned.filter(F.col("pu_location_id").isNotNull())
    daily = rides.groupBy("pu_location_id", F.to_date("pick_up_datetime").alias("pickup_date")).agg(
        money_sum("total_amount").alias("rev")
    )
    per_id = Window.partitionBy("pu_location_id")
    spans = daily.select(
        "pu_location_id", "pickup_date", "rev",
        F.min("pickup_date").over(per_id).alias("first_date"),
        F.max("pickup_date").over(per_id).alias("last_date"),
    )
    # Each trip date and the following ``lookback`` dates, cut at the last date.
    reach = spans.select(
        "pu_location_id", "first_date",
        F.explode(
            F.sequence(
                "pickup_date", F.least(F.date_add("pickup_date", lookback), F.col("last_date"))
            )
        ).alias("pickup_date"),
    ).distinct()
    rows = reach.join(spans.select("pu_location_id", "pickup_date", "rev"), ["pu_location_id", "pickup_date"], "left")
    exact, rest = money_parts(F.coalesce("rev", F.lit(0.0)))
    rows = rows.select("*", F.coalesce(exact, F.lit(0).cast("decimal(18,6)")).alias("e"), rest.alias("r"))
    day = _day_number(F.col("pickup_date"))
    trailing = Window.partitionBy("pu_location_id").orderBy(day).rangeBetween(-lookback, -1)

    def total(value):
        return F.coalesce(F.sum(value).over(trailing), F.lit(0))

    # Revenue is e + r, so its square is e*e + r*(2e + r): the decimal part of both
    # sums is exact, which keeps the deviation of equal days at zero.
    e, r = F.col("e"), F.col("r")
    n = F.least(F.lit(lookback), F.datediff("pickup_date", "first_date"))
    stats = rows.select(
        "pu_location_id", "pickup_date", F.coalesce("rev", F.lit(0.0)).alias("revenue"), n.alias("n"),
        total(e).alias("se"), total(r).alias("sr"),
        total(e * e).alias("see"), total(r * (e.cast("double") * 2 + r)).alias("srr"),
    ).filter(F.col("n") >= min_days)
    spread = (
        (F.col("see") * F.col("n") - F.col("se") * F.col("se")).cast("double")
        + F.col("srr") * F.col("n") - F.col("sr") * (F.col("se").cast("double") * 2 + F.col("sr"))
    )
    out = stats.select(
        "pu_location_id", "pickup_date", "revenue",
        ((F.col("se").cast("double") + F.col("sr")) / F.col("n")).alias("mean"),
        (F.sqrt(F.greatest(spread, F.lit(0.0))) / F.col("n")).alias("sd"),
    )
    flagged = out.filter((F.col("sd") > 0) & (F.abs(F.col("revenue") - F.col("mean")) > threshold * F.col("sd")))
    return flagged.withColumn("z", (F.col("revenue") - F.col("mean")) / F.col("sd"))


# Reference SQL (DuckDB dialect): the zero-filled series, stated directly.
DAILY_REVENUE_ANOMALIES_SQL = f"""
WITH d AS (
    SELECT pu_location_id, CAST(pick_up_datetime AS DATE) AS pickup_date,
           SUM(CAST(total_amount AS DECIMAL(24,6))) AS rev
    FROM ({CLEANED_TRIPS_SQL}) WHERE pu_location_id IS NOT NULL GROUP BY 1, 2
), span AS (
    SELECT pu_location_id, MIN(pickup_date) AS f, MAX(pickup_date) AS l FROM d GROUP BY 1
), filled AS (
    SELECT s.pu_location_id, CAST(g.dt AS DATE) AS pickup_date,
           CAST(COALESCE(d.rev, 0) AS DOUBLE) AS revenue
    FROM span s, generate_series(CAST(s.f AS TIMESTAMP), CAST(s.l AS TIMESTAMP), INTERVAL 1 DAY) g(dt)
    LEFT JOIN d ON d.pu_location_id = s.pu_location_id AND d.pickup_date = CAST(g.dt AS DATE)
), w AS (
    SELECT *,
        COUNT(revenue) OVER t AS n, AVG(revenue) OVER t AS mean, STDDEV_POP(revenue) OVER t AS sd
    FROM filled
    WINDOW t AS (PARTITION BY pu_location_id ORDER BY pickup_date
                 RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT pu_location_id, pickup_date, revenue, mean, sd, (revenue - mean) / sd AS z
FROM w WHERE n >= 14 AND sd > 0 AND abs(revenue - mean) > 3 * sd
"""
