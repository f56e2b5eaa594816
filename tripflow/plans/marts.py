"""The three published marts, in trip grain and in pair grain.

All marts join trips to the location dimension on the pickup id, which drops
trips with an unknown id and counts a trip once per matching lookup row, and
group by zone *name*, so ids sharing a name merge.

Trip grain reproduces the star schema's fan-out: each match is weighted by k,
the number of trips sharing the trip's pickup and dropoff times.  The weights
come from ``pair_weighted_cells`` rather than from the k*k fact rows, so the
marts cost one aggregation of the trips whatever the fan-out, and all three
together no more than one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.parsing import money_parts, money_sum
from tripflow.functions.timeparts import hour_of_day
from tripflow.operators.fanout import pair_weighted_cells
from tripflow.operators.joins import bounded_broadcast
from tripflow.plans.cleaning import CLEANED_TRIPS_SQL
from tripflow.plans.dimensions import DIM_LOCATIONS_SQL


def pickup_matches(trips: DataFrame, locations: DataFrame, extra=("zone",)) -> DataFrame:
    """Trips joined to every location row with their pickup id."""
    dims = bounded_broadcast(
        locations.select(F.col("location_id").alias("_loc"), *[F.col(c) for c in extra])
    )
    return trips.join(dims, trips["pu_location_id"] == dims["_loc"], "inner").drop("_loc")


def dropoff_matches(trips: DataFrame, locations: DataFrame, extra=("zone",)) -> DataFrame:
    """Trips joined to every location row with their dropoff id."""
    dims = bounded_broadcast(
        locations.select(F.col("location_id").alias("_loc"), *[F.col(c) for c in extra])
    )
    return trips.join(dims, trips["do_location_id"] == dims["_loc"], "inner").drop("_loc")


def star_join(fact: DataFrame, locations: DataFrame, times: DataFrame) -> DataFrame:
    """Fact rows with their pickup zone and their trip-time row.

    Locations are broadcast behind a size check; the time dimension grows
    with the trips, so it joins by shuffle on ``trip_time_id``.
    """
    with_zone = pickup_matches(fact, locations)
    return with_zone.join(times.drop("pick_up_datetime", "dropoff_datetime"), "trip_time_id", "inner")


def hour_zone_revenue_from_star(fact: DataFrame, locations: DataFrame, times: DataFrame) -> DataFrame:
    """Revenue per pickup hour and zone read from published star-schema tables."""
    joined = star_join(fact, locations, times)
    out = joined.groupBy("pick_up_hour", F.col("zone").alias("pick_up_zone")).agg(
        money_sum("total_amount").alias("total_profit")
    )
    return by_hour_and_profit(out)


def by_profit(mart: DataFrame) -> DataFrame:
    return mart.orderBy(F.desc_nulls_first("total_profit"))


def by_count(mart: DataFrame) -> DataFrame:
    return mart.orderBy(F.desc_nulls_first("count_passengers"))


def by_hour_and_profit(mart: DataFrame) -> DataFrame:
    return mart.orderBy(F.asc_nulls_last("pick_up_hour"), F.desc_nulls_first("total_profit"))


# ---- trip grain (weighted by the time-pair fan-out) -------------------------

def _zone_totals(trips: DataFrame) -> DataFrame:
    """``w_trips`` and ``w_amount`` added up per pickup hour, party size and zone.

    All three marts follow from these few rows.  The two parts of an amount are
    summed apart, so adding them up further gives what one sum would.
    """
    exact, rest = money_parts("w_amount")
    return trips.groupBy(
        hour_of_day("pick_up_datetime").alias("pick_up_hour"), "passenger_count", "pick_up_zone"
    ).agg(F.sum("w_trips").alias("trips"), F.sum(exact).alias("exact"), F.sum(rest).alias("rest"))


def _profit(totals: DataFrame, *by: str) -> DataFrame:
    profit = F.coalesce(F.sum("exact").cast("double"), F.lit(0.0)) + F.sum("rest")
    return totals.groupBy(*by).agg(profit.alias("total_profit"))


def _most_profitable_zones(totals: DataFrame) -> DataFrame:
    return by_profit(_profit(totals, "pick_up_zone").select("total_profit", "pick_up_zone"))


def _passenger_counts(totals: DataFrame) -> DataFrame:
    counts = totals.groupBy("passenger_count", "pick_up_zone")
    return by_count(counts.agg(F.sum("trips").cast("long").alias("count_passengers")))


def _most_profitable_hour(totals: DataFrame) -> DataFrame:
    return by_hour_and_profit(_profit(totals, "pick_up_hour", "pick_up_zone"))


def zone_totals(cleaned: DataFrame, locations: DataFrame) -> DataFrame:
    """What the marts add up: fan-out cells matched to pickup zones, weighted by k.

    A caller that builds several marts stores this once and passes it to each.
    """
    matched = pickup_matches(pair_weighted_cells(cleaned), locations)
    return _zone_totals(matched.select(
        "pick_up_datetime",
        "passenger_count",
        F.col("zone").alias("pick_up_zone"),
        (F.col("trips") * F.col("k")).alias("w_trips"),
        (F.col("amount") * F.col("k")).alias("w_amount"),
    ))


def most_profitable_zones(cleaned: DataFrame, locations: DataFrame, totals: DataFrame = None) -> DataFrame:
    return _most_profitable_zones(totals or zone_totals(cleaned, locations))


def passenger_counts_per_zone(cleaned: DataFrame, locations: DataFrame, totals: DataFrame = None) -> DataFrame:
    return _passenger_counts(totals or zone_totals(cleaned, locations))


def most_profitable_hour_per_zone(cleaned: DataFrame, locations: DataFrame, totals: DataFrame = None) -> DataFrame:
    return _most_profitable_hour(totals or zone_totals(cleaned, locations))


# ---- pair grain (each trip once per matching lookup row) --------------------

def zone_totals_pairs(cleaned: DataFrame, locations: DataFrame) -> DataFrame:
    """Like ``zone_totals``, with each trip counted once per matching lookup row."""
    return _zone_totals(pickup_matches(cleaned, locations).select(
        "pick_up_datetime",
        "passenger_count",
        F.col("zone").alias("pick_up_zone"),
        F.lit(1).alias("w_trips"),
        F.col("total_amount").alias("w_amount"),
    ))


def most_profitable_zones_pairs(cleaned: DataFrame, locations: DataFrame, totals: DataFrame = None) -> DataFrame:
    return _most_profitable_zones(totals or zone_totals_pairs(cleaned, locations))


def passenger_counts_per_zone_pairs(cleaned: DataFrame, locations: DataFrame, totals: DataFrame = None) -> DataFrame:
    return _passenger_counts(totals or zone_totals_pairs(cleaned, locations))


def most_profitable_hour_per_zone_pairs(cleaned: DataFrame, locations: DataFrame, totals: DataFrame = None) -> DataFrame:
    return _most_profitable_hour(totals or zone_totals_pairs(cleaned, locations))


# Reference SQL (DuckDB dialect).  The trip-grain statements build the fan-out
# literally: every cleaned trip joins every time row with its two times.
_MART_INPUTS = f"""
cleaned AS ({CLEANED_TRIPS_SQL}),
dl AS ({DIM_LOCATIONS_SQL}),
fct AS (
    SELECT c.* FROM cleaned c
    JOIN (SELECT pick_up_datetime, dropoff_datetime FROM cleaned) t
      ON c.pick_up_datetime = t.pick_up_datetime AND c.dropoff_datetime = t.dropoff_datetime
)
"""

MOST_PROFITABLE_ZONES_SQL = f"""
WITH {_MART_INPUTS}
SELECT CAST(SUM(CAST(fct.total_amount AS DECIMAL(24,6))) AS DOUBLE) AS total_profit,
       dl.zone AS pick_up_zone
FROM fct JOIN dl ON dl.location_id = fct.pu_location_id
GROUP BY dl.zone ORDER BY total_profit DESC NULLS FIRST
"""

PASSENGER_COUNTS_PER_ZONE_SQL = f"""
WITH {_MART_INPUTS}
SELECT fct.passenger_count, dl.zone AS pick_up_zone, COUNT(*) AS count_passengers
FROM fct JOIN dl ON dl.location_id = fct.pu_location_id
GROUP BY fct.passenger_count, dl.zone ORDER BY count_passengers DESC
"""

MOST_PROFITABLE_HOUR_PER_ZONE_SQL = f"""
WITH {_MART_INPUTS}
SELECT CAST(hour(fct.pick_up_datetime) AS BIGINT) AS pick_up_hour, dl.zone AS pick_up_zone,
       CAST(SUM(CAST(fct.total_amount AS DECIMAL(24,6))) AS DOUBLE) AS total_profit
FROM fct JOIN dl ON dl.location_id = fct.pu_location_id
GROUP BY 1, 2 ORDER BY pick_up_hour, total_profit DESC NULLS FIRST
"""

_PAIR_INPUTS = f"""
cleaned AS ({CLEANED_TRIPS_SQL}),
dl AS ({DIM_LOCATIONS_SQL}),
m AS (SELECT c.*, dl.zone, dl.borough, dl.service_zone FROM cleaned c
      JOIN dl ON dl.location_id = c.pu_location_id)
"""

MOST_PROFITABLE_ZONES_PAIRS_SQL = f"""
WITH {_PAIR_INPUTS}
SELECT CAST(SUM(CAST(total_amount AS DECIMAL(24,6))) AS DOUBLE) AS total_profit, zone AS pick_up_zone
FROM m GROUP BY zone ORDER BY total_profit DESC NULLS FIRST
"""

PASSENGER_COUNTS_PER_ZONE_PAIRS_SQL = f"""
WITH {_PAIR_INPUTS}
SELECT passenger_count, zone AS pick_up_zone, COUNT(*) AS count_passengers
FROM m GROUP BY 1, 2 ORDER BY count_passengers DESC
"""

MOST_PROFITABLE_HOUR_PER_ZONE_PAIRS_SQL = f"""
WITH {_PAIR_INPUTS}
SELECT CAST(hour(pick_up_datetime) AS BIGINT) AS pick_up_hour, zone AS pick_up_zone,
       CAST(SUM(CAST(total_amount AS DECIMAL(24,6))) AS DOUBLE) AS total_profit
FROM m GROUP BY 1, 2 ORDER BY pick_up_hour, total_profit DESC NULLS FIRST
"""
