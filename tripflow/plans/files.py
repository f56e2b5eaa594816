"""Reports over the landing area: its arrival notices and what rewritten files changed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import timeparts as TP
from tripflow.operators.joins import bounded_broadcast
from tripflow.schemas import SOURCE_COLUMNS
from tripflow.sources.landed import LOAD_TRIP_FILES_SQL, VERSION, load_trip_lines

# The month folder of a landed trip file key: landing/trips/YYYY-MM/...
FILE_MONTH_PATTERN = r"^landing/trips/(\d{4}-\d{2})/"


def latest_file_versions(arrivals: DataFrame) -> DataFrame:
    """Per file key: the version announced last, notice times and counts."""
    order = F.struct("arrived_at", "arrival_id")
    return arrivals.groupBy("file_key").agg(
        F.max_by("etag", order).alias("latest_etag"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.count(F.lit(1)).cast("long").alias("notices"),
        F.count_distinct("etag").cast("long").alias("versions"),
    )


def file_month(key) -> F.Column:
    """'YYYY-MM' folder of a landed key, NULL when the key has none."""
    m = F.regexp_extract(key, FILE_MONTH_PATTERN, 1)
    return F.when(m != "", m)


def file_arrival_lag(arrivals: DataFrame, late_hours: float = 168.0) -> DataFrame:
    """How many hours after their month ends monthly files first arrive."""
    keyed = arrivals.select(file_month(F.col("file_key")).alias("file_month"), "file_key", "arrived_at")
    first = keyed.filter(F.col("file_month").isNotNull()).groupBy("file_month", "file_key").agg(
        F.min("arrived_at").alias("first_at")
    )
    month_end = F.add_months(F.to_date(F.concat(F.col("file_month"), F.lit("-01"))), 1)
    delay = TP.seconds_between(month_end.cast("timestamp_ntz"), F.col("first_at")) / 3600.0
    per_key = first.select("file_month", delay.alias("delay"))
    return per_key.groupBy("file_month").agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        F.count_if(F.col("delay") > late_hours).cast("long").alias("late_files"),
        F.max("delay").alias("max_delay_hours"),
        F.avg("delay").alias("avg_delay_hours"),
    )


def rewritten_file_changes(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Trips added and removed by each rewritten file against its previous version.

    A file's versions follow each other in the order of their first notices.
    Their loaded rows are compared by the 18 source fields, NULL being equal to
    NULL, and a row that occurs more often in one version than in the other
    gives one change with the difference as ``copies``.  Rows are counted per
    version before a version is compared with both its neighbours, and only
    files with several versions are read.
    """
    firsts = arrivals.groupBy(*VERSION).agg(F.min(F.struct("arrived_at", "arrival_id")).alias("first"))
    in_order = Window.partitionBy("file_key").orderBy("first")
    chain = firsts.select(*VERSION, F.lag("etag").over(in_order).alias("before"), F.lead("etag").over(in_order).alias("after"))
    # Each version adds its rows to its own comparison and takes them from the next one's.
    parts = F.array(
        F.struct(F.col("before").alias("previous_etag"), F.col("etag").alias("new_etag"), F.lit(1).alias("sign")),
        F.struct(F.col("etag").alias("previous_etag"), F.col("after").alias("new_etag"), F.lit(-1).alias("sign")),
    )
    parts = chain.select(*VERSION, F.explode(parts).alias("part")).select(*VERSION, "part.*").dropna()
    parts = bounded_broadcast(parts)
    compared = lines.join(bounded_broadcast(parts.select(*VERSION).distinct()), VERSION, "left_semi")
    counted = load_trip_lines(compared).groupBy(*VERSION, *SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    changes = counted.join(parts, VERSION).groupBy("file_key", "previous_etag", "new_etag", *SOURCE_COLUMNS).agg(
        F.sum(F.col("n") * F.col("sign")).alias("more")
    )
    return changes.where("more <> 0").select(
        "file_key", "previous_etag", F.col("new_etag").alias("etag"),
        F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"),
        F.abs("more").alias("copies"), *SOURCE_COLUMNS,
    )


# ---- reference SQL (DuckDB dialect) ------------------------------------------

LATEST_FILE_VERSIONS_SQL = """
SELECT file_key, arg_max(etag, (arrived_at, arrival_id)) AS latest_etag,
       MIN(arrived_at) AS first_arrived_at, MAX(arrived_at) AS last_arrived_at,
       COUNT(*) AS notices, COUNT(DISTINCT etag) AS versions
FROM file_arrivals GROUP BY 1
"""

FILE_ARRIVAL_LAG_SQL = """
WITH k AS (
    SELECT regexp_extract(file_key, '^landing/trips/(\\d{4}-\\d{2})/', 1) AS file_month,
           file_key, MIN(arrived_at) AS first_at
    FROM file_arrivals GROUP BY 1, 2
), d AS (
    SELECT file_month,
           (epoch_us(first_at) - epoch_us(CAST(strptime(file_month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH AS TIMESTAMP)))
               / 3600e6 AS delay
    FROM k WHERE file_month <> ''
)
SELECT file_month, COUNT(*) AS files, COUNT(*) FILTER (WHERE delay > 168) AS late_files,
       MAX(delay) AS max_delay_hours, AVG(delay) AS avg_delay_hours
FROM d GROUP BY 1
"""

_SOURCE = ", ".join(f'"{c}"' for c in SOURCE_COLUMNS)

REWRITTEN_FILE_CHANGES_SQL = f"""
WITH versions AS (
    SELECT file_key, etag, LAG(etag) OVER (PARTITION BY file_key ORDER BY first) AS previous_etag
    FROM (SELECT file_key, etag, MIN((arrived_at, arrival_id)) AS first FROM file_arrivals GROUP BY 1, 2)
), counts AS (
    SELECT file_key, etag, {_SOURCE}, COUNT(*) AS n FROM ({LOAD_TRIP_FILES_SQL}) GROUP BY ALL
), both_versions AS (
    SELECT v.file_key, v.previous_etag, v.etag, {_SOURCE}, c.n
    FROM versions v JOIN counts c ON c.file_key = v.file_key AND c.etag = v.etag WHERE v.previous_etag IS NOT NULL
    UNION ALL
    SELECT v.file_key, v.previous_etag, v.etag, {_SOURCE}, -c.n
    FROM versions v JOIN counts c ON c.file_key = v.file_key AND c.etag = v.previous_etag
)
SELECT file_key, previous_etag, etag, CASE WHEN SUM(n) > 0 THEN 'added' ELSE 'removed' END AS change,
    ABS(SUM(n)) AS copies, {_SOURCE}
FROM both_versions GROUP BY file_key, previous_etag, etag, {_SOURCE} HAVING SUM(n) <> 0
"""
