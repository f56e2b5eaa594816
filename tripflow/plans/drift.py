"""How each loaded batch differs from the one before it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.parsing import try_number
from tripflow.schemas import SOURCE_COLUMNS

AMOUNTS = ["trip_distance", *SOURCE_COLUMNS[SOURCE_COLUMNS.index("fare_amount"):]]
CODES = [c for c in SOURCE_COLUMNS if c not in AMOUNTS and not c.endswith("_datetime")]


def batch_drift(raw: DataFrame) -> DataFrame:
    """Per batch after the first and column, the shares of NULLs and how far the values have moved.

    Batches are told apart and ordered by their load stamp.  For amounts,
    ``drift`` is the greatest difference between the shares of values up to any
    number (the Kolmogorov-Smirnov distance); texts that are no decimal numbers
    are left out.  For codes it is half the sum of the differences between each
    text's shares (the total variation distance).  It is NULL where either
    batch has nothing to compare.

    Equal values are counted before anything else, so later steps see one row
    per batch, column and distinct value.
    """
    values = raw.select("ingestion_time", *AMOUNTS, *CODES).unpivot(
        ["ingestion_time"], [*AMOUNTS, *CODES], "column_name", "text"
    ).groupBy("ingestion_time", "column_name", "text").agg(F.count(F.lit(1)).alias("n"))
    is_amount = F.col("column_name").isin(AMOUNTS)
    values = values.select(
        "*", F.when(is_amount, try_number("text")).alias("number"), F.when(~is_amount, F.col("text")).alias("code")
    ).withColumn("usable", F.expr("number IS NOT NULL OR code IS NOT NULL"))
    sizes = values.groupBy("ingestion_time", "column_name").agg(
        (F.coalesce(F.sum(F.when(F.col("text").isNull(), F.col("n"))), F.lit(0)) / F.sum("n")).alias("null_share"),
        F.sum(F.when(F.col("usable"), F.col("n"))).alias("size"),
    )
    # One row per batch and column: what the batch is compared with, and what is compared with it.
    by_stamp = Window.partitionBy("column_name").orderBy("ingestion_time")
    sizes = sizes.select(
        "*", F.lead("ingestion_time").over(by_stamp).alias("next"),
        *[F.lag(c).over(by_stamp).alias(f"previous_{c}") for c in ("ingestion_time", "null_share", "size")],
    )
    sides = F.array(
        F.struct(F.col("ingestion_time").alias("batch"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(F.col("next").alias("batch"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")),
    )
    stamps = sizes.select("ingestion_time", "column_name", "next")
    compared = values.where("usable").join(stamps, ["ingestion_time", "column_name"]).select(
        "column_name", "number", "code", F.explode(sides).alias("side")
    ).groupBy(F.col("side.batch").alias("ingestion_time"), "column_name", "number", "code").agg(
        F.sum("side.now").alias("now"), F.sum("side.before").alias("before")
    )
    upto = Window.partitionBy("ingestion_time", "column_name").orderBy("number", "code")
    pairs = sizes.where("previous_ingestion_time IS NOT NULL")
    running = compared.select("*", F.sum("now").over(upto).alias("now_upto"), F.sum("before").over(upto).alias("before_upto"))

    def apart(now, before):
        return F.abs(F.col(now) / F.col("size") - F.col(before) / F.col("previous_size"))

    drift = running.join(pairs.select("ingestion_time", "column_name", "size", "previous_size"), ["ingestion_time", "column_name"])
    drift = drift.groupBy("ingestion_time", "column_name").agg(
        F.when(is_amount, F.max(apart("now_upto", "before_upto"))).otherwise(F.sum(apart("now", "before")) / 2).alias("drift")
    )
    return pairs.join(drift, ["ingestion_time", "column_name"], "left").select(
        "ingestion_time", "previous_ingestion_time", "column_name", "null_share", "previous_null_share", "drift"
    )


def _listed(columns) -> str:
    return ", ".join(f'"{c}"' for c in columns)


BATCH_DRIFT_SQL = f"""
WITH batches AS (
    SELECT ingestion_time, lag(ingestion_time) OVER (ORDER BY ingestion_time) AS previous_ingestion_time
    FROM (SELECT DISTINCT ingestion_time FROM trip_records)
),
long AS (
    SELECT ingestion_time, column_name, value, column_name IN ({_listed(AMOUNTS).replace('"', "'")}) AS amount
    FROM (SELECT ingestion_time, {_listed(AMOUNTS + CODES)} FROM trip_records)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_listed(AMOUNTS + CODES)}))
),
typed AS (
    SELECT *, CASE WHEN amount THEN TRY_CAST(value AS DOUBLE) END AS number,
        CASE WHEN amount THEN TRY_CAST(value AS DOUBLE) IS NOT NULL ELSE value IS NOT NULL END AS usable
    FROM long
),
nulls AS (
    SELECT ingestion_time, column_name, avg((value IS NULL)::INT) AS null_share, count(*) FILTER (usable) AS size
    FROM typed GROUP BY ALL
),
points AS (
    SELECT DISTINCT b.ingestion_time, b.previous_ingestion_time, t.column_name, t.amount, t.number,
        CASE WHEN NOT t.amount THEN t.value END AS code
    FROM batches b JOIN typed t ON t.usable AND t.ingestion_time IN (b.ingestion_time, b.previous_ingestion_time)
),
counted AS (
    SELECT ingestion_time, column_name, number, CASE WHEN NOT amount THEN value END AS code, count(*) AS n
    FROM typed WHERE usable GROUP BY ALL
),
shares AS (
    SELECT p.ingestion_time, p.column_name, p.amount, p.number, p.code,
        coalesce(sum(c.n) FILTER (c.ingestion_time = p.ingestion_time), 0) AS now,
        coalesce(sum(c.n) FILTER (c.ingestion_time = p.previous_ingestion_time), 0) AS before
    FROM points p JOIN counted c ON c.column_name = p.column_name
        AND c.ingestion_time IN (p.ingestion_time, p.previous_ingestion_time)
        AND CASE WHEN p.amount THEN c.number <= p.number ELSE c.code = p.code END
    GROUP BY ALL
)
SELECT b.ingestion_time, b.previous_ingestion_time, a.column_name, a.null_share, z.null_share AS previous_null_share,
    CASE WHEN a.size > 0 AND z.size > 0 THEN (
        SELECT CASE WHEN any_value(s.amount) THEN max(abs(s.now / a.size - s.before / z.size))
            ELSE sum(abs(s.now / a.size - s.before / z.size)) / 2 END
        FROM shares s WHERE s.ingestion_time = b.ingestion_time AND s.column_name = a.column_name
    ) END AS drift
FROM batches b JOIN nulls a ON a.ingestion_time = b.ingestion_time
JOIN nulls z ON z.ingestion_time = b.previous_ingestion_time AND z.column_name = a.column_name
"""
