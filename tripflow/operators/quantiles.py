"""Exact per-group quantiles without gathering a group into one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, so a group holding a third of all rows lands in one task.  Here the
values are instead range-partitioned on (group, value), which spreads a large
group over many sorted partitions:

1. range-partition and sort by (group keys, value), then checkpoint so the
   partitions are fixed;
2. per (group, partition): row count and first position; a running sum over
   that small table gives each cell's starting rank within its group;
3. a row's rank is its cell's start plus its offset inside the cell;
4. only the rows at the two ranks around each requested position are kept,
   and the quantile is interpolated linearly between them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.joins import DEFAULT_BROADCAST_ROWS, join_null_safe
from tripflow.session import materialize

_POSITION_BITS = 33


def exact_quantiles(df: DataFrame, keys, value: str, probs: dict, partitions: int = None) -> DataFrame:
    """One row per group with one column per ``probs`` entry ``name -> p``.

    Quantile p is the value at zero-based position p*(n-1) of the group's
    ascending non-NULL values, interpolated linearly between neighbours.
    NULL values are ignored; groups with no value are absent.
    """
    keys = list(keys)
    vals = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    spark = vals.sparkSession
    n_parts = partitions or max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    ordered = vals.repartitionByRange(
        n_parts, *[F.col(k).asc_nulls_first() for k in keys], F.col("_v")
    ).sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys], "_v")
    base = materialize(ordered)
    mid = F.monotonically_increasing_id()
    tagged = base.select(
        "*",
        F.shiftright(mid, _POSITION_BITS).alias("_part"),
        mid.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
    )
    cells = tagged.groupBy(*keys, "_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first")
    )
    in_group = Window.partitionBy(*keys).orderBy("_part")
    cells = cells.select(
        *keys,
        "_part",
        "_first",
        "_cnt",
        F.coalesce(
            F.sum("_cnt").over(in_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("_n"),
    )
    targets = []
    for name, p in probs.items():
        h = F.lit(float(p)) * (F.col("_n") - 1)
        targets.append(
            F.struct(
                F.lit(name).alias("q"),
                h.alias("h"),
                F.floor(h).cast("long").alias("lo"),
                F.ceil(h).cast("long").alias("hi"),
            )
        )
    cells = cells.withColumn("_t", F.explode(F.array(*targets))).select("*", "_t.*").drop("_t")
    # Cells are tiny (groups x partitions x quantiles); keep only those that
    # hold a wanted rank, then pick those rows.
    wanted = cells.filter(
        ((F.col("lo") >= F.col("_start")) & (F.col("lo") < F.col("_start") + F.col("_cnt")))
        | ((F.col("hi") >= F.col("_start")) & (F.col("hi") < F.col("_start") + F.col("_cnt")))
    )
    small = wanted.limit(DEFAULT_BROADCAST_ROWS + 1).count() <= DEFAULT_BROADCAST_ROWS
    ranked = join_null_safe(tagged, wanted, [*keys, "_part"], broadcast_right=small).withColumn(
        "_rank", F.col("_start") + F.col("_pos") - F.col("_first")
    )
    picked = ranked.filter((F.col("_rank") == F.col("lo")) | (F.col("_rank") == F.col("hi")))
    per_q = picked.groupBy(*keys, "q", "h", "lo").agg(
        F.max(F.when(F.col("_rank") == F.col("lo"), F.col("_v"))).alias("v_lo"),
        F.max(F.when(F.col("_rank") == F.col("hi"), F.col("_v"))).alias("v_hi"),
    )
    per_q = per_q.withColumn(
        "qv", F.col("v_lo") + (F.col("h") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))
    )
    return per_q.groupBy(*keys).pivot("q", list(probs)).agg(F.first("qv"))
