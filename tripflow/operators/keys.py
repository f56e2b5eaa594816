"""Dense surrogate keys and key checks.

``with_dense_id`` numbers rows 1..n without moving them to one partition:

1. the input is reliably checkpointed, so every later read sees the same
   partitions in the same order;
2. each row's partition and position come from ``monotonically_increasing_id``
   (partition index in the upper bits, position in the lower 33 bits);
3. rows are counted per partition, a table with one row per partition, and a
   running sum over it gives each partition's offset;
4. that offset table, one row per partition, is broadcast (behind a size
   check) and added to each row's position.

No shuffle touches the rows themselves.  With ``order_by`` groups (such as a
batch stamp), ids of earlier groups all come before ids of later ones; the
per-(group, partition) cells are then numbered with a window whose partitions
are bounded by a single input partition, so a hot group cannot land in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from tripflow.session import materialize, saved

_POSITION_BITS = 33


def with_dense_id(
    df: DataFrame,
    name: str,
    start: int = 1,
    order_by=None,
    first: bool = False,
    step: int = 1,
) -> DataFrame:
    """Append ``name``: distinct longs ``start .. start + n - 1``.

    ``order_by``, when given, is a list of columns defining groups whose ids
    must be ordered (all ids of a smaller group value come first); order inside
    a group is unspecified.  ``first`` moves the id to the first column.
    ``step`` spaces the ids like a sequence: ``start, start + step, ...``.
    The input is always checkpointed: even a scan of written files may be
    split differently when the cluster's parallelism changes between jobs.
    """
    cols = df.columns
    base = materialize(df)
    mid = F.monotonically_increasing_id()
    tagged = base.select(
        "*",
        F.shiftright(mid, _POSITION_BITS).alias("_part"),
        mid.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
    )
    group_cols = list(order_by or [])
    cell = group_cols + ["_part"]
    counts = tagged.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n"))
    # The count table has one row per (group, partition): small, so a single
    # ordered window over it is cheap.
    running = Window.orderBy(*[F.col(c).asc_nulls_first() for c in cell]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *cell, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    if group_cols:
        within = F.row_number().over(Window.partitionBy(*cell).orderBy("_pos")) - 1
        numbered = tagged.withColumn("_pos", within.cast("long"))
    else:
        numbered = tagged
    if group_cols:
        # One row per (group, partition): broadcast when small, which it is
        # unless very many groups each span very many partitions.
        side = bounded_broadcast(offsets)
    else:
        # One row per partition of the checkpoint: the size is known.
        parts = base.rdd.getNumPartitions()
        side = F.broadcast(offsets) if parts <= DEFAULT_BROADCAST_ROWS else offsets
    joined = numbered.join(side, on=cell, how="inner")
    ident = ((F.col("_offset") + F.col("_pos")) * F.lit(step) + F.lit(start)).cast("long").alias(name)
    ordered = [ident, *cols] if first else [*cols, ident]
    return joined.select(*ordered)


def null_and_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """One row: rows with a NULL key, and non-NULL key values held more than once."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0))
        .cast("long")
        .alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).cast("long").alias(
            "repeated_keys"
        ),
    )


def fail_on(condition: Column, message: str) -> Column:
    """A column that raises ``message`` on any row where ``condition`` holds."""
    return F.when(condition, F.raise_error(F.lit(message)))


def require_keys(df: DataFrame, key: str, what: str) -> DataFrame:
    """``df`` unchanged, but evaluating it fails when ``key`` is NULL or repeated.

    The check is a single aggregate; it runs eagerly so nothing is published
    from a table that breaks its key.
    """
    found = null_and_repeated_keys(df, key).first()
    if found["null_keys"] or found["repeated_keys"]:
        raise ValueError(
            f"{what}: {found['null_keys']} NULL and {found['repeated_keys']} "
            f"repeated values of {key}"
        )
    return df


def with_file_row_id(scan: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Append ``name``: distinct longs ``start .. start + n - 1`` for a Parquet scan.

    ``scan`` must be an unfiltered read of Parquet files (a path or a file
    table).  Each row's file path and row index, which Parquet exposes as
    hidden metadata, identify it whatever the split sizes of a read, so
    every read of the files numbers the rows alike and no checkpoint is
    needed.  Offsets come from a running sum over the row count per file, a
    table with one row per file.
    """
    cols = scan.columns
    tagged = scan.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos")
    )
    per_file = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    joined = tagged.join(bounded_broadcast(offsets), "_file", "inner")
    ident = (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("long").alias(name)
    return joined.select(*cols, ident)


def with_sorted_id(df: DataFrame, name: str, order: list, keep: list = None) -> DataFrame:
    """Append ``name``: each row's place, from 1, when all rows are sorted by ``order``.

    NULL sorts first and rows equal in ``order`` take any order.  The rows are
    range-partitioned, sorted and stored; files are named by partition, so
    numbering them in the order of their names gives the places.  Rows that are
    equal throughout are told apart by where they were read, so even a value
    that a third of all rows share is spread over many partitions.  Only the
    columns in ``keep``, by default all, are stored and returned.
    """
    keys = [*[F.col(c).asc_nulls_first() for c in order], F.col("_tie")]
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = tied.repartitionByRange(*keys).sortWithinPartitions(*keys).select(*(keep or df.columns))
    return with_file_row_id(saved(ordered, "sorted"), name)
