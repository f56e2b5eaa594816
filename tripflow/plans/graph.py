"""Trip-flow graph analytics: PageRank and heavy-flow connected components.

Trips are first aggregated into weighted edges between location ids (one row
per id pair, however many trips), and the iterations run on those edges as
DataFrame joins.  Ranks and labels are small tables (one row per id); each
iteration's result is checkpointed every few steps so lineage stays short,
and only one number per check (the change) reaches the driver.  The node
table is bounded by the location domain, so the one-partition window that
totals the flowing rank stays small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.components import connected_components
from tripflow.session import materialize


def flow_edges(cleaned: DataFrame) -> DataFrame:
    """``(src, dst, w)``: trips from pickup id to dropoff id, both non-NULL."""
    both = cleaned.filter(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    return both.groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def graph_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def pagerank(cleaned: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             steps_per_check: int = 10) -> DataFrame:
    """``(location_id, rank)``: the PageRank vector of the trip-flow graph.

    Dangling nodes (no outgoing trips) spread their rank evenly over all
    nodes; ranks sum to 1.  Iterates until the L1 change of a step is below
    ``tol``.
    """
    edges = flow_edges(cleaned)
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    probs = materialize(
        edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    )
    nodes = materialize(graph_nodes(edges))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").cast("long").alias("location_id"), F.lit(0.0).alias("rank"))
    ranks = materialize(nodes.select("id", F.lit(1.0 / n).alias("rank")))
    base = (1.0 - damping) / n
    everything = Window.partitionBy()
    # Each step shrinks the change by the damping factor, so this ends.
    while True:
        prev = ranks
        for _ in range(steps_per_check):
            # Rank flowing along edges; whatever does not flow (the rank of
            # nodes without outgoing trips) is spread evenly.  Each step reads
            # the previous ranks once, so a chain of steps plans linearly.
            contrib = probs.join(ranks.withColumnRenamed("id", "src"), "src").groupBy(
                F.col("dst").alias("id")
            ).agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
            flowing = nodes.join(contrib, "id", "left").withColumn("c", F.coalesce("c", F.lit(0.0)))
            spread = (F.lit(1.0) - F.sum("c").over(everything)) / n
            ranks = flowing.select(
                "id", (F.lit(base) + F.lit(damping) * (F.col("c") + spread)).alias("rank")
            )
        ranks = materialize(ranks)
        change = ranks.join(prev.withColumnRenamed("rank", "_prev"), "id").agg(
            F.sum(F.abs(F.col("rank") - F.col("_prev")))
        ).first()[0]
        if change < tol:
            break
    return ranks.select(F.col("id").cast("long").alias("location_id"), "rank")


def heavy_flow_components(cleaned: DataFrame, min_trips: int = 50) -> DataFrame:
    """``(location_id, component)``: smallest id of each node's component.

    Two different ids are linked when trips between them, both directions
    together, number at least ``min_trips``.
    """
    edges = flow_edges(cleaned)
    links = edges.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.sum("w").alias("w")
    ).filter(F.col("w") >= min_trips)
    components = connected_components(links.select("a", "b"))
    return graph_nodes(edges).join(components, F.col("id") == F.col("node"), "left").select(
        F.col("id").cast("long").alias("location_id"),
        F.coalesce("component", "id").cast("long").alias("component"),
    )
