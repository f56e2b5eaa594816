"""Connected components of a graph too large for one machine.

Edges are rewired round by round until every node points at the smallest node
of its component: first each node's larger neighbours are attached to its
smallest neighbour, then its smaller ones.  Both steps shorten chains by
jumping, so a chain of n nodes needs about log(n) rounds, and no step keeps the
neighbours of a node together in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import saved


def _attach_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _attach_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of an edge.

    ``edges`` has two columns of one orderable type, in either direction and
    repeated at will; rows with a null end are ignored, and a node that only
    has an edge to itself is its own component.
    """
    first, second = edges.columns
    ends = edges.select(F.col(first).alias("x"), F.col(second).alias("y")).dropna()
    links = saved(
        ends.where("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(),
        "component-links",
    )
    nodes = ends.select("x").union(ends.select("y")).distinct()

    def mark(df):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = None
    while (now := mark(links)) != before:
        before = now
        links = saved(_attach_smaller(_attach_larger(links).distinct()).distinct(), "component-links")
    return nodes.join(links, F.col("x") == F.col("a"), "left").select(
        F.col("x").alias("node"), F.coalesce("b", "x").alias("component")
    )
