"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestats.session import stored


def _edges(frame: DataFrame, a: str, b: str) -> DataFrame:
    return frame.select(F.col(a).alias("a"), F.col(b).alias("b"))


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(_edges(edges, "b", "a"))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return _edges(both.where("b > a").join(low, "a"), "b", "low").distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")
    return _edges(joined, "b", "low").unionByName(_edges(joined, "a", "low")).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node, component (its smallest reachable node) for all nodes of edges (a, b).

    Alternates two steps that hang neighbours onto local minima until every
    component is a star; the number of rounds grows with the logarithm of the
    longest path.  Each round is a table in shared storage.  An edge with a
    null end is ignored; an edge from a node to itself adds nothing.
    """
    current = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        seen = state
        current = stored(_hang_smaller(_hang_larger(current)), "links")
