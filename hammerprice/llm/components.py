"""Connected components of a graph given as a table of links.

Alternates the large-star and small-star steps of Kiveris et al. (2014): each
step re-attaches the neighbours of every node to the smallest node among them,
until every component is a star around its smallest node. No component is ever
gathered in one place, so a component may hold any share of all nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.session import materialize


def component_roots(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of ``links``: root is the smallest node it is connected to.

    Links have no direction; repeated links, links of a node with itself and
    links with a NULL end change nothing. A node that only links to itself does
    not appear in the result.
    """
    edges = links.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    edges = materialize(edges, "links")
    state = _digest(edges)
    while True:
        edges = materialize(_small_star(_large_star(edges)), "links")
        new = _digest(edges)
        if new == state:
            return edges.select(F.col("child").alias("node"), F.col("parent").alias("root"))
        state = new


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of distinct links."""
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent")),
                    F.sum(F.xxhash64("parent", "child").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a node to the smallest of its neighbours and itself."""
    both = edges.select(F.col("child").alias("u"), F.col("parent").alias("v")).unionByName(
        edges.select(F.col("parent").alias("u"), F.col("child").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(lowest, "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("child"), F.col("m").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("child").agg(F.min("parent").alias("m"))
    moved = edges.join(lowest, "child").where(F.col("parent") != F.col("m")).select(
        F.col("parent").alias("child"), F.col("m").alias("parent"))
    return moved.unionByName(lowest.select("child", F.col("m").alias("parent"))).distinct()
