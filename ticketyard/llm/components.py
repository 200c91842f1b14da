"""Connected components of link tables of any size, in a number of rounds that grows with the logarithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketyard.session import shared_dir


def _is_stars(edges: DataFrame) -> bool:
    """True when every node has one link upwards or is a centre."""
    ends = edges.select(F.col("src").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    degree = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return degree.where("up > 1 or up + down > 1").isEmpty()


def star_components(edges: DataFrame) -> DataFrame:
    """`edges(src, dst)`, undirected -> `(id, component)` for every node with a link; component is the least id.

    Alternates two steps until only stars are left: each node hangs its larger neighbours on the least node it knows,
    then its smaller neighbours and itself. The number of links never grows. Minima are combined before each shuffle,
    and the joins can split a hot centre.
    """
    shared_dir(edges.sparkSession)
    down = [F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")]
    edges = edges.where("src != dst").select(*down).distinct().checkpoint()
    while not _is_stars(edges):
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("least")).select("src", F.least("src", "least").alias("least"))
        edges = both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        edges = edges.distinct().checkpoint()
        least = edges.groupBy("src").agg(F.min("dst").alias("least"))
        smaller = edges.join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        edges = smaller.unionByName(least.select("src", F.col("least").alias("dst"))).where("src != dst").distinct().checkpoint()
    return edges.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(
        edges.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
    )
