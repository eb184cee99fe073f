"""Connected components over links or shared group memberships.

Links are contracted by alternating two star operations, each a grouped
minimum and a join.  The large star points every larger neighbour of a node
at the smallest node around it; the small star does so for the smaller
neighbours and the node itself.  Chains halve with every round, so the number
of rounds grows with the logarithm of the longest chain and needs no limit.
Every round's links are written to a work folder, which cuts the lineage and
lets a lost executor recompute one round rather than all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_smallest(links: DataFrame) -> DataFrame:
    """Add to each link (u, v) the smallest node `low` among u and its neighbours."""
    smallest = links.groupBy("u").agg(F.min("v").alias("near"))
    return links.join(smallest, "u").withColumn("low", F.least("u", "near"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Expects links from larger to smaller nodes, as the large star leaves them."""
    ends = F.array(F.col("u"), F.col("v"))
    return (_with_smallest(links).select(F.explode(ends).alias("u"), F.col("low").alias("v"))
            .where("u <> v").distinct())


def components_of_links(links: DataFrame, work_dir: str, left: str = "left", right: str = "right") -> DataFrame:
    """Map every linked node to the smallest node id it can reach.

    `links` has one row per undirected link; rows with a null end and links
    of a node to itself are ignored, and repeated links change nothing.
    Returns `node` and `component`, one row per node that has a link.
    """
    spark = links.sparkSession
    current = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
               .where(F.col(left).isNotNull() & F.col(right).isNotNull()).where("u <> v").distinct())
    settled, rounds = None, 0
    while True:
        path = f"{work_dir}/links-{rounds:04d}"
        current.write.parquet(path)
        current = spark.read.parquet(path)
        fingerprint = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if fingerprint == settled or fingerprint[0] == 0:
            break
        settled, rounds = fingerprint, rounds + 1
        current = _small_star(_large_star(current))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def connected_components(memberships: DataFrame, work_dir: str, node: str = "node",
                         group: str = "group") -> DataFrame:
    """Map every node to the smallest node id of its component.

    `memberships` has one row per (node, group); nodes that share a group are
    linked, and null nodes and groups are ignored.  Each member is linked to
    its group's smallest member only, so a group of a million members costs a
    million rows, not 10^12 pairs.  Returns `node` and `component` for every
    node that is in a group.
    """
    m = (memberships.select(F.col(node).alias("node"), F.col(group).alias("grp"))
         .where(F.col("grp").isNotNull() & F.col("node").isNotNull()).distinct())
    smallest = m.groupBy("grp").agg(F.min("node").alias("low"))
    linked = components_of_links(m.join(smallest, "grp").select("node", "low"), work_dir, "node", "low")
    return (m.select("node").distinct().join(linked, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
