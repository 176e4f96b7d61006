"""Connected components of a table of links, as rounds of joins.

Each round points the neighbours of every node at their smallest member and
drops what it replaces, so chains shorten by halves and a table of any size
takes few rounds. Rounds are written to the shared work folder, which keeps
plans short and lets a lost executor's part be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.session import materialize


def _point_at_least(links: DataFrame) -> DataFrame:
    """For each node, link its larger neighbours to the smallest of node and neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _point_smaller(links: DataFrame) -> DataFrame:
    """For each node, link it and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node that it can reach.

    ``links`` has columns ``a`` and ``b`` of one ordered type; direction,
    repeats, self-links and nulls don't matter. Returns ``node`` and
    ``component``, without nodes that have no links to others.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = seen
        links = materialize(_point_smaller(_point_at_least(links)), "components")
