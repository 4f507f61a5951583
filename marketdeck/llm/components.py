"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketdeck.llm.storage import keep


def _pull(links: DataFrame) -> DataFrame:
    """Hang every node, and each of its neighbours, on the least of its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    least = keep(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), "least_neighbours")
    around = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return around.union(own).where("a <> b").distinct()


def components(links: DataFrame, passes: int = 50) -> DataFrame:
    """node and root, the least node it is linked with through any number of links.

    ``links`` has pairs of nodes a and b. Nodes are hung on ever smaller neighbours until every
    component is a star around its root, which takes a number of passes near the logarithm of
    the longest chain. Each pass is a grouped minimum and a join; nothing is collected. Raises an
    error if ``passes`` don't suffice.
    """
    links = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a <> b").distinct(), "links")
    for _ in range(passes):
        # Done when no root hangs on another node and no node hangs on two.
        roots = links.select(F.col("b").alias("a")).distinct()
        loose = links.join(roots, "a", "left_semi").limit(1).count() \
            or links.groupBy("a").count().where("count > 1").limit(1).count()
        if not loose:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(roots.select("a", "a"))
        links = keep(_pull(links), "links")
    raise RuntimeError(f"components did not settle in {passes} passes")
