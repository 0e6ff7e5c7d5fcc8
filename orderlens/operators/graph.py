"""Connected components of a link table, for any number of links.

Alternates two star operations until the links stop changing.  *Large star*
hangs every larger neighbour of a node on the node's least neighbour; *small
star* hangs a node and its smaller neighbours on the least of them.  Both keep
the components as they are, and the links end as one star per component around
its least node.  Long chains collapse in a logarithmic number of rounds, so
there is no limit on rounds: the loop ends only when nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_least"))
    return (
        both.join(least, "src")
        .filter(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.least("src", "_least").alias("dst"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("src").agg(F.min("dst").alias("_least"))
    moved = links.join(least, "src").filter(F.col("dst") != F.col("_least")).select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
    return moved.unionByName(least.withColumnRenamed("_least", "dst")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst); component is the least node reachable.

    Links may come in either direction and repeated; a link from a node to
    itself or to null is ignored.
    """
    checkpoint_dir(links.sparkSession)
    usable = links.filter(F.col("src") != F.col("dst"))
    stars = usable.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint(eager=True)
    seen = _fingerprint(stars)
    while True:
        stars = _small_star(_large_star(stars)).checkpoint(eager=True)
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("dst").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
